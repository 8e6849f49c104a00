"""Warehouse monitoring reports built from run logs and catalog snapshots. Monitored systems are never modified."""
