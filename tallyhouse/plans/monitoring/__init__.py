"""Jobs that report on the warehouse's loads, processes, tables and indexes."""
