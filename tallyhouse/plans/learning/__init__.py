"""Classification, clustering and embedding jobs for specimen data."""
