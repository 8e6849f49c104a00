"""End-to-end analyses. Each runs a pipeline of operators on one dataset and writes the resulting tables."""
