"""End-to-end jobs: each loads the input tables from a folder and runs one analysis."""
