"""Reading inputs and writing lake datasets, CSV files and SQL tables."""
