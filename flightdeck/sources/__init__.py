"""Reading and writing tables: Parquet inputs, landing CSV files, catalog
tables and outside SQL databases."""
