"""Migration jobs. Each job reads the tables of one migration from a folder and returns a DataFrame."""
