"""Jobs over a data folder: each loads the tables it reads and returns a DataFrame."""
