"""Jobs: each reads the raw tables of one input folder and returns a DataFrame."""
