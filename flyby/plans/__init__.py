"""End-to-end jobs.  Each job reads the input tables of a folder and returns a DataFrame."""
