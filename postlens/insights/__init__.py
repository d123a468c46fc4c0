"""Reports and analyses over posts. Each takes DataFrames and returns a DataFrame."""
