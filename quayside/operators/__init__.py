"""Reports and reusable transformations, written as functions that take DataFrames and return a DataFrame."""
