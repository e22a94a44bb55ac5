"""The warehouse models, each a function of DataFrames returning a DataFrame."""
