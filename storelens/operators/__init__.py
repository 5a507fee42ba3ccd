"""The analytics, as pure functions from source DataFrames to result DataFrames."""
