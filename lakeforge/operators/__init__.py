"""Generic DataFrame operators; they take DataFrames and column names."""
