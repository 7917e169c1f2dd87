"""Scalar functions, written once as SQL and usable from both DataFrames and statements."""
