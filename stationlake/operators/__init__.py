"""General-purpose operators that take and return DataFrames, for chaining with ``transform``."""
