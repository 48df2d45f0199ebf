"""General-purpose DataFrame operators that return exact results and tolerate data skew."""
