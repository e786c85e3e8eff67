"""Domain-independent Spark utilities for large and skewed datasets."""
