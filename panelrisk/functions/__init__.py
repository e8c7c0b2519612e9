"""Column-level helpers, implemented entirely with built-in Spark expressions."""
