"""Data profiling and drift detection for the panel."""
