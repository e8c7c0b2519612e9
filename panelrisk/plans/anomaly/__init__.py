"""Anomaly detection to flag records for manual review."""
