"""Portfolio-wide scoring and pipeline orchestration."""
