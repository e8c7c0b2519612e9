"""Risk model training, calibration and selection."""
