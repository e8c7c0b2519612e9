"""Evaluation and calibration of externally logged model scores."""
