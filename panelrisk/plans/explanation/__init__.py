"""Explainability and prediction uncertainty for saved models."""
