"""Model features, labels and leakage-free splits."""
