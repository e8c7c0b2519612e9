"""Data quality: validation rules, reconciliation and trust scores."""
