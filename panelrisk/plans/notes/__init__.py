"""Fact-checked notes on flagged records."""
