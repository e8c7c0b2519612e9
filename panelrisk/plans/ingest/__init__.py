"""Delivery ingestion: loan tapes, merges, fingerprints and documents."""
