"""Data I/O: declared schemas, input folders, loan tapes, documents and stored tables."""
