"""Data sources and sinks: source tables, raw line formats and stored results."""
