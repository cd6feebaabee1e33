"""Data quality audits for the source feeds and their downstream reports."""
