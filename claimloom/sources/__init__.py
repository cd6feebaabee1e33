"""Data sources and sinks: feed schemas, Parquet and CSV I/O, and the shared work directory."""
