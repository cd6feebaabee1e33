"""Jobs that read feeds and write results: batch, spot check, ingestion and publishing."""
