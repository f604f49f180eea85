"""Data sources and sinks: trip files, uploads and Parquet tables."""
