"""Data sources and sinks: topics, file stores and Parquet tables."""
