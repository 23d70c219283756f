"""Data sources and sinks: files, the Parquet warehouse, databases and the weather API."""
