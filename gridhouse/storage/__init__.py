"""Table storage layer: Parquet folders on any file system that Spark supports."""
