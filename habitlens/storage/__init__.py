"""Table storage backed by versioned Parquet folders on any Hadoop file system."""
