"""Table and file I/O for any file system that Spark supports."""
