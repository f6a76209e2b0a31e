"""Input readers and output writers for any file system that Spark supports."""
