"""Readers and writers for files and stored tables on any file system that Spark supports."""
