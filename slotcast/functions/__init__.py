"""Row-level column expressions composed from Spark built-in functions."""
