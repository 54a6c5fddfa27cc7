"""Boosted-tree training, validation and tuning on Spark ML."""
