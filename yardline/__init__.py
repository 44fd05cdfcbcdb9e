"""Football player analytics on Spark, from raw feed ingestion to draft rankings."""

__version__ = "0.1.0"
