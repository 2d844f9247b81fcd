"""Weather-station analytics on Spark: ingest, clean, validate, aggregate, model and stream."""

__version__ = "0.1.0"
