"""Delivery ingestion, format conversion and archive maintenance."""
