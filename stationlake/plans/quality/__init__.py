"""Data quality checks for readings, station coverage and sensors."""
