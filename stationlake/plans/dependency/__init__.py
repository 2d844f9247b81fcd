"""Correlation analyses: between measurements, against calendar variables and across time lags."""
