"""Climate analyses: seasons, distributions, anomalies and extremes."""
