"""Transformations from raw tables to the clean tables used by every analysis."""
