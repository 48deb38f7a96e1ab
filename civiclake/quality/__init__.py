"""Data quality checks for source system data and mapping catalog coverage."""
