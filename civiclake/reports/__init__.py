"""Lookups and dashboard metrics over the serving table."""
