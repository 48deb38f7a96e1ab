"""Spark jobs that normalize citizen service requests from JSON with schema drift into clean tables."""
