"""Column expressions for JSON documents, timestamps, coordinates and text."""
