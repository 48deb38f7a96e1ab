"""Structured Streaming jobs that incrementally update the layers as data arrives."""
