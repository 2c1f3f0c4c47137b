"""Structured Streaming jobs that incrementally update tables and stores as data arrives."""
