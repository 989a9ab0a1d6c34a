"""Structured Streaming ingestion jobs that can stop at any point and resume without data loss or duplicates."""
