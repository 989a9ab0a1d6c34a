"""Landed raw feeds and their transformations into store tables. Fetching is handled by a separate program."""
