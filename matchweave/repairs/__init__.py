"""Repair stored facts that were loaded with provisional or incorrect ids."""
