"""Models fitted to the store's data."""
