"""Open-data catalogue discovery and pre-load validation of its API responses."""
