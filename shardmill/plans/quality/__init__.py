"""Data quality checks for downloaded, landed and parsed data."""
