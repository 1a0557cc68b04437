"""Data quality checks on the input, and how the reports handle invalid data."""
