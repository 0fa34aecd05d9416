"""Data quality checks for raw extracts (pre-load) and fact tables (post-load)."""
