"""Readers for raw extracts and uploads, and storage for job output tables."""
