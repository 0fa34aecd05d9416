"""The star schema: transformations from extracts to dimension and fact tables, and their storage."""
