"""Multi-touch attribution of enrollments to channels and campaigns."""
