"""Multi-stage jobs that orchestrate the other packages: exports and the full refresh."""
