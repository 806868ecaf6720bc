"""DataFrame-to-DataFrame building blocks of the scoring jobs."""
