"""DataFrame-to-DataFrame building blocks of the freshness jobs."""
