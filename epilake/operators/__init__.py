"""DataFrame-to-DataFrame building blocks of the lakehouse jobs."""
