"""DataFrame -> DataFrame building blocks of the ratings and actor jobs."""
