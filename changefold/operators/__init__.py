"""DataFrame transformations used to build batch queries and streaming jobs."""
