"""DataFrame transformations for the estimation pipeline, and their shared utilities."""
