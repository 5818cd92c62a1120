"""Monthly pipeline jobs: replicate, load, validate, publish, export and archive."""
