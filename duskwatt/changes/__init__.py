"""Change data capture (CDC) for inventory exports and billing, and incremental updates of stored tables."""
