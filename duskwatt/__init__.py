"""Monthly energy estimates for unmetered outdoor lighting, on Apache Spark."""
