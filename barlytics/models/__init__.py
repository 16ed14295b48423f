"""Models that are trained on daily bars with Spark, saved, and reloaded for inference."""
