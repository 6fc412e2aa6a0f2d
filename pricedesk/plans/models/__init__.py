"""Model training and inference jobs."""
