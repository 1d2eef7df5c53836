"""Feature preparation, MLlib training and scoring, metrics and the model registry."""
