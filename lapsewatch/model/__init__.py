"""Data preparation, training, evaluation and monitoring for the churn classifier."""
