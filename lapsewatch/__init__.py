"""Churn analytics for funeral-plan subscriptions ("programs") on Apache Spark."""

__version__ = "0.1.0"
