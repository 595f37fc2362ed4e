"""Spark jobs for prediction-market data: loading, profit, user activity and churn."""

__version__ = "0.2.0"
