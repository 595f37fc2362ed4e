"""Spark SQL expression helpers and the probability distributions used by reports."""
