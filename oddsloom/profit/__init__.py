"""Profit and loss per user and market, and the reports derived from it."""
