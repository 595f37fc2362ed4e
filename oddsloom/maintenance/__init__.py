"""Incremental table maintenance as new exports arrive."""
