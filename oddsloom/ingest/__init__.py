"""Ingest raw JSON records into typed tables and quarantine those that fail validation."""
