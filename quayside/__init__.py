"""Spark jobs that ingest landed files and message streams into typed, validated and searchable tables."""

__version__ = "0.2.0"
