"""Application logs: centralized ingestion, performance metrics and error troubleshooting."""
