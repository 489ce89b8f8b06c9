"""CSV ingestion, aggregation, publishing and export of ``(state, color, count)`` fact records."""
