"""Ingestion of user-supplied datasets into the data lake and then the warehouse."""
