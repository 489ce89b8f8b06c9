"""Publish, replay, decode and audit topic messages."""
