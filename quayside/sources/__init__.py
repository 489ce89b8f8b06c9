"""Readers and writers for files, topics, indices, warehouses and search clusters."""
