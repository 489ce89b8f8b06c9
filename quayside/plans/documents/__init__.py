"""Type casting, indexing and search for documents with an explicit mapping."""
