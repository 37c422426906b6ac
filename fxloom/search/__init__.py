"""Passage search: chunking, encoding, exact and approximate retrieval, and context assembly."""
