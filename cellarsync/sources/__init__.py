"""Readers and writers for the input tables, the keyed table and the vector index."""
