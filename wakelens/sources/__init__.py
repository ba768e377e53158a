"""Readers and writers for CSV feeds, image folders, archive tables and persisted tables."""
