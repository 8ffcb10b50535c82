"""Readers and writers for input tables, site rules, fetcher output, exports and persisted tables."""
