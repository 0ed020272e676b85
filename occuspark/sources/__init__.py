"""Typed readers, declared schemas and snapshot writers for the import's tables."""
