"""Typed readers and writers for the landing tables, lookups and published marts."""
