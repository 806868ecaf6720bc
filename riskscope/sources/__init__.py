"""Readers with declared schemas and the JSON sink."""

from riskscope.sources.tables import SourceTables, load_sources, read_table

__all__ = ["SourceTables", "load_sources", "read_table"]
