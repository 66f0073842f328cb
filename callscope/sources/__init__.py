"""Typed scans and sinks for the call-log tables."""

from callscope.sources.tables import Sources, read_table

__all__ = ["Sources", "read_table"]
