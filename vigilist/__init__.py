"""Sync sanctions watchlists with a source feed and analyze payment screening on Spark."""

__version__ = "0.1.0"
