"""Nightly sync that merges a feed snapshot into both watchlists and appends to their audit logs."""
