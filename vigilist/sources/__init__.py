"""Readers for input tables and settings, and storage for lists, audit logs and intermediate results."""
