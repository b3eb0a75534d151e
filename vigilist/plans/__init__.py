"""Batch jobs, organized into one package per domain.

In each package, the modules define DataFrame transformations, ``queries`` runs them on a directory
of tables with their standard parameters, and ``sql`` defines the expected results as DuckDB queries.
"""
