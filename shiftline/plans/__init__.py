"""Batch jobs, organized into one package per domain.

In each package, ``queries`` runs the jobs on a directory of input datasets, and ``sql`` holds
the equivalent DuckDB reference queries that the tests compare the results against.
"""
