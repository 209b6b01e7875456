"""Ingest bulk exports and intake files into the typed, week-partitioned trips table."""
