"""Data sources and sinks: datasets, text files and warehouse tables."""
