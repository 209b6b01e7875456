"""Turn raw taxi trip files into a clean trips table, work shifts and weekly reports with Spark."""

__version__ = "0.1.0"
