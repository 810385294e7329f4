"""Keyphrase extraction and evaluation for many corpora at once, on Apache Spark."""

__version__ = "0.1.0"
