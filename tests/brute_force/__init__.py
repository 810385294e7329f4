"""Brute-force reference implementations of the jobs in plain Python, without Spark."""
