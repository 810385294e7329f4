"""Readers for the input tables and folders, and the output tables that jobs publish."""
