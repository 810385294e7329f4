"""Batch jobs.

Every job is a function ``job(spark, data_dir, ...)`` that reads input tables from ``data_dir`` and
returns its result as a DataFrame. Jobs that publish tables take an ``output`` folder; without one
they use a new folder in the cluster's shared workspace.
"""
