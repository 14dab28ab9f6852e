"""Catalogue jobs.  Each takes ``(spark, base, ...)``, where ``base`` is the
folder holding the tables, and returns a DataFrame."""
