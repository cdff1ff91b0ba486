"""Runnable jobs: each function takes ``(spark, base_dir)``, reads the tables it
needs from ``base_dir`` and returns the report as a lazy DataFrame.

``reportforge.plans.cli`` runs any of them by name and writes the result.
"""
