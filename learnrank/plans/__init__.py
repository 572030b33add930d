"""End-to-end jobs. Each ``*_job(spark, folder)`` reads the tables from ``folder`` and
returns one DataFrame."""
