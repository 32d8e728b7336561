"""Whole jobs: each public ``*_job(spark, data_dir)`` reads a folder of tables and returns its result."""
