"""Declared schemas, readers and writers of the tables the jobs use."""
