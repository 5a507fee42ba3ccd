"""Runnable jobs: read a folder of source tables, run operators, write and return results."""
