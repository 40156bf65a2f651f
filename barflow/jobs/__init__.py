"""Batch jobs that read inputs, apply operators, log results and write tables.

Each job writes its tables to subdirectories of the given output directory, and can be rerun after
a failure without losing or duplicating rows.
"""
