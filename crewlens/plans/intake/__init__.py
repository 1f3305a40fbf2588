"""Incremental ingestion into an existing warehouse.

These jobs update tables in the output directory, falling back to the source for tables that do not exist there yet.
Use the same directory for source and output to update a stored warehouse in place.
"""
