"""Readers and writers for the warehouse, committed output directories, scratch space, CSV and JDBC."""
