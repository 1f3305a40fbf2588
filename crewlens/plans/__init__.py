"""Queries and batch jobs.

Each takes a session and a ``source``, which is a directory of tables or a ``Warehouse``, and returns a DataFrame.
Jobs that write data also take an ``output`` directory, which defaults to a temporary directory.
"""
