"""Structured Streaming jobs that incrementally update stored tables.

Each job accepts ``arrivals`` as a folder of Parquet files or any streaming DataFrame. It processes the available
data and returns its table, or keeps running if given a trigger ``interval`` such as "1 minute". When restarted with
the same ``output`` folder, it resumes from its checkpoint. Tables from ``source`` are a snapshot taken at each start.

The jobs use no watermarks, because submissions and corrections can arrive weeks late and must still be processed.
"""
