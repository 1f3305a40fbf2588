"""Build the ten warehouse tables from the HR extract.

Each step is available both as a DataFrame transformation and as a standalone query on the stored tables.
"""
