"""Data quality jobs. Unlike a database, file storage does not enforce constraints, so they are audited instead."""
