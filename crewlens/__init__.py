"""Workforce analytics on Spark: build an HR warehouse, keep it current, audit it and analyse it."""

from crewlens.sources.store import Store
from crewlens.sources.warehouse import Warehouse

__all__ = ["Store", "Warehouse"]
