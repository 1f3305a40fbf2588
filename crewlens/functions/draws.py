"""Deterministic random values that depend only on a seed and the row's key.

``rand(seed)`` depends on partitioning, so a task retry or reordered input would produce different values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


class KeyedRandom:
    """Generate uniform random values for rows identified by ``keys``. Different salts give independent values."""

    def __init__(self, seed: int, *keys: str | Column):
        self._seed = seed
        self._keys = keys

    def bits(self, salt: str) -> Column:
        """Return a random 64-bit integer."""
        return F.xxhash64(F.lit(f"{self._seed}/{salt}"), *self._keys)

    def below(self, salt: str, size: int | Column) -> Column:
        """Return a random integer from 0 to ``size - 1``, or null if the size is 0."""
        return F.pmod(
            self.bits(salt),
            F.nullifzero(size) if isinstance(size, Column) else F.lit(size or None),
        )

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return (low + self.below(salt, high - low + 1)).cast("int")

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        return F.get(F.lit(list(values)), self.between(salt, 0, len(values) - 1))

    def without_replacement(self, salt: str, size: int, count: int) -> Column:
        """Return an array of ``count`` distinct integers from 0 to ``size - 1``, in random order.

        After the first value, the rest are sampled from the ``size - 1`` values that follow it, modulo ``size``.
        """
        samples: list[Column] = []
        for pool_size in range(size - count + 1, size + 1):
            first = self.between(f"{salt}, one of {pool_size}", 0, pool_size - 1)
            samples = [first, *[(first + 1 + offset) % pool_size for offset in samples]]
        return F.array(*samples)

    def recent_day(self, salt: str, end_date: date, days: int) -> Column:
        """Return a random date from the ``days`` days up to and including ``end_date``."""
        return F.date_sub(F.lit(end_date), self.between(salt, 0, days - 1))
