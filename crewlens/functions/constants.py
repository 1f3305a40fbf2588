"""Constant columns that are too large to build from individual literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def constant_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array of JSON-serializable values, sent to the JVM as one string and parsed once during planning."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))
