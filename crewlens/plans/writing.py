"""Helpers shared by the jobs that write warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.operators.ordering import add_row_numbers
from crewlens.schema import Table
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Warehouse

# Maps submissions to the reviews created from them, so it is only valid for the lifetime of the review table.
APPENDED_SUBMISSIONS = "appended_submissions"


def ensure_copy(store: Store, hr: Warehouse, table: Table) -> None:
    """Copy a table into the store if it is not already there. The source is never modified."""
    if table.name not in store:
        store.replace(table.name, hr[table.name])


def get_next_id(df: DataFrame, key_col: str) -> int:
    """Return the maximum ID plus one, or 1 if there are no IDs."""
    return (df.agg(F.max(key_col)).first()[0] or 0) + 1


def append_rows(
    store: Store, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append rows using the table's declared schema, assigning the next sequential IDs in ``order_by`` order.

    ``order_by`` must uniquely identify each row. Returns the appended rows, with any extra columns placed before
    the table's columns. Extra columns are not stored.
    """
    numbered = add_row_numbers(
        df, order_by, table.key, get_next_id(store.read(table.name), table.key)
    )
    appended = table.conform(
        numbered, [column for column in df.columns if column not in table.columns]
    )
    store.append(table.name, appended.select(table.columns))
    return appended
