"""Tests for surrogate key assignment in small and large lookup tables."""

from pathlib import Path

import pytest

from crewlens.operators import ordering
from crewlens.plans.building.lookups import derive_lookup, dim_departments
from crewlens.plans.insights.participation import survey_participation
from crewlens.schema import DEPARTMENTS
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import get_shared_folder

NAMES = ["Sales", "sales", "Sales ", "", "Équipe", "Ａ", "\U00020000"]


@pytest.mark.parametrize("few", [2, len(NAMES) - 1, len(NAMES)])
def test_lookup_ids_are_independent_of_cardinality_threshold(spark, monkeypatch, few):
    monkeypatch.setattr(ordering, "_FEW_VALUES", few)
    extract_df = literal_table(
        spark, [[name] for name in [None, *NAMES, *NAMES]], "department string"
    ).repartition(3)
    assert sorted(derive_lookup(DEPARTMENTS, extract_df).collect()) == list(
        enumerate(sorted(NAMES), 1)
    )

    existing_df = literal_table(spark, [(1 << 40, "Sales")], DEPARTMENTS.struct)
    extended_df = derive_lookup(DEPARTMENTS, extract_df, existing_df)
    assert sorted(extended_df.collect()) == list(
        enumerate(["Sales", *sorted(NAMES[1:])], 1 << 40)
    )
    assert extended_df.dtypes == existing_df.dtypes


@pytest.mark.parametrize("query", [dim_departments, survey_participation])
def test_numbering_small_lookup_writes_no_scratch_table(spark, odd, query):
    scratch_dir = Path(get_shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    assert query(spark, odd.path).collect()
    assert set(scratch_dir.iterdir()) <= paths_before
