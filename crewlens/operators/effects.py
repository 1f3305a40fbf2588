"""Additive effects of two crossed factors, such as reviewee and reviewer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.operators.joins import find_hot_keys, lookup_join
from crewlens.sources.scratch import ScratchTable, materialize

# Sweeps between checkpoints share one query plan, so the pairs are shuffled once per factor and then reused.
_SWEEPS_PER_CHECKPOINT = 3


def fit_crossed_effects(
    df: DataFrame,
    factor_a: str,
    factor_b: str,
    value_col: str,
    num_sweeps: int,
    shrinkage: float,
) -> tuple[DataFrame, DataFrame]:
    """Fit ``value = mean + effect of factor_a + effect of factor_b`` by backfitting, alternating between the factors.

    Each level's effect is ``sum(residuals) / (n + shrinkage)``, which shrinks levels with few rows towards the mean.
    Returns one DataFrame per factor with the level, its row count ``n``, and ``adjusted``, the mean plus the effect.
    Rows with missing values are dropped, and the rest are pre-aggregated to one row per pair of levels.
    """
    if num_sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    spark, n = df.sparkSession, F.col("n")
    complete_df = df.select(factor_a, factor_b, value_col).dropna()
    with ScratchTable(spark) as scratch:
        pairs = scratch.save(
            complete_df.groupBy(factor_a, factor_b).agg(
                F.count("*").alias("n"), F.sum(value_col).alias("total")
            )
        )
        mean = pairs.agg(F.sum("total") / F.sum(n)).first()[0] or 0.0
        hot_keys = {
            factor: find_hot_keys(pairs, factor) for factor in (factor_a, factor_b)
        }
        effect = F.sum(F.col("total") - n * (mean + F.col("effect"))) / (
            F.sum(n) + shrinkage
        )
        agg_exprs = [F.sum(n).alias("n"), effect.alias("effect")]

        def update_effects(
            factor: str, other_factor: str, other_effects: DataFrame | None
        ) -> DataFrame:
            if other_effects is None:
                return (
                    pairs.withColumn("effect", F.lit(0.0))
                    .groupBy(factor)
                    .agg(*agg_exprs)
                )
            joined = lookup_join(
                pairs,
                other_effects.drop("n"),
                other_factor,
                row_id=factor,
                hot=hot_keys[other_factor],
            )
            return joined.groupBy(factor).agg(*agg_exprs)

        checkpoint, effects_b = ScratchTable(spark), None
        for remaining_sweeps in reversed(range(num_sweeps)):
            effects_a = update_effects(factor_a, factor_b, effects_b)
            if not remaining_sweeps:
                effects_a = materialize(effects_a)
            effects_b = update_effects(factor_b, factor_a, effects_a)
            if remaining_sweeps % _SWEEPS_PER_CHECKPOINT == 0:
                effects_b = checkpoint.save(effects_b)

    adjusted = (mean + F.col("effect")).alias("adjusted")
    return effects_a.select(factor_a, "n", adjusted), effects_b.select(
        factor_b, "n", adjusted
    )
