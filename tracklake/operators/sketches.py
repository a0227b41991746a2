"""Frequent-item sketch for heavy hitters in very large logs.

Misra-Gries summaries with k counters are mergeable: a summary of a
stream of n items underestimates each item's count by at most n / (k + 1),
and the sum of the summaries of disjoint parts underestimates by at most
the sum of their bounds, i.e. n / (k + 1) overall. Each Spark partition is
summarized in one pass (Arrow batches through pandas, at most k counters
kept between batches), so the shuffle carries at most k rows per partition
and group, however many distinct items the logs hold.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Ship this module's functions to Python workers by value, so executors
# need pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def _summarize(k: int, group_col: str, item_col: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[object, pd.Series] = {}
        for batch in batches:
            for group, part in batch.groupby(group_col, dropna=False, sort=False):
                counts = part[item_col].value_counts(dropna=True)
                if group in summaries:
                    counts = summaries[group].add(counts, fill_value=0)
                summaries[group] = _prune(counts, k)
        for group, counts in summaries.items():
            if len(counts):
                yield pd.DataFrame({group_col: group, item_col: counts.index, "est": counts.values.astype("int64")})

    return summarize


def heavy_hitters(
    rows: DataFrame, group_col: str, item_col: str, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Items whose share of their group's rows may exceed `support`.

    Guarantees, per group of n rows with non-NULL item: every item with
    count above support * n is returned; no item with count below
    error * n is returned; est lies between count - error * n and count.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    # Summaries undercount by at most n / (k + 1); that must stay within both
    # the allowed error and the gap between support and error.
    k = math.ceil(1 / min(error, support - error))
    items = rows.select(group_col, item_col).where(F.col(item_col).isNotNull())
    schema = f"{group_col} string, {item_col} string, est long"
    partial = items.mapInPandas(_summarize(k, group_col, item_col), schema)
    merged = partial.groupBy(group_col, item_col).agg(F.sum("est").alias("est"))
    totals = items.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    return (
        merged.join(totals, group_col)
        .where(F.col("est") >= F.col("_n") * F.lit(error))
        .select(group_col, item_col, F.col("est").cast("double").alias("est_count"))
    )
