"""Samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """About per_label texts of each label, chosen by hash, as (text, label).

    rows has columns id, text and label. The result is in a fixed order and
    holds at most twice per_label texts for each label. Null texts and labels
    are left out.
    """
    rows = rows.where("text is not null and label is not null")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return []
    share = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for label, count in sorted(counts.items()):
        chosen = chosen | ((F.col("label") == F.lit(label)) & (share < F.lit(per_label / count)))
    found = rows.where(chosen).select("text", "label", share.alias("share")).limit(2 * per_label * len(counts)).collect()
    return [(r.text, r.label) for r in sorted(found, key=lambda r: (r.share, r.text))]


def fold(column: str, folds: int):
    """Fold of a row by its id: the CRC-32 of the id as text, modulo the number of folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
