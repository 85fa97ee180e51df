"""Bounded training samples and the folds that keep rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id written as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def sample_per_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are picked by a hash of their columns, so reruns agree.  Labels are few: their
    counts go to every task, and no row moves.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("label_rows"))
    draw = F.pmod(F.xxhash64(F.lit(17), *rows.columns), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return (rows.join(F.broadcast(counts), label).where(draw * F.col("label_rows") < per_label).drop("label_rows"))
