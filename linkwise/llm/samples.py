"""Folds and bounded samples of labelled documents, for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def low_hash(labelled: DataFrame, label_col: str, hash_col: Column, most: int) -> Column:
    """Whether a row's 64-bit hash is low enough to be among the ``most`` lowest of its label.

    About twice ``most`` rows of each label pass, however many there are, so ranking them is small work for one task.
    Labels are counted on the driver: a model has a weight for each of them there anyway.
    """
    sizes = labelled.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    if not sizes:
        return F.lit(False)
    kind = labelled.schema[label_col].dataType
    highest = {label: min((1 << 64) * 2 * most // n, (1 << 64) - 1) - (1 << 63) for label, n in sizes}
    return hash_col <= F.create_map(*(F.lit(x).cast(t) for pair in highest.items() for x, t in zip(pair, (kind, "long"), strict=True)))[F.col(label_col)]
