"""Fixed folds of documents by a checksum of their id, which keep some labelled rows out of learning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document; null without an id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def in_fold(doc_id: Column, folds: int, number: int) -> Column:
    return F.coalesce(fold(doc_id, folds) == number, F.lit(False))
