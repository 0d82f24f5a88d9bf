"""Documents chosen by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import materialized

#: Ids that may be broadcast, at about 50 bytes each; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def small_side(ids: DataFrame) -> DataFrame:
    """Distinct ``doc_id`` values as ``chosen_id``, stored, and broadcast if there are few."""
    chosen = materialized(ids.select(F.col("doc_id").alias("chosen_id")).distinct())
    return F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``; null is never."""
    chosen = small_side(ids)
    return documents.join(chosen, documents["doc_id"] == chosen["chosen_id"], "left_semi")


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``, null being an id too."""
    gone = small_side(ids)
    return documents.join(gone, documents["doc_id"].eqNullSafe(gone["chosen_id"]), "left_anti")
