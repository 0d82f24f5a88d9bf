"""Packet order, exact-repeat removal, first/last per group and global numbering.

Packets arrive out of frame order and some are stored twice.  Every ordered
operation uses the explicit key ``(frame_id, session_time, ingest_seq)``;
nothing relies on storage order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.schemas import ORDER_COLUMNS
from paddock.sources.storage import materialized

ORD = list(ORDER_COLUMNS)


def order_key() -> Column:
    """The packet order as one comparable struct."""
    return F.struct(*[F.col(c) for c in ORD])


def ordered(*keys: str, descending: bool = False) -> Window:
    """Window partitioned by ``keys`` and ordered by the packet order."""
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in ORD]
    return Window.partitionBy(*keys).orderBy(*cols)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Keep one row per ``ingest_seq`` (rows sharing it are exact copies).

    A hash aggregate on the evenly spread source offset: no hot key, and the
    partial step removes copies that sit in the same input split.
    """
    return df.dropDuplicates(["ingest_seq"])


#: Packets with copies that may be broadcast by number; if more have some, all packets are shuffled.
BROADCAST_REPEATS = 1_000_000


def drop_rare_repeats(packets: DataFrame) -> DataFrame:
    """Keep one row per ``ingest_seq``, for whole packets that are to be stored.

    Packets are wide and few have copies.  Their numbers are counted first, so that
    only packets with copies are shuffled.
    """
    repeated = materialized(packets.groupBy(F.col("ingest_seq").alias("_repeated")).count().where("count > 1").select("_repeated"))
    if repeated.count() > BROADCAST_REPEATS:
        return drop_exact_repeats(packets)
    few, same = F.broadcast(repeated), F.col("ingest_seq").eqNullSafe(F.col("_repeated"))
    return packets.join(few, same, "left_anti").union(drop_exact_repeats(packets.join(few, same, "left_semi")))


def drop_adjacent_repeats(df: DataFrame, *keys: str) -> DataFrame:
    """Remove exact copies inside a window partitioned by ``keys``.

    Copies share the whole order key, so they are neighbours in packet
    order; dropping a row whose predecessor has the same ``ingest_seq`` keeps
    one of each.  Used where the same window is needed right after, so the
    copies go away without a shuffle of their own.
    """
    prev = F.lag("ingest_seq").over(ordered(*keys))
    flagged = df.withColumn("_repeat", F.coalesce(prev == F.col("ingest_seq"), F.lit(False)))
    return flagged.where(~F.col("_repeat")).drop("_repeat")


def without_undone(samples: DataFrame) -> DataFrame:
    """The car samples that no flashback undid: no later frame of the car has an earlier clock.

    The window runs from the last frame to the first, so that its minimum grows
    row by row; seen forwards, every row would compare itself with all later ones.
    """
    later = (Window.partitionBy("session_uid", "car_idx").orderBy(F.desc("frame_id"))
             .rangeBetween(Window.unboundedPreceding, -1))
    return samples.withColumn("_later", F.min("session_time").over(later)).where(
        F.col("_later").isNull() | (F.col("_later") >= F.col("session_time"))).drop("_later")


def first_per_group(df: DataFrame, keys: Sequence[str], last: bool = False) -> DataFrame:
    """The first (or last) row of each group of ``keys`` in packet order.

    Planned as a window with a group limit of one, which Spark applies
    before the shuffle as well, so each task ships at most one row per key.
    """
    rn = F.row_number().over(ordered(*keys, descending=last))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def last_order_key(df: DataFrame, keys: Sequence[str], name: str = "last_key") -> DataFrame:
    """Per group, the greatest packet order key (a partial aggregate)."""
    return df.groupBy(*keys).agg(F.max(order_key()).alias(name))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    groups: Sequence[str] = ()) -> DataFrame:
    """1-based position of each row in ``order`` (within ``groups``), distributed.

    A window without partition keys would pull every row into one task.
    Instead the rows are range-partitioned by the sort order, numbered inside
    each partition, and shifted by the row counts of the partitions before
    them.  The range bounds come from a sample, so the partitioned rows are
    stored first: numbering and counting must see the same partitions.  A large
    group spreads over many partitions.  ``groups`` hold no nulls.
    """
    keys = [F.col(g) for g in groups]
    # sampling reads the rows once more, which is cheap when they are stored
    stored = materialized(materialized(df).repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))
    local = stored.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order)),
    )
    counts = stored.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*groups)
                .orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        local.join(offsets, ["_part", *groups])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
