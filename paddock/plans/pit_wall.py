"""The running order of every race, kept up to date while packets arrive.

Packets come late and in any order, and a flashback takes back laps already
shown.  So each micro-batch stores its packets and then works out anew the
sessions that it touches, from all packets stored of them.  Its standings
replace those of earlier batches, session by session.  All that a batch
writes lies under its number: a batch repeated after a stop overwrites itself.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.ordering import order_key, without_undone
from paddock.plans import full_tier, history, tiers
from paddock.plans.driving import CAR, S, races_of
from paddock.schemas import TABLE_SCHEMAS
from paddock.sources.storage import exists, job_folder, materialized
from paddock.sources.tables import Tables, table_path
from paddock.streaming.archive import read_packet_stream

FEEDS = ("lap_packets", "session_packets", "car_status_packets")
STANDINGS = ("session_uid string, car_idx int, lap bigint, race_time double, position bigint, leader_gap double, "
             "ahead_gap double, stops bigint, tyre string")


class StoredFeed(Tables):
    """Packet tables taken out of the stored feed."""

    def __init__(self, packets: DataFrame):
        super().__init__(packets.sparkSession, "")
        self._packets = packets

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise AttributeError(name)
        return self._packets.where(F.col(name).isNotNull()).select(f"{name}.*")


def race_standings(t: Tables) -> DataFrame:
    """Order, gaps, pit stops and tyre of each car at the end of each lap of each race.

    A car ends a lap when its first sample of the next one began.
    """
    races = races_of(t)
    samples = materialized(tiers.changing_lap_samples(races, ["current_lap_num", "pit_status"], present=["current_lap_time"]))
    begun = F.struct((F.col("session_time") - F.col("current_lap_time")).alias("race_time"), "frame_id")
    ends = (without_undone(samples).where("current_lap_num > 1 and current_lap_time is not null")
            .groupBy(*CAR, (F.col("current_lap_num") - 1).alias("lap"))
            .agg(F.min_by(begun, order_key()).alias("end")).select(*CAR, "lap", "end.*"))
    stints = history.stints_of(history.stint_samples(samples), full_tier.status_wheels(races, ["tyre_visual_compound"]))
    fitted = ends.join(stints.select(*CAR, "first_frame", "stint_no", "tyre"), CAR).where("first_frame <= frame_id").groupBy(
        *CAR, "lap").agg(F.max_by(F.struct((F.col("stint_no") - 1).alias("stops"), "tyre"), "stint_no").alias("stint"))
    order = Window.partitionBy(S, "lap").orderBy("race_time", "car_idx")
    time = F.col("race_time")
    return ends.join(fitted, [*CAR, "lap"], "left").select(
        *CAR, "lap", time, F.row_number().over(order).cast("bigint").alias("position"),
        (time - F.first(time).over(order)).alias("leader_gap"), (time - F.lag(time).over(order)).alias("ahead_gap"),
        "stint.stops", "stint.tyre")


def packet_feed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The packet tables as one stream; each row fills the column named after its table."""
    def feed(name: str) -> DataFrame:
        packets = read_packet_stream(spark, table_path(root, name), max_files_per_trigger, TABLE_SCHEMAS[name])
        return packets.select(S, *((F.struct("*") if n == name else F.lit(None).cast(TABLE_SCHEMAS[n])).alias(n) for n in FEEDS))

    return reduce(DataFrame.unionByName, map(feed, FEEDS))


def start_standings(feed: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start to keep standings below ``folder``; read them with :func:`read_standings`."""
    packets, index, standings = (os.path.join(folder, name) for name in ("packets", "sessions", "standings"))

    def update(batch: DataFrame, number: int) -> None:
        def own(path: str) -> str:
            return os.path.join(path, f"batch={number}")

        spark = batch.sparkSession
        (batch.sortWithinPartitions(S).write.mode("overwrite")
         .option("parquet.bloom.filter.enabled#session_uid", "true").parquet(own(packets)))
        touched = spark.read.schema(batch.schema).parquet(own(packets)).select(S).distinct()
        touched.write.mode("overwrite").parquet(own(index))
        touched = spark.read.schema(f"{S} string").parquet(own(index))
        # a running session lies in the last few batches only; the others are not read
        held = spark.read.schema(f"{S} string, batch bigint").parquet(index).join(touched, S, "left_semi")
        numbers = [r.batch for r in held.select("batch").distinct().collect()]
        stored = spark.read.schema(batch.schema).parquet(packets).where(F.col("batch").isin(numbers))
        now = race_standings(StoredFeed(stored.join(touched, S, "left_semi")))
        # a session without a finished lap keeps one empty row, which replaces what was shown before
        touched.join(now, S, "left").write.mode("overwrite").parquet(own(standings))

    writer = feed.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint")).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's standings as its latest batch left them."""
    path = os.path.join(folder, "standings")
    if not exists(spark, path):
        return spark.createDataFrame([], STANDINGS)
    rows = spark.read.schema(f"{STANDINGS}, batch bigint").parquet(path)
    latest = rows.groupBy(S).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [S, "batch"], "left_semi").where("lap is not null").drop("batch")


def pit_wall(spark: SparkSession, root: str) -> DataFrame:
    """Follow every race lap by lap: running order, gaps, pit stops and tyres."""
    folder = job_folder(spark, root, "pit_wall")
    start_standings(packet_feed(spark, root), folder).awaitTermination()
    return read_standings(spark, folder)
