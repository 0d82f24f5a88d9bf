"""Jobs over binary datagrams: conversion into packet tables, and lap traces."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.cleaning import first_slot_when
from paddock.operators.ordering import drop_exact_repeats, without_undone
from paddock.operators.packets import TIME_TRIAL, first_session_type
from paddock.operators.thinning import downsample_per_second
from paddock.plans import tiers
from paddock.plans.statistics import session_facts_of
from paddock.sources.binary import LAP_2019, LAYOUTS_2019, decode_packets, rejected, same_frame
from paddock.sources.storage import job_folder, read_captures, store_captures
from paddock.sources.tables import Tables

#: Packet types that exist as datagrams only, with their tables.
TABLES = {0: "motion_packets", 5: "car_setup_packets", 6: "car_telemetry_packets"}
S = "session_uid"


def decode_binary_packets(spark: SparkSession, root: str) -> DataFrame:
    """Lap datagrams as nested packets, one car per occupied slot."""
    return decode_packets(Tables(spark, root).datagrams, LAP_2019)


def converted(t: Tables, packet_id: int) -> DataFrame:
    """Cleaned packets of one type: repeats removed, time trials reduced to their first car."""
    packets = decode_packets(drop_exact_repeats(t.datagrams), LAYOUTS_2019[packet_id])
    return (packets.join(first_session_type(t.session_packets), S, "left")
            .withColumn("cars", first_slot_when(F.col("cars"), F.col("session_type") == TIME_TRIAL))
            .drop("session_type").withColumn("insert_time", F.current_timestamp()))


def convert_datagrams(spark: SparkSession, root: str) -> DataFrame:
    """Store motion, setup and telemetry packets, cleaned and thinned; report what was kept.

    Writes one table per type below ``full`` and the first packet of each session
    second below ``serving``, both partitioned by capture, and the datagrams that
    fit no known layout, with the reason, to ``rejected``.  A rerun replaces all
    that an earlier one stored.
    """
    folder, t = job_folder(spark, root, "datagrams"), Tables(spark, root)
    bad = drop_exact_repeats(rejected(t.datagrams))
    store_captures({"rejected": bad.withColumn(S, F.lit(None).cast("string"))}, folder)
    tables = {name: converted(t, packet_id) for packet_id, name in TABLES.items()}
    full, serving = os.path.join(folder, "full"), os.path.join(folder, "serving")
    store_captures(tables, full)
    stored = {name: read_captures(spark, full, name, df.schema) for name, df in tables.items()}
    store_captures({name: downsample_per_second(df).drop("second") for name, df in stored.items()}, serving)
    reports = []
    for packet_id, name in TABLES.items():
        keys = ["capture_id", S, F.lit(packet_id).cast("bigint").alias("packet_id")]
        whole = stored[name].groupBy(*keys).agg(F.count("*").alias("packets"), F.sum(F.size("cars")).cast("bigint").alias("car_samples"))
        kept = read_captures(spark, serving, name, tables[name].schema).groupBy("capture_id", S).agg(F.count("*").alias("kept"))
        reports.append(whole.join(kept, ["capture_id", S], "left").withColumn("kept", F.coalesce("kept", F.lit(0).cast("bigint"))))
    return reduce(DataFrame.unionByName, reports).select("capture_id", S, "packet_id", "packets", "car_samples", "kept")


def lap_traces(datagrams: DataFrame, *more: str) -> DataFrame:
    """Every car's speed, pedals, gear and place on the map along each lap, and ``more`` fields of its lap packet.

    Lap, telemetry and motion packets of one frame are joined whole, and their
    car blocks meet by position, so twenty cars cost one row of each shuffle.
    """
    def frames(packet_id: int, *fields: str, **header: str) -> DataFrame:
        packets = decode_packets(datagrams, LAYOUTS_2019[packet_id], occupied=False)
        slim = F.transform("cars", lambda c: F.struct(*(c[f].alias(f) for f in fields)))
        return same_frame(packets, slim.alias(f"cars{packet_id}"), *header.values())

    keys = [S, "frame_id"]
    joined = (frames(6, "speed", "throttle", "brake", "gear", time="session_time")
              .join(frames(2, "current_lap_num", "lap_distance", *more), keys)
              .join(frames(0, "world_position_x", "world_position_z"), keys, "left"))
    cars = joined.select(*keys, "session_time", "cars2", "cars0", F.posexplode("cars6").alias("car_idx", "car"))
    lap, place = F.get("cars2", F.col("car_idx")), F.get("cars0", F.col("car_idx"))
    return cars.where(lap["current_lap_num"] > 0).select(
        S, "car_idx", "frame_id", "session_time", lap["current_lap_num"].alias("lap"),
        lap["lap_distance"].alias("lap_distance"), "car.speed", "car.throttle", "car.brake", "car.gear",
        place["world_position_x"].alias("world_x"), place["world_position_z"].alias("world_z"),
        *(lap[f].alias(f) for f in more))


def lap_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Trace every car along each lap, to compare laps and draw the track."""
    return lap_traces(Tables(spark, root).datagrams)


#: Metres of track in one stretch.
STRETCH = 100


def corner_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Every car's least speed in each stretch of 100 metres, next to the fastest car's on that track.

    ``min_speed`` is the mean over the car's laps.  Driving that a flashback undid
    doesn't count: the same car has a later frame with an earlier clock.
    """
    t = Tables(spark, root)
    laps = lap_traces(t.datagrams, "pit_status")
    driven = without_undone(laps).where("pit_status = 0")
    facts = session_facts_of(tiers.incident_session_packets(t)).select(S, "track_id", "track_length")
    passes = (driven.join(facts, S).where(F.col("lap_distance").between(0, F.col("track_length")))
              .groupBy(S, "car_idx", "track_id", "lap", F.floor(F.col("lap_distance") / STRETCH).alias("stretch"))
              .agg(F.min("speed").alias("speed")))
    speeds = passes.groupBy(S, "car_idx", "stretch", "track_id").agg(
        F.count("*").alias("passes"), F.avg("speed").alias("min_speed"))
    best = speeds.groupBy(F.col("track_id").alias("track"), F.col("stretch").alias("at")).agg(F.max("min_speed").alias("best"))
    return speeds.join(best, F.col("track_id").eqNullSafe(F.col("track")) & (F.col("stretch") == F.col("at"))).select(
        S, "car_idx", "stretch", "track_id", "passes", "min_speed", (F.col("min_speed") - F.col("best")).alias("gap"))
