"""Jobs over the cleaned full tier and its thinning into the serving tier.

Each public function takes ``(spark, root)``, where ``root`` is the folder of
parsed tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paddock.functions.cleaning import wheels_struct
from paddock.operators import thinning
from paddock.operators.ordering import ORD, drop_exact_repeats, global_position
from paddock.operators.packets import LAP_FIELDS, clean_zones, explode_arrays, lap_samples_full, slot_arrays
from paddock.plans import tiers
from paddock.sources.tables import Tables


def clean_lap_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned car sample of the lap packets with its slot and session type."""
    t = Tables(spark, root)
    return tiers.clean_lap_samples(t).select(
        "ingest_seq", "car_idx", "session_uid", "frame_id", "session_time",
        *LAP_FIELDS, "session_type",
    )


STATUS_HEADER = ["ingest_seq", "session_uid", "frame_id", "session_time"]
STATUS_FIELDS = ["tyre_visual_compound", "fuel_in_tank", "tyres_wear", "tyres_damage"]


def status_packets(t: Tables, fields: list[str]) -> DataFrame:
    """Car-status packets, repeats removed, with an array for each of the ``fields``."""
    return drop_exact_repeats(slot_arrays(t.car_status_packets, STATUS_HEADER, fields))


def wheels_of(packets: DataFrame, fields: list[str], others: list[str] = ()) -> DataFrame:
    """Cleaned slots of :func:`status_packets` with the tyre wear and damage values named."""
    slots = explode_arrays(packets, [*STATUS_HEADER, *others], fields, trim_time_trial=False)
    named = []
    for name in fields:
        if name in ("tyres_wear", "tyres_damage"):
            wheels = wheels_struct(F.col(name)) if isinstance(slots.schema[name].dataType, ArrayType) else F.col(name)
            named += [wheels[w].alias(f"{name.removeprefix('tyres_')}_{w}") for w in ("rl", "rr", "fl", "fr")]
        else:
            named.append(F.col(name))
    return slots.select("ingest_seq", "car_idx", "session_uid", "frame_id", "session_time", *named, *others)


def status_wheels(t: Tables, fields: list[str] = STATUS_FIELDS) -> DataFrame:
    """Cleaned car-status slots of ``t`` with the four tyre wear and damage values named."""
    return wheels_of(status_packets(t, fields), fields)


def car_status_wheels(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned car-status slot with the wear and damage of each wheel."""
    return status_wheels(Tables(spark, root))


def clean_session_packets(spark: SparkSession, root: str) -> DataFrame:
    """Session packets with empty marshal zones removed and the flags listed in track order."""
    pk = drop_exact_repeats(Tables(spark, root).session_packets)
    zones = clean_zones(pk)
    return pk.select(
        "ingest_seq", "session_uid", "frame_id", "session_time", "session_type", "track_id",
        "weather", "safety_car_status", F.size(zones).alias("zones"),
        F.transform(zones, lambda z: z["zone_flag"]).alias("zone_flags"),
    )


def packet_sequence(spark: SparkSession, root: str) -> DataFrame:
    """1-based position of each lap packet in its session's frame order."""
    packets = drop_exact_repeats(Tables(spark, root).lap_packets.select(
        "ingest_seq", "session_uid", "frame_id", "session_time"))
    numbered = global_position(packets, [F.col(c) for c in ORD], name="seq", groups=["session_uid"])
    return numbered.select("ingest_seq", "session_uid", "frame_id", "session_time", "seq")


def lap_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Each car's last sample of every consecutive run of one lap number."""
    samples = tiers.clean_lap_samples(Tables(spark, root), ["current_lap_num", "current_lap_time", "pit_status"])
    marked = thinning.mark_runs(samples)
    return marked.where("lap_end").select(
        "ingest_seq", "car_idx", "session_uid", "current_lap_num", "current_lap_time",
        F.col("lap_run_no").alias("run_no"))


def pit_run_edges(spark: SparkSession, root: str) -> DataFrame:
    """First and last sample of each car's consecutive runs of one positive pit status."""
    samples = tiers.clean_lap_samples(Tables(spark, root), ["current_lap_num", "pit_status"])
    marked = thinning.mark_runs(samples)
    return marked.where(F.col("pit_first") | F.col("pit_last")).select(
        "ingest_seq", "car_idx", "session_uid", "pit_status", "current_lap_num",
        F.col("pit_first").alias("is_first"), F.col("pit_last").alias("is_last"))


def thin_lap_packets(spark: SparkSession, root: str) -> DataFrame:
    """Samples of the lap packets kept for serving, with the selecting samples flagged."""
    t = Tables(spark, root)
    samples = lap_samples_full(t.lap_packets, t.session_packets, ["current_lap_num", "pit_status"])
    return thinning.thin_lap_samples(samples).select(
        "ingest_seq", "car_idx", "session_uid", "frame_id", "session_time",
        "current_lap_num", "pit_status", "selected")


def lap_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per car and kept lap packet of the serving tier."""
    return tiers.lap_samples(Tables(spark, root))


def downsample_car_status(spark: SparkSession, root: str) -> DataFrame:
    """Car status packets thinned to the first packet of each rounded second."""
    return tiers.downsampled_car_status(Tables(spark, root)).select(
        "ingest_seq", "session_uid", "second", "frame_id", "session_time")


def session_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Session packets showing an incident, plus each session's last packet."""
    return tiers.incident_session_packets(Tables(spark, root)).select(
        "ingest_seq", "session_uid", "frame_id", "safety_car_status", "distinct_flags", "is_last")


def latest_participants(spark: SparkSession, root: str) -> DataFrame:
    """Each session's last participant packet."""
    return tiers.latest_participant_packets(Tables(spark, root)).select(
        "session_uid", "ingest_seq", "frame_id", "session_time", "num_active_cars")


def tyre_samples(spark: SparkSession, root: str) -> DataFrame:
    """Serving-tier car status slots with tyre compound label and rounded second."""
    return tiers.tyre_samples(Tables(spark, root))

