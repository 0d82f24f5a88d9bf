"""Cleaning of parsed packet tables into per-car samples (the full tier).

Each packet carries a header and a fixed 20-slot array of cars.  Cleaning
numbers the slots (``car_idx``, the slot's position before removal), drops
empty slots, turns non-finite doubles into null and, in time-trial sessions,
keeps only the first remaining car.  The session type comes from the
session's *first* session packet.  All of it is per-row array work inside one
projection; the only shuffle is the small per-session type lookup, which
adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.cleaning import (
    first_slot_when,
    index_and_prune,
    is_blank_struct,
    is_blank_value,
    null_non_finite,
    wheels_struct,
)
from paddock.operators.ordering import order_key

TIME_TRIAL = 12

HEADER = ["ingest_seq", "session_uid", "frame_id", "session_time", "player_car_index",
          "publish_time", "capture_id"]


def element_type(df: DataFrame, column: str = "cars") -> T.StructType:
    return df.schema[column].dataType.elementType


def is_cleaned(df: DataFrame, column: str = "cars") -> bool:
    """Whether the slots already carry ``car_idx`` (empty slots removed)."""
    return "car_idx" in element_type(df, column).fieldNames()


def _indexed_cars(packets: DataFrame) -> tuple[Column, T.StructType]:
    """Slots with ``car_idx`` and without empty ones; cleaned input passes as is."""
    el = element_type(packets)
    if is_cleaned(packets):
        return F.col("cars"), el
    indexed = T.StructType([T.StructField("car_idx", T.IntegerType())] + el.fields)
    return index_and_prune(F.col("cars"), el), indexed


def first_session_type(session_packets: DataFrame) -> DataFrame:
    """``(session_uid, session_type)`` of each session's first session packet."""
    return session_packets.groupBy("session_uid").agg(
        F.min_by("session_type", order_key()).alias("session_type")
    )


def with_session_type(packets: DataFrame, session_packets: DataFrame) -> DataFrame:
    """Attach the type of the session's first session packet (null when none)."""
    return packets.join(first_session_type(session_packets), "session_uid", "left")


def clean_cars(packets: DataFrame, trim_time_trial: bool = True) -> DataFrame:
    """Index and prune the ``cars`` slots, null non-finite doubles, trim time trials.

    Emptiness is judged before non-finite values are nulled, so a slot that
    holds only NaN stays.  Requires ``session_type`` when trimming.
    """
    cars, indexed = _indexed_cars(packets)
    cars = null_non_finite(cars, T.ArrayType(indexed))
    if trim_time_trial:
        cars = first_slot_when(cars, F.col("session_type") == TIME_TRIAL)
    return packets.withColumn("cars", cars)


def explode_cars(packets: DataFrame, header: list[str], fields: list[str] | None = None) -> DataFrame:
    """One row per remaining slot: header columns, ``car_idx`` and car fields.

    Only the requested car fields are projected before the explode, so the
    parquet scan reads just those leaves.
    """
    el = packets.schema["cars"].dataType.elementType
    names = fields if fields is not None else [f.name for f in el.fields if f.name != "car_idx"]
    slim = F.transform(
        "cars", lambda c: F.struct(c["car_idx"].alias("car_idx"), *[c[n].alias(n) for n in names])
    )
    return packets.select(*header, F.inline(slim))


LAP_FIELDS = ["current_lap_num", "sector", "pit_status", "penalties", "car_position",
              "current_lap_invalid", "current_lap_time", "last_lap_time", "best_lap_time",
              "sector1_time", "sector2_time", "lap_distance"]


def explode_slots(packets: DataFrame, header: list[str], fields: list[str] | None = None,
                  trim_time_trial: bool = True) -> DataFrame:
    """One row per remaining slot, cleaned with code-generated column expressions.

    Slots are exploded with their position (``car_idx``) first; emptiness
    and non-finite values are then plain column predicates, which Spark
    compiles, instead of array lambdas, which it interprets.  Only packets of
    time-trial sessions evaluate one array lambda, to find their first
    occupied slot.  Requires ``session_type`` when trimming.
    """
    el = element_type(packets)
    names = fields if fields is not None else [f.name for f in el.fields if f.name != "car_idx"]
    if is_cleaned(packets):
        cleaned = clean_cars(packets, trim_time_trial)
        return explode_cars(cleaned, header, names)
    slots = F.arrays_zip(F.sequence(F.lit(0), F.greatest(F.size("cars") - 1, F.lit(0))),
                         F.col("cars"))
    if trim_time_trial:
        # 1-based position of the first occupied slot (0 when none).  A null
        # entry in front turns "none" into a null row that the filter drops,
        # so the position is used once and the lambda runs once per packet.
        occupied = F.transform("cars", lambda c: ~is_blank_struct(c, el))
        first = F.array_position(occupied, True)
        slot_type = packets.select(slots.alias("_s")).schema["_s"].dataType
        padded = F.concat(F.array(F.lit(None).cast(slot_type.elementType)), slots)
        slots = F.when(F.col("session_type") == TIME_TRIAL,
                       F.slice(padded, first + 1, 1)).otherwise(slots)
    exploded = packets.select(*header, F.explode(slots).alias("_z"))
    z = exploded.schema["_z"].dataType.fieldNames()
    idx, car = F.col("_z")[z[0]], F.col("_z")[z[1]]
    types = {f.name: f.dataType for f in el.fields}
    return exploded.where(car.isNotNull() & ~is_blank_struct(car, el)).select(
        *header, idx.cast("int").alias("car_idx"),
        *[null_non_finite(car[n], types[n]).alias(n) for n in names],
    )


def lap_samples_full(lap_packets: DataFrame, session_packets: DataFrame,
                     fields: list[str] | None = None,
                     header: list[str] | None = None) -> DataFrame:
    """Every car sample of the full tier, exact repeats not yet removed."""
    hdr = header or ["ingest_seq", "session_uid", "frame_id", "session_time", "player_car_index"]
    packets = with_session_type(lap_packets, session_packets)
    return explode_slots(packets, hdr + ["session_type"], fields)


def slot_arrays(packets: DataFrame, header: list[str], fields: list[str]) -> DataFrame:
    """``packets`` with each of the car ``fields`` as an array, and which slots are ``occupied``.

    Nothing else of the cars is kept, so these rows are cheap to shuffle and sort.
    """
    cars, el = F.col("cars"), element_type(packets)
    if is_cleaned(packets):
        indices, occupied = cars["car_idx"], F.transform(cars, lambda c: c.isNotNull())
    else:
        indices, occupied = F.lit(None).cast("array<int>"), F.transform(cars, lambda c: ~is_blank_struct(c, el))
    return packets.select(*header, indices.alias("car_idx"), occupied.alias("occupied"), *[cars[n].alias(n) for n in fields])


def explode_arrays(packets: DataFrame, header: list[str], fields: list[str], trim_time_trial: bool = True) -> DataFrame:
    """The car samples of packets from :func:`slot_arrays`, cleaned as :func:`explode_slots` does.

    Requires ``session_type`` when trimming.
    """
    types = {n: packets.schema[n].dataType.elementType for n in fields}
    indices = F.coalesce("car_idx", F.sequence(F.lit(0), F.greatest(F.size("occupied") - 1, F.lit(0))))
    first = F.get("car_idx", (F.array_position("occupied", True) - 1).cast("int"))
    only = F.when(F.col("session_type") == TIME_TRIAL, first) if trim_time_trial else F.lit(None).cast("int")
    numbered = packets.withColumn("car_idx", indices).withColumn("_only", only)
    rows = numbered.select(*header, "_only", F.inline(F.arrays_zip("car_idx", "occupied", *fields)))
    return rows.where(F.col("occupied") & (F.col("_only").isNull() | (F.col("_only") == F.col("car_idx")))).select(
        *header, "car_idx", *[null_non_finite(F.col(n), types[n]).alias(n) for n in fields])


def named_wheels(x: Column, dtype: T.StructType) -> list[Column]:
    """The fields of ``x``, lists of four wheel values as structs (``tyres_wear.rl`` ...)."""
    wheel = [f.name for f in dtype.fields if isinstance(f.dataType, T.ArrayType)
             and isinstance(f.dataType.elementType, (T.LongType, T.DoubleType))]
    return [(wheels_struct(x[n]) if n in wheel else x[n]).alias(n) for n in dtype.fieldNames()]


def car_status_slots(car_status_packets: DataFrame) -> Column:
    """Cleaned slots of car status or other packets, with named wheels."""
    cars, indexed = _indexed_cars(car_status_packets)
    cars = null_non_finite(cars, T.ArrayType(indexed))
    return F.transform(cars, lambda c: F.struct(*named_wheels(c, indexed)))


def clean_packets(packets: DataFrame, packet_id: int, session_types: DataFrame, trim_time_trial: bool = True) -> DataFrame:
    """Packets of one type as the full tier stores them; cleaned ones stay as they are.

    Car slots are cleaned and reduced to the first one in time trials, marshal
    zones lose their empty entries, wheels get names, and non-finite numbers
    become null.  ``session_types`` come from :func:`first_session_type`.
    """
    if "cars" in packets.columns:
        packets = packets.withColumn("cars", car_status_slots(packets))
        if trim_time_trial:
            packets = packets.join(session_types, "session_uid", "left")
            packets = packets.withColumn("cars", first_slot_when(F.col("cars"), F.col("session_type") == TIME_TRIAL))
            packets = packets.drop("session_type")
    elif packet_id == 1:
        return packets.withColumn("marshal_zones", clean_zones(packets))
    player = [f.name for f in packets.schema.fields if f.name != "cars" and isinstance(f.dataType, (T.ArrayType, T.DoubleType))]
    finite = {n: null_non_finite(F.col(n), packets.schema[n].dataType) for n in player}
    packets = packets.withColumns(finite) if finite else packets
    wheels = [n for n in player if isinstance(packets.schema[n].dataType, T.ArrayType)]
    return packets.withColumns({n: wheels_struct(F.col(n)) for n in wheels}) if wheels else packets


def participant_slots(participant_packets: DataFrame) -> Column:
    """Indexed roster slots with empty ones removed (a blank name is content)."""
    return _indexed_cars(participant_packets)[0]


def slot_at(arr: Column, index: Column, element: T.StructType) -> Column:
    """Original slot ``index`` of ``arr``; null when out of range or empty.

    On cleaned slots (with ``car_idx``) the slot is found by its index.
    """
    if "car_idx" in element.fieldNames():
        return F.get(F.filter(arr, lambda c: c["car_idx"] == index.cast("int")), 0)
    slot = F.get(arr, index.cast("int"))
    return F.when(slot.isNotNull() & ~is_blank_value(slot, element), slot)


def clean_zones(session_packets: DataFrame) -> Column:
    """Marshal zones without the empty ones (start and flag both 0 or null)."""
    return F.filter(
        "marshal_zones",
        lambda z: ~(F.coalesce(z["zone_start"] == 0, F.lit(True))
                    & F.coalesce(z["zone_flag"] == 0, F.lit(True))),
    )
