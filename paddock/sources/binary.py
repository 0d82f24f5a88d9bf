"""Decode packed binary game datagrams into nested packet rows.

The game sends little-endian packed records: a header, then one block per car
slot, then fields of the player's own car.  A :class:`Layout` describes one
packet type with NumPy structured types.  Datagrams are classified by length and
packet id with column expressions; those that fit are decoded inside
``mapInArrow``, a whole Arrow batch in one NumPy view.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_2019 = np.dtype([
    ("packet_format", "<u2"), ("game_major_version", "u1"), ("game_minor_version", "u1"),
    ("packet_version", "u1"), ("packet_id", "u1"), ("session_uid", "<u8"),
    ("session_time", "<f4"), ("frame_id", "<u4"), ("player_car_index", "u1"),
])

LAP_CAR_2019 = np.dtype([
    ("last_lap_time", "<f4"), ("current_lap_time", "<f4"), ("best_lap_time", "<f4"),
    ("sector1_time", "<f4"), ("sector2_time", "<f4"), ("lap_distance", "<f4"),
    ("total_distance", "<f4"), ("safety_car_delta", "<f4"), ("car_position", "u1"),
    ("current_lap_num", "u1"), ("pit_status", "u1"), ("sector", "u1"),
    ("current_lap_invalid", "u1"), ("penalties", "u1"), ("grid_position", "u1"),
    ("driver_status", "u1"), ("result_status", "u1"),
])


def _axes(name: str, kind: str, axes: str = "xyz") -> list[tuple[str, str]]:
    return [(f"{name}_{a}", kind) for a in axes]


MOTION_CAR_2019 = np.dtype([
    *_axes("world_position", "<f4"), *_axes("world_velocity", "<f4"),
    *_axes("world_forward_dir", "<i2"), *_axes("world_right_dir", "<i2"),
    ("g_force_lateral", "<f4"), ("g_force_longitudinal", "<f4"), ("g_force_vertical", "<f4"),
    ("yaw", "<f4"), ("pitch", "<f4"), ("roll", "<f4"),
])
MOTION_PLAYER_2019 = np.dtype([
    *[(n, "<f4", (4,)) for n in ("suspension_position", "suspension_velocity",
                                 "suspension_acceleration", "wheel_speed", "wheel_slip")],
    *_axes("local_velocity", "<f4"), *_axes("angular_velocity", "<f4"),
    *_axes("angular_acceleration", "<f4"), ("front_wheels_angle", "<f4"),
])
SETUP_CAR_2019 = np.dtype([
    *[(n, "u1") for n in ("front_wing", "rear_wing", "on_throttle", "off_throttle")],
    *[(n, "<f4") for n in ("front_camber", "rear_camber", "front_toe", "rear_toe")],
    *[(n, "u1") for n in ("front_suspension", "rear_suspension", "front_anti_roll_bar",
                          "rear_anti_roll_bar", "front_suspension_height",
                          "rear_suspension_height", "brake_pressure", "brake_bias")],
    ("front_tyre_pressure", "<f4"), ("rear_tyre_pressure", "<f4"), ("ballast", "u1"),
    ("fuel_load", "<f4"),
])
TELEMETRY_CAR_2019 = np.dtype([
    ("speed", "<u2"), ("throttle", "<f4"), ("steer", "<f4"), ("brake", "<f4"), ("clutch", "u1"),
    ("gear", "i1"), ("engine_rpm", "<u2"), ("drs", "u1"), ("rev_lights_percent", "u1"),
    ("brakes_temperature", "<u2", (4,)), ("tyres_surface_temperature", "<u2", (4,)),
    ("tyres_inner_temperature", "<u2", (4,)), ("engine_temperature", "<u2"),
    ("tyres_pressure", "<f4", (4,)), ("surface_type", "u1", (4,)),
])
NOTHING = np.dtype([])
WHEELS = ("rl", "rr", "fl", "fr")


@dataclass(frozen=True)
class Layout:
    """Binary layout of one packet type: header, one block per car, the player's fields."""

    packet_id: int
    header: np.dtype
    car: np.dtype
    player: np.dtype = NOTHING
    cars: int = 20

    @property
    def dtype(self) -> np.dtype:
        return np.dtype([("header", self.header), ("cars", self.car, (self.cars,)), ("player", self.player)])


LAYOUTS_2019 = {
    0: Layout(0, HEADER_2019, MOTION_CAR_2019, MOTION_PLAYER_2019),
    2: Layout(2, HEADER_2019, LAP_CAR_2019),
    5: Layout(5, HEADER_2019, SETUP_CAR_2019),
    6: Layout(6, HEADER_2019, TELEMETRY_CAR_2019, np.dtype([("button_status", "<u4")])),
}
LAP_2019 = LAYOUTS_2019[2]


def classified(datagrams: DataFrame, layouts: dict[int, Layout] | None = None) -> DataFrame:
    """Add ``packet_id`` and, for a datagram that fits no layout, the ``reason``.

    Reasons are ``empty``, ``short_header``, ``unknown_type`` and ``wrong_length``.
    """
    layouts = LAYOUTS_2019 if layouts is None else layouts
    header = next(iter(layouts.values())).header
    at = header.fields["packet_id"][1]
    size = F.coalesce(F.length("payload"), F.lit(0))
    kind = F.when(size >= header.itemsize, F.conv(F.hex(F.substring("payload", at + 1, 1)), 16, 10).cast("bigint"))
    right = F.lit(False)
    for packet_id, layout in layouts.items():
        right = right | ((F.col("packet_id") == packet_id) & (size == layout.dtype.itemsize))
    return datagrams.withColumn("packet_id", kind).withColumn(
        "reason", F.when(size == 0, "empty").when(size < header.itemsize, "short_header")
        .when(~F.col("packet_id").isin(*layouts), "unknown_type").when(~right, "wrong_length"))


def _field_type(dtype: np.dtype) -> str:
    kind = "double" if dtype.base.kind == "f" else "bigint"
    return f"struct<{','.join(f'{w}:{kind}' for w in WHEELS)}>" if dtype.shape else kind


def _column(values: np.ndarray) -> pa.Array:
    """Numbers as 64-bit columns, non-finite ones null, four wheels as a struct."""
    if values.ndim == 2:
        return pa.StructArray.from_arrays([_column(values[:, k]) for k in range(4)], list(WHEELS))
    if values.dtype.kind == "f":
        return pa.array(values.astype(float), mask=~np.isfinite(values))
    return pa.array(values.astype(np.int64))


def decode_packets(datagrams: DataFrame, layout: Layout, occupied: bool = True) -> DataFrame:
    """Packets of one type from ``ingest_seq, capture_id, publish_time, payload``.

    ``cars`` has the blocks with their position ``car_idx``; with ``occupied``, blocks
    of only zero bytes are left out.  The session id, unsigned, becomes decimal
    text.  Datagrams that don't fit the layout are passed over.
    """
    car = ",".join(f"{n}:{_field_type(layout.car.fields[n][0])}" for n in layout.car.names)
    header = [n for n in layout.header.names if n != "session_uid"]
    schema = ", ".join([
        "ingest_seq bigint, capture_id string, publish_time timestamp, session_uid string",
        *(f"{n} {_field_type(layout.header.fields[n][0])}" for n in header),
        f"cars array<struct<car_idx:int,{car}>>",
        *(f"{n} {_field_type(layout.player.fields[n][0])}" for n in layout.player.names or ())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packets = np.frombuffer(b"".join(batch.column(3).to_pylist()), layout.dtype)
            blocks = packets["cars"]
            kept = np.ones(blocks.shape, bool)
            if occupied and len(packets):
                raw = np.ascontiguousarray(blocks).view(np.uint8).reshape(*blocks.shape, layout.car.itemsize)
                kept = raw.any(axis=2)
            cars = pa.StructArray.from_arrays(
                [pa.array(np.nonzero(kept)[1].astype(np.int32)), *(_column(blocks[n][kept]) for n in layout.car.names)],
                ["car_idx", *layout.car.names])
            ends = np.append(0, np.cumsum(kept.sum(axis=1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([str(u) for u in packets["header"]["session_uid"].tolist()], pa.string()),
                 *(_column(packets["header"][n]) for n in header), pa.ListArray.from_arrays(pa.array(ends), cars),
                 *(_column(packets["player"][n]) for n in layout.player.names or ())],
                names=["ingest_seq", "capture_id", "publish_time", "session_uid", *header, "cars", *(layout.player.names or ())])

    fitting = classified(datagrams, {layout.packet_id: layout}).where("reason is null")
    return fitting.select("ingest_seq", "capture_id", "publish_time", "payload").mapInArrow(decode, schema)


def rejected(datagrams: DataFrame, layouts: dict[int, Layout] | None = None) -> DataFrame:
    """Datagrams that fit no layout, unchanged, each with its reason."""
    return classified(datagrams, layouts).where("reason is not null").drop("packet_id")


def same_frame(packets: DataFrame, *columns: Column | str) -> DataFrame:
    """One packet per session and frame, that of the least ``ingest_seq``, with ``columns``."""
    return packets.groupBy("session_uid", "frame_id").agg(
        F.min_by(F.struct(*columns), "ingest_seq").alias("packet")).select("session_uid", "frame_id", "packet.*")
