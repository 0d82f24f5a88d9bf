"""Binary datagrams: every field survives packing and decoding.  The packets are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

from paddock.plans import datagrams
from paddock.sources.binary import LAYOUTS_2019, WHEELS, decode_packets, rejected

from .builders import session_packet, session_packets

T0 = datetime(2026, 3, 2, 12, 0, 0)


def packed(layout, rng, **header):
    packet = np.frombuffer(rng.bytes(layout.dtype.itemsize), layout.dtype).copy()
    packet["header"]["packet_id"] = layout.packet_id
    for name, value in header.items():
        packet["header"][name] = value
    packet["cars"][0, [1, 5]] = np.zeros(2, layout.car)
    return packet


def plain(value):
    if value.ndim:
        return tuple(plain(v) for v in value)
    return (float(value) if np.isfinite(value) else None) if value.dtype.kind == "f" else int(value)


@pytest.mark.parametrize("packet_id", sorted(LAYOUTS_2019))
def test_round_trip(spark, packet_id):
    layout, rng = LAYOUTS_2019[packet_id], np.random.default_rng(packet_id)
    packets = [packed(layout, rng, session_uid=2**64 - 1 - i) for i in range(5)]
    rows = [(i, "c", T0, p.tobytes()) for i, p in enumerate(packets)] + [(9, "c", T0, b"\1" * 40), (10, "c", T0, None)]
    table = spark.createDataFrame(rows, "ingest_seq bigint, capture_id string, publish_time timestamp, payload binary")
    got = {r.ingest_seq: r for r in decode_packets(table, layout).collect()}
    assert set(got) == set(range(5))
    for i, packet in enumerate(packets):
        assert got[i].session_uid == str(2**64 - 1 - i) and got[i].publish_time == T0
        assert [c.car_idx for c in got[i].cars] == [k for k in range(20) if k not in (1, 5)]
        for car in got[i].cars:
            assert [tuple(car[n]) if isinstance(car[n], tuple) else car[n] for n in layout.car.names] == [
                plain(packet["cars"][0, car.car_idx][n]) for n in layout.car.names]
        for name in layout.player.names or ():
            value = got[i][name]
            assert (tuple(value[w] for w in WHEELS) if isinstance(value, tuple) else value) == plain(packet["player"][0][name])
    assert all(len(r.cars) == 20 for r in decode_packets(table, layout, occupied=False).collect())


def test_reasons(spark):
    lap = packed(LAYOUTS_2019[2], np.random.default_rng(1)).tobytes()
    rows = [(1, lap), (2, lap[:-1]), (3, lap + b"xx"), (4, lap[:5] + b"\t" + lap[6:]), (5, b""), (6, None), (7, lap[:10])]
    table = spark.createDataFrame(rows, "ingest_seq bigint, payload binary")
    assert {r.ingest_seq: r.reason for r in rejected(table).collect()} == {
        2: "wrong_length", 3: "wrong_length", 4: "unknown_type", 5: "empty", 6: "empty", 7: "short_header"}


def test_conversion_keeps_one_packet_per_second(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = datagrams.convert_datagrams(spark, root).collect()
    again = datagrams.convert_datagrams(spark, root).collect()
    assert sorted(rows) == sorted(again) and rows
    for r in rows:
        assert r.packet_id in (0, 5, 6) and 1 <= r.kept <= r.packets


def test_traces_follow_the_lap_packets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    laps = spark.read.parquet(f"{root}/lap_packets.parquet")
    known = {(r.session_uid, r.frame_id): r.cars for r in laps.collect()}
    rows = datagrams.lap_telemetry(spark, root).collect()
    assert len(rows) == len({(r.session_uid, r.car_idx, r.frame_id) for r in rows}) > 1000
    for r in rows[:2000]:
        cars = known.get((r.session_uid, r.frame_id))
        assert cars is None or cars[r.car_idx].current_lap_num == r.lap


def test_corner_speeds(spark, tmp_path):
    root, lap_layout, car_layout = str(tmp_path), LAYOUTS_2019[2], LAYOUTS_2019[6]
    # session, frame, clock, then lap, metres, speed and pit status of the cars in slots 0 and 1
    driven = [(1, 1, 1.0, (1, 10, 200, 0), (1, 20, 150, 0)), (1, 2, 2.0, (1, 90, 180, 0), (1, 120, 90, 0)),
              (1, 3, 3.0, (1, 150, 10, 0), (1, 130, 5, 1)),  # undone by the flashback at frame 4; in the pits
              (1, 4, 2.5, (1, 160, 100, 0), (1, 140, 110, 0)), (1, 5, 9.0, (2, 50, 220, 0), (2, 900, 1, 0)),
              (2, 1, 1.0, (1, 40, 210, 0), (0, 0, 300, 0)), (3, 1, 1.0, (1, 40, 400, 0), (0, 0, 0, 0))]
    rows = []
    for session, frame, clock, *cars in driven:
        for layout in (lap_layout, car_layout):
            packet = np.zeros(1, layout.dtype)
            for name, value in (("packet_id", layout.packet_id), ("session_uid", session), ("frame_id", frame), ("session_time", clock)):
                packet["header"][name] = value
            for slot, (lap, metres, speed, pit) in enumerate(cars):
                values = {"current_lap_num": lap, "lap_distance": metres, "pit_status": pit} if layout is lap_layout else {"speed": speed}
                for name, value in values.items():
                    packet["cars"][0, slot][name] = value
            rows.append((len(rows), "c", T0, packet.tobytes()))
    spark.createDataFrame(rows, "ingest_seq bigint, capture_id string, publish_time timestamp, payload binary").write.parquet(f"{root}/datagrams.parquet")
    sessions = [session_packet(k, str(k), 1, 1, track_id=7, track_length=500) for k in (1, 2)]
    session_packets(spark, sessions).write.parquet(f"{root}/session_packets.parquet")
    got = {(r.session_uid, r.car_idx, r.stretch): (r.track_id, r.passes, r.min_speed, r.gap) for r in datagrams.corner_speeds(spark, root).collect()}
    assert got == {("1", 0, 0): (7, 2, 200.0, -10.0), ("1", 0, 1): (7, 1, 100.0, 0.0), ("1", 1, 0): (7, 1, 150.0, -60.0),
                   ("1", 1, 1): (7, 1, 90.0, -10.0), ("2", 0, 0): (7, 1, 210.0, 0.0)}
