"""Incremental processing ends with the tables of one run over everything.  All packets are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from paddock import schemas
from paddock.plans import ingest
from paddock.sources import raw as rawsrc
from paddock.sources.storage import read_captures, store_captures
from paddock.sources.tables import Tables

T0 = datetime(2026, 3, 2, 12, 0, 0)


def packet(pid, session, frame, **body):
    return json.dumps({"header": {"packetId": pid, "sessionUID": session, "sessionTime": frame * 1.0,
                                  "frameIdentifier": frame, "playerCarIndex": 0}, **body})


def session(uid, frame, kind=10):
    return packet(1, uid, frame, sessionType=kind, trackId=1, trackLength=5000, networkGame=0, weather=0, safetyCarStatus=0,
                  airTemperature=20, trackTemperature=30, totalLaps=3, sessionDuration=60, sessionTimeLeft=1,
                  marshalZones=[{"zoneStart": 0.5, "zoneFlag": 0}])


def lap(uid, frame, number, cars=2):
    car = {"currentLapNum": number, "sector": 2, "pitStatus": 0, "carPosition": 1, "currentLapTime": 9.5, "lastLapTime": 80.5,
           "bestLapTime": 80.5, "sector1Time": 20.0, "sector2Time": 30.0, "lapDistance": 4.5}
    return packet(2, uid, frame, lapData=[car] * cars + [{"currentLapNum": 0}])


CAPTURES = {
    "a": [session(1, 1), lap(1, 2, 1), lap(1, 3, 1), session(2, 1), lap(2, 2, 1), session(3, 1, kind=12), lap(3, 2, 1)],
    "b": [lap(1, 4, 1), lap(1, 5, 2), session(1, 6), lap(3, 9, 2)],
    "c": ["junk", "{}"],
    "d": [packet(6, 1, 7, carTelemetryData=[{"speed": 200, "throttle": "NaN", "brakesTemperature": [1, 2, 3, 4]}], buttonStatus=0),
          packet(0, 1, 7, carMotionData=[{"worldPositionX": 1.5}], wheelSpeed=[1.0, 2.0, 3.0, 4.0]),
          packet(5, 1, 7, carSetups=[{"frontWing": 5}, {"frontWing": 0}])],
}


class Archive(Tables):
    """Raw records of some captures, and no parsed packets."""

    def __init__(self, spark, captures):
        super().__init__(spark, "")
        rows = [(ord(c) * 100 + i, c, T0, text) for c in captures for i, text in enumerate(CAPTURES[c])]
        self.raw_packets = spark.createDataFrame(rows, schemas.RAW_PACKETS)

    def __getattr__(self, name):
        return self.spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])


def contents(spark, folder):
    """Stored rows of all tables, apart from load times."""
    full, serving = (ingest.StoredTables(spark, os.path.join(folder, tier)) for tier in ("full", "serving"))
    tables = {f"full {n}": getattr(full, n) for n in schemas.CONVERTED_TABLES.values()}
    tables |= {n: getattr(serving, n) for n in schemas.PARSED_TABLES.values()}
    path = os.path.join(folder, "statistics")
    fields = [f for f in spark.read.parquet(os.path.join(path, "statistics")).schema.fields if f.name != "run"]
    stats = read_captures(spark, path, "statistics", StructType(fields))
    return {n: sorted(map(repr, df.drop("insert_time").collect())) for n, df in (tables | {"statistics": stats}).items()}


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("whole"))
    report = ingest.process_captures(spark, Archive(spark, "abcd"), folder)
    assert {tuple(r) for r in report.collect()} == {("a", 3, 3), ("b", 2, 1), ("c", 0, 0), ("d", 1, 0)}
    return contents(spark, folder)


def test_sessions_that_go_on_in_a_later_capture(spark, whole, tmp_path):
    folder = str(tmp_path)
    for captures in ("a", "ab", "abcd"):
        ingest.process_captures(spark, Archive(spark, captures), folder)
    assert ingest.process_captures(spark, Archive(spark, "abcd"), folder).count() == 0
    assert contents(spark, folder) == whole
    assert len(whole["statistics"]) == 3 and len(whole["full car_telemetry_packets"]) == 1


@pytest.mark.parametrize("order", [("b", "abcd")])
def test_captures_in_any_order(spark, whole, tmp_path, order):
    """Session 3 shows only in capture a that it is a time trial; b has laps of it."""
    for captures in order:
        ingest.process_captures(spark, Archive(spark, captures), str(tmp_path))
    assert contents(spark, str(tmp_path)) == whole


def test_a_session_that_turns_out_to_be_no_time_trial(spark, tmp_path):
    CAPTURES.update(e=[session(9, 5, kind=12), lap(9, 6, 1)], f=[session(9, 1), lap(9, 2, 1)])
    for captures in ("e", "ef"):
        ingest.process_captures(spark, Archive(spark, captures), str(tmp_path))
    laps = contents(spark, str(tmp_path))["full lap_packets"]
    assert len(laps) == 2 and all(r.count("car_idx=") == 2 for r in laps)


def test_a_stopped_run_starts_again(spark, whole, tmp_path, monkeypatch):
    folder = str(tmp_path)
    ingest.process_captures(spark, Archive(spark, "a"), folder)

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("serving_tables", "store_statistics"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(ingest, step, stop)
            ingest.process_captures(spark, Archive(spark, "abcd"), folder)
    ingest.process_captures(spark, Archive(spark, "abcd"), folder)
    assert contents(spark, folder) == whole


def test_records_that_come_twice_are_stored_once(spark, whole, tmp_path):
    for captures in ("b", "abcd"):  # session 3 has b converted again, together with a
        archive = Archive(spark, captures)
        archive.raw_packets = archive.raw_packets.union(archive.raw_packets)
        ingest.process_captures(spark, archive, str(tmp_path))
    assert contents(spark, str(tmp_path)) == whole


def test_conversion_does_not_shuffle_payloads(spark):
    records = ingest.parsed_once(rawsrc.loadable(Archive(spark, "abcd").raw_packets))
    for table in ingest.convert_records(records).values():
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "packet_encoded" in plan and "first(packet_encoded" not in plan


def test_time_trials_keep_their_first_car(spark, whole):
    trial = [r for r in whole["full lap_packets"] if "session_uid='3'" in r]
    assert len(trial) == 2 and all(r.count("car_idx=") == 1 for r in trial)
    assert "front_wing=5" in whole["full car_setup_packets"][0] and whole["full car_setup_packets"][0].count("car_idx") == 1
    assert "wheel_speed=Row(rl=1.0, rr=2.0, fl=3.0, fr=4.0)" in whole["full motion_packets"][0]
    assert "throttle=None" in whole["full car_telemetry_packets"][0]
