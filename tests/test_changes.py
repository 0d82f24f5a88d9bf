"""Packets next to a change tell the same of runs, stints and laps as all packets (made-up telemetry)."""

import random

import pytest
from pyspark.sql import functions as F

from paddock.operators import thinning
from paddock.operators.ordering import without_undone
from paddock.operators.packets import lap_samples_full
from paddock.plans import history

from .builders import EMPTY_LAP_CAR, car_status_packets, header, lap_car, lap_packets, session_packet, session_packets, status_car

FIELDS = ["current_lap_num", "pit_status"]


@pytest.fixture(scope="module")
def packets(spark):
    """A race and a time trial with flashbacks, cars that come and go, and packets stored twice."""
    rng, laps, status = random.Random(8), [], []
    for session in ("race", "trial"):
        clock, lap, pit = 0.0, [1] * 4, [0] * 4
        for frame in range(300):
            clock += -9.5 if frame in (90, 91, 200) else 1.0
            for car in range(4):
                lap[car] += rng.random() < 0.03
                pit[car] = 1 - pit[car] if rng.random() < 0.03 else pit[car]
            cars = [EMPTY_LAP_CAR if (frame // 40 + car) % 7 == 0 or rng.random() < 0.01
                    else lap_car(lap=lap[car], pit=pit[car], current=clock, last=80.0 + lap[car]) for car in range(4)]
            number = frame + 1000 * (session == "trial")
            laps += [(header(number, session, clock, frame), cars)] * (1 + (frame % 50 == 7))
            if frame % 3:
                status.append((header(5000 + number, session, clock, frame, packet_id=7),
                               [status_car(16 + frame // 100, wear=(frame, car, 1, 1)) for car in range(4)]))
    sessions = [session_packet(9001, "race"), session_packet(9002, "trial", session_type=12)]
    return lap_packets(spark, laps).repartition(4), session_packets(spark, sessions), car_status_packets(spark, status)


def rows(df):
    return sorted(map(str, df.collect()))


def test_few_packets_tell_which_ones_to_keep(packets):
    laps, sessions, _ = packets
    few = thinning.samples_at_changes(laps, sessions, FIELDS, flashbacks=False)
    want = thinning.kept_packets(lap_samples_full(laps, sessions, FIELDS))
    assert rows(thinning.kept_packets(few)) == rows(want) and want.count() > 50
    assert few.select("ingest_seq").distinct().count() < 450


def test_few_packets_tell_the_stints_and_how_tyres_wear(spark, packets, tmp_path):
    laps, sessions, status = packets
    for name, df in (("lap_packets", laps), ("session_packets", sessions), ("car_status_packets", status)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    samples = thinning.dedupe_samples(lap_samples_full(laps, sessions, FIELDS))
    assert samples.count() > without_undone(samples).count()
    stints = history.stint_samples(samples).where("current_lap_num is not null")
    keys = ["session_uid", "car_idx", "stint_no", F.col("current_lap_num").alias("lap")]
    wear = status.select("session_uid", "frame_id", F.posexplode("cars").alias("car_idx", "car"))
    want = stints.join(wear, ["session_uid", "car_idx", "frame_id"], "left").groupBy(*keys).agg(
        F.max(F.col("car.tyres_wear")[0]).cast("double").alias("wear_rl"))
    got = history.tyre_age(spark, str(tmp_path)).select(*want.columns[:4], F.col("wear_rl").cast("double"))
    assert rows(got) == rows(want) and want.count() > 30
