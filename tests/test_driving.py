"""Passes, time lost along the lap and tyre wear cost, against plain loops over made-up samples."""

import random
import time
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import driving, tiers
from paddock.sources.tables import Tables

SAMPLE = ("session_uid string, car_idx int, frame_id bigint, session_time double, ingest_seq bigint, current_lap_num bigint, "
          "pit_status bigint, car_position bigint, lap_distance double, current_lap_time double, last_lap_time double")


def driven(rows):
    """Rows as dicts without those that a flashback undid."""
    return [r for r in rows if not any(o["session_uid"] == r["session_uid"] and o["car_idx"] == r["car_idx"]
                                       and o["frame_id"] > r["frame_id"] and o["session_time"] < r["session_time"] for o in rows)]


def order(r):
    return r["frame_id"], r["session_time"], r["ingest_seq"]


@pytest.fixture(scope="module")
def samples(spark):
    """Two sessions of four cars with a flashback, pit visits, missing cars and null values."""
    rng, rows, names = random.Random(3), [], [c.split()[0] for c in SAMPLE.split(", ")]
    for session in "ab":
        clock, places, at = 0.0, [1, 2, 3, 4], [0.0] * 4
        laps, start, last = [1] * 4, [0.0] * 4, [0.0] * 4
        for frame in range(120):
            clock += 1.0 if frame != 60 else -7.0
            if rng.random() < 0.4:
                rng.shuffle(places)
            for car in range(4):
                at[car] += rng.uniform(20, 160) if frame != 60 else -200.0
                if at[car] > 1000:
                    laps[car], at[car], last[car], start[car] = laps[car] + 1, at[car] - 1000, clock - start[car], clock
                if rng.random() < 0.93:
                    rows.append((session, car, frame, clock, frame + 1000 * (session == "b"), laps[car],
                                 int(rng.random() < 0.1), places[car] if rng.random() < 0.95 else None, at[car],
                                 clock - start[car] if rng.random() < 0.95 else None, last[car]))
    return spark.createDataFrame(rows, SAMPLE).repartition(5), [dict(zip(names, r)) for r in rows]


def test_passes_equal_a_comparison_of_all_cars(samples):
    table, rows = samples
    want = set()
    for session in "ab":
        packets = {}
        for r in sorted((r for r in driven(rows) if r["session_uid"] == session), key=order):
            packets.setdefault(order(r), {})[r["car_idx"]] = r
        for before, now in pairwise(packets.values()):
            both = [c for c in now if c in before and not now[c]["pit_status"] and not before[c]["pit_status"]
                    and None not in (now[c]["car_position"], before[c]["car_position"])]
            want |= {(now[a]["ingest_seq"], a, b, now[a]["car_position"]) for a in both for b in both
                     if before[a]["car_position"] > before[b]["car_position"] and now[a]["car_position"] < now[b]["car_position"]}
    got = driving.passes_between(driving.without_undone(table)).collect()
    assert len(got) == len(want) > 20
    assert {(r.ingest_seq, r.car_idx, r.passed_car_idx, r.position) for r in got} == want


def test_undone_driving_of_a_long_session_is_found_in_one_pass(spark):
    """A car that goes back by 50 frames' time every 1000 frames, over some hours of play."""
    frames = spark.range(300_000, numPartitions=1).select(
        F.lit("long").alias("session_uid"), F.lit(3).alias("car_idx"), F.col("id").alias("frame_id"),
        (F.col("id") - 50 * F.floor(F.col("id") / 1000)).cast("double").alias("session_time"))
    begun = time.monotonic()
    assert driving.without_undone(frames).count() == 300_000 - 49 * 299
    assert time.monotonic() - begun < 40


def test_losses_are_told_at_the_marks_of_the_fastest_lap(spark):
    marks = spark.createDataFrame(
        [("a", 0, 1, 100, 5.0), ("a", 0, 1, 200, 9.0), ("a", 1, 1, 100, 6.5), ("a", 1, 1, 300, 20.0), ("b", 0, 1, 100, 5.0)],
        "session_uid string, car_idx int, lap bigint, distance bigint, elapsed double")
    fastest = spark.createDataFrame([("a", 0, 1)], "session_uid string, car_idx int, lap bigint")
    got = driving.losses_at_marks(marks, fastest).collect()
    assert sorted((r.car_idx, r.distance, r.loss) for r in got) == [(0, 100, 0.0), (0, 200, 0.0), (1, 100, 1.5)]


def test_times_at_marks_equal_a_walk_along_each_lap(spark, samples):
    table, rows = samples
    laps = {}
    for r in sorted(driven(rows), key=order):
        if r["current_lap_time"] is not None:
            laps.setdefault((r["session_uid"], r["car_idx"], r["current_lap_num"]), []).append(r)
    want = {}
    for (session, car, lap), own in laps.items():
        for mark in range(100, 901 if session == "a" else 0, 100):
            k = next((k for k, r in enumerate(own) if r["lap_distance"] >= mark), 0)
            if k:
                xs, ts = zip(*((r["lap_distance"], r["current_lap_time"]) for r in own[k - 1:k + 1]))
                want[session, car, lap, mark] = pytest.approx(np.interp(mark, xs, ts))
    used = driving.without_undone(table).where("current_lap_time is not null")
    lengths = spark.createDataFrame([("a", 950)], "session_uid string, track_length bigint")
    got = driving.times_at_marks(used, lengths).collect()
    assert {(r.session_uid, r.car_idx, r.lap, r.distance): r.elapsed for r in got} == want and len(got) == len(want) > 100

    best = {}
    for (session, car, lap), own in laps.items():
        total = (laps.get((session, car, lap + 1)) or [{"last_lap_time": 0}])[-1]["last_lap_time"]
        if total > 0:
            best[session] = min(best.get(session, (1e9,)), (total, car, lap))
    assert {r.session_uid: (r.car_idx, r.lap) for r in driving.fastest_laps(used).collect()} == {s: b[1:] for s, b in best.items()}


def test_wear_cost_equals_a_fit_with_a_level_for_each_stint(spark):
    rng = random.Random(5)
    rows = [(7, "soft", "s", car, stint, age, 80 + 5 * car + 0.11 * age + rng.gauss(0, 0.3))
            for car in range(3) for stint in (1, 2) for age in range(1, rng.randint(3, 12))]
    design = np.array([[r[5]] + [float((r[3], r[4]) == (c, s)) for c in range(3) for s in (1, 2)] for r in rows])
    slope = np.linalg.lstsq(design, np.array([r[6] for r in rows]), rcond=None)[0][0]
    kinds = "track_id bigint, tyre string, session_uid string, car_idx int, stint_no bigint, age bigint, lap_time double"
    slower = [(*r[:6], r[6] + 40 * (r[3] == 1)) for r in rows]
    for table in (rows, slower):
        got = {r.tyre: r for r in driving.wear_cost(spark.createDataFrame([*table, (7, "hard", "s", 0, 3, 4, 90.0)], kinds)).collect()}
        assert got["soft"].loss_per_lap == pytest.approx(slope) and (got["soft"].stints, got["soft"].laps) == (6, len(rows))
        assert got["hard"].loss_per_lap is None


def test_jobs_over_given_tables(spark, sf001):
    races = {r.session_uid for r in tiers.clean_lap_samples(Tables(spark, sf001), []).where("session_type in (10, 11)").select("session_uid").distinct().collect()}
    passes = driving.overtakes(spark, sf001).collect()
    assert passes and {r.session_uid for r in passes} <= races
    losses = driving.lap_time_loss(spark, sf001)
    assert losses.count() == losses.select("session_uid", "car_idx", "lap", "distance").distinct().count() > 0
    assert driving.tyre_degradation(spark, sf001).where("laps < stints").count() == 0
