"""Lap-level report logic over serving-tier lap samples.

Lap samples are snapshots: several per lap and car.  A lap's *end sample*
is the last one (in packet order) of that car and lap number among the rows
that pass a filter, usually ``sector = 2`` (the last sector) and
``pit_status = 0``.  From these come fastest laps, race totals, stints and
the per-lap analysis.  All groupings include the car, so work spreads over
cars even inside one busy session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.formats import lap_time_text, session_second
from paddock.operators.ordering import ORD, first_per_group, ordered

CAR = ["session_uid", "car_idx"]
LAP = ["session_uid", "car_idx", "current_lap_num"]
METRICS = ("lap_time", "sector1", "sector2", "sector3")
LAP_TIME_FLOOR = 60.0


def lap_end_samples(samples: DataFrame, condition: Column) -> DataFrame:
    """Per car and lap number, the last sample satisfying ``condition``."""
    return first_per_group(samples.where(condition), LAP, last=True)


def _end_flag(samples: DataFrame, condition: Column, name: str) -> DataFrame:
    """Flag the last sample (packet order) of each car and lap among rows meeting ``condition``.

    One window over ``(session, car, lap, condition)``; every row stays, so
    the caller can aggregate other measures in the same pass.
    """
    cond = F.coalesce(condition, F.lit(False))
    w = ordered(*LAP, "_cond", descending=True)
    return (samples.withColumn("_cond", cond)
            .withColumn(name, F.col("_cond") & (F.row_number().over(w) == 1))
            .drop("_cond"))


def driver_fastest_lap(samples: DataFrame, floor: float = LAP_TIME_FLOOR) -> DataFrame:
    """Per car: report fastest lap, its text, and the official fastest lap.

    ``fastest_lap`` is the least lap time among the lap-end samples of
    timed rows (last sector, not in the pits, time above ``floor``); invalid
    laps count.  ``official_fastest_lap`` is the least positive completed-lap
    time over all of the car's samples.  Both come from one pass.
    """
    timed = ((F.col("sector") == 2) & (F.col("pit_status") == 0)
             & (F.col("current_lap_time") > F.lit(floor)))
    flagged = _end_flag(samples, timed, "_end")
    agg = flagged.groupBy(*CAR).agg(
        F.min(F.when(F.col("_end"), F.col("current_lap_time"))).alias("fastest_lap"),
        F.min(F.when(F.col("last_lap_time") > 0, F.col("last_lap_time"))).alias(
            "official_fastest_lap"))
    return agg.select(
        *CAR, "fastest_lap", lap_time_text("fastest_lap").alias("fastest_lap_text"),
        "official_fastest_lap",
    )


def sector2_summary(samples: DataFrame) -> DataFrame:
    """Per car: greatest lap number and penalties among last-sector samples."""
    return samples.where(F.col("sector") == 2).groupBy(*CAR).agg(
        F.max("current_lap_num").alias("laps"), F.max("penalties").alias("penalty"))


def race_total_time(samples: DataFrame) -> DataFrame:
    """Per car: laps, penalties, total time as the report computes it, and elapsed time.

    Over the lap-end samples of last-sector rows, in packet order:
    ``total_time`` = first row's current lap time + sum of completed-lap
    times + penalties (it counts lap one twice and omits the final lap, as
    the classic report does); ``elapsed_time`` = sum of completed-lap times
    + last row's current lap time + penalties.  A null term nulls the sum.
    One window and one aggregation over the last-sector rows.
    """
    s2 = samples.where(F.col("sector") == 2)
    flagged = _end_flag(s2, F.lit(True), "_end")
    end = F.col("_end")
    keyed = F.struct(*[F.col(c) for c in ORD], F.col("current_lap_time").alias("v"))
    agg = flagged.groupBy(*CAR).agg(
        F.max("current_lap_num").alias("laps"),
        F.max("penalties").alias("penalties"),
        F.min(F.when(end, keyed))["v"].alias("first_current"),
        F.max(F.when(end, keyed))["v"].alias("last_current"),
        F.sum(F.when(end, F.col("last_lap_time"))).alias("sum_last"),
        (F.count(F.when(end, F.col("last_lap_time")))
         == F.count(F.when(end, F.lit(1)))).alias("complete"),
    )
    sum_last = F.when(F.col("complete"), F.col("sum_last"))
    pen = F.col("penalties").cast("double")
    return agg.select(
        *CAR, "laps", "penalties",
        (F.col("first_current") + sum_last + pen).alias("total_time"),
        (sum_last + F.col("last_current") + pen).alias("elapsed_time"),
    )


def pit_checkpoints(samples: DataFrame) -> DataFrame:
    """Per car, the last last-sector sample of each pit status and lap, numbered from 0."""
    s2 = samples.where(F.col("sector") == 2)
    kept = first_per_group(s2, ["session_uid", "car_idx", "pit_status", "current_lap_num"], last=True)
    return kept.withColumn(
        "row_no", (F.row_number().over(ordered(*CAR)) - 1).cast("bigint")
    ).withColumn("second", session_second("session_time"))


def tyre_stints(checkpoints: DataFrame, tyres: DataFrame) -> DataFrame:
    """Ordered stint compounds and pit-stop count per car.

    Each checkpoint gets the tyre sampled in the same rounded second.  A
    = checkpoints out of the pits that are the first of their (non-null)
    tyre; B = checkpoints right after a ``pit_status = 1`` checkpoint, or
    checkpoint 0 when the car never had status 1.  The stints are B's tyres
    (null as 'Unknown') when A is inside B, else A's; ``stops`` is their
    count minus one.  Only stint starts are collected, a handful per car.
    """
    t = tyres.select("session_uid", "car_idx", "second", "tyre")
    rows = checkpoints.join(t, ["session_uid", "car_idx", "second"], "left")
    w = Window.partitionBy(*CAR).orderBy("row_no")
    rows = rows.withColumn("_prev_pit", F.lag("pit_status").over(w))
    rows = rows.withColumn(
        "_has_pit1", F.max(F.coalesce(F.col("pit_status") == 1, F.lit(False))).over(
            Window.partitionBy(*CAR)))
    in_b = F.coalesce(F.col("_prev_pit") == 1, F.lit(False)) | (
        (F.col("row_no") == 0) & ~F.col("_has_pit1"))
    pit0 = F.coalesce(F.col("pit_status") == 0, F.lit(False)) & F.col("tyre").isNotNull()
    first_of_tyre = F.row_number().over(
        Window.partitionBy(*CAR, "_pit0", "tyre").orderBy("row_no")) == 1
    rows = (rows.withColumn("_in_b", in_b).withColumn("_pit0", pit0)
            .withColumn("_in_a", F.col("_pit0") & first_of_tyre))
    agg = rows.groupBy(*CAR).agg(
        F.max(F.col("_in_a") & ~F.col("_in_b")).alias("_a_outside_b"),
        F.collect_list(F.when(F.col("_in_a") | F.col("_in_b"), F.struct(
            F.col("row_no"), F.col("_in_a").alias("a"), F.col("_in_b").alias("b"),
            F.col("tyre")))).alias("_starts"),
    )
    starts = F.array_sort(F.col("_starts"))
    chosen = F.when(F.coalesce(F.col("_a_outside_b"), F.lit(False)),
                    F.transform(F.filter(starts, lambda x: x["a"]), lambda x: x["tyre"])
                    ).otherwise(
        F.transform(F.filter(starts, lambda x: x["b"]),
                    lambda x: F.coalesce(x["tyre"], F.lit("Unknown"))))
    return agg.select(*CAR, chosen.alias("stints")).withColumn(
        "stops", (F.size("stints") - 1).cast("int"))


def field_laps(samples: DataFrame) -> DataFrame:
    """Per car and lap, the end sample of last-sector, out-of-pit rows with sector times."""
    cond = (F.col("sector") == 2) & (F.col("pit_status") == 0)
    ends = lap_end_samples(samples, cond)
    return ends.select(
        *CAR,
        F.col("current_lap_num").alias("lap"),
        F.col("current_lap_time").alias("lap_time"),
        F.col("sector1_time").alias("sector1"),
        F.col("sector2_time").alias("sector2"),
        (F.col("current_lap_time") - F.col("sector1_time") - F.col("sector2_time")).alias("sector3"),
        F.col("current_lap_invalid").alias("invalid"),
        "session_time",
    )


def unpivot_metrics(laps: DataFrame, keys: list[str]) -> DataFrame:
    """One row per lap and metric (``lap_time``, ``sector1..3``) with its value."""
    return laps.unpivot(keys, list(METRICS), "metric", "value")


def lap_leaders(laps: DataFrame) -> DataFrame:
    """Per session, lap and metric, the field's best value and every car holding it."""
    long = unpivot_metrics(laps.select("session_uid", "car_idx", "lap", *METRICS),
                           ["session_uid", "car_idx", "lap"]).where(F.col("value").isNotNull())
    best = F.min("value").over(Window.partitionBy("session_uid", "lap", "metric"))
    return long.withColumn("_best", best).where(F.col("value") == F.col("_best")).select(
        "session_uid", "lap", "metric", "value", "car_idx")


def record_progression(leaders: DataFrame) -> DataFrame:
    """Laps whose field best strictly beats the best of every earlier lap present."""
    w = (Window.partitionBy("session_uid", "metric").orderBy("lap")
         .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.min("value").over(w)
    return leaders.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("value") < F.col("_prev"))
    ).select("session_uid", "metric", "lap", "value", "car_idx")


def lap_deltas(own_laps: DataFrame) -> DataFrame:
    """Per car, each metric minus the same car's value on its previous listed lap."""
    w = Window.partitionBy(*CAR).orderBy("lap")
    return own_laps.select(
        *CAR, "lap",
        *[(F.col(m) - F.lag(m).over(w)).alias(f"delta_{m}") for m in METRICS],
    )


__all__ = ["ORD", "lap_end_samples", "driver_fastest_lap", "race_total_time", "pit_checkpoints",
           "tyre_stints", "field_laps", "lap_leaders", "record_progression", "lap_deltas",
           "sector2_summary", "unpivot_metrics"]
