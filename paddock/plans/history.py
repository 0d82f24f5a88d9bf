"""Stints as they were driven, how tyres age over them, and the ranking of all drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import labels
from paddock.operators.ordering import first_per_group, global_position, order_key, ordered, without_undone
from paddock.operators.packets import slot_arrays
from paddock.operators.thinning import packets_at_changes
from paddock.plans import full_tier, reports, tiers
from paddock.sources.storage import materialized
from paddock.sources.tables import Tables

CAR = ["session_uid", "car_idx"]
#: Stints that may be broadcast, at about 100 bytes each; more are joined by a shuffle.
BROADCAST_STINTS = 2_000_000
WEAR = ["wear_rl", "wear_rr", "wear_fl", "wear_fr"]


def stint_samples(samples: DataFrame) -> DataFrame:
    """Samples driven out of the pits, each with the number of its stint.

    Driving that a flashback undid is left out: later frames of the car then
    have an earlier clock.  Every pit visit ends a stint, whatever tyres follow.
    """
    driven = without_undone(samples.where("pit_status is not null"))
    w = ordered(*CAR)
    starts = (F.col("pit_status") <= 0) & F.coalesce(F.lag("pit_status").over(w) > 0, F.lit(True))
    return (driven.withColumn("_start", starts.cast("bigint"))
            .withColumn("stint_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .where("pit_status <= 0").drop("_start"))


def stints_of(stint_rows: DataFrame, status: DataFrame) -> DataFrame:
    """First and last frame and lap of each stint, and the tyre of the last status sample in it."""
    ends = F.struct("frame_id", "current_lap_num")
    stints = stint_rows.groupBy(*CAR, "stint_no").agg(
        F.min_by(ends, order_key()).alias("a"), F.max_by(ends, order_key()).alias("b")).select(
        *CAR, "stint_no", F.col("a.frame_id").alias("first_frame"), F.col("b.frame_id").alias("last_frame"),
        F.col("a.current_lap_num").alias("first_lap"), F.col("b.current_lap_num").alias("last_lap"))
    stints = materialized(stints)
    bounds = stints.select(*CAR, "stint_no", "first_frame", "last_frame")
    # samples come out of packets of twenty cars: more rows than Spark expects when it looks for a side to broadcast
    few = stints.count() <= BROADCAST_STINTS
    seen = (status.join(F.broadcast(bounds), CAR) if few else status.hint("merge").join(bounds, CAR)).where(
        F.col("frame_id").between(F.col("first_frame"), F.col("last_frame")))
    tyres = seen.groupBy(*CAR, "stint_no").agg(F.max_by(F.struct("tyre_visual_compound"), order_key()).alias("t"))
    return stints.join(tyres, [*CAR, "stint_no"], "left").withColumn(
        "tyre", labels.decode(F.col("t.tyre_visual_compound"), labels.TYRES)).drop("t")


def stint_history(spark: SparkSession, root: str) -> DataFrame:
    """Every car's stints from pit visit to pit visit, beside the compounds that the report lists."""
    t = Tables(spark, root)
    rows = stint_samples(tiers.changing_lap_samples(t, ["pit_status"], others=["current_lap_num"]))
    reported = reports.tyre_stints_of(t).select(*CAR, F.col("stints").alias("report_stints"))
    return stints_of(rows, full_tier.status_wheels(t, ["tyre_visual_compound"])).join(reported, CAR, "left").select(
        *CAR, "stint_no", "first_frame", "last_frame", "first_lap", "last_lap", "tyre", "report_stints")


def wear_by_lap(t: Tables, rows: DataFrame, changing: list[str]) -> DataFrame:
    """The last wear of each stint and lap among the status samples of frames driven in it.

    ``rows`` are stint samples next to a change of the ``changing`` fields.  The frames between
    two changes belong to the stints and laps of the first, so status packets are
    matched whole, and only the last ones before a change are unpacked.
    """
    packets = slot_arrays(t.lap_packets, full_tier.STATUS_HEADER, changing)
    change = F.last(F.when(F.col("kept"), F.col("ingest_seq")), ignorenulls=True).over(
        ordered("session_uid").rowsBetween(Window.unboundedPreceding, 0))
    frames = packets_at_changes(packets, changing).select("session_uid", "frame_id", change.alias("change")).distinct()
    seen = full_tier.status_packets(t, ["tyres_wear"]).hint("merge").join(frames, ["session_uid", "frame_id"])
    # cars come and go, so the last packet with each set of cars counts
    last = first_per_group(seen, ["session_uid", "change", "occupied"], last=True)
    laps = rows.select(*CAR, F.col("ingest_seq").alias("change"), "stint_no", F.col("current_lap_num").alias("lap"))
    return full_tier.wheels_of(last, ["tyres_wear"], ["change"]).hint("merge").join(laps, [*CAR, "change"]).groupBy(*CAR, "stint_no", "lap").agg(
        F.max_by(F.struct(*WEAR), order_key()).alias("wear"))


def tyre_age(spark: SparkSession, root: str) -> DataFrame:
    """Wear of each wheel and lap time for every lap of every stint."""
    t = Tables(spark, root)
    changing = ["current_lap_num", "pit_status", "last_lap_time"]
    samples = materialized(tiers.changing_lap_samples(t, changing))
    rows = stint_samples(samples)
    driven = rows.where("current_lap_num is not null")
    times = samples.where("last_lap_time > 0").groupBy(*CAR, (F.col("current_lap_num") - 1).alias("lap")).agg(
        F.max_by("last_lap_time", order_key()).alias("lap_time"))
    stints = stints_of(rows, full_tier.status_wheels(t, ["tyre_visual_compound"])).select(*CAR, "stint_no", "first_lap", "tyre")
    keys = [*CAR, "stint_no", "lap"]
    return (driven.select(*CAR, "stint_no", F.col("current_lap_num").alias("lap")).distinct()
            .join(stints, [*CAR, "stint_no"]).join(times, [*CAR, "lap"], "left")
            .join(wear_by_lap(t, driven, changing), keys, "left")
            .select(*keys, "tyre", (F.col("lap") - F.col("first_lap")).alias("age"), "lap_time",
                    *(F.col("wear")[w].alias(w) for w in WEAR)))


def rank_drivers(finishes: DataFrame) -> DataFrame:
    """Drivers by wins, podiums and mean finish, from ``name, session_uid, finish_position``.

    Drivers are numbered in order without gathering them in one task; those
    equal in all three share the first number among them.
    """
    place = F.col("finish_position")
    totals = finishes.where("name is not null").groupBy("name").agg(
        F.count_distinct("session_uid").alias("races"), F.count_if(place == 1).alias("wins"),
        F.count_if(place <= 3).alias("podiums"), F.min(place).alias("best_finish"), F.avg(place).alias("mean_finish"))
    numbered = global_position(totals, [F.desc("wins"), F.desc("podiums"), F.asc_nulls_last("mean_finish"), F.asc("name")], name="number")
    equal = ["wins", "podiums", "mean_finish"]
    first = numbered.groupBy(*equal).agg(F.min("number").alias("position"))
    return numbered.join(first.withColumnsRenamed({c: f"_{c}" for c in equal}),
                         (F.col("wins") == F.col("_wins")) & (F.col("podiums") == F.col("_podiums"))
                         & F.col("mean_finish").eqNullSafe(F.col("_mean_finish"))).select(
        "name", "position", "races", "wins", "podiums", "best_finish", "mean_finish")


def driver_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank all drivers over the whole history of races by wins and podiums."""
    names = reports.participant_roster(spark, root).select(*CAR, "name")
    return rank_drivers(reports.race_classification(spark, root).select(*CAR, "finish_position").join(names, CAR))
