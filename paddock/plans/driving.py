"""How races and laps were driven: passes, where laps lose time, and what worn tyres cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ordering import order_key, ordered, without_undone
from paddock.operators.packets import first_session_type
from paddock.plans import history, tiers
from paddock.plans.reports import RACE_TYPES
from paddock.plans.statistics import session_facts_of
from paddock.sources.tables import SessionTables, Tables

S = "session_uid"
CAR = [S, "car_idx"]
#: Metres between two marks along the track.
MARK = 100


def races_of(t: Tables) -> Tables:
    """The tables of ``t`` with race sessions only, picked before any packet is unpacked."""
    races = first_session_type(t.session_packets).where(F.col("session_type").isin(*RACE_TYPES))
    return SessionTables(t, lambda df: df.join(races, S, "left_semi"))


def passes_between(samples: DataFrame) -> DataFrame:
    """Who passed whom from one packet of a session to the next, both cars out of the pits.

    Only packets in which some car's place has changed are compared car by car.
    """
    car = F.struct("car_position", "pit_status", "current_lap_num", "lap_distance")
    packets = samples.groupBy(S, "frame_id", "session_time", "ingest_seq").agg(
        F.map_from_entries(F.collect_list(F.struct("car_idx", car))).alias("now"))
    pairs = packets.withColumn("before", F.lag("now").over(ordered(S)))
    racing = F.map_filter("now", lambda k, c: (c["pit_status"] == 0) & (F.col("before")[k]["pit_status"] == 0))
    changed = F.map_filter("racing", lambda k, c: c["car_position"] != F.col("before")[k]["car_position"])
    found = (pairs.withColumn("racing", racing).where(F.size(changed) > 0)
             .select("*", F.explode("racing").alias("car_idx", "car"))
             .select("*", F.explode("racing").alias("passed_car_idx", "passed")))
    return found.where((F.col("car.car_position") < F.col("passed.car_position"))
                       & (F.col("before")[F.col("car_idx")]["car_position"]
                          > F.col("before")[F.col("passed_car_idx")]["car_position"])).select(
        "ingest_seq", "car_idx", "passed_car_idx", S, "frame_id", F.col("car.current_lap_num").alias("lap"),
        F.col("car.lap_distance").alias("lap_distance"), F.col("car.car_position").alias("position"))


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    """Every overtake on the track in all races: who passed whom, on which lap and where."""
    samples = tiers.changing_lap_samples(
        races_of(Tables(spark, root)), ["car_position", "pit_status"], others=["current_lap_num", "lap_distance"])
    return passes_between(without_undone(samples))


def times_at_marks(samples: DataFrame, lengths: DataFrame) -> DataFrame:
    """``elapsed``, the lap's time at each mark of the track, from the samples on either side of it.

    The first sample at or beyond a mark and the one just before it tell the
    time in between, so each sample covers the marks that it is the first to reach.
    """
    w = ordered(*CAR, "current_lap_num")
    metres, now = F.col("lap_distance"), F.col("current_lap_time")
    steps = (samples.withColumn("d0", F.lag(metres).over(w)).withColumn("t0", F.lag(now).over(w))
             .withColumn("reached", F.max(metres).over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .where(F.col("reached") < metres).join(lengths, S))
    first = F.greatest(F.floor(F.col("reached") / MARK) + 1, F.lit(1))
    last = F.floor(F.least(metres, F.col("track_length")) / MARK)
    marks = steps.withColumn("first", first).withColumn("last", last).where("first <= last").withColumn(
        "distance", F.explode(F.sequence(F.col("first") * MARK, F.col("last") * MARK, F.lit(MARK).cast("bigint"))))
    share = (F.col("distance") - F.col("d0")) / (metres - F.col("d0"))
    return marks.select(*CAR, F.col("current_lap_num").alias("lap"), "distance",
                        (F.col("t0") + (now - F.col("t0")) * share).alias("elapsed"))


def fastest_laps(samples: DataFrame) -> DataFrame:
    """Each session's fastest lap ``(car_idx, lap)``; the next lap's last sample tells a lap's time."""
    laps = samples.groupBy(*CAR, "current_lap_num").agg(F.max_by("last_lap_time", order_key()).alias("told"))
    onward = Window.partitionBy(*CAR).orderBy("current_lap_num").rangeBetween(1, 1)
    timed = laps.withColumn("total", F.max("told").over(onward)).where("total > 0")
    return timed.groupBy(S).agg(F.min(F.struct("total", "car_idx", "current_lap_num")).alias("f")).select(
        S, F.col("f.car_idx").alias("car_idx"), F.col("f.current_lap_num").alias("lap"))


def losses_at_marks(marks: DataFrame, fastest: DataFrame) -> DataFrame:
    """What each lap has lost at each mark that the session's ``fastest`` lap has too."""
    lead = fastest.select(S, F.col("car_idx").alias("_car"), F.col("lap").alias("_lap"))
    leads = (F.col("car_idx") == F.col("_car")) & (F.col("lap") == F.col("_lap"))
    best = F.min(F.when(leads, F.col("elapsed"))).over(Window.partitionBy(S, "distance"))
    return marks.join(lead, S).withColumn("_best", best).where("_best is not null").select(
        *CAR, "lap", "distance", "elapsed", (F.col("elapsed") - F.col("_best")).alias("loss"))


def lap_time_loss(spark: SparkSession, root: str) -> DataFrame:
    """Time that each lap has lost, at marks along the track, against the session's fastest lap."""
    t = Tables(spark, root)
    samples = tiers.driven_lap_samples(
        t, ["current_lap_num", "current_lap_time", "lap_distance", "last_lap_time"]).where(
        "current_lap_num is not null and current_lap_time is not null and lap_distance is not null")
    marks = times_at_marks(samples, session_facts_of(tiers.incident_session_packets(t)).select(S, "track_length"))
    return losses_at_marks(marks, fastest_laps(samples))


def wear_cost(laps: DataFrame) -> DataFrame:
    """Seconds that a lap gets slower with each lap of tyre age, per track and compound.

    A least-squares fit in which each stint has its own level and all share one
    slope, so that slow and fast cars count alike: sums over the stints of how
    age and lap time vary within them.
    """
    stints = laps.groupBy("track_id", "tyre", *CAR, "stint_no").agg(
        F.count("*").alias("laps"), F.regr_sxy("lap_time", "age").alias("sxy"), F.regr_sxx("lap_time", "age").alias("sxx"))
    return stints.groupBy("track_id", "tyre").agg(
        F.count("*").alias("stints"), F.sum("laps").alias("laps"),
        (F.sum("sxy") / F.nullif(F.sum("sxx"), F.lit(0.0))).alias("loss_per_lap"))


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Lap time that each compound loses per lap of age on each track; a stint's first and last lap don't count."""
    facts = session_facts_of(tiers.incident_session_packets(Tables(spark, root))).select(S, "track_id")
    stint = Window.partitionBy(*CAR, "stint_no")
    inner = history.tyre_age(spark, root).withColumn("least", F.min("lap").over(stint)).withColumn(
        "greatest", F.max("lap").over(stint)).where(
        "lap > least and lap < greatest and tyre is not null and lap_time is not null")
    return wear_cost(inner.join(facts, S))
