"""Session reports: roster, fastest laps, classifications, stints and lap analysis.

Everything reads the serving tier and covers every session at once.  Reports
that readers ask for one session at a time are stored
(:mod:`paddock.plans.stored`), where a filter on ``session_uid`` reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import labels
from paddock.functions.formats import gap_text, lap_time_text, penalty_text, position_text, session_second
from paddock.operators import laps as L
from paddock.operators.dims import attach_label, nationality_table
from paddock.plans import tiers
from paddock.plans.statistics import session_facts_of
from paddock.sources.storage import materialized
from paddock.sources.tables import SessionTables, Tables

S = "session_uid"
CAR = ["session_uid", "car_idx"]
RACE_TYPES = (10, 11)


# --- roster -----------------------------------------------------------------

def roster_of(t: Tables) -> DataFrame:
    """Cars of each session's last participant packet with labels and ownership.

    Team labels and nationalities are inner-joined: a car without either is
    left out.  ``own`` marks restricted telemetry (the user's own cars).
    """
    slots = tiers.roster_slots(t)
    with_team = attach_label(slots, t.code_labels, "team", "team_id", "team", how="inner")
    nat = nationality_table(t.nationalities).select(
        F.col("nationality_id"), F.col("nationality").alias("_nat"))
    joined = with_team.join(nat, with_team["nationality"] == nat["nationality_id"], "inner")
    return joined.select(
        S, "car_idx", "name", labels.driver_code("name").alias("driver_code"), "team",
        F.col("_nat").alias("nationality"), "your_telemetry",
        (F.col("your_telemetry") == 0).alias("own"),
    )


def participant_roster(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the roster with driver code, team, nationality and ownership."""
    return roster_of(Tables(spark, root))


def roster_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country name and code of every car of each session's last participant packet."""
    t = Tables(spark, root)
    slots = tiers.roster_slots(t)
    nat = nationality_table(t.nationalities)
    out = slots.join(nat, slots["nationality"] == nat["nationality_id"], "left")
    return out.select(S, "car_idx", slots["nationality"].alias("nationality_id"),
                      "country", "country_code")


# --- fastest laps -------------------------------------------------------------

def driver_fastest_lap(spark: SparkSession, root: str) -> DataFrame:
    """Per car, the report's fastest lap and the official fastest lap."""
    return L.driver_fastest_lap(tiers.lap_samples(Tables(spark, root)))


def with_gaps(df: DataFrame) -> DataFrame:
    """Gap to the session's fastest lap, its text, and position by fastest lap."""
    best = F.min("fastest_lap").over(Window.partitionBy(S))
    pos = F.row_number().over(
        Window.partitionBy(S).orderBy(F.col("fastest_lap").asc_nulls_last(), "car_idx"))
    return (df.withColumn("gap", F.col("fastest_lap") - best)
            .withColumn("gap_text", gap_text("gap"))
            .withColumn("position", pos.cast("bigint"))
            .withColumn("position_text", position_text("position")))


def fastest_lap_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per session, who set the fastest lap and how far behind every other car is."""
    t = Tables(spark, root)
    dfl = L.driver_fastest_lap(tiers.lap_samples(t))
    joined = dfl.join(roster_of(t).select(*CAR, "driver_code"), CAR, "inner")
    return with_gaps(joined).select(
        *CAR, "driver_code", "fastest_lap", "fastest_lap_text", "gap", "gap_text",
        "position", "position_text")


#: Session ids that may be broadcast, at about 50 bytes each; more are joined by a shuffle.
BROADCAST_SESSIONS = 1_000_000


def few_sessions(sessions: DataFrame) -> DataFrame:
    """The ids of ``sessions``, stored, and broadcast if there are few."""
    chosen = materialized(sessions.select(S))
    return F.broadcast(chosen) if chosen.count() <= BROADCAST_SESSIONS else chosen


def race_total_time(spark: SparkSession, root: str) -> DataFrame:
    """Per car of race sessions: laps, penalties, total and elapsed race time."""
    t = Tables(spark, root)
    facts = session_facts_of(tiers.incident_session_packets(t))
    races = few_sessions(facts.where(F.col("session_type").isin(*RACE_TYPES)))
    return L.race_total_time(tiers.lap_samples(SessionTables(t, lambda df: df.join(races, S, "left_semi"))))


# --- stints -------------------------------------------------------------------

def pit_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Per car, the last last-sector sample of each pit status and lap, numbered."""
    cp = L.pit_checkpoints(tiers.lap_samples(Tables(spark, root)))
    return cp.select(*CAR, "row_no", "ingest_seq", "current_lap_num", "pit_status",
                     "session_time", "second")


def tyre_stints_of(t: Tables, samples: DataFrame | None = None) -> DataFrame:
    samples = samples if samples is not None else tiers.lap_samples(t)
    return L.tyre_stints(L.pit_checkpoints(samples), tiers.tyre_samples(t))


def tyre_stints(spark: SparkSession, root: str) -> DataFrame:
    """Per car, the ordered tyre compounds of its stints and the pit-stop count."""
    return tyre_stints_of(Tables(spark, root))


# --- classifications ----------------------------------------------------------

CLASSIFICATION_COLUMNS = [
    "session_uid", "car_idx", "position", "driver_code", "nationality", "team", "laps",
    "penalty", "penalty_text", "fastest_lap", "fastest_lap_text", "gap", "gap_text", "stops",
    "stints", "own",
]


def classification_base(t: Tables, race: bool) -> tuple[DataFrame, DataFrame]:
    """Roster cars of race (or non-race) sessions with fastest lap, laps, penalty, stints."""
    facts = session_facts_of(tiers.incident_session_packets(t))
    is_race = F.col("session_type").isin(*RACE_TYPES)
    chosen = few_sessions(facts.where(is_race if race else ~F.coalesce(is_race, F.lit(False))))
    if not tiers.is_thinned(t):
        t = SessionTables(t, lambda df: df.join(chosen, S, "left_semi"))
    samples = materialized(tiers.lap_samples(t).join(chosen, S, "left_semi"))
    roster = roster_of(t).join(chosen, S, "left_semi")
    dfl = L.driver_fastest_lap(samples).select(*CAR, "fastest_lap", "fastest_lap_text")
    s2 = L.sector2_summary(samples)
    stints = tyre_stints_of(t, samples)
    timed = F.col("fastest_lap").isNotNull()
    out = (roster.join(dfl, CAR, "left").join(s2, CAR, "left").join(stints, CAR, "left")
           .withColumn("laps", F.when(timed, F.col("laps")))
           .withColumn("stints", F.when(timed, F.col("stints")))
           .withColumn("stops", F.when(timed, F.col("stops")))
           .withColumn("penalty_text", penalty_text("penalty")))
    return with_gaps(out), samples


def timed_classification_of(t: Tables) -> DataFrame:
    out, _ = classification_base(t, race=False)
    return out.select(*CLASSIFICATION_COLUMNS)


def timed_classification(spark: SparkSession, root: str) -> DataFrame:
    """Result of non-race sessions ordered by fastest lap."""
    return timed_classification_of(Tables(spark, root))


def race_classification(spark: SparkSession, root: str) -> DataFrame:
    """Result of race sessions ordered by total time, with gap to the leader."""
    return race_classification_of(Tables(spark, root))


def race_classification_of(t: Tables) -> DataFrame:
    out, samples = classification_base(t, race=True)
    totals = L.race_total_time(samples).select(*CAR, "total_time", "elapsed_time")
    out = out.join(totals, CAR, "left")
    w = Window.partitionBy(S)
    out = out.withColumn("position", F.row_number().over(
        w.orderBy(F.col("total_time").asc_nulls_last(), "car_idx")).cast("bigint"))
    out = out.withColumn("leader_gap", F.col("total_time") - F.min("total_time").over(w))
    out = out.withColumn("finish_position", F.row_number().over(
        w.orderBy(F.col("laps").desc_nulls_last(), F.col("elapsed_time").asc_nulls_last(),
                  "car_idx")).cast("bigint"))
    return out.select(*CLASSIFICATION_COLUMNS, "total_time", "leader_gap", "elapsed_time",
                      "finish_position")


def penalties_vary(spark: SparkSession, root: str) -> DataFrame:
    """Per classified session, whether the cars' penalties differ (null is a value)."""
    t = Tables(spark, root)
    facts = session_facts_of(tiers.incident_session_packets(t)).select(S)
    penalties = L.sector2_summary(tiers.lap_samples(t)).select(*CAR, "penalty")
    rows = roster_of(t).select(*CAR).join(facts, S, "left_semi").join(penalties, CAR, "left")
    return rows.groupBy(S).agg(
        (F.count_distinct(F.struct("penalty")) > 1).alias("varies"))


# --- lap analysis -------------------------------------------------------------

def field_laps_of(t: Tables, samples: DataFrame | None = None) -> DataFrame:
    """Lap-end rows of every car with sector times and the roster's ownership flag.

    Stored once in the shared checkpoint folder: the lap analysis reads it
    in several branches (own laps, leaders, records, tyres).
    """
    laps = L.field_laps(tiers.lap_samples(t) if samples is None else samples)
    own = roster_of(t).select(*CAR, "own", "driver_code")
    return materialized(laps.join(own, CAR, "left"))


def field_laps(spark: SparkSession, root: str) -> DataFrame:
    """Per car and lap, the lap time and three sector times of the lap's end sample."""
    return field_laps_of(Tables(spark, root)).select(
        *CAR, "lap", "lap_time", "sector1", "sector2", "sector3", "invalid", "own")


def tyre_at_lap_of(t: Tables, laps: DataFrame) -> DataFrame:
    tyres = tiers.tyre_samples(t).select(*CAR, "second", "tyre")
    return laps.withColumn("second", session_second("session_time")).join(
        tyres, [*CAR, "second"], "left")


def tyre_at_lap(spark: SparkSession, root: str) -> DataFrame:
    """The tyre in use at each lap's end sample, matched on car and rounded second."""
    t = Tables(spark, root)
    return tyre_at_lap_of(t, field_laps_of(t)).select(*CAR, "lap", "second", "tyre")


def lap_leaders(spark: SparkSession, root: str) -> DataFrame:
    """For each lap number and metric, the field's best value and every holder."""
    return L.lap_leaders(field_laps_of(Tables(spark, root)))


def record_progression(spark: SparkSession, root: str) -> DataFrame:
    """Per session and metric, laps on which the field's best set a new record."""
    return L.record_progression(L.lap_leaders(field_laps_of(Tables(spark, root))))


def own_laps_of(t: Tables) -> DataFrame:
    return field_laps_of(t).where(F.col("own"))


def lap_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per own car, the change in lap time and each sector from its previous lap."""
    return L.lap_deltas(own_laps_of(Tables(spark, root)))


def lap_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the own best lap(s) and the theoretical best from the best sectors."""
    own = own_laps_of(Tables(spark, root))
    w = Window.partitionBy(S)
    best = own.withColumn("_best", F.min("lap_time").over(w)).where(
        F.col("lap_time") == F.col("_best"))
    bl = best.select(
        S, F.lit("BL").alias("kind"), "car_idx", "lap", "driver_code",
        F.col("lap_time").alias("best_time"),
        F.lit(None).cast("double").alias("gap"), "invalid")
    first_bl = best.groupBy(S).agg(
        F.min_by("driver_code", F.struct("car_idx", "lap")).alias("driver_code"),
        F.min("lap_time").alias("_bl_time"))
    tbl_time = own.groupBy(S).agg(
        (F.min("sector1") + F.min("sector2") + F.min("sector3")).alias("best_time"))
    tbl = tbl_time.join(first_bl, S, "inner").select(
        S, F.lit("TBL").alias("kind"), F.lit(None).cast("int").alias("car_idx"),
        F.lit(None).cast("bigint").alias("lap"), "driver_code", "best_time",
        (F.col("best_time") - F.col("_bl_time")).alias("gap"),
        F.lit(0).cast("bigint").alias("invalid"), "_bl_time",
    ).where(~lap_time_text("best_time").eqNullSafe(lap_time_text("_bl_time"))).drop("_bl_time")
    rows = bl.unionByName(tbl)
    return rows.select(
        S, "kind", "car_idx", "lap", "driver_code", "best_time",
        lap_time_text("best_time").alias("best_time_text"), "gap", gap_text("gap").alias("gap_text"),
        "invalid")


def lap_analysis_of(t: Tables) -> DataFrame:
    laps = field_laps_of(t)
    own = laps.where(F.col("own"))
    records = L.record_progression(L.lap_leaders(laps))
    flags = records.groupBy(S, "car_idx", "lap").pivot("metric", list(L.METRICS)).agg(
        F.min("value"))
    flags = flags.select(S, "car_idx", "lap", *[F.col(m).alias(f"_rec_{m}") for m in L.METRICS])
    deltas = L.lap_deltas(own)
    w = Window.partitionBy(*CAR)
    out = (tyre_at_lap_of(t, own).join(deltas, [*CAR, "lap"], "left")
           .join(flags, [*CAR, "lap"], "left"))
    return out.select(
        *CAR, "driver_code", "lap", "lap_time", lap_time_text("lap_time").alias("lap_time_text"),
        "sector1", "sector2", "sector3",
        (F.col("lap_time") - F.min("lap_time").over(w)).alias("gap"),
        gap_text(F.col("lap_time") - F.min("lap_time").over(w)).alias("gap_text"),
        labels.decode("invalid", labels.LAP_INVALID).alias("invalid_text"),
        "tyre",
        *[F.col(f"delta_{m}") for m in L.METRICS],
        *[F.coalesce(F.col(f"_rec_{m}") == F.col(m), F.lit(False)).alias(f"record_{m}")
          for m in L.METRICS],
    )


def lap_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per own lap: times, sectors, gap to the car's best, validity, tyre, deltas, records."""
    return lap_analysis_of(Tables(spark, root))


def lap_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Each own lap's time and sectors classed as record, improvement or neither."""
    a = lap_analysis_of(Tables(spark, root))
    first = F.min("lap").over(Window.partitionBy(*CAR))
    a = a.withColumn("_first", F.col("lap") == first)
    items = []
    for m in L.METRICS:
        delta = F.col(f"delta_{m}")
        hl = (F.when(F.col(f"record_{m}"), F.lit("record"))
              .when((delta < 0) | (delta.isNull() & F.col("_first")), F.lit("improvement"))
              .otherwise(F.lit("none")))
        items.append(F.struct(F.lit(m).alias("metric"), hl.alias("highlight")))
    return a.select(*CAR, "lap", F.inline(F.array(*items)))
