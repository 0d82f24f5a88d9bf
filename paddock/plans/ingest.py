"""Raw archive ingestion: routing, quarantine, conversion and loading.

The conversion turns a capture's raw JSON records into one cleaned table per
packet type (empty slots removed with ``car_idx`` kept, non-finite numbers
null, wheel lists named, time trials trimmed to the first car), stored as
Parquet partitioned by capture.  Loading a capture again replaces all that
was stored of it.  ``process_new_captures`` is the
incremental entry point: it converts captures that are not yet converted,
rebuilds the serving tier and the statistics of the sessions they touch,
and records the captures as converted last, so a stopped run simply redoes
its captures.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.operators.dims import CODE_KINDS, normalised_labels
from paddock.operators.ordering import drop_exact_repeats, drop_rare_repeats
from paddock.operators.packets import TIME_TRIAL, clean_packets, first_session_type
from paddock.plans import tiers
from paddock.plans.statistics import statistics_of
from paddock.sources import raw as rawsrc
from paddock.sources.inventory import field_inventory, leaf_types
from paddock.schemas import ORDER_COLUMNS
from paddock.sources.storage import (
    exists,
    job_folder,
    materialized,
    read_captures,
    store_captures,
    write_if_absent,
    write_partitions,
)
from paddock.sources.tables import Tables

S = "session_uid"
PARSED = schemas.PARSED_TABLES
CONVERTED = schemas.CONVERTED_TABLES


# --- raw record jobs ----------------------------------------------------------

def route_raw_packets(spark: SparkSession, root: str) -> DataFrame:
    """Each raw record with packet type, session, frame and clock from its header."""
    return rawsrc.route(Tables(spark, root).raw_packets)


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Raw records that cannot become packets, with the reason."""
    return rawsrc.quarantine(Tables(spark, root).raw_packets)


def capture_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per capture, raw records reconciled into repeats, rejections and loadable ones."""
    return rawsrc.ingest_report(Tables(spark, root).raw_packets)


def parse_event_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Raw event packets as typed rows with optional car and lap time."""
    recs = drop_exact_repeats(rawsrc.of_type(Tables(spark, root).raw_packets, 3))
    ev = rawsrc.parse_packets(recs, 3)
    return ev.select("ingest_seq", "capture_id", "publish_time", S, "frame_id", "session_time",
                     "player_car_index", "event_string_code", "vehicle_idx", "lap_time")


def parse_participant_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Raw participant packets as one row per roster slot, names exactly as sent."""
    recs = drop_exact_repeats(rawsrc.of_type(Tables(spark, root).raw_packets, 4))
    return rawsrc.participant_slots_raw(recs)


# --- conversion ---------------------------------------------------------------

def convert_records(records: DataFrame, load_time: Column | None = None,
                    earlier: DataFrame | None = None) -> dict[int, DataFrame]:
    """Loadable raw records to cleaned packet tables, keyed by packet id.

    ``records`` come from :func:`parsed_once`, so they hold no repeats.  The
    time-trial trim uses the first session packet of each session among the
    same records and the ``earlier`` stored session packets of sessions that
    go on.
    """
    parsed = {pid: rawsrc.parse_packets(records, pid, load_time) for pid in CONVERTED}
    kinds = [S, "session_type", *ORDER_COLUMNS]
    firsts = parsed[1].select(kinds)
    if earlier is not None:
        firsts = firsts.union(earlier.select(kinds))
    types = first_session_type(firsts)
    return {pid: clean_packets(df, pid, types) for pid, df in parsed.items()}


@cache
def cleaned_schema(packet_id: int) -> T.StructType:
    """Schema of the cleaned table of a packet type, derived from the cleaning itself."""
    spark = SparkSession.getActiveSession()
    types = first_session_type(spark.createDataFrame([], schemas.SESSION_PACKETS))
    return clean_packets(spark.createDataFrame([], schemas.TABLE_SCHEMAS[CONVERTED[packet_id]]), packet_id, types).schema


class StoredTables(Tables):
    """Cleaned tables that a job stored, read with their schemas; ``sessions`` restricts them."""

    def __init__(self, spark: SparkSession, folder: str, sessions: DataFrame | None = None):
        super().__init__(spark, folder)
        self._sessions = sessions

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        ids = {v: k for k, v in CONVERTED.items()}
        if name not in ids:
            return super().__getattr__(name)
        df = read_captures(self.spark, self.root, name, cleaned_schema(ids[name]))
        return df if self._sessions is None else df.join(self._sessions, S, "left_semi")


def load_tables(tables: dict[int, DataFrame], folder: str, captures: DataFrame | None = None) -> None:
    """Store each packet type below ``folder`` in place of what was there of ``captures``, by default of all."""
    store_captures({CONVERTED[pid]: df for pid, df in tables.items()}, folder, captures)


def parsed_once(records: DataFrame) -> DataFrame:
    """Routed records without repeats, stored, so that every packet table reads them without parsing or shuffling them again."""
    return materialized(drop_exact_repeats(records.drop("payload")))


def conversion_summary(tables: dict[int, DataFrame]) -> DataFrame:
    """Per capture, session and packet type: packets and remaining car samples."""
    parts = []
    for pid, df in tables.items():
        n_cars = F.size("cars") if "cars" in df.columns else F.lit(0)
        parts.append(df.select("capture_id", S, F.lit(pid).cast("bigint").alias("packet_id"),
                               n_cars.cast("bigint").alias("_cars")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("capture_id", S, "packet_id").agg(
        F.count(F.lit(1)).alias("packets"), F.sum("_cars").cast("bigint").alias("car_samples"))


def convert_raw_captures(spark: SparkSession, root: str) -> DataFrame:
    """Convert every raw capture into cleaned, stored packet tables; summarise what loaded."""
    folder = job_folder(spark, root, "converted")
    records = rawsrc.loadable(Tables(spark, root).raw_packets)
    load_tables(convert_records(parsed_once(records)), folder)
    stored = StoredTables(spark, folder)
    return conversion_summary({pid: getattr(stored, name) for pid, name in CONVERTED.items()})


def pending_captures_of(t: Tables, converted_ids: DataFrame | None = None) -> DataFrame:
    """Raw captures whose id is in none of the parsed packet tables (raw minus converted)."""
    ids = [getattr(t, name).select("capture_id") for name in PARSED.values()]
    if converted_ids is not None:
        ids.append(converted_ids.select("capture_id"))
    done = ids[0]
    for d in ids[1:]:
        done = done.unionByName(d)
    raw = t.raw_packets.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"))
    return raw.join(done.distinct(), "capture_id", "left_anti")


def pending_captures(spark: SparkSession, root: str) -> DataFrame:
    """Raw captures not yet converted into the parsed packet tables."""
    return pending_captures_of(Tables(spark, root))


# --- loading parsed tables ------------------------------------------------------

def clean_parsed(t: Tables, load_time: Column | None = None) -> dict[int, DataFrame]:
    """The five parsed tables cleaned as the conversion cleans, repeats removed."""
    stamp = load_time if load_time is not None else F.current_timestamp()
    types = first_session_type(t.session_packets)
    return {pid: clean_packets(drop_rare_repeats(getattr(t, name)).withColumn("insert_time", stamp), pid, types)
            for pid, name in PARSED.items()}


def load_packet_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the cleaned parsed tables twice by capture; count what is stored."""
    folder = job_folder(spark, root, "loaded")
    t = Tables(spark, root)
    for _ in range(2):
        load_tables(clean_parsed(t), folder)
    stored = StoredTables(spark, folder)
    parts = [getattr(stored, name).select(F.lit(pid).cast("bigint").alias("packet_id"),
                                          "capture_id", S) for pid, name in PARSED.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("packet_id", "capture_id").agg(
        F.count(F.lit(1)).alias("stored"), F.count_distinct(S).alias("sessions"))


def write_clean_batches(spark: SparkSession, root: str) -> DataFrame:
    """JSON lines per packet type and session; rewriting replaces only those folders."""
    folder = job_folder(spark, root, "batches")
    t = Tables(spark, root)
    tables = clean_parsed(t)
    for _ in range(2):
        for pid, df in tables.items():
            df = df.withColumn("packet_id", F.lit(pid).cast("bigint"))
            write_partitions(df, folder, ["packet_id", S], fmt="json")
    back = spark.read.schema(T.StructType([
        T.StructField("frame_id", T.LongType()), T.StructField("packet_id", T.LongType()),
        T.StructField(S, T.StringType())])).json(folder)
    return back.groupBy("packet_id", S).agg(
        F.count(F.lit(1)).alias("packets"), F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"))


def packet_batches(spark: SparkSession, root: str) -> DataFrame:
    """Packets per type and session, with publish and frame ranges."""
    t = Tables(spark, root)
    union = reduce(DataFrame.unionByName, [getattr(t, name).select(
        F.lit(pid).cast("bigint").alias("packet_id"), S, "ingest_seq", "publish_time", "frame_id")
        for pid, name in PARSED.items()])
    return union.groupBy("packet_id", S).agg(
        F.count_distinct("ingest_seq").alias("packets"), F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"), F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"))


def load_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """One label table per kind, created only when absent; returns the stored labels."""
    folder = job_folder(spark, root, "labels")
    labels = normalised_labels(Tables(spark, root).code_labels)
    for kind in CODE_KINDS:
        write_if_absent(labels.where(F.col("kind") == kind), os.path.join(folder, kind))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("kind", "code", "value", "description")])
    parts = [spark.read.schema(schema).parquet(os.path.join(folder, k)) for k in CODE_KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- schema registry ------------------------------------------------------------

def schema_registry(spark: SparkSession, root: str) -> DataFrame:
    """Store one declared payload schema per packet type; read it back keyed by packet id.

    The registry is a JSON table ``(packet_id, table_name, schema_json)``;
    ``StructType.fromJson`` turns the text of a row back into a schema.
    """
    folder = job_folder(spark, root, "schema_registry")
    rows = [(pid, schemas.PACKET_TYPES[pid], payload.json())
            for pid, payload in schemas.PAYLOADS.items()]
    reg = spark.createDataFrame(rows, "packet_id bigint, table_name string, schema_json string")
    reg.coalesce(1).write.mode("overwrite").json(folder)
    back = spark.read.schema(reg.schema).json(folder)
    used = rawsrc.route(Tables(spark, root).raw_packets).where("routable").groupBy(
        "packet_id").agg(F.count(F.lit(1)).alias("records"))
    return back.join(used, "packet_id", "left").select(
        "packet_id", "table_name", "schema_json",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


# --- serving tier and statistics stores ------------------------------------------

def serving_tables(t: Tables) -> dict[str, DataFrame]:
    """The thinned tables, cleaned, each at packet level with its capture.

    Rosters stay whole, as reports list every participant of a time trial.
    """
    lap_keep = tiers.kept_lap_packets(t)
    thin = {
        1: tiers.incident_session_packets(t).drop("zones_clean", "distinct_flags", "is_last"),
        2: drop_exact_repeats(t.lap_packets.join(lap_keep, [S, "ingest_seq"], "left_semi")),
        3: tiers.event_packets(t),
        4: tiers.latest_participant_packets(t),
        7: tiers.downsampled_car_status(t).drop("second"),
    }
    types = first_session_type(t.session_packets)
    return {PARSED[pid]: clean_packets(df, pid, types, trim_time_trial=pid != 4) for pid, df in thin.items()}


def build_serving(spark: SparkSession, t: Tables, folder: str) -> StoredTables:
    """Store the whole serving tier of ``t`` in place of an older one."""
    store_captures(serving_tables(t), folder)
    return StoredTables(spark, folder)


def serving_tier(spark: SparkSession, root: str) -> DataFrame:
    """Write the thinned tier by capture; report total and kept packets per session and type."""
    t = Tables(spark, root)
    stored = build_serving(spark, t, job_folder(spark, root, "serving"))
    parts = []
    for pid, name in PARSED.items():
        total = getattr(t, name).groupBy(S).agg(F.count_distinct("ingest_seq").alias("total"))
        kept = getattr(stored, name).groupBy(S).agg(F.count(F.lit(1)).alias("kept"))
        parts.append(total.join(kept, S, "left").select(
            F.lit(pid).cast("bigint").alias("packet_id"), S, "total",
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))
    return reduce(DataFrame.unionByName, parts)


def store_statistics(stats: DataFrame, folder: str, captures: DataFrame | None = None) -> None:
    """Store statistics rows in place of those of ``captures``, by default of all."""
    store_captures({"statistics": stats.withColumn("insert_time", F.current_timestamp())}, folder, captures)


def session_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Build and store one statistics row per session, replacing those of an earlier run."""
    folder, stats = job_folder(spark, root, "statistics"), statistics_of(Tables(spark, root))
    store_statistics(stats, folder)
    return read_captures(spark, folder, "statistics", stats.schema)


# --- incremental processing ---------------------------------------------------------

RUN_SCHEMA = "capture_id string, sessions bigint, statistics_rows bigint"


PLACES = T.StructType([T.StructField("capture_id", T.StringType()), T.StructField(S, T.StringType())])


def late_captures(spark: SparkSession, records: DataFrame, known: DataFrame, full: str) -> DataFrame:
    """Stored captures to clean again, because ``records`` tell that a session is a time trial after all, or none.

    ``known`` has the stored session packets of the sessions in ``records``.
    """
    kinds = [S, "session_type", *ORDER_COLUMNS]

    def trials(packets: DataFrame) -> DataFrame:
        return first_session_type(packets).where(F.col("session_type") == TIME_TRIAL).select(S)

    before = trials(known.select(kinds))
    after = trials(known.select(kinds).union(rawsrc.parse_packets(records, 1).select(kinds)))
    changed = before.join(after, S, "left_anti").union(after.join(before, S, "left_anti"))
    return read_captures(spark, full, "session_places", PLACES).join(changed, S, "left_semi").select("capture_id").distinct()


def process_captures(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Convert, load, thin and summarise the captures of ``t`` not yet converted.

    State lives in ``folder``: ``full/`` (cleaned tables, and which capture holds
    which session), ``serving/``, ``statistics/``, ``converted/`` (the commit log of
    captures) and ``runs/`` (one report per run).

    A session may go on in a later capture.  If only that one tells that it is
    a time trial, or none, the stored captures that hold it are converted
    again.  The serving tier and the statistics are rebuilt for every stored
    capture that a new session appears in, from all packets of all sessions in
    those captures.  So captures may arrive in any order.  The commit log is
    written last: a run stopped before it redoes its captures and ends with the
    same tables.
    """
    full, log = os.path.join(folder, "full"), os.path.join(folder, "converted")
    done = spark.read.schema("capture_id string").parquet(log) if exists(spark, log) else None
    pending = materialized(pending_captures_of(t, done).select("capture_id"))

    def records_of(captures: DataFrame) -> DataFrame:
        return parsed_once(rawsrc.loadable(t.raw_packets).join(captures, "capture_id", "left_semi"))

    def stored_sessions(sessions: DataFrame, but: DataFrame) -> DataFrame:
        return materialized(StoredTables(spark, full, sessions).session_packets.join(but, "capture_id", "left_anti")
                            .select(S, "session_type", *ORDER_COLUMNS))

    fresh = records_of(pending)
    known = stored_sessions(fresh.select(S).distinct(), pending)
    late = materialized(late_captures(spark, fresh, known, full).join(pending, "capture_id", "left_anti"))
    records, loaded = fresh, pending
    if not late.isEmpty():
        records, loaded = parsed_once(fresh.union(records_of(late))), pending.union(late)
        known = stored_sessions(records.select(S).distinct(), loaded)
    new = records.select(S).distinct()
    tables = {CONVERTED[pid]: df for pid, df in convert_records(records, earlier=known).items()}
    store_captures(tables | {"session_places": records.select("capture_id", S).distinct()}, full, loaded)

    places = materialized(read_captures(spark, full, "session_places", PLACES))
    captures = materialized(places.join(new, S, "left_semi").select("capture_id").distinct())
    affected = StoredTables(spark, full, materialized(places.join(captures, "capture_id", "left_semi").select(S).distinct()))

    def within(df: DataFrame) -> DataFrame:
        return df.join(captures, "capture_id", "left_semi")

    store_captures({n: within(df) for n, df in serving_tables(affected).items()}, os.path.join(folder, "serving"), captures)
    store_statistics(within(statistics_of(affected)), os.path.join(folder, "statistics"), captures)

    counts = fresh.groupBy("capture_id").agg(
        F.count_distinct(S).alias("sessions"), F.count_distinct(F.when(F.col("packet_id") == 1, F.col(S))).alias("statistics_rows"))
    report = pending.join(counts, "capture_id", "left").na.fill(0)
    run = os.path.join(folder, "runs", uuid.uuid4().hex)
    report.write.parquet(run)
    report = spark.read.schema(RUN_SCHEMA).parquet(run)
    write_partitions(report.select("capture_id", F.current_timestamp().alias("converted_at")),
                     log, ["capture_id"])
    return report


def process_new_captures(spark: SparkSession, root: str) -> DataFrame:
    """Incremental entry point over ``root``: process every capture not yet converted."""
    return process_captures(spark, Tables(spark, root), job_folder(spark, root, "pipeline"))


def packet_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field path of the raw payloads per packet type, with JSON kind and payload count."""
    return field_inventory(Tables(spark, root).raw_packets)


# --- inferred schemas -----------------------------------------------------------------

def nested_schema(leaves: list[tuple[str, str]]) -> T.StructType:
    """One nested schema from leaf paths such as ``lapData[].sector`` and their types."""
    tree: dict = {}
    for path, kind in sorted(leaves):
        node = tree
        *above, last = path.replace("[]", ".[]").split(".")
        for step in above:
            node = node.setdefault(step, {})
        node[last] = kind

    def build(node: dict | str) -> T.DataType:
        if isinstance(node, str):
            return {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}.get(node, T.StringType())
        if set(node) == {"[]"}:
            return T.ArrayType(build(node["[]"]))
        return T.StructType([T.StructField(name, build(child)) for name, child in node.items()])

    return build(tree)


def infer_packet_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Infer a nested schema per packet type from the whole archive, register it and convert by it.

    The registry keeps one row per packet type: ``packet_id, table_name,
    schema_json``.  Records are stored by type and capture with their payload in
    that schema.  Returns the leaves: ``packet_id, path, type``.
    """
    folder = job_folder(spark, root, "inferred")
    records = parsed_once(rawsrc.loadable(Tables(spark, root).raw_packets))
    leaves = materialized(leaf_types(records))
    found: dict[int, list[tuple[str, str]]] = {}
    for r in leaves.collect():  # a few hundred fields in all
        found.setdefault(r["packet_id"], []).append((r["path"], r["type"]))
    inferred = {pid: nested_schema(fields) for pid, fields in found.items()}
    rows = [(pid, schemas.PACKET_TYPES[pid], schema.json()) for pid, schema in inferred.items()]
    spark.createDataFrame(rows, "packet_id bigint, table_name string, schema_json string").coalesce(1).write.mode(
        "overwrite").json(os.path.join(folder, "registry"))
    registry = spark.read.schema("packet_id bigint, table_name string, schema_json string").json(os.path.join(folder, "registry"))
    for r in registry.collect():
        payload = F.from_json("packet_encoded", T.StructType.fromJson(json.loads(r["schema_json"])))
        write_partitions(records.where(F.col("packet_id") == r["packet_id"]).select(
            "ingest_seq", "capture_id", "publish_time", S, payload.alias("payload")),
            os.path.join(folder, r["table_name"]), ["capture_id"])
    return leaves
