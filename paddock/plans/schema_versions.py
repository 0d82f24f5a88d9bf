"""Conversion of raw captures by stored schemas, which get a new version when captures bring new fields.

The schema of a packet type after a capture is what all captures up to it show.
Each capture is converted by the version in force after it and stays as it was
stored when later captures widen the schema.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.functions.cleaning import null_non_finite
from paddock.plans.ingest import nested_schema, parsed_once
from paddock.sources import raw as rawsrc
from paddock.sources.inventory import counted_paths, path_kinds, typed_leaves
from paddock.sources.storage import job_folder, materialized, read_captures, store_captures
from paddock.sources.tables import Tables

S = "session_uid"
REGISTRY = "packet_id bigint, version bigint, since string, table_name string, changed_paths array<string>, schema_json string"


def schema_versions(records: DataFrame) -> DataFrame:
    """``packet_id, version, since, leaves, changed_paths``: each schema, and the capture that brought it.

    What a path holds only ever adds up from capture to capture, so the first
    capture with values of each kind tells it for all later ones, and only
    such captures can bring a version.  ``leaves`` lists ``(path, type)``.
    """
    capture = F.coalesce("capture_id", F.lit(""))
    firsts = materialized(counted_paths(records).groupBy("packet_id", "path").agg(
        F.min(capture).alias("seen"), *(F.min(F.when(holds, capture)).alias(name) for name, holds in path_kinds().items())))
    kinds = list(path_kinds())
    states = firsts.select("packet_id", F.explode(F.array("seen", *kinds)).alias("since")).where("since is not null").distinct()
    so_far = firsts.join(states, "packet_id").where("seen <= since").select(
        "packet_id", "since", "path", *(F.coalesce(F.col(k) <= F.col("since"), F.lit(False)).alias(k) for k in kinds))
    leaves = typed_leaves(so_far, ["packet_id", "since"]).groupBy("packet_id", "since").agg(
        F.array_sort(F.collect_list(F.struct("path", "type"))).alias("leaves"))
    order = Window.partitionBy("packet_id").orderBy("since")  # a row for each capture that brought something new
    before = F.coalesce(F.lag("leaves").over(order), F.array().cast("array<struct<path:string,type:string>>"))
    changed = F.concat(F.array_except("leaves", "before"), F.array_except("before", "leaves"))
    return (leaves.withColumn("before", before).withColumn("changed_paths", F.array_sort(F.array_distinct(changed["path"])))
            .where(F.size("changed_paths") > 0)
            .select("packet_id", F.row_number().over(order).cast("bigint").alias("version"), "since", "leaves", "changed_paths"))


def store_registry(versions: DataFrame, folder: str) -> DataFrame:
    """Store each version as a nested schema with its table name, and read the registry back."""
    rows = [(r["packet_id"], r["version"], r["since"], schemas.PACKET_TYPES[r["packet_id"]], r["changed_paths"],
             nested_schema([tuple(leaf) for leaf in r["leaves"]]).json()) for r in versions.collect()]  # as few as schema changes
    spark = versions.sparkSession
    spark.createDataFrame(rows, REGISTRY).coalesce(1).write.mode("overwrite").json(folder)
    return spark.read.schema(REGISTRY).json(folder)


def leaf_values(value: Column, kind: T.DataType) -> Column:
    """Number of values other than null at any depth, each element of a list counting."""
    if isinstance(kind, T.StructType):
        return reduce(Column.__add__, [leaf_values(value[f.name], f.dataType) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.aggregate(F.transform(value, lambda v: leaf_values(v, kind.elementType)), F.lit(0).cast("bigint"),
                                      lambda n, more: n + more), F.lit(0).cast("bigint"))
    return F.when(value.isNotNull(), 1).otherwise(0).cast("bigint")


def convert_by_schemas(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Register the schema versions of ``raw`` below ``folder`` and store each packet by the one in force.

    Every version has a table of its own, such as ``lap_v2``, with the packet in
    the column ``payload``.  Returns per capture and packet type: ``capture_id,
    packet_id, version, packets, changed_paths, leaf_values``.
    """
    records = parsed_once(rawsrc.loadable(raw))
    registry = store_registry(schema_versions(records), os.path.join(folder, "registry")).orderBy("packet_id", "version").collect()
    tables, changes = {}, {}
    for row, following in zip(registry, [*registry[1:], None]):
        capture = F.coalesce("capture_id", F.lit(""))
        own = (F.col("packet_id") == row["packet_id"]) & (capture >= row["since"])
        if following and following["packet_id"] == row["packet_id"]:
            own &= capture < following["since"]
        schema = T.StructType.fromJson(json.loads(row["schema_json"]))
        payload = null_non_finite(F.from_json("packet_encoded", schema), schema)
        name = f"{row['table_name']}_v{row['version']}"
        tables[name] = records.where(own).select("ingest_seq", "capture_id", "publish_time", S, payload.alias("payload"))
        changes[name] = row
    if not tables:
        return spark.createDataFrame([], "capture_id string, packet_id bigint, version bigint, packets bigint, changed_paths array<string>, leaf_values bigint")
    store_captures(tables, os.path.join(folder, "packets"))

    def summary(name: str) -> DataFrame:
        row, schema = changes[name], tables[name].schema
        first = F.coalesce("capture_id", F.lit("")) == row["since"]
        none = F.array().cast("array<string>")
        return (read_captures(spark, os.path.join(folder, "packets"), name, schema).groupBy("capture_id").agg(
            F.count("*").alias("packets"), F.sum(leaf_values(F.col("payload"), schema["payload"].dataType)).alias("leaf_values"))
            .select("capture_id", F.lit(row["packet_id"]).cast("bigint").alias("packet_id"), F.lit(row["version"]).cast("bigint").alias("version"), "packets",
                    F.when(first, F.array(*map(F.lit, row["changed_paths"])).cast("array<string>")).otherwise(none).alias("changed_paths"), "leaf_values"))

    return reduce(DataFrame.union, map(summary, tables))


def convert_by_stored_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Convert every raw capture by the schema version that it brought or found."""
    return convert_by_schemas(spark, Tables(spark, root).raw_packets, job_folder(spark, root, "by_schema"))
