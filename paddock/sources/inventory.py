"""Field inventory of raw JSON packets: every field path, its JSON kind, and how often.

Spark's JSON readers do not keep the difference between ``1`` and ``1.0``,
which the inventory must report, so each task walks its payloads with
Python's JSON parser inside ``mapInArrow`` (Arrow batches, no per-row
serialisation by Spark).  The task emits each payload's distinct
``(packet_id, path, kind)`` triples; Spark then counts payloads per triple
with a partial aggregation, so the work is spread over all tasks.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.ordering import drop_exact_repeats


def _reject_constant(name: str) -> float:
    raise ValueError(f"not JSON: {name}")


#: Texts that the game sends in place of numbers.
NUMBER_TEXTS = ("NaN", "Infinity", "-Infinity")
TEXT = "text"


def json_kind(value: object, integer_text: bool) -> str:
    """JSON kind of a parsed value; ``integer_text`` says a number had no fraction."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    return "integer" if integer_text else "number"


class _Float(float):
    """A float parsed from text with a fraction or exponent."""


def field_paths(payload: object) -> set[tuple[str, str]]:
    """Distinct ``(path, kind)`` of every value below the top-level object.

    Strings that don't stand for a number are of kind :data:`TEXT` too.
    """
    out: set[tuple[str, str]] = set()
    stack: list[tuple[str, object]] = []
    if isinstance(payload, dict):
        stack.extend((k, v) for k, v in payload.items())
    while stack:
        path, value = stack.pop()
        kind = json_kind(value, not isinstance(value, _Float))
        out.add((path, kind))
        if kind == "string" and value not in NUMBER_TEXTS:
            out.add((path, TEXT))
        if isinstance(value, dict):
            stack.extend((f"{path}.{k}", v) for k, v in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", v) for v in value)
    return out


def parse_payload(text: str | None) -> dict | None:
    """The payload as a dict when it is one complete, valid JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=_Float, parse_constant=_reject_constant)
    except (ValueError, RecursionError):  # RecursionError: nested deeper than the parser goes
        return None
    return value if isinstance(value, dict) else None


OUTPUT_SCHEMA = "capture_id string, packet_id bigint, path string, kind string, payloads bigint"


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter = Counter()
        for capture, text in zip(batch.column("capture_id").to_pylist(), batch.column("packet_encoded").to_pylist()):
            payload = parse_payload(text)
            header = payload.get("header") if payload else None
            pid = header.get("packetId") if isinstance(header, dict) else None
            if isinstance(pid, int) and not isinstance(pid, bool) and abs(pid) < 2**63:
                seen.update((capture, pid, *found) for found in field_paths(payload))
        keys = zip(*seen) if seen else [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, k) for c, k in zip(keys, kinds)), pa.array(seen.values(), pa.int64())],
            names=["capture_id", "packet_id", "path", "kind", "payloads"])


def counted_paths(raw: DataFrame) -> DataFrame:
    """Payloads per capture, packet id, path and kind, partly summed.

    Repeated records count once; each task counts its payloads before anything
    else is shuffled.  Packet ids beyond 64 bits are passed over.
    """
    # Ship this module's helpers with the task, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return drop_exact_repeats(raw.select("ingest_seq", "capture_id", "packet_encoded")).mapInArrow(_count_batches, OUTPUT_SCHEMA)


def field_inventory(raw: DataFrame) -> DataFrame:
    """Per packet id, field path and kind: the number of distinct payloads carrying it."""
    return counted_paths(raw).where(F.col("kind") != TEXT).groupBy("packet_id", "path", "kind").agg(
        F.sum("payloads").alias("payloads"))


def path_kinds() -> dict[str, Column]:
    """By name, whether a row of :func:`counted_paths` tells that its path holds such values."""
    kind = F.col("kind")
    return {"object": kind == "object", "array": kind == "array", "boolean": kind == "boolean", "numeric": kind.isin("integer", "number"),
            "fraction": kind == "number", "number_text": kind == "string", "text": kind == TEXT}


def leaf_types(raw: DataFrame) -> DataFrame:
    """The type of every leaf, a value that is neither object nor list, over all payloads.

    Nulls don't count.  Whole numbers are ``bigint``, other numbers, or numbers
    besides texts like ``NaN``, ``double``.  What holds values of several shapes, or
    only nulls, is ``string``, and nothing below it is listed.  Session ids are
    ``string`` and lap times of events ``double`` whatever they hold.
    """
    return typed_leaves(counted_paths(raw).groupBy("packet_id", "path").agg(
        *(F.max(holds).alias(name) for name, holds in path_kinds().items())), ["packet_id"])


def typed_leaves(paths: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, path, type`` of the leaves among ``paths``, which have a column for each of :func:`path_kinds`."""
    value = F.col("boolean") | F.col("numeric") | F.col("number_text")
    shapes = F.col("object").cast("int") + F.col("array").cast("int") + value.cast("int")
    kind = (F.when(F.col("path") == "header.sessionUID", "string").when(F.col("path") == "lapTime", "double")
            .when((shapes > 1) | F.col("text"), "string")
            .when(F.col("boolean"), F.when(F.col("numeric") | F.col("number_text"), "string").otherwise("boolean"))
            .when(F.col("numeric"), F.when(F.col("fraction") | F.col("number_text"), "double").otherwise("bigint"))
            .otherwise("string"))
    leaves = paths.where((shapes > 1) | ~(F.col("object") | F.col("array"))).select(*keys, "path", kind.alias("type"))
    mixed = paths.where(shapes > 1).select(*keys, F.col("path").alias("above"))
    # every shorter path that ends before a '.' or '[]' lies above
    steps = F.split(F.regexp_replace("path", r"\[\]", ".[]"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.replace(
        F.array_join(F.slice(steps, F.lit(1), n), "."), F.lit(".[]"), F.lit("[]")))
    below = (leaves.select(*keys, "path", F.explode(above).alias("above")).where("above != path")
             .join(mixed, [*keys, "above"]).select(*keys, "path").distinct())
    return leaves.join(below, [*keys, "path"], "left_anti")
