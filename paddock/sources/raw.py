"""Raw archive records: validation, routing and typed parsing of JSON packets.

A raw record is ``(ingest_seq, capture_id, publish_time, packet_encoded)``
where the payload should be one JSON packet with a ``header`` object.  The
payload is parsed once into Spark's ``VARIANT`` type on the JVM; the header
is read from it, and a record is classed as loadable or as one of three
rejection reasons:

* ``unparsable``   - not one complete, valid JSON object;
* ``no_header``    - ``header.packetId`` or ``header.sessionUID`` missing or null;
* ``unknown_type`` - ``packetId`` is not an integer from 0 to 7.

Completeness is checked by parsing the payload as the first of two elements of
a JSON array, the second being a hash of the payload.  Text after the object
then changes the array's elements or breaks it, while white space around the
object does no harm.  Objects that repeat a key are valid JSON, which the
variant type refuses; their header is read with its declared types instead,
the last of equal keys counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.schemas import CONVERTED_TABLES, PAYLOAD_CAR_LISTS, PAYLOADS, TABLE_SCHEMAS, camel

KNOWN_TYPES = tuple(range(8))
#: JSON as its standard has it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
HEADER = ("header struct<packetId:bigint,sessionUID:decimal(20,0),frameIdentifier:bigint,"
          "sessionTime:double,playerCarIndex:bigint>")
HEADER_TEXT = "header struct<packetId:string,sessionUID:string>"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_integral(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def _missing(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def envelopes(raw: DataFrame) -> DataFrame:
    """Add ``payload`` (variant), header fields, ``reason`` and ``loadable``.

    Header columns: ``packet_id``, ``session_uid`` (plain decimal text,
    valid up to the unsigned 64-bit range), ``frame_id``, ``session_time``
    and ``player_car_index``; null where absent or unreadable.
    """
    text = F.col("packet_encoded")
    seal = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]"))
    items = F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")
    first = F.get(items, 0)
    complete = (
        (F.size(items) == 2)
        & F.schema_of_variant(first).startswith("OBJECT")
        & (F.try_variant_get(F.get(items, 1), "$", "bigint") == seal)
    )
    df = raw.withColumn("payload", F.when(complete, first))
    texts = F.from_json(wrapped, "array<string>", STRICT)
    repeated = (F.col("payload").isNull() & (F.size(texts) == 2) & F.get(texts, 0).startswith("{")
                & (F.get(texts, 1) == seal.cast("string")))
    df = df.withColumn("_again", F.when(repeated, F.struct(
        F.from_json(text, HEADER_TEXT, STRICT)["header"].alias("text"),
        F.from_json(text, HEADER, STRICT)["header"].alias("value"))))
    again = F.col("_again.value")

    def field(name: str, kind: str) -> Column:
        return F.when(F.col("_again").isNull(), F.try_variant_get("payload", f"$.header.{name}", kind)).otherwise(
            again[name].cast(kind))

    pid_v = F.try_variant_get("payload", "$.header.packetId", "variant")
    uid_v = F.try_variant_get("payload", "$.header.sessionUID", "variant")
    pid = F.when(F.col("_again").isNotNull(), again["packetId"]).when(
        _is_integral(pid_v), F.try_variant_get(pid_v, "$", "bigint"))
    named = F.when(F.col("_again").isNull(), ~_missing(pid_v) & ~_missing(uid_v)).otherwise(
        F.col("_again.text.packetId").isNotNull() & F.col("_again.text.sessionUID").isNotNull())
    reason = (
        F.when(F.col("payload").isNull() & F.col("_again").isNull(), F.lit("unparsable"))
        .when(~named, F.lit("no_header"))
        .when(~F.coalesce(pid.isin(*KNOWN_TYPES), F.lit(False)), F.lit("unknown_type"))
    )
    return (
        df.withColumn("packet_id", pid)
        .withColumn("session_uid", field("sessionUID", "decimal(20,0)").cast("string"))
        .withColumn("frame_id", field("frameIdentifier", "bigint"))
        .withColumn("session_time", field("sessionTime", "double"))
        .withColumn("player_car_index", field("playerCarIndex", "bigint"))
        .withColumn("reason", reason)
        .withColumn("loadable", F.col("reason").isNull())
        .drop("_again")
    )


def route(raw: DataFrame) -> DataFrame:
    """Each raw record tagged with packet type, session, frame and clock."""
    env = envelopes(raw)
    routable = F.coalesce(F.col("packet_id").between(0, 7), F.lit(False)) & F.col(
        "session_uid").isNotNull()
    return env.select("ingest_seq", "capture_id", "packet_id", "session_uid", "frame_id",
                      "session_time", routable.alias("routable"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Records that cannot become packets, each with its reason, payload unchanged."""
    return envelopes(raw).where(~F.col("loadable")).select(
        "ingest_seq", "capture_id", "publish_time", "reason", "packet_encoded")


def of_type(raw: DataFrame, packet_id: int) -> DataFrame:
    """Records that are valid JSON objects of one packet type, with or without a session id."""
    return envelopes(raw).where((F.col("reason").isNull() | (F.col("reason") == "no_header"))
                                & (F.col("packet_id") == packet_id))


def loadable(raw: DataFrame) -> DataFrame:
    """Records passed on to conversion (the complement of :func:`quarantine`)."""
    return envelopes(raw).where("loadable")


def ingest_report(raw: DataFrame) -> DataFrame:
    """Per capture: records, repeats, rejections by reason, loadable, sessions, redeliveries."""
    env = envelopes(raw)
    ok = F.col("loadable")
    return env.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.count(F.lit(1)) - F.count_distinct("ingest_seq")).alias("repeats"),
        F.count_if(F.col("reason") == "unparsable").alias("unparsable"),
        F.count_if(F.col("reason") == "no_header").alias("no_header"),
        F.count_if(F.col("reason") == "unknown_type").alias("unknown_type"),
        F.count_if(ok).alias("loadable"),
        F.count_distinct(F.when(ok, F.col("session_uid"))).alias("sessions"),
        (F.count_distinct(F.when(ok, F.col("ingest_seq")))
         - F.count_distinct(F.when(ok, F.col("packet_encoded")))).alias("redelivered"),
    ).select("capture_id", *[F.col(c).cast("bigint") for c in (
        "records", "repeats", "unparsable", "no_header", "unknown_type", "loadable",
        "sessions", "redelivered")])


# --- typed parsing ------------------------------------------------------------

def _to_table_layout(parsed: Column, packet_id: int) -> list[Column]:
    """Payload struct columns in the parsed-table layout (snake_case, ``cars``)."""
    schema = TABLE_SCHEMAS[CONVERTED_TABLES[packet_id]]
    header = {"ingest_seq", "packet_id", "session_uid", "session_time", "frame_id",
              "player_car_index", "publish_time", "insert_time", "capture_id"}
    present = set(PAYLOADS[packet_id].fieldNames())
    out = []
    for field in schema.fields:
        if field.name in header:
            continue
        if field.name == "cars":
            out.append(parsed[PAYLOAD_CAR_LISTS[packet_id]].cast(field.dataType).alias("cars"))
        elif field.name == "marshal_zones":
            out.append(parsed["marshalZones"].cast(field.dataType).alias("marshal_zones"))
        else:
            col = parsed[camel(field.name)] if camel(field.name) in present else F.lit(None)
            out.append(col.cast(field.dataType).alias(field.name))
    return out


def parse_packets(records: DataFrame, packet_id: int, load_time: Column | None = None) -> DataFrame:
    """Loadable records of one packet type in the layout of its parsed table.

    ``records`` come from :func:`loadable`.  The payload is parsed with the
    declared schema of the type; the header is lifted to columns and
    ``insert_time`` stamped with ``load_time`` (default: now).
    """
    payload = PAYLOADS[packet_id]
    df = records.where(F.col("packet_id") == packet_id).withColumn(
        "_p", F.from_json("packet_encoded", payload, {"mode": "PERMISSIVE"}))
    stamp = load_time if load_time is not None else F.current_timestamp()
    cols = [
        F.col("ingest_seq"), F.lit(packet_id).cast("bigint").alias("packet_id"),
        F.col("session_uid"), F.col("session_time"), F.col("frame_id"),
        F.col("player_car_index"), F.col("publish_time"), stamp.alias("insert_time"),
        F.col("capture_id"),
    ]
    return df.select(*cols, *_to_table_layout(F.col("_p"), packet_id))


def participant_slots_raw(records: DataFrame) -> DataFrame:
    """One row per participant-list element (empty ones included), names as sent."""
    el = PAYLOADS[4]["participants"].dataType.elementType
    df = records.where(F.col("packet_id") == 4).withColumn(
        "_p", F.from_json("packet_encoded", T.StructType([T.StructField("participants", T.ArrayType(el))])))
    return df.select("ingest_seq", "session_uid", "frame_id",
                     F.posexplode("_p.participants").alias("car_idx", "c")).select(
        "ingest_seq", "session_uid", "frame_id", F.col("car_idx").cast("int"),
        F.col("c.aiControlled").alias("ai_controlled"), F.col("c.teamId").alias("team_id"),
        F.col("c.nationality").alias("nationality"),
        F.col("c.yourTelemetry").alias("your_telemetry"), F.col("c.name").alias("name"))
