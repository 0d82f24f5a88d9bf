"""Secrets in texts: credentials that stand alone, and parts that only tell together.

Everything is a column expression on one row, so documents are scanned where
they are read, without a shuffle.  Positions count code points from 0; an end
lies after the last character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = "password|passwd|secret|token|api_?key"
ASSIGN = rf"""(?i)({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds that are secrets by themselves, in the order of their report.
BASE = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
LEAST_VALUE = 12

#: Parts of a credential that mean nothing alone, by the role that each plays.
WEAK = {
    "identifier": r"""(?i)\b(?:user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    "secret": r"""(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"""
              rf"""|(?i:{NAMES}|(?<![a-z0-9+/=])(?:pass|pwd|passphrase|private_?key|auth))["']?\x20*[:=]\x20*["']?[^\s"',;]{{4,}}""",
    "endpoint": r"""(?i)\b(?:(?:https?|ftp|sftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|(?:host(?:name)?|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.-]{4,})""",
}
#: The role that a secret of each base kind plays beside weak parts.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}
#: Code points between two parts of one credential at most.
SCOPE = 200

SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


#: Spans handled together, so that long texts with many secrets take time in proportion.
BLOCK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(items: Column) -> Column:
    """``items`` in arrays of at most ``BLOCK``; one empty array if there are none."""
    return bound(items, lambda all_: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(BLOCK)), lambda k: F.slice(all_, k, F.lit(BLOCK))))


def matches(text: Column, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches, each test by ``keep`` passed."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # what split leaves between the matches gives the distance from one to the next
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).cast("bigint").alias("gap"), match.alias("match")))

    def step(done: Column, one: Column) -> Column:
        first = done["at"] + one["gap"]
        end = first + F.length(one["match"])
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        more = F.array(span) if keep is None else F.when(keep(one["match"]), F.array(span)).otherwise(F.array())
        return F.struct(end.alias("at"), F.concat(done["spans"], more.cast(SPANS)).alias("spans"))

    def block_step(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return bound(F.aggregate(block, start, step), lambda own: F.struct(
            own["at"].alias("at"), F.concat(done["spans"], F.array(own["spans"])).alias("spans")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(blocks(steps), start, block_step, lambda done: F.flatten(done["spans"]))).otherwise(
        F.array().cast(SPANS))


def linked(base: Column, weak: Column) -> Column:
    """The weak parts that lie near what completes them, an interval join within the text.

    An identifier needs a secret, a secret an identifier, and an endpoint both,
    each at most ``SCOPE`` away.  Weak parts inside a base span are left out.
    Both sides are sorted by start and cut into blocks; parts are compared
    only where their blocks come within ``SCOPE`` of each other.
    """
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    parts = F.array_sort(F.concat(F.transform(base, lambda s: s.withField("kind", role[s["kind"]])), weak))

    def reach(block: Column) -> Column:
        return F.struct(F.get(block, F.lit(0))["start"].alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"),
                        block.alias("parts"))

    def around(block: Column, others: Column) -> Column:
        near = F.filter(others, lambda o: (o["start"] <= block["end"] + SCOPE) & (o["end"] + SCOPE >= block["start"]))
        return F.struct(block["parts"].alias("weak"), F.flatten(F.transform(near, lambda o: o["parts"])).alias("parts"))

    def complete(block: Column) -> Column:
        def near(one: Column, kind: str) -> Column:
            return F.exists(block["parts"], lambda p: (p["kind"] == kind) & (p["start"] <= one["end"] + SCOPE)
                            & (p["end"] + SCOPE >= one["start"])
                            & ((p["start"] >= one["end"]) | (p["end"] <= one["start"])))

        free = F.filter(block["weak"], lambda w: ~F.exists(block["parts"], lambda b: (b["rank"] < len(BASE)) & (b["start"] < w["end"])
                                                           & (w["start"] < b["end"])))
        return F.filter(free, lambda w: F.when(w["kind"] == "identifier", near(w, "secret"))
                        .when(w["kind"] == "secret", near(w, "identifier"))
                        .otherwise(near(w, "secret") & near(w, "identifier")))

    return bound(F.transform(blocks(parts), reach), lambda others: F.flatten(F.transform(F.transform(
        F.transform(blocks(F.array_sort(weak)), reach), lambda block: around(block, others)), complete)))


def with_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` and ``linked``: arrays of spans ``(start, rank, end, kind)``, by start.

    ``base`` has assignments of a value of 12 or more characters to a
    password, secret, token or key; access key ids; and runs of 16 or more
    hexadecimal digits.  ``linked`` has weaker candidates: user names, short
    or unlabelled secrets and endpoints, only where their complement is near.
    A null or empty text has neither.  Columns ``base`` and ``linked`` of the
    input are replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    strong = [matches(whole, BASE["assign"], "assign", 0,
                      lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_VALUE)]
    strong += [matches(whole, BASE[kind], kind, rank) for rank, kind in ((1, "access"), (2, "hex"))]
    weak = [matches(whole, pattern, kind, 3 + rank) for rank, (kind, pattern) in enumerate(WEAK.items())]
    return (documents.withColumn("base", F.array_sort(F.concat(*strong)))
            .withColumn("linked", F.concat(*weak))
            .withColumn("linked", F.when(F.size("linked") == 0, F.col("linked"))
                        .otherwise(F.array_sort(linked(F.col("base"), F.col("linked"))))))


def described(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each span; overlapping spans share one mark.

    Spans are sorted by start.  Each block of them cuts its own stretch off the
    text, so that a place is not searched from the start of a long text each time.
    """
    def block_step(done: Column, block: Column) -> Column:
        end = F.greatest(done["at"], F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), F.lit(0)))
        own = F.substring(done["rest"], F.lit(1), (end - done["at"]).cast("int"))
        rest = F.substring(done["rest"], (end - done["at"] + 1).cast("int"), F.length(done["rest"]))

        def step(out: Column, span: Column) -> Column:
            gap = F.substring(out["own"], (out["at"] - done["at"] + 1).cast("int"), (span["start"] - out["at"]).cast("int"))
            return F.struct(F.greatest(out["at"], span["end"]).alias("at"), out["own"].alias("own"),
                            F.when(span["start"] < out["at"], out["out"])
                            .otherwise(F.concat(out["out"], gap, F.lit(mark))).alias("out"))

        start = F.struct(done["at"].alias("at"), own.alias("own"), F.lit("").alias("out"))
        return F.struct(end.alias("at"), rest.alias("rest"),
                        F.concat(done["out"], F.array(F.aggregate(block, start, step, lambda out: out["out"]))).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), text.alias("rest"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(blocks(spans), start, block_step, lambda done: F.concat(F.array_join(done["out"], ""), done["rest"]))


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of these, and all spans.

    One row per input row, in the order of no column in particular.  ``spans``
    lists base and linked spans by start as ``kind:start:end``; both it and the
    text behind ``base_sha256`` are empty for a text without secrets.  Repeated
    rows are reported as often; a null ``doc_id`` stays null.
    """
    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    return with_secrets(documents.select("doc_id", "text")).select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
        number("hex").alias("n_hex"), F.sha2(described(F.col("base")), 256).alias("base_sha256"),
        described(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret, linked parts included, replaced by a mark.

    All rows and columns stay; ``n_chars``, if there, is that of the new text.
    """
    spans = "spans"
    while spans in documents.columns:
        spans += "_"
    found = with_secrets(documents.select(F.struct("*").alias("row"), "text")).select(
        "row", F.array_sort(F.concat("base", "linked")).alias(spans)).select("row.*", spans)
    marked = found.withColumn("text", F.when(F.size(spans) > 0, redacted(F.col("text"), F.col(spans))).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        marked = marked.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast(documents.schema["n_chars"].dataType))
                                   .otherwise(F.col("n_chars")))
    return marked.drop(spans)
