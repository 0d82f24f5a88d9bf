"""Language of web pages, from their text and what surrounds it.

Four kinds of evidence are multiplied: how likely each language is to produce
the text's letters, how often pages of a language declare the language that
the markup declares, and what the other pages of the host and of its address
suffix are written in.  The last three are counted over all pages, each page
by what its text alone suggests.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.web_pages import article_text, host_of
from paddock.sources.storage import materialized

#: Labelled texts of each language that the letter model is fitted to at most, those of the lowest id hashes.
SAMPLE_ROWS = 5_000
#: Slots that letter triples are hashed to.
SLOTS = 1 << 14
#: Successive triples of one text depend on each other, so that each counts less than a full observation.
TEMPER = 0.1
#: Pages that a prior of the next wider level weighs as much as.
PRIOR_PAGES = 5.0

LETTERS = re.compile(r"[^\W\d_]+")
DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]+)", re.IGNORECASE)


def triples(text: str) -> np.ndarray:
    """Slots of all triples of successive letters; words are set apart by one space."""
    letters = np.frombuffer(f" {' '.join(LETTERS.findall(text.lower()))} ".encode("utf-32-le", "replace"), np.uint32)
    return (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B)
            ^ letters[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(18)


def letter_model(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages of labelled documents, and the log-probability of each slot in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen.setdefault(lang, np.zeros(SLOTS, np.int64))
                seen[lang] += np.bincount(triples(text), minlength=SLOTS)
        for lang, counts in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * SLOTS), pa.array(np.arange(SLOTS)), pa.array(counts)],
                                             names=["lang", "slot", "n"])

    named = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    # the sample is chosen on ids alone, and each language has examples, however rare it is
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = materialized(named.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_rows)
                          .select("doc_id", "lang").distinct())
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    table = np.ones((len(languages), SLOTS))
    same = named["doc_id"].eqNullSafe(chosen["doc_id"]) & (named["lang"] == chosen["lang"])
    counted = (named.join(chosen, same, "left_semi")
               .select("lang", "text").mapInArrow(count, "lang string, slot bigint, n bigint")
               .where("n > 0").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    row = {lang: k for k, lang in enumerate(languages)}
    np.add.at(table, ([row[x] for x in counted["lang"].to_pylist()], counted["slot"].to_numpy()), counted["n"].to_numpy())
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def shares(parts: list[Column], wider: list[Column]) -> Column:
    """Smoothed shares of the summed ``parts``, drawn towards those of the ``wider`` level."""
    total = sum(parts[1:], parts[0]) + PRIOR_PAGES
    return F.array(*((p + PRIOR_PAGES * w) / total for p, w in zip(parts, wider)))


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Most probable language of every page.

    ``documents`` teaches the languages by its columns ``text`` and ``lang``.  One
    row per page: ``page_id, url, language, probability, text_language,
    declared``, where ``text_language`` goes by the text alone and ``declared`` is
    what the markup says, if anything.  A page without text gets what its
    markup, host and suffix suggest, and a null ``text_language``.  Equal
    probabilities go to the first language by name.  Pages without an address
    count as one host; without labelled documents all languages are null.
    """
    languages, table = letter_model(documents)
    n = len(languages)
    if not n:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_language"), F.lit(None).cast("string").alias("declared"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely, declared = [], []
            for html in batch.column(3).to_pylist():
                found = DECLARED.search(html or "")
                declared.append(found and found[1].lower())
                text = article_text(html, None, None)
                score = TEMPER * table[:, triples(text)].sum(axis=1, dtype=float) if LETTERS.search(text) else np.zeros(n)
                likely.append(score - score.max() if score.any() else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(declared, pa.string()),
                                              pa.array(likely, pa.list_(pa.float64()))],
                                             names=["page_id", "url", "host", "declared", "likely"])

    read_pages = materialized(
        pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), host_of(F.col("url")).alias("host"),
                     F.col("html").cast("string"))
        .mapInArrow(read, "page_id bigint, url string, host string, declared string, likely array<double>")
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("claim", F.when(F.col("declared").isNull(), "none").when(F.col("declared").isin(languages), F.col("declared"))
                    .otherwise("other")))

    weights = F.transform("likely", F.exp)
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    alone = read_pages.where("likely is not null").select("host", "suffix", "claim", F.transform(weights, lambda w: w / total).alias("by_text"))
    sums = [F.sum(F.col("by_text")[k]).alias(f"n{k}") for k in range(n)]
    by_host = alone.groupBy("host", "suffix").agg(*sums)
    again = [F.sum(f"n{k}").alias(f"s{k}") for k in range(n)]
    by_suffix = by_host.groupBy("suffix").agg(*again)
    everything = by_suffix.agg(*(F.sum(f"s{k}") for k in range(n))).first()
    whole = np.array([x or 0.0 for x in everything]) + 1
    overall = [F.lit(float(x)) for x in whole / whole.sum()]

    # how often pages of each language make each claim: a table of languages by claims
    claims = {name: np.zeros(n) for name in [*languages, "none", "other"]}
    for row in alone.groupBy("claim").agg(*sums).collect():
        claims[row["claim"]] += np.array(row[1:])
    of_language = sum(claims.values()) + PRIOR_PAGES
    claim_logs = F.create_map(*(F.lit(x) for name, counts in claims.items() for x in (
        name, F.array(*(F.lit(float(v)) for v in np.log((counts + PRIOR_PAGES / len(claims)) / of_language))))))

    suffixes = by_suffix.select("suffix", shares([F.col(f"s{k}") for k in range(n)], overall).alias("suffix_prior"))
    hosts = by_host.join(suffixes, "suffix").select(
        "host", shares([F.col(f"n{k}") for k in range(n)], [F.col("suffix_prior")[k] for k in range(n)]).alias("host_prior"))
    prior = F.coalesce("host_prior", "suffix_prior", F.array(*overall))
    scores = F.zip_with(F.zip_with(F.coalesce("likely", F.array_repeat(F.lit(0.0), n)), claim_logs[F.col("claim")], lambda a, b: a + b),
                        prior, lambda a, p: a + F.log(p))
    names = F.array(*map(F.lit, languages))

    def best(values: Column) -> Column:
        return F.when(values.isNotNull(), F.element_at(names, F.array_position(values, F.array_max(values)).cast("int")))

    top = F.array_max("scores")
    return (read_pages.join(hosts, "host", "left").join(suffixes, "suffix", "left").withColumn("scores", scores)
            .select("page_id", "url", best(F.col("scores")).alias("language"),
                    (1 / F.aggregate(F.transform("scores", lambda s: F.exp(s - top)), F.lit(0.0), lambda a, b: a + b)).alias("probability"),
                    best(F.col("likely")).alias("text_language"), "declared"))
