"""Benchmark passages in training documents, found through spaced seeds.

A seed hashes a few of eight successive words and ignores the rest, so a
passage is still found when words at the ignored places were replaced.  The
documents are read once and never shuffled: the benchmark's seeds go to them,
in blocks of a checked size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.selection import small_side

#: The word positions that count, of a span of eight.  With a seed at every word, some seed avoids the
#: replaced words of any leak, wherever they are: two of 10 to 13 words, or one of 8 or 9.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 3, 5, 6, 7), (1, 2, 3, 6, 7))
SPAN = 8
#: A leak repeats this many successive words of an item, or the whole of a shorter item,
WINDOW = 13
#: of which at least this share are equal.
SHARE = 0.8
#: Seeds of one block, about 50 bytes each when broadcast.
BLOCK_SEEDS = 500_000


def words(text: Column) -> Column:
    """Lower-cased words of a text: its runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seed(tokens: Column, at: Column, mask: int) -> Column:
    return F.xxhash64(F.lit(mask), *(F.get(tokens, at + k) for k in MASKS[mask]))


def seeds(table: DataFrame, starts: Column) -> DataFrame:
    """A row per seed for ``at`` in ``starts``, next to the row's columns."""
    return (table.withColumn("at", F.explode(starts))
            .withColumn("seed", F.explode(F.array(*(seed(F.col("tokens"), F.col("at"), m) for m in range(len(MASKS)))))))


def words_around(at: Column) -> tuple[Column, Column]:
    """The words that any window around a seed at ``at`` may hold, and the seed's place among them.

    A text may hold thousands of seeds; with all its words beside each of them
    a task would hold many times the text.
    """
    first = F.greatest(at - (WINDOW - SPAN), F.lit(0))
    return F.slice("tokens", first + 1, 2 * WINDOW - SPAN), at - first


def repeated_words() -> Column:
    """Most equal words of any window around a seed hit, as a share of the window."""
    length = F.least(F.lit(WINDOW), F.size("item_tokens"))
    first = F.greatest(F.lit(0), F.col("item_at") + SPAN - length)
    last = F.least(F.col("item_at"), F.size("item_tokens") - length)
    shift = F.col("near_at") - F.col("item_at")

    def equal(start: Column) -> Column:
        return F.size(F.filter(F.sequence(start, start + length - 1),
                               lambda k: F.get("near", k + shift) == F.get("item_tokens", k)))

    # positions before the document's first word match nothing
    safe = F.greatest(first, -shift)
    return F.when(safe <= last, F.array_max(F.transform(F.sequence(safe, F.greatest(safe, last)), equal)) / length)


def repeated_lines(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The short ``items`` (item_id, tokens) that are a whole line of a document."""
    lines = documents.select("doc_id", F.explode(F.transform(F.split("text", r"\R"), words)).alias("tokens")).where(F.size("tokens") < SPAN)
    few = F.broadcast(items) if items.count() <= BLOCK_SEEDS else items
    return lines.join(few, "tokens").select("doc_id", "item_id", F.lit(None).cast("int").alias("word"), F.lit(1.0).alias("share"))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that recur in documents.

    One row per document and item: ``doc_id, item_id, share, word`` with the
    share of equal words in the best window and the number of the document's
    word where the first such window's seed lies.  Case, punctuation and white
    space don't count.  Items of fewer than eight words occur in many a sentence,
    so they count only where they are a whole line of a document, without
    changes, and ``word`` is null then.  Items without words and null texts take
    no part.  Rows that share an id count as one document or item; a null id is
    an id like others.  Other columns are not read.
    """
    items = (benchmark.select("item_id", words(F.col("text")).alias("tokens"))
             .where(F.size("tokens") >= SPAN).distinct()
             .withColumn("item", F.xxhash64("item_id", "tokens")))
    last = F.size("tokens") - SPAN
    starts = F.sequence(F.lit(0), last)
    number = items.select(F.sum(F.size(starts) * len(MASKS))).first()[0] or 0
    blocks = max(1, math.ceil(number / BLOCK_SEEDS))

    texts = (documents.select("doc_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") >= SPAN))
    found = seeds(texts, F.sequence(F.lit(0), last))
    near, near_at = words_around(F.col("at"))
    leaks = None
    for block in range(blocks):
        own = items.where(F.pmod("item", F.lit(blocks)) == block)
        wanted = seeds(own, starts).select("item", F.col("at").alias("item_at"), "seed")
        hits = (found.join(F.broadcast(wanted), "seed")
                .select("doc_id", "item", "item_at", "at", near.alias("near"), near_at.alias("near_at"))
                .join(F.broadcast(own.select("item", "item_id", F.col("tokens").alias("item_tokens"))), "item")
                .select("doc_id", "item_id", F.col("at").alias("word"), repeated_words().alias("share"))
                .where(F.col("share") >= SHARE))
        leaks = hits if leaks is None else leaks.union(hits)
    short = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens").between(1, SPAN - 1)).distinct()
    if not short.isEmpty():
        leaks = leaks.union(repeated_lines(documents, short))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("word").alias("word"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns.

    Each row is judged by its own text, so rows with a null or repeated id don't share a fate.
    """
    own = F.xxhash64("text")
    leaks = small_side(benchmark_leaks(documents.select(own.alias("doc_id"), "text"), benchmark))
    return documents.join(leaks, own == leaks["chosen_id"], "left_anti")
