"""Spelling variants of words, through the nodes that they pass in two tries.

Every word runs through a trie from its start and through one from its end.
Two words differ by one character exactly if they pass the same pair of nodes,
one of each trie, with at most one character left out between the two.  So all
neighbours meet on pairs of node numbers, and no pair of nodes has more words
than the alphabet has letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import materialized

#: Letters that words are made of, as Latin-1: A to Z and the upper half.  All else becomes a space, A to Z lower case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Distinct words that a task counts before it hands them on.
TASK_WORDS = 1_000_000


def slipped(word: bytes, number: int) -> bytes:
    """``word`` without the letter that ``number`` points at."""
    at = number % len(word)
    return word[:at] + word[at + 1:]


def count_words(documents: DataFrame, slip_every: int | None = None) -> DataFrame:
    """``word, n``: every run of letters in the texts and how often it occurs.

    With ``slip_every`` one letter is left out of about one in so many runs, as a
    checksum of id and run tells.
    """

    def table(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()),
                                           pa.array(seen.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                runs = text.encode("latin-1", "replace").translate(LETTERS).split()
                seen.update(runs)
                if slip_every:
                    start, slips = crc32(f"{doc_id}:".encode()), {}
                    for run in set(runs):
                        check = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                        if check % slip_every == 0:
                            slips[run] = slipped(run, check)
                    for run in filter(slips.__contains__, runs) if slips else ():
                        seen[run] -= 1
                        seen[slips[run]] += 1
                if len(seen) > TASK_WORDS:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    return (documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("text").cast("string"))
            .where("text is not null").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def shared_start(a: str, b: str) -> int:
    """Number of characters that two words begin with alike."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def trie_nodes(words: DataFrame, key: Column) -> DataFrame:
    """``id, nodes``: the numbers of the trie nodes that ``key`` passes, the root first.

    The words are sorted over all tasks, so that a node's words are neighbours
    and each task numbers its own nodes in one pass.  A node whose words reach
    over the border of a task is named by that border and its depth instead;
    the first and last word of each task tell which these are.
    """
    ordered = materialized(words.select("id", key.alias("key")).orderBy("key").withColumn("task", F.spark_partition_id()))
    borders = sorted(tuple(r) for r in ordered.groupBy("task").agg(F.min("key"), F.max("key")).collect())
    place = {task: k for k, (task, _, _) in enumerate(borders)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[int] = []
        last, made, k = "", 0, -1
        for batch in batches:
            found = []
            for word, task in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if k != place[task]:  # the nodes that the task before hands on
                    k, last = place[task], ""
                    nodes, following = [0], borders[k + 1][1] if k + 1 < len(borders) else ""
                    for depth in range(1, shared_start(word, borders[k - 1][2]) + 1 if k else 1):
                        first = k - 1
                        while first and borders[first - 1][2].startswith(word[:depth]):
                            first -= 1
                        nodes.append(-(first << 32 | depth))
                    last = word[:len(nodes) - 1]
                del nodes[shared_start(word, last) + 1:]
                onward = shared_start(word, following)
                for depth in range(len(nodes), len(word) + 1):
                    made += 1
                    nodes.append(-(k << 32 | depth) if depth <= onward else k << 40 | made)
                last = word
                found.append(nodes.copy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "nodes"])

    return ordered.mapInArrow(number, "id bigint, nodes array<bigint>")


def nearest_words(words: DataFrame) -> DataFrame:
    """``id, n_near, best``: how many words differ by one character, and the most frequent of them.

    ``words`` has ``id, word, n`` with ids in the order of the words; ``best`` is a
    struct ``(less, id)`` of the negated frequency and the id.
    """
    forward = trie_nodes(words, F.col("word")).withColumnRenamed("nodes", "heads")
    backward = trie_nodes(words, F.reverse("word")).withColumnRenamed("nodes", "tails")
    size = F.size("heads") - 1
    # how a word passes a pair of nodes: 0 without a gap, 1 with a gap of one letter, 2 with the first of equal letters
    letters = F.split("word", "")
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.get("heads", i).alias("head"), F.get("tails", size - i).alias("tail"), F.lit(0).alias("gap")))
    gaps = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.get("heads", i).alias("head"), F.get("tails", size - i - 1).alias("tail"),
        F.when((i > 0) & (F.get(letters, i) == F.get(letters, i - 1)), 1).otherwise(2).alias("gap")))
    passed = (words.join(forward, "id").join(backward, "id")
              .select("id", (-F.col("n")).alias("less"), F.explode(F.concat(whole, gaps)).alias("at"))
              .select("at.head", "at.tail", F.struct("less", "id", "at.gap").alias("word")))
    met = passed.groupBy("head", "tail").agg(F.collect_list("word").alias("words")).where(F.size("words") > 1)

    def company(one: Column) -> Column:
        """The others at the same pair of nodes that are one character away; one met at several pairs counts once."""
        return F.filter("words", lambda w: (w["id"] != one["id"]) & (w["gap"] + one["gap"] >= 2))

    return (met.select(F.explode(F.transform("words", lambda w: F.struct(w["id"].alias("id"), company(w).alias("near")))).alias("w"))
            .where(F.size("w.near") > 0)
            .groupBy("w.id").agg(F.sum(F.size("w.near")).alias("n_near"),
                                 F.min(F.array_min(F.transform("w.near", lambda w: F.struct(w["less"], w["id"])))).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id, root`` for links ``id, form`` that never form a ring: where each ends when followed on.

    Every pass doubles how far the links reach.
    """
    reach = materialized(forms.select("id", F.col("form").alias("root")))
    while True:
        onward = reach.select(F.col("id").alias("root"), F.col("root").alias("next"))
        further = materialized(reach.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reach = further.select("id", "root")
        if further.where("moved").isEmpty():
            return reach


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """The usual form of every word, from ``word, n``, distinct words and their frequencies.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced character.  The ``form`` of a word is its most frequent near word, the
    first in code-point order of equals, if that is at least ``dominance`` (2 or
    more) times as frequent; else null.  One row per word: ``word, form, root, n,
    n_near, form_n``, where ``root`` is where following the forms ends, the word
    itself if it has none.  Null and empty words are left out.
    """
    if dominance < 2:
        raise ValueError("forms could lead in a circle")
    ordered = materialized(words.select("word", F.col("n").cast("bigint").alias("n")).where("word != ''").orderBy("word")
                           .withColumn("id", F.monotonically_increasing_id()))
    near = materialized(ordered.join(nearest_words(ordered), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(-F.col("best.less") >= dominance * F.col("n"), F.col("best")).alias("best")))
    forms = near.where("best is not null").select("id", F.col("best.id").alias("form"))
    named = ordered.select("id", "word")
    return (near.join(last_forms(forms), "id", "left")
            .join(named.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root", "left")
            .join(named.select(F.col("id").alias("form_id"), F.col("word").alias("form")), F.col("best.id") == F.col("form_id"), "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", (-F.col("best.less")).alias("form_n")))


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, slip_every: int | None = None) -> DataFrame:
    """Variants among the words of all texts, as :func:`group_variants` has them.

    Words are runs of Latin letters with A to Z in lower case, of ``least_letters``
    or more that occur ``least_count`` times or more.  With ``slip_every`` about one
    word in so many loses a letter first, always the same ones, which shows on
    clean texts how well misspellings are led back.  Null texts have no words;
    repeated rows count as often; a null ``doc_id`` is like an empty one.  Other
    columns are not read.
    """
    counted = count_words(documents, slip_every)
    return group_variants(counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
