"""Phrases whose words occur together more often than apart.

Phrases are counted with weighted acyclic automata.  Each task reads its texts
into an automaton whose paths are the word sequences in sorted order and whose
last arcs weigh how often each occurs; how often a phrase occurs is the weight
of all paths that begin with it.  Automata are cut by ranges of their first two
words, the cuts of one range from all tasks are united and their weights added
up, and only frequent phrases leave the union.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.texts import mix
from paddock.sources.storage import materialized

#: Characters that end a piece of text; no phrase passes them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A byte that no UTF-8 text has, in place of all breaks.
BREAK = b"\xff"
PIECES = bytes(0xFF if c in BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words that a task gathers in one automaton, and paths that are united in one step.
TASK_WORDS, UNION_PATHS = 2_000_000, 4_000_000
#: Characters of text for each range of the union.
RANGE_CHARS = 20_000_000

class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes | str) -> int:
        self[word] = number = len(self)
        return number


def sorted_order(paths: np.ndarray) -> np.ndarray:
    """What brings paths in order."""
    base = int(paths.max(initial=0)) + 1
    if base ** 3 < 2 ** 63:  # a path fits in one number, which is faster to sort
        return np.argsort((paths[0] * base + paths[1]) * base + paths[2])
    return np.lexsort(paths[::-1])


def merged(paths: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paths, a column for each, in sorted order and once each, with their weights added up."""
    order = sorted_order(paths)
    paths, weight = paths[:, order], weight[order]
    starts = changes(paths)
    return paths[:, starts], np.add.reduceat(weight, starts) if len(starts) else weight


def changes(columns: np.ndarray) -> np.ndarray:
    """Where a column differs from the one before."""
    new = np.ones(columns.shape[1], bool)
    new[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return np.flatnonzero(new)


def packed(paths: np.ndarray, weight: np.ndarray, words: list[bytes]) -> tuple[bytes, bytes]:
    """The automaton of sorted ``paths``: its words in order, and its arcs.

    Each level has the labels of its arcs and how many arcs follow each; the last
    one has the weights.  All are small numbers, so that their bytes of one rank
    stand together, most of them 0.
    """
    used, labels = np.unique(paths, return_inverse=True)
    first, second, third = labels.reshape(paths.shape)
    pairs = changes(paths[:2])
    starts = np.flatnonzero(np.diff(first[pairs], prepend=-1))
    levels = [first[pairs][starts], np.diff(np.append(starts, len(pairs))), second[pairs], np.diff(np.append(pairs, len(third))), third, weight]
    numbers = np.concatenate([[len(starts), len(pairs), len(third)], *levels]).astype("<u4")
    return (zstandard.compress(b"\n".join(words[k] for k in used.tolist()), 1),
            zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1))


def unpacked(words: bytes, arcs: bytes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words, paths and weights of an automaton."""
    numbers = np.frombuffer(zstandard.decompress(arcs), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    n, m, k = numbers[:3].tolist()
    first, firsts, second, seconds, third, weight = np.split(numbers[3:], np.cumsum([n, n, m, m, k]))
    paths = np.stack([np.repeat(np.repeat(first, firsts), seconds), np.repeat(second, seconds), third])
    return zstandard.decompress(words).decode("utf-8", "replace").split("\n"), paths, weight


def word_paths(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paths of a text, given as word numbers with 0 for each break, and their weights.

    Every word is a path by itself, and one with the two words after it, as far
    as its piece goes.
    """
    ids = np.concatenate([ids, [0, 0]])
    first, second, third = ids[:-2], ids[1:-1], ids[2:]
    pairs = (first > 0) & (second > 0)
    number = np.bincount(first)
    single = np.flatnonzero(number[1:]) + 1
    none = np.zeros(len(single), np.int64)
    longer = merged(np.stack([first, second, third])[:, pairs], np.ones(pairs.sum(), np.int64))
    return merged(np.concatenate([np.stack([single, none, none]), longer[0]], axis=1), np.concatenate([number[single], longer[1]]))


def shard_automata(documents: DataFrame, ranges: int, task_words: int = TASK_WORDS) -> DataFrame:
    """The texts of each task as automata, one for each language and range of first words."""

    def build(seen: dict[str, list[np.ndarray]], known: Numbers) -> Iterator[pa.RecordBatch]:
        words = [b"", *sorted(known.keys() - {BREAK})]
        rank = np.zeros(len(words), np.int64)
        rank[[known[w] for w in words[1:]]] = np.arange(1, len(words))
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        rows = []
        for lang, ids in seen.items():
            paths, weight = word_paths(rank[np.concatenate(ids)])
            spread = mix(hashes[paths[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[paths[1]])
            part = ((spread >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.uint16 if ranges < 65536 else np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.append(0, np.cumsum(np.bincount(part, minlength=ranges)))
            rows += [(k, lang, *packed(paths[:, order[a:b]], weight[order[a:b]], words))
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        for at in range(0, len(rows), 500):
            kinds = [pa.int32(), pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at:at + 500]), kinds)],
                                             names=["range", "lang", "words", "arcs"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Numbers({BREAK: 0})
        seen, number = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = (text.translate(PIECES).replace(BREAK, b" \xff ") + b" \xff").split()
                seen[lang].append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                number += len(words)
                if number >= task_words:
                    yield from build(seen, known)
                    known, number = Numbers({BREAK: 0}), 0
                    seen.clear()
        yield from build(seen, known)

    return documents.mapInArrow(read, "range int, lang string, words binary, arcs binary")


def frequent_phrases(automata: DataFrame, ranges: int, least_count: int, union_paths: int = UNION_PATHS) -> DataFrame:
    """``lang, phrase, n`` for phrases of up to three words; per range also the number of all words, as a null phrase."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Numbers({"": 0})
        parts, size = defaultdict(list), 0

        def fold() -> int:
            for lang, own in parts.items():
                own[:] = [merged(np.concatenate([p for p, _ in own], axis=1), np.concatenate([w for _, w in own]))]
            return sum(len(own[0][1]) for own in parts.values())

        limit = union_paths
        for batch in batches:
            for lang, words, arcs in zip(*(c.to_pylist() for c in batch.columns)):
                words, paths, weight = unpacked(words, arcs)
                names = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                parts[lang].append((names[paths], weight))
                size += len(weight)
                if size > limit:
                    size = fold()
                    limit = max(union_paths, 2 * size)
        fold()
        text = np.array(list(known), object)
        for lang, [(paths, weight)] in parts.items():
            single = paths[1] == 0
            found: list[tuple[str | None, int]] = [(None, int(weight[single].sum()))]
            pairs = changes(paths[:2])
            # the weight of all paths through a state is that of the range which it begins
            for columns, number in ((paths[:2, pairs], np.add.reduceat(weight, pairs)),
                                    (paths[:, paths[2] > 0], weight[paths[2] > 0])):
                often = number >= least_count
                found += zip((" ".join(filter(None, p)) for p in zip(*(text[c] for c in columns[:, often]))), number[often].tolist())
            phrase, number = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase)), pa.array(phrase, pa.string()), pa.array(number, pa.int64())],
                                             names=["lang", "phrase", "n"])

    return automata.repartitionById(ranges, "range").select("lang", "words", "arcs").mapInArrow(
        unite, "lang string, phrase string, n bigint")


def collocations(documents: DataFrame, least_count: int = 10, top: int = 2000, most_inside: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by how much their parts belong together.

    A phrase that occurs ``a`` times and can be cut in parts that occur ``l`` and
    ``r`` times scores a * a / (l * r) in millionths, rounded down, at its
    lowest-scoring cut, the first of equals.  Phrases that occur less than
    ``least_count`` times are left out, and so are those of which ``most_inside`` per
    cent or more lie in one longer phrase that is frequent enough.

    Words are set apart by spaces and tabs, with A to Z in lower case; no phrase
    passes a line break or one of ``.,;:!?``.  One row per phrase: ``lang, rank,
    phrase, a, l, r, n, score``, where ``n`` is the number of all words of the
    language.  Equal scores rank by ``a``, then by phrase.  A null ``lang`` counts
    as "und"; null texts have no words; repeated rows count as often.  Other
    columns are not read.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")).where("text is not null")
    ranges = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_CHARS
    counts = materialized(frequent_phrases(shard_automata(texts, ranges), ranges, least_count))
    sizes = counts.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.where("phrase is not null")
    words = F.size(F.split("phrase", " "))
    wanted = phrases.withColumn("words", words).where("words > 1").withColumnRenamed("n", "a")

    cuts = wanted.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("right"))
    parts = (cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
             .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    big = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", big["a"] * big["a"] * F.lit(1_000_000).cast("decimal(7,0)"), big["l"] * big["r"])
    lowest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    longer = (wanted.where("words = 3").select("lang", "a", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    own = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (100 * F.col("inside") < most_inside * F.col("a")))
    ranked = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (own.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))
