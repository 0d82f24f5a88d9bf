"""Pack documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths.  So the packing is planned on that histogram,
whatever the size of the corpus, and every piece then finds its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tokens import read_vocabulary, text_encoder
from paddock.sources.storage import materialized

#: Id that ends every document.
END_ID = 1

#: Text that is encoded at once: the more, the more words it repeats.
ENCODED_BYTES = 4_000_000

PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "task int, task_rank bigint")
PLACED = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "sequence_id bigint, offset bigint")


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Token pieces of every text, numbered per task among those of their length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = text_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], "<u4").tobytes()
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64()),
                            ("task", pa.int32()), ("task_rank", pa.int64())])
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // ENCODED_BYTES)) + 1
            for at, end_at in pairwise([0, *cuts.tolist(), batch.num_rows]):
                part, rows = batch.slice(at, end_at - at), []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(own),
                                     task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(cut, PIECES))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in few sequences.

    Pieces above a third of the capacity fit at most twice.  The longest
    takes the longest partner that fits, and so on down; the rest go, longest
    first, to the smallest gap that holds them, and open new sequences when
    none does.  Returns runs (length, first rank, number, first sequence,
    offset): consecutive ranks lie in consecutive sequences at one offset.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    placed: Counter = Counter()
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, number)
    sizes: list[int] = []  # the gaps that some sequence has, ascending
    sequences = 0

    def put(length: int, number: int, first: int, offset: int) -> None:
        runs.append((length, placed[length], number, first, offset))
        placed[length] += number

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = large[:bisect_left(large, capacity - longest + 1)]
        if fits and fits[-1] == longest and left[longest] == 1:
            fits.pop()
        partner = fits[-1] if fits else 0
        number = left[longest] // 2 if partner == longest else min(left[longest], left.get(partner, left[longest]))
        for length, offset in ((longest, 0), (partner, longest)):
            if length:
                put(length, number, sequences, offset)
                left[length] -= number
        leave(capacity - longest - partner, sequences, number)
        sequences += number
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        rest = left[length]
        while rest:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(k)
            else:
                gap, first = capacity, sequences
                number = max(1, rest // (capacity // length))
                sequences += number
            each = min(gap // length, rest)
            full = min(number, rest // each)
            for i in range(each):
                put(length, full, first, capacity - gap + i * length)
            leave(gap - each * length, first, full)
            leave(gap, first + full, number - full)
            rest -= each * full
    return runs


def pack_documents(documents: DataFrame, capacity: int = 4096,
                   vocabulary_path: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity``.

    Every document ends with id 1.  Only documents longer than a sequence are
    cut.  One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A null text counts as empty and so gives a piece
    of one id; repeated rows and rows with a null ``doc_id`` are packed like
    any other; an empty table gives no rows.  Other columns are not read.
    """
    pieces = materialized(cut_documents(documents, read_vocabulary(vocabulary_path), capacity))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("number"))
    counts = {r["length"]: r["n"] for r in  # at most one row per length
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task",
                             F.coalesce(F.sum("number").over(before), F.lit(0)).alias("first_rank"))
    ranked = pieces.join(starts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_rank") + F.col("task_rank")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = int(runs[:, 1].max(initial=0) + runs[:, 2].max(initial=0)) + 1
        keys = runs[:, 0] * width + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            run = runs[np.searchsorted(keys, length * width + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, PLACED)
