"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

A text is a bag of five-word shingles.  BagMinHash signatures agree, register
by register, with a probability equal to the weighted Jaccard similarity of
two bags.  Texts that agree in all registers of some band are compared, and
the overlap of the bags themselves decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.selection import with_ids, without_ids
from paddock.llm.texts import WordHashes, mix, shingles
from paddock.sources.storage import materialized

SHINGLE_WORDS = 5
#: Bands of registers.  Two texts of similarity 0.8 share none with a chance of 5 in 100 million.
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Texts of one block, of which two are compared in one step.
BLOCK = 512


def bags(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, how often each occurs, and its text."""
    found, own = shingles(hashes, sizes, SHINGLE_WORDS)
    ends = np.cumsum(own)
    for start, end in zip((ends - own).tolist(), ends.tolist()):
        found[start:end].sort()
    text = np.repeat(np.arange(len(own)), own)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return found[at], np.diff(np.append(at, len(found))), text[at]


def bag_signatures(items: np.ndarray, counts: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures: per text and register, the earliest point of its items' processes.

    The weights 0 to infinity are cut into intervals [0, 1), [1, 2), [2, 4),
    [4, 8) and so on.  Every item has its own Poisson process on each, at a
    rate of the interval's width, and every point has a time, a register and
    a height; it counts for a text where the item's weight exceeds the
    height.  So equal weight gives equal points.  Points are drawn in the order
    of time, only as far as the registers of a text need them.
    """
    signature = np.full(texts * REGISTERS, np.inf)
    weight = np.bincount(text, counts, texts)
    parts, low = [(items, np.ones(len(items)), np.ones(len(items)), text)], 1
    while (more := counts > low).any():
        parts.append((mix(items[more] + np.uint64(low)), np.full(more.sum(), float(low)),
                      np.minimum(counts[more] - low, low).astype(float), text[more]))
        low *= 2
    seeds, rates, covered, owner = (np.concatenate(x) for x in zip(*parts))
    horizon = REGISTERS * (math.log(REGISTERS) + 5) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        mine = todo[owner]
        seed, rate, high, own = seeds[mine], rates[mine], covered[mine], owner[mine]
        time = np.zeros(len(seed))
        while len(seed):
            seed = seed + np.uint64(0x9E3779B97F4A7C15)
            drawn = mix(seed)
            time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate
            near = time < horizon[own]
            seed, rate, high, own, time = seed[near], rate[near], high[near], own[near], time[near]
            drawn = mix(drawn[near])
            register = ((drawn >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
            height = (drawn & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32 * rate
            counts_here = height < high
            np.minimum.at(signature, (own * REGISTERS + register)[counts_here], time[counts_here])
        todo &= np.isinf(signature.reshape(texts, REGISTERS)).any(axis=1)
        horizon = horizon * 2
    return signature.reshape(texts, REGISTERS).astype(np.float32).view(np.uint32)


def signed(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, a hash of its word sequence, and band keys.

    Texts without words have no band keys.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                hashes, sizes = known.of(texts, SHINGLE_WORDS)
                registers = bag_signatures(*bags(hashes, sizes), len(texts)).astype(np.uint64)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, k::ROWS])
                ends = np.cumsum(sizes).tolist()
                content = [xxhash.xxh128_digest(hashes[e - n:e].tobytes() if n else text)
                           for text, n, e in zip(texts, sizes.tolist(), ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(content, pa.binary()),
                     pa.array([k if n else None for k, n in zip(keys.view(np.int64), sizes)], pa.list_(pa.int64()))],
                    names=["doc_id", "content", "bands"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id bigint, content binary, bands array<bigint>")


def expanded_bags(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Bags of the ``wanted`` documents as sets: each occurrence of a shingle has its own hash."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                items, counts, text = bags(*known.of([t or "" for t in part.column(1).to_pylist()], SHINGLE_WORDS))
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                each = mix(np.repeat(items, counts) + nth.astype(np.uint64)).view(np.int64)
                ends = np.cumsum(np.bincount(text, counts, part.num_rows).astype(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(each))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "items"])

    return (with_ids(documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), wanted)
            .mapInArrow(expand, "doc_id bigint, items array<bigint>").distinct())


def overlaps(items: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of documents whose bags overlap enough."""
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(items.select(F.col("doc_id").alias("a"), F.col("items").alias("items_a")), "a")
            .join(items.select(F.col("doc_id").alias("b"), F.col("items").alias("items_b")), "b")
            .where(common >= similarity * (F.size("items_a") + F.size("items_b") - common))
            .select("a", "b").distinct())


def central_pairs(members: DataFrame) -> DataFrame:
    """Every member of a bucket with the one that has most company over all buckets."""
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    centres = members.join(company, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("company", -F.col("doc_id"))).alias("top"))
    return (members.join(centres.select("bucket", (-F.col("top.col2")).alias("b")), "bucket")
            .select(F.col("doc_id").alias("a"), "b").where("a != b").distinct())


def remaining_links(pairs: DataFrame, items: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links that the comparison with central members missed.

    Texts of one bucket have a central member ``b`` in common.  Those that
    aren't in its class are compared with all others that have this ``b``, block
    by block, so that no task holds a large bucket whole.  One link to each
    other class is enough.
    """
    named = classes.select("node", "component")
    members = pairs.select("b", F.col("a").alias("doc_id")).union(pairs.select("b", F.col("b").alias("doc_id")).distinct())
    classed = materialized(
        members.join(named.withColumnRenamed("component", "own"), F.col("doc_id") == F.col("node"), "left").drop("node")
        .join(named.withColumnRenamed("component", "central"), F.col("b") == F.col("node"), "left")
        .select("b", "doc_id", F.coalesce("own", "doc_id").alias("class"),
                (F.coalesce("own", "doc_id") != F.coalesce("central", "b")).alias("asks")))
    sizes = classed.groupBy("b").agg(F.ceil(F.count_if("asks") / BLOCK).alias("asking"), F.ceil(F.count("*") / BLOCK).alias("all")).where("asking > 0")
    spread = F.xxhash64("doc_id")
    rows = classed.join(sizes, "b")
    asking = rows.where("asks").select("b", "doc_id", "class", "asks", F.pmod(spread, F.col("asking")).alias("i"),
                                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("all") - 1)).alias("j"))
    asked = rows.select("b", "doc_id", "class", F.lit(False).alias("asks"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("asking") - 1)).alias("i"),
                        F.pmod(spread, F.col("all")).alias("j"))
    bins = 1 + rows.count() // BLOCK

    def compare(table: pa.Table) -> pa.Table:
        """Exact overlaps of each asking text with all that are asked in its cell."""
        table = table.sort_by([("b", "ascending"), ("i", "ascending"), ("j", "ascending")])
        cells = np.stack([table[c].to_numpy() for c in ("b", "i", "j")])
        doc, label, asks = (table[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "class", "asks"))
        bag = table["items"].combine_chunks()
        ends = bag.offsets.to_numpy()
        found, names = [], bag.values.to_numpy()
        cuts = np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(doc)]):
            own = np.unique(names[ends[start]:ends[end]], return_inverse=True)[1]
            at, size = ends[start:end] - ends[start], np.diff(ends[start:end + 1])
            held = np.zeros(len(own), bool)
            for u in np.flatnonzero(asks[start:end]):
                mine = own[at[u]:at[u] + size[u]]
                held[mine] = True
                common = np.add.reduceat(held[own], at, dtype=np.int64)
                held[mine] = False
                near = np.flatnonzero((common >= similarity * (size + size[u] - common)) & ~asks[start:end]
                                      & (label[start:end] != label[start + u]))
                near = near[np.unique(label[start + near], return_index=True)[1]]
                found += [(doc[start + u], doc[start + v]) for v in near]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return (asking.union(asked).join(items, "doc_id").withColumn("bin", F.pmod(F.xxhash64("b", "i", "j"), F.lit(bins)))
            .groupBy("bin").applyInArrow(compare, "a bigint, b bigint"))


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Class of near-duplicates of every document.

    Two texts are linked when the weighted Jaccard similarity of their bags of
    five-word shingles reaches ``similarity`` (0.8 or more); classes are the
    components of these links, named by their smallest ``doc_id``.  One row per
    input row: ``doc_id, class_id, copy_of``, where ``copy_of`` is the smallest
    ``doc_id`` with the same words in the same order.

    Case and punctuation don't count.  Texts of fewer than five words are one
    shingle.  Texts without words, null ones included, are alike only if
    equal.  A null ``doc_id`` stays null and gets the class of its text, which
    is null if no other document has that text.  Rows of one ``doc_id`` count as
    one document, alike to another if any of its texts is.  Other columns are
    not read.
    """
    if similarity < 0.8:
        raise ValueError("bands are laid out for similarities of 0.8 or more")
    all_signed = materialized(signed(documents))
    first = all_signed.groupBy("content").agg(F.min("doc_id").alias("copy_of"))
    copies = all_signed.select("doc_id", "content").join(first, "content").select("doc_id", "copy_of")
    texts = materialized(
        all_signed.where("bands is not null").join(first, "content").where("doc_id = copy_of")
        .dropDuplicates(["doc_id", "content"]).select("doc_id", "bands"))
    buckets = texts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialized(buckets.join(shared, "bucket"))
    items = materialized(expanded_bags(documents, members))

    pairs = materialized(central_pairs(members))
    links = materialized(overlaps(items, pairs, similarity))
    missed = remaining_links(pairs, items, connected_components(links), similarity)
    classes = connected_components(links.union(missed))
    return copies.join(classes, F.col("copy_of") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "copy_of").alias("class_id"), "copy_of")


def without_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class of near-duplicates, that of the smallest ``doc_id``, with all columns.

    Of rows that repeat both id and text one stays.  Documents without an id
    are compared among themselves only, and only for equal texts.
    """
    classes = near_duplicate_classes(documents, similarity)
    kept = without_ids(documents, classes.where("doc_id != class_id"))
    repeated = materialized(documents.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    several = documents.join(repeated, documents["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi")
    return without_ids(kept, repeated).union(
        without_ids(several, classes.where("doc_id != class_id")).dropDuplicates(["doc_id", "text"]))
