"""Decontamination against a comparison of every window with every other."""

import random
import re
from itertools import combinations

from paddock.llm import decontamination
from paddock.llm.decontamination import benchmark_leaks, without_leaks


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def leaks(doc, item):
    """Whether some window of the item has 11 of 13 equal words, and eight of them hold a seed."""
    n = min(13, len(item))
    for i in range(len(item) - n + 1):
        for d in range(len(doc) - n + 1):
            if sum(a == b for a, b in zip(item[i:i + n], doc[d:d + n])) >= 0.8 * n:
                return True
    return False


def corpus(rng):
    vocabulary = [f"w{i}" for i in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(8, 50)) for _ in range(30)]
    docs = []
    for k in range(200):
        doc = rng.choices(vocabulary, k=rng.randint(0, 120))
        if k % 3 == 0:
            part = list(rng.choice(items))
            for at in range(rng.randint(0, 6), len(part), 15):
                part[at] = "replaced"
            place = rng.randint(0, len(doc))
            doc[place:place] = part
        elif k % 3 == 1:
            part = rng.choice(items)
            doc += part[:len(part) // 8]
        docs.append(doc)
    return items, docs


def test_finds_passages_with_replaced_words(spark, monkeypatch):
    items, docs = corpus(random.Random(2))
    documents = spark.createDataFrame([(i, ", ".join(d).upper()) for i, d in enumerate(docs)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if leaks(doc, item)}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()}
    assert found <= want and len(found) >= 0.98 * len(want) and len(want) > 60
    monkeypatch.setattr(decontamination, "BLOCK_SEEDS", 50)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()} == found


def test_finds_leaks_wherever_words_were_replaced(spark):
    items, docs = [], []
    for size, replaced in ((8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (13, 2)):
        item = [f"n{size}w{i}" for i in range(size)]
        items.append((size, " ".join(item)))
        for places in combinations(range(size), replaced):
            docs.append((len(docs), " ".join(["before", *("other" if i in places else w for i, w in enumerate(item)), "after"]), size))
    documents = spark.createDataFrame(docs, "doc_id int, text string, size int")
    found = benchmark_leaks(documents, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, size) for d, _, size in docs}


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame(
        [(1, passage, "a"), (1, passage, "a"), (None, passage, "b"), (2, None, "c"), (3, "", None), (4, "short", "d"),
         (5, "x " * 30_000 + passage, "e")], "doc_id int, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(7, passage, 1), (7, passage, 2), (None, passage, 3), (8, "too short", 4), (9, None, 5)],
        "item_id int, text string, doc_id int")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()}
    assert found == {(d, i) for d in (1, None, 5) for i in (7, None)}
    kept = without_leaks(documents, benchmark)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4}
    assert benchmark_leaks(documents.limit(0), benchmark).count() == 0
    assert benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_items_are_whole_lines(spark):
    benchmark = spark.createDataFrame([(1, "Name the capital of France!"), (2, "Paris"), (3, ""), (4, None), (None, "So long")], "item_id int, text string")
    texts = ["Intro\nname  the capital: of france\r\nmore", "Name the capital of France and Spain", "I like Paris.", "\nParis.", "", None, "so\nlong", "So long"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()} == {(0, 1), (3, 2), (7, None)}


def test_long_text_full_of_leaks_needs_little_memory(spark):
    item = " ".join(f"w{i}" for i in range(40))
    documents = spark.createDataFrame([(1, f"{item} " * 200)], "doc_id int, text string")
    found = benchmark_leaks(documents, spark.createDataFrame([(5, item)], "item_id int, text string")).collect()
    assert [(r.doc_id, r.item_id, r.share, r.word) for r in found] == [(1, 5, 1.0, 0)]
