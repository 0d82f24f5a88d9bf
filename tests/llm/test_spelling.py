"""Spelling variants: all neighbours of each word, compared with trying every change."""

import random
from collections import Counter
from zlib import crc32

import pytest

from paddock.llm.spelling import group_variants, spelling_variants


def expected(counts):
    """The result for words and their frequencies, by trying all changes of one character."""
    letters = {c for w in counts for c in w}

    def changed(w):
        return ({w[:i] + w[i + 1:] for i in range(len(w))} | {w[:i] + c + w[i + k:] for k in (0, 1)
                                                              for i in range(len(w) + 1 - k) for c in letters}) - {w}

    near = {w: changed(w) & counts.keys() for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("seed,longest,size", [(1, 5, 60), (2, 9, 400), (3, 3, 40)])
def test_all_neighbours_are_found(spark, seed, longest, size):
    rng = random.Random(seed)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, longest))): rng.choice([1, 2, 4, 9, 9, 30]) for _ in range(size)}
    counts |= {"a" * 300: 4, "a" * 301: 9, "a" * 302: 18}
    words = spark.createDataFrame([*counts.items(), ("", 5), (None, 5)], "word string, n int")
    assert sorted(map(tuple, group_variants(words).collect()), key=str) == sorted(expected(counts), key=str)


def test_words_of_texts(spark):
    # made-up texts: a null one, an empty one, repeated rows, a column whose name the operator uses itself
    texts = ["Spelling spelling SPELLING speling Élan", "Spelling spelling SPELLING speling Élan", None, "",
             "naïveté naïvete naïveté_naïveté 中文字符字符 spelling×s", "Straße strasse straße" * 3]
    rows = [(None if k == 1 else k, text, "x") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, word string")

    def count(every):
        found = Counter()
        for doc_id, text, _ in rows:
            run = ""
            for c in (text or "") + " ":
                if "a" <= c.lower() <= "z" and c.isascii() or "À" <= c <= "ÿ":
                    run += c.lower() if c.isascii() else c
                elif run:
                    check = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
                    at = check % len(run)
                    found[run[:at] + run[at + 1:] if every and check % every == 0 else run] += 1
                    run = ""
        return {w: n for w, n in found.items() if len(w) >= 5 and n >= 2}

    for every in (None, 2):
        got = spelling_variants(documents, least_count=2, slip_every=every).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected(count(every)), key=str)
    assert spelling_variants(documents.limit(0)).collect() == []


def test_weak_dominance_is_refused(spark):
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame([("a", 1)], "word string, n int"), dominance=1)
