"""Collocations: ranks compared with a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from paddock.llm.collocations import collocations, frequent_phrases, shard_automata


def expected(rows, least, top):
    phrases, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                phrases[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in phrases.items():
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not any(
                    len(q) > len(p) and b >= least and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in f.items()):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, rank, p.decode(), -a, l, r, sizes[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return found


def texts(seed, words, number):
    """Made-up texts of few different words, so that phrases recur."""
    rng = random.Random(seed)
    gaps = [" ", " ", " ", " ", "\t", ", ", ".", "\n", " \x0b", "\xa0", "\xff "]
    return [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None]))
            for _ in range(number)]


def test_ranks_equal_those_of_a_plain_count(spark):
    rows = texts(1, ["New", "new", "York", "çity", "Çity", "a", "is", "日本"], 60)
    rows += [(None, "en"), ("", "fr"), ("...", "fr"), rows[0], rows[0], ("very long " * 3000, "en")]
    documents = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "text string, lang string, phrase int").repartition(5)
    for top in (2000, 7):
        assert set(map(tuple, collocations(documents, least_count=4, top=top).collect())) == expected(rows, 4, top)


def test_counts_do_not_depend_on_the_cuts(spark):
    documents = spark.createDataFrame(texts(2, ["a", "b", "c", "ö"], 80), "text string, lang string").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text").repartition(3)

    def counted(ranges, **bounds):
        automata = shard_automata(documents, ranges, bounds.get("task_words", 1000))
        found = Counter()
        for r in frequent_phrases(automata, ranges, 3, bounds.get("union_paths", 1000)).collect():
            found[r.lang, r.phrase] += r.n
        return found

    whole = counted(1)
    assert len(whole) > 100
    assert counted(7, task_words=50, union_paths=20) == counted(30) == whole


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations(spark.createDataFrame([(None, "en"), ("", None)], "text string, lang string")).collect() == []
