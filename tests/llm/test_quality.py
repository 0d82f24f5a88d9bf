"""Quality rules: measures compared with a plain count, and verdicts that no order of the rules changes."""

import random
import re

from pyspark.sql import functions as F

from paddock.llm.quality import best_order, good_documents, passes, quality_report, rules, words


def measures(text):
    found = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    twice = {i for i, w in enumerate(windows) if windows.count(w) > 1}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^ \t-\r]", line):
            repeated += line in seen
            seen.add(line)
    again = sum(any(i - k in twice for k in range(8)) for i in range(len(found)))
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, again,
            len(found) < 20 or 100 * again > 30 * len(found))


def texts():
    """Made-up texts of few different words, so that windows and lines repeat; and odd ones."""
    rng = random.Random(4)
    some = ["".join(rng.choice(["ab", "c", "é#", "<b"]) + rng.choice([" ", " ", "\n", "\t", "\x0b ", "\xa0"]) for _ in range(rng.randint(0, 60)))
            for _ in range(80)]
    prose = " ".join(f"plain{k} words" for k in range(60))
    return [*some, None, "", " \n\t ", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30_000, "long" * 20_000, prose, prose,
            prose.upper(), "\n".join(f"- item {k} of the list" for k in range(20)), "wait...\n" + prose]


def test_measures(spark):
    rows = [(k if k % 7 else None, t, "x") for k, t in enumerate(texts()) if t != "x " * 30_000]
    documents = spark.createDataFrame(rows, "doc_id int, text string, n_words string")
    found = quality_report(documents).collect()
    assert sorted(((r[0], *r[1:7]) for r in found), key=str) == sorted(((k, *measures(t)) for k, t, _ in rows), key=str)
    assert not any(r.kept and r.base_failed for r in found)
    assert quality_report(documents.limit(0)).collect() == []


def test_good_documents_keep_their_columns(spark):
    rows = [(k, t, "x") for k, t in enumerate(texts())]
    documents = spark.createDataFrame(rows, "doc_id int, text string, kept string")
    good = good_documents(documents)
    assert good.columns == documents.columns
    prose = [k for k, t, _ in rows if t and t.startswith("plain0")]  # half the lines of the last text are cut
    assert sorted(r.doc_id for r in good.collect() if r.doc_id >= 80) == prose


def test_verdict_does_not_depend_on_the_order(spark):
    documents = spark.createDataFrame([(t or "",) for t in texts()], "text string")
    objections = rules(F.col("text"), words(F.col("text")))
    orders = [random.Random(k).sample(list(objections), len(objections)) for k in range(3)]
    verdicts = documents.select(*(passes(objections, order) for order in orders)).collect()
    assert all(len(set(r)) == 1 for r in verdicts) and len(set(r[0] for r in verdicts)) == 2


def test_order_puts_rejections_per_cost_first():
    rejected = {frozenset("ab"): 50, frozenset("b"): 10, frozenset("c"): 20, frozenset(): 900}
    # b rejects most, but costs more than a; once a is through, c is worth more than b
    assert best_order({"a": 1.0, "b": 2.0, "c": 1.0, "d": 0.5}, rejected) == ["a", "c", "b", "d"]
