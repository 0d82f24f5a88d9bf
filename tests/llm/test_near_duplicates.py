"""Near-duplicates against a comparison of all pairs of bags."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from paddock.llm.components import connected_components
from paddock.llm.near_duplicates import bag_signatures, near_duplicate_classes


def bag(text):
    words = text.lower().split()
    words += [""] * (5 - len(words)) if words else []
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_signatures_estimate_weighted_jaccard():
    a, b = Counter({1: 9, 2: 3, 3: 1, 4: 40}), Counter({1: 4, 2: 6, 4: 33, 5: 2})
    agree = []
    for k in range(150):
        rows = [(hash((k, i)) & (2**64 - 1), n, t) for t, x in enumerate((a, b)) for i, n in x.items()]
        items, counts, text = zip(*rows)
        signature = bag_signatures(np.array(items, np.uint64), np.array(counts), np.array(text), 2)
        agree.append((signature[0] == signature[1]).mean())
    assert abs(np.mean(agree) - similarity(a, b)) < 0.015


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choices(vocabulary, k=rng.randint(3, 150)) for _ in range(25)]
    texts = []
    for words in base:
        for _ in range(rng.choice([1, 2, 6, 40])):
            own = list(words)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    texts += ["again and again " * 30, "again and again " * 27, "again and again " * 5]
    bags = [bag(t) for t in texts]
    want = components(range(len(texts)), [(i, j) for i, j in combinations(range(len(texts)), 2)
                                          if similarity(bags[i], bags[j]) >= 0.8])
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == want


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "?!", "x"), (4, "?!", "x"), (5, "Short one", None), (6, "short, one!", "x"),
            (6, "short, one!", "x"), (None, "short one", "x"), (None, "only here", "x"), (7, "other", "x")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string, class_id string")).collect()
    assert Counter((r.doc_id, r.class_id) for r in got) == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5), (6, 5), (None, 5), (None, None), (7, 7)])
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)] + [(7, 7), (1, None)]
    out = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert {r.node: r.component for r in out} == components({n for x in real for n in x}, real)
    assert len(out) == len({r.node for r in out})
