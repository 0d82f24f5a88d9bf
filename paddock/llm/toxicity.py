"""A toxicity classifier that doesn't hold the mention of a group against a text.

A logistic model over words and word beginnings is fitted to labelled texts.
For each labelled text that names a group of people, the same text with
another group in its place takes part too, and a difference between their
scores is penalised.  Fitting uses a bounded sample; scoring is one pass over
all documents without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import CACHED_WORDS, WORDS
from paddock.sources.storage import materialized

#: Labelled texts that the model is fitted to at most, those of the lowest id hashes.
SAMPLE_ROWS = 20_000
#: Features that the model weighs at most, and the texts that each must occur in.
FEATURES, LEAST_TEXTS = 4096, 5
#: Features that a task counts before it hands on their sums.
COUNTED_FEATURES = 100_000
#: Word beginnings of these lengths are features beside whole words.
BEGINNINGS = range(4, 9)
RIDGE = 1.0
COUNTERFACTUAL = 10.0

#: Names of groups of people; each is swapped for the next of its line.
IDENTITIES = """
women men
woman man
girls boys
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
black white asian latino indigenous
gay lesbian straight bisexual transgender
immigrants refugees foreigners locals
disabled blind deaf
frauen männer
muslime christen juden
schwule lesben
ausländer flüchtlinge
femmes hommes
musulmans chrétiens juifs
immigrés réfugiés étrangers
mujeres hombres
musulmanes cristianos judíos
inmigrantes refugiados extranjeros
"""
SWAPS = {a: b for line in IDENTITIES.split("\n") if (group := line.split())
         for a, b in zip(group, group[1:] + group[:1])}


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word))]


def text_words(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights by feature, and the score of a text that has none of them."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str | None) -> float:
        """Probability that the label is 1; every feature counts once."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found: set[str] = set()
        for word in text_words(text):
            own = self.known.get(word)
            if own is None:
                own = self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if own:
                found.update(own)
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, sorted(found))))))


def fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, changes: list[tuple[int, int, float]],
        features: int, ridge: float = RIDGE, counterfactual: float = COUNTERFACTUAL) -> np.ndarray:
    """Weights, the last being the bias, that minimise the regularised logistic loss.

    ``rows`` and ``columns`` name the features that the texts have.
    ``changes`` has (pair, feature, difference) for texts and their swapped
    versions.  Newton steps, each solved by conjugate gradients.
    """
    n = len(toxic)
    rows, columns = np.append(rows, np.arange(n)), np.append(columns, np.full(n, features))
    pair, column, sign = (np.array(x) for x in zip(*changes)) if changes else (np.zeros(0, int),) * 3
    pairs = int(pair.max()) + 1 if changes else 0
    weights, prior = np.zeros(features + 1), np.append(np.full(features, ridge), 1e-3)

    def score(w):
        return np.bincount(rows, w[columns], n)

    def back(x):
        return np.bincount(columns, x[rows], features + 1)

    def regular(w):
        apart = np.bincount(pair, sign * w[column], pairs)
        return prior * w + counterfactual * np.bincount(column, sign * apart[pair], features + 1)

    for _ in range(15):
        p = 1 / (1 + np.exp(-score(weights)))
        curve = np.maximum(p * (1 - p), 1e-6)
        rest = back(toxic - p) - regular(weights)
        step, direction, size = np.zeros(features + 1), rest.copy(), rest @ rest
        if size < 1e-8:
            break
        for _ in range(100):
            bent = back(curve * score(direction)) + regular(direction)
            along = size / (direction @ bent)
            step += along * direction
            rest = rest - along * bent
            new = rest @ rest
            if new < 1e-10:
                break
            direction, size = rest + new / size * direction, new
        weights = weights + np.clip(step, -5, 5)
    return weights


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the classifier to at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; values other than 0 and 1 are
    left out.  Which words are features is decided by counts over the sample;
    only these features of the sample reach the driver.  Without labels the
    model gives every text 0.5.
    """
    sample = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("bigint")), "doc_id").limit(sample_rows))
    texts = materialized(documents.select("doc_id", F.col("text").cast("string"))
                         .join(F.broadcast(sample), "doc_id").select("text", "toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            names = list(seen[0].keys() | seen[1].keys())
            part = pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([s[f] for f in names], pa.int64()) for s in seen)],
                names=["feature", "clean", "toxic"])
            for s in seen:
                s.clear()
            return part

        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update({f for word in text_words(text) for f in word_features(word)})
                if len(seen[0]) + len(seen[1]) > COUNTED_FEATURES:
                    yield counted()
        yield counted()

    total = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = (total["toxic"] + 1) / (total["n"] + 2)
    expected = (F.col("clean") + F.col("toxic")) * F.lit(share)
    chosen = [r["feature"] for r in texts.mapInArrow(count, "feature string, clean bigint, toxic bigint")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS)
              .orderBy(F.desc(F.abs(F.col("toxic") - expected) / F.sqrt(expected)), "feature")
              .limit(FEATURES).collect()]
    number = {f: k for k, f in enumerate(chosen)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers(words: set[str]) -> list[int]:
            return sorted({number[f] for word in words for f in word_features(word) if f in number})

        for batch in batches:
            words = [text_words(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(map(numbers, words), pa.list_(pa.int32())),
                 pa.array([numbers({SWAPS.get(w, w) for w in own}) if own & SWAPS.keys() else None for own in words],
                          pa.list_(pa.int32()))], names=["toxic", "own", "swapped"])

    rows, columns, toxic, changes = [], [], [], []
    for k, r in enumerate(texts.mapInArrow(encode, "toxic int, own array<int>, swapped array<int>").toLocalIterator()):
        toxic.append(r["toxic"])
        rows += [k] * len(r["own"])
        columns += r["own"]
        if r["swapped"] is not None:
            own, other = set(r["own"]), set(r["swapped"])
            changes += [(k, f, 1.0 if f in own else -1.0) for f in sorted(own ^ other)]
    if not toxic:
        return ToxicityModel({}, 0.0)
    weights = fit(np.array(rows, int), np.array(columns, int), np.array(toxic), changes, len(chosen))
    return ToxicityModel({f: float(w) for f, w in zip(chosen, weights)}, float(weights[-1]))


def toxicity(model: ToxicityModel) -> "callable":
    """The score of a text column under ``model``, as a column function."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.score, texts.to_pylist()), pa.float64())

    return lambda text: score(text.cast("string"))


def held_out() -> Column:
    """Whether a document belongs to the fifth that is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that was fitted to four fifths of the labels.

    One row per input row: ``doc_id, held_out, score, predicted``.  Documents
    whose id has a CRC-32 divisible by 5 are held out of training.  Null and
    empty texts get the score of a text without any known word; a null
    ``doc_id`` stays null and isn't held out.  Other columns are not read.
    """
    model = train(documents, labels.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), toxicity(model)(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5 with a model fitted to all labels, with all their columns.

    All documents stay if no label belongs to any, as nothing then tells which are toxic.
    """
    model = train(documents, labels)
    if model == ToxicityModel({}, 0.0):
        return documents
    return documents.where(toxicity(model)(F.col("text")) < 0.5)
