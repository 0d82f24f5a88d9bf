"""Quality rules for texts, the one that rejects most for its cost first.

Every rule is a column expression.  A sample shows how long each rule takes and
which texts it rejects; the rules then form one chain in which a text that
fails is not looked at by the later, dearer ones.  The order changes how long a
run takes, never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import materialized

#: White space between words: space, tab and the line breaks up to carriage return.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition counts.
WINDOW = 8
#: Texts that costs and rejections are estimated on at most, and how often each rule is timed on them.
SAMPLE_ROWS, TIMINGS = 500, 2


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), 0)


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def word_chars(tokens: Column) -> Column:
    return F.length(F.array_join(tokens, ""))


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines that equal an earlier one."""
    return let(lines(text), lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of eight words which the text has twice or more."""

    def again(windows: Column) -> Column:
        # equal windows become neighbours
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        starts = let(ordered, lambda all_: F.sort_array(F.filter(F.transform(all_, lambda w, i: F.when(
            (w["window"] == F.get(all_, i - 1)["window"]) | (w["window"] == F.get(all_, i + 1)["window"]), w["at"])), F.isnotnull)))
        return let(starts, lambda at: F.aggregate(
            F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - a)), F.lit(0), lambda n, more: n + more))

    def doubled(windows: Column, width: int) -> Column:
        """Hashes of windows of twice the width, each made of two."""
        return let(windows, lambda w: F.zip_with(F.slice(w, F.lit(1), F.size(w) - width), F.slice(w, F.lit(width + 1), F.size(w)),
                                                 lambda a, b: F.xxhash64(a, b)))

    windows, width = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        windows, width = doubled(windows, width), 2 * width
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(again(w))))


def many(items: Column, objection: Callable[[Column], Column], per_cent: int) -> Column:
    """Whether the objection holds for more than so many of the items."""
    return 100 * F.size(F.filter(items, objection)) > per_cent * F.size(items)


def rules(text: Column, tokens: Column) -> dict[str, Column]:
    """What speaks against a text of these words, by name."""
    return {
        "few words": F.size(tokens) < 20,
        "repeated words": 100 * repeated_words(tokens) > 30 * F.size(tokens),
        "word length": ~word_chars(tokens).between(2 * F.size(tokens), 15 * F.size(tokens)),
        "symbols": 10 * symbols(text) > F.size(tokens),
        "no letters": many(tokens, lambda w: ~w.rlike(r"\p{L}"), 30),
        "capitals": many(tokens, lambda w: ~w.rlike(r"[^\p{Lu}\P{L}]") & w.rlike(r"\p{Lu}"), 50),
        "repeated lines": let(lines(text), lambda found: 100 * (F.size(found) - F.size(F.array_distinct(found))) > 30 * F.size(found)),
        "bullets": let(lines(text), lambda found: many(found, lambda line: line.rlike(r"^\s*[-*•‣·]\s"), 90)),
        "cut lines": let(lines(text), lambda found: many(found, lambda line: line.rlike(r"(\.\.\.|…)\s*$"), 30)),
    }


BASE = ("few words", "repeated words")


def best_order(costs: dict[str, float], rejected: dict[frozenset[str], int]) -> list[str]:
    """Names of ``costs`` in the order that is cheapest for texts of which ``rejected`` tells the objections.

    The next rule is always the one that rejects most for its cost of the texts
    which the rules before let pass; those that reject none come last, the
    cheapest first.
    """
    order, left = [], dict(rejected)
    while len(order) < len(costs):
        name = min(costs.keys() - set(order), key=lambda r: (
            -sum(n for failed, n in left.items() if r in failed) / costs[r], costs[r], r))
        order.append(name)
        left = {failed: n for failed, n in left.items() if name not in failed}
    return order


def learn_order(documents: DataFrame, names: set[str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Time each rule on a sample of ``documents`` in a single task, count what it rejects, and order the rules."""
    share = min(1.0, 1.5 * sample_rows / max(documents.count(), 1))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sample = materialized(documents.select(text.alias("text"), words(text).alias("tokens"))
                          .sample(share, seed=7).limit(sample_rows).repartition(1))
    objections = {name: c for name, c in rules(F.col("text"), F.col("tokens")).items() if name in names}
    failed = F.array_compact(F.array(*(F.when(c, F.lit(name)) for name, c in objections.items())))
    rejected = {frozenset(r["failed"]): r["count"] for r in  # at most a row for each set of rules
                sample.groupBy(failed.alias("failed")).count().collect()}

    def seconds(objection: Column) -> float:
        start = time.perf_counter()
        sample.agg(F.count_if(objection)).collect()
        return time.perf_counter() - start

    idle = min(seconds(F.col("text").isNull()) for _ in range(TIMINGS))
    costs = {name: max(min(seconds(c) for _ in range(TIMINGS)) - idle, 1e-4) for name, c in objections.items()}
    return best_order(costs, rejected)


def passes(objections: dict[str, Column], order: list[str]) -> Column:
    """True unless some rule objects; rules after the first that does are not computed."""
    chain = F.when(objections[order[0]], False)
    for name in order[1:]:
        chain = chain.when(objections[name], False)
    return chain.otherwise(True)


def good_documents(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule objects to, with all their columns.

    A null text counts as empty and so has too few words.  ``sample_rows`` bounds
    the texts that the order of the rules is learnt from.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = learn_order(documents, set(rules(text, text)), sample_rows)
    return documents.where(let(words(text), lambda tokens: passes(rules(text, tokens), order)))


def quality_report(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """What the rules measure in every text, and whether it is ``kept``.

    One row per input row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.  ``base_failed`` marks texts of fewer than
    20 words or with over 30 per cent of repeated words; the other rules look at
    the rest only.  A null text counts as empty; repeated rows are reported as
    often; a null ``doc_id`` stays null.  Other columns are not read.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    order = learn_order(texts, rules(text, text).keys() - set(BASE), sample_rows)

    def measures(tokens: Column, repeated: Column) -> Column:
        failed = (F.size(tokens) < 20) | (100 * repeated > 30 * F.size(tokens))
        numbers = {"n_words": F.size(tokens), "word_chars": word_chars(tokens), "n_symbols": symbols(text),
                   "n_dup_lines": repeated_lines(text), "n_repeat_words": repeated}
        return F.struct(*(c.cast("bigint").alias(name) for name, c in numbers.items()), failed.alias("base_failed"),
                        F.when(failed, False).otherwise(passes(rules(text, tokens), order)).alias("kept"))

    return texts.select("doc_id", let(words(text), lambda tokens: let(
        repeated_words(tokens), lambda repeated: measures(tokens, repeated))).alias("found")).select("doc_id", "found.*")
