"""Languages of pages: held-out accuracy, and evidence beyond the text."""

import os
from collections import Counter

import numpy as np

from paddock.llm.languages import identify_languages, letter_model, triples


def test_letters_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    languages, table = letter_model(documents.where("doc_id % 5 != 0"))
    rows = documents.where("doc_id % 5 = 0 and length(text) > 100").collect()
    right = [languages[table[:, triples(r.text)].sum(axis=1).argmax()] == r.lang for r in rows]
    assert np.mean(right) > 0.95


def test_given_pages(spark, data_dir):
    documents, pages = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "pages"))
    rows = identify_languages(pages, documents).collect()
    assert len(rows) == pages.count() and np.mean([r.language == r.declared for r in rows]) > 0.95


def test_every_language_takes_part(spark):
    """Made-up languages of one letter each, one of them frequent, the others with one text."""
    letters = [chr(c) for c in range(0x430, 0x44E)] + [chr(c) for c in range(0x3B1, 0x3C9)] + [chr(c) for c in range(0x561, 0x586)] + [
        chr(c) for c in range(0x5D0, 0x5EA)]
    rows = [(i, "a a a", "many") for i in range(300)] + [(None if i else 1000, f"{c * 3} {c * 2} {c}", f"l{i}") for i, c in enumerate(letters)]
    languages, table = letter_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"), sample_rows=10)
    assert len(languages) == len(letters) + 1 > 100
    assert all(languages[table[:, triples(c * 5)].sum(axis=1).argmax()] == f"l{i}" for i, c in enumerate(letters))


def test_context_decides_where_text_does_not(spark):
    words = {"en": "the house and the garden with this", "de": "das haus und der garten mit diesem"}
    documents = spark.createDataFrame([(i, words[x], x) for i, x in enumerate(["en", "de"] * 20)], "doc_id int, text string, lang string")
    rows = [(i, f"http://{x}.example.{x}/{i}", f"<html lang={x}><p>{words[x]}") for i, x in enumerate(["en", "de"] * 30)]
    rows += [(100, "http://de.example.de/x", "<p>42"), (101, "http://new.de/", None), (102, "http://en.example.en/", f"<html lang=en><p>{words['de'] * 9}"),
             (103, None, '<HTML dir=ltr LANG="de-AT">'), (None, None, ""), (103, None, '<HTML dir=ltr LANG="de-AT">')]
    table = spark.createDataFrame([(*r, 1) for r in rows], "page_id int, url string, html string, language int")
    got = identify_languages(table, documents).collect()
    assert Counter(r.page_id for r in got) == Counter(r[0] for r in rows)
    named = {r.page_id: (r.language, r.text_language) for r in got}
    assert [named[k] for k in range(100, 104)] == [("de", None), ("de", None), ("de", "de"), ("de", None)]
    assert all(0.4 < r.probability <= 1 for r in got)
    assert identify_languages(table.limit(0), documents).count() == 0
    assert {r.language for r in identify_languages(table, documents.limit(0)).collect()} == {None}
