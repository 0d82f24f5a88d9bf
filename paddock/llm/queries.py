"""The corpus jobs over a folder of tables: each reads its table and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.collocations import collocations
from paddock.llm.decontamination import benchmark_leaks
from paddock.llm.dialogues import rotate_speakers
from paddock.llm.languages import identify_languages
from paddock.llm.near_duplicates import near_duplicate_classes
from paddock.llm.nearest_vectors import best_matches
from paddock.llm.packing import pack_documents
from paddock.llm.quality import quality_report
from paddock.llm.secrets import secret_spans
from paddock.llm.spelling import spelling_variants
from paddock.llm.toxicity import score_documents
from paddock.llm.web_pages import extract_articles
from paddock.sources.tables import read_table


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4096."""
    return pack_documents(read_table(spark, root, "documents"), capacity=4096)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Name the class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(read_table(spark, root, "documents"), similarity=0.8)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """List the secrets in every document."""
    return secret_spans(read_table(spark, root, "documents"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Pair documents with the benchmark items that they repeat."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of every document, with the labels of four fifths as examples."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of every web page."""
    return extract_articles(read_table(spark, root, "pages"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth vector."""
    return best_matches(read_table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Identify the language of every web page; the documents' languages are the examples."""
    return identify_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))


def dialogue_views(spark: SparkSession, root: str) -> DataFrame:
    """Write out every conversation from the view of each participant."""
    return rotate_speakers(read_table(spark, root, "conversations"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lead the misspelt words of all documents back to their usual forms.

    One word in 97 loses a letter first, so that the result shows how well that works.
    """
    return spelling_variants(read_table(spark, root, "documents"), slip_every=97)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document by the quality rules and tell which ones pass."""
    return quality_report(read_table(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Rank the phrases of each language whose words belong together."""
    return collocations(read_table(spark, root, "documents"))
