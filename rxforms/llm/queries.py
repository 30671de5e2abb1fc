"""The corpus operations applied to the tables of a folder.

Each function takes the session and the folder and returns a table with one
row per document, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforms.llm import collocations, decontamination, labelled, language_model, licences, line_cleaning, line_quality, mixing, near_duplicates, toxicity, url_rules

#: How far the mix keeps the size differences between values of each trait: 1 fully, 0 not at all.
MIX_POWERS = {"source": 0.7, "lang": 0.8, "topic": 0.9}

#: Hosts and beginnings of paths to keep or leave out of a crawl.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one fifth of the documents are held out."""
    docs, held_out = _table(spark, folder, "documents"), labelled.in_fold("doc_id", 5, 0)
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels").where(~held_out), "toxic")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its lines; labels of one quarter of the documents are held out."""
    docs, held_out = _table(spark, folder, "documents"), labelled.in_fold("doc_id", 4, 2)
    model = line_quality.train_line_quality(docs, _table(spark, folder, "labels").where(~held_out), "quality")
    scored = line_quality.score_line_quality(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def document_line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping once its bad lines are gone."""
    cleaned = line_cleaning.clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return cleaned.select("doc_id", *measures, "base_failed", "kept", "lost_chars")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices found in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a mix in which small sources, languages and topics weigh more than they do in the table."""
    return mixing.mix_documents(_table(spark, folder, "documents"), MIX_POWERS).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; the model never sees one seventh of the documents."""
    docs, held_out = _table(spark, folder, "documents"), labelled.in_fold("doc_id", 7, 2)
    scored = language_model.score_language(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page, one row per page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand out most, one row per phrase."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))
