"""The operators of this package applied to the tables of a folder.

Every function takes the session and a folder with ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages`` tables, works on all rows and whole
texts, and returns one row per document, page or vector (mixing: per copy).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.llm import (decontamination, embeddings, html_text, language, licenses, mixing, neighbours, ngram_model,
                       simhash, tokens, toxicity)
from flyby.sources.tables import read_table

MAX_TOKENS = 1024
# Sources are mixed in proportion to this power of their size, which lifts small ones.
MIX_POWER = 0.5


def fold(id_col: str, n: int) -> Column:
    """A fixed fold from 0 to n - 1 of each id."""
    return F.crc32(F.col(id_col).cast("string")) % n


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades of the labelled documents: 0 harmless, 1 toxic."""
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is more likely toxic than not."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit_severity(docs, severity_grades(read_table(spark, tables_dir, "labels")))
    return (toxicity.grade_severity(docs.select("doc_id", "text"), model)
            .select("doc_id", "severity", "toxic_probability", (F.col("toxic_probability") >= 0.5).alias("toxic")))


def ngram_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every text under a model of six sevenths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    model = ngram_model.fit_ngrams(docs.where(~held_out))
    scored = ngram_model.score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "scored.n_tokens", "scored.n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("scored.frequency_log10").alias("base_score"), F.col("scored.log10_probability").alias("score"),
        "scored.perplexity")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``MAX_TOKENS``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a known one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("identified.language").alias("lang_pred"),
        F.col("identified.confidence").alias("score"), "identified.bits_per_letter", "identified.accepted")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    found = embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def contaminated(found: Column) -> Column:
    """Whether a twentieth or more of a document's words lie in benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contaminated(F.col("found")).alias("contaminated"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Target weight of each source: its number of documents to the power ``MIX_POWER``."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(MIX_POWER)).alias("weight"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed to the weights of their sources, in random order."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, source_weights(docs))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.render_pages(pages).select("page_id", "url", "visible_text")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence mentions and notices in every document."""
    scanned = licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    label_of = F.create_map(*(F.lit(x) for pair in licenses.MENTIONS.items() for x in pair))
    base = F.array_distinct(F.transform("mentions", lambda m: label_of[m["text"]]))
    labels = F.array_union(base, F.transform("detections", lambda d: d["label"]))
    return scanned.select(
        "doc_id", "n_words", F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min(F.col("mentions.first")).cast("bigint").alias("first_word"),
        F.array_max(F.col("mentions.first")).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(F.array_max(F.col("detections.score")), F.lit(0.0)).alias("score"), "detections")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
