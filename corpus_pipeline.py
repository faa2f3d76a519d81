"""Cleaning and mixing a text corpus for training, in five stages.

Each stage takes the documents that the stage before kept and decides on
their whole texts.  Its result is written to the shared folder before the next
stage reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flyby.llm import decontamination, language, mixing, simhash, toxicity
from flyby.llm.queries import contaminated, severity_grades, source_weights
from flyby.llm.storage import stored
from flyby.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic."""
    model = toxicity.fit_severity(docs, severity_grades(read_table(spark, tables_dir, "labels")))
    return toxicity.grade_severity(docs, model).where("toxic_probability < 0.5").select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the corpus is labelled with."""
    identified = language.identify_languages(docs, language.fit_languages(docs))
    return identified.where("identified.accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat an id, one stays.  Rows without an id stay as they are.
    Only ids are compared; texts are shuffled only where the ids to drop are too
    many to send to every task.
    """
    groups = stored(simhash.near_duplicates(docs), "near-duplicates")
    later = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "later-copies")
    repeated = stored(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                      .select("doc_id"), "repeated-ids")
    first = docs.join(later, "doc_id", "left_anti")
    once = first.join(repeated, "doc_id", "left_anti")
    return once.unionByName(first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that don't consist of benchmark passages to a twentieth or more."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~contaminated(F.col("found"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources get a larger share, in random order."""
    return mixing.mix_sources(docs, source_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
