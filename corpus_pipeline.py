"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes the documents that the stage before kept and is written to the shared
folder before the next one starts, so a lost machine never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontamination, lines, packing, quality, simhash, tokens
from orderflow.llm.jobs import END_ID, vocabulary_path
from orderflow.llm.tables import read_table, written

LEAST_QUALITY = 0.3


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The rows of ``judge(docs)`` that ``keep`` accepts, with the columns of ``docs``, whatever their names."""
    names = {c: f"own_{at}" for at, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    judged = judge(docs.withColumnsRenamed(names)).where(keep)
    return judged.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, scores below ``LEAST_QUALITY``."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return _judged(docs, lambda rows: quality.score_quality(rows, model), F.col("score") >= LEAST_QUALITY)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has; of a copy, an empty text is left."""
    kept = _judged(docs, lines.drop_repeated_lines, F.lit(True))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows with the same doc_id are one document.  A row without a doc_id stays if nothing with an id is near.
    Texts without words are dropped: they are what is left of copies, or had nothing to learn from.
    """
    docs = docs.where(F.col("text").rlike(r"\S"))
    groups = simhash.near_duplicates(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    return _judged(docs, lambda rows: decontamination.find_benchmark_text(rows, items), ~F.col("contaminated"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096; one row per piece of a document, with its ids."""
    return packing.pack(docs, tokens.read_vocabulary(vocabulary_path()), END_ID)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
