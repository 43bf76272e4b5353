"""Small helpers that the corpus operators share: column handling and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderflow.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the cluster's shared folder, read back.

    Later steps start from files that every executor can read, so a lost executor
    costs the tasks it ran and not the steps before the table.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns_added(df: DataFrame, fields: list[StructField]) -> tuple[DataFrame, StructType]:
    """Make room for result columns: an input column of the same name is replaced."""
    rest = df.drop(*[f.name for f in fields])
    return rest, StructType([*rest.schema.fields, *fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_labels(stats: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The rows of ``stats`` that have a 0 or 1 label, with it as ``label``."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    return stats.join(known.dropDuplicates(["doc_id"]), "doc_id")


def labelled_sample(stats: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``stats`` that have a 0 or 1 label, picked by a hash of doc_id.

    The bound keeps what a model is fitted on small whatever the corpus size; the
    hash makes the pick independent of file order.
    """
    return with_labels(stats, labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
