"""Writing job outputs as tables under a run folder, and reading them back.

Reading a written table back both checks the round trip and cuts the lineage,
so a lost executor recomputes from the table instead of from the raw inputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None) -> DataFrame:
    write_parquet(df, path, mode, partition_by)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (re-staging a run replaces that run)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def commit_together(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Append to several tables under ``folder`` so that either all of the new rows count or none.

    Every table gets its rows under a run of their own.  One row in the table ``commits`` then
    makes the run valid; :func:`committed` leaves out runs that stopped before it.  Returns
    the new rows of each table, read back.
    """
    run, written = uuid.uuid4().hex, {}
    for name, rows in tables.items():
        path = f"{folder}/{name}/run={run}"
        write_parquet(rows, path)
        written[name] = rows.sparkSession.read.schema(rows.schema).parquet(path)
    spark = next(iter(written.values())).sparkSession
    write_parquet(spark.createDataFrame([(run,)], "run STRING").coalesce(1), f"{folder}/commits", mode="append")
    return written


def committed(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """The rows of table ``name`` that :func:`commit_together` wrote in full."""
    runs = read_if_exists(spark, f"{folder}/commits", "run STRING")
    return read_if_exists(spark, f"{folder}/{name}", f"{schema}, run STRING").join(runs, "run", "left_semi").drop("run")
