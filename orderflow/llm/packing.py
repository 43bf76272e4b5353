"""Packing: all documents' tokens in one stream, cut into sequences of equal length.

Each task notes where its documents start among its own tokens; sums over the tasks'
totals give every document its place in the whole stream.  Nothing is sorted and no
token moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from orderflow.llm.tables import written
from orderflow.llm.tokens import Encoder
from orderflow.llm.words import slices

SEQUENCE_TOKENS = 4096


def tokenized(docs: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """doc_id, ``ids`` (little-endian 32-bit token ids, ``end_id`` last), their number, and the place among the task's tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(part.column("text").to_pylist())]
                count = np.array([len(x) for x in ids])
                starts = before + np.cumsum(count) - count
                before += int(count.sum())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array(count), pa.array(np.full(len(ids), task)), pa.array(starts),
                ], schema.names)

    schema = StructType([docs.schema["doc_id"], StructField("ids", BinaryType()),
                         *[StructField(name, LongType()) for name in ("doc_tokens", "task", "task_start")]])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(docs: DataFrame, encoder: Encoder, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the documents into sequences of ``length`` tokens; only the last sequence can be shorter.

    One row per piece of a document: doc_id, ``start`` (its document's tokens before it),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Every row of ``docs`` is packed, repeated ones too; a null text gives ``end_id`` alone.
    """
    stream = written(tokenized(docs, encoder, end_id), "token-stream")
    # One row per task of the step above, so the table is as small as the list of tasks.
    totals = stream.groupBy("task").agg(F.sum("doc_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("task")) - F.col("tokens")
    placed = stream.join(F.broadcast(totals.select("task", before.alias("before"))), "task").select(
        "doc_id", "ids", "doc_tokens", (F.col("before") + F.col("task_start")).alias("place")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                place, count = (part.column(name).to_numpy() for name in ("place", "doc_tokens"))
                pieces = (place + count - 1) // length - place // length + 1
                row = np.repeat(np.arange(len(place)), pieces)
                sequence = place[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.maximum(sequence * length, place[row])
                size = np.minimum((sequence + 1) * length, (place + count)[row]) - start
                own = start - place[row]
                ids = part.column("ids").to_pylist()
                cut = [ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(row.tolist(), own.tolist(), size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(row)), pa.array(own), pa.array(size), pa.array(cut, pa.binary()),
                    pa.array(count[row]), pa.array(sequence), pa.array(start % length),
                ], schema.names)

    schema = StructType([docs.schema["doc_id"], StructField("start", LongType()), StructField("length", LongType()),
                         StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
                         StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return placed.mapInArrow(run, schema)
