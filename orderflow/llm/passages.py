"""Substring deduplication: passages that an earlier document has too.

Each document is parsed relative to all documents before it.  The runs of ``width`` words
of the whole corpus are indexed in blocks by hash, and every run of a document is looked
up in the block that would hold it.  Runs found one after another join into factors, as
long as they can get; because runs that reach over the border of two factors are looked
up as well, every copied word is found and no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from orderflow.llm.words import covered, slices, split_words, whole_windows, window_hashes, word_hashes

WIDTH = 13
#: Text whose runs are indexed in one block.
BLOCK_BYTES = 16 << 20

_LAST = 2**63 - 1


def _home(doc: np.ndarray | Column, blocks: int) -> np.ndarray | Column:
    """The block that answers for a document: ids with a common step or common last digits spread as well."""
    if isinstance(doc, Column):
        return F.pmod(doc.bitwiseXOR(F.shiftright(doc, 9)).bitwiseXOR(F.shiftright(doc, 21)), F.lit(blocks)).cast("int")
    return (doc ^ (doc >> 9) ^ (doc >> 21)) % blocks


_PACKED = "block int, docs binary, counts binary, hashes binary, known boolean"


def _packed(to: np.ndarray, doc: np.ndarray, hashes: np.ndarray, known: bool) -> pa.RecordBatch:
    """One row for each block in ``to``: its documents, how many hashes each has, and the hashes."""
    order = np.lexsort((doc, to))
    to, doc, hashes = to[order], doc[order], hashes[order]
    edges = np.flatnonzero(np.append(True, to[1:] != to[:-1])[: len(to)]).tolist()
    docs, counts, runs = [], [], []
    for a, b in pairwise([*edges, len(to)]):
        start = np.flatnonzero(np.append(True, doc[a + 1 : b] != doc[a : b - 1]))
        docs.append(np.diff(doc[a:b][start], prepend=0).tobytes())  # steps between ids compress well
        counts.append(np.diff(np.append(start, b - a)).astype(np.int32).tobytes())
        runs.append(hashes[a:b].tobytes())
    return pa.RecordBatch.from_arrays([
        pa.array(to[edges].astype(np.int32)), *(pa.array(x, pa.binary()) for x in (docs, counts, runs)),
        pa.array([known] * len(edges), pa.bool_()),
    ], ["block", "docs", "counts", "hashes", "known"])


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The document of each hash, and the hashes."""
    docs = np.cumsum(np.frombuffer(row["docs"], np.int64))
    return np.repeat(docs, np.frombuffer(row["counts"], np.int32)), np.frombuffer(row["hashes"], np.uint64)


def _first_of_equals(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the rows with the smallest doc of their hash, one for each hash; and of the rows with a larger doc."""
    order = np.lexsort((doc, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
    first = order[new]
    least = doc[first][np.cumsum(new) - 1]
    return first, order[doc[order] > least]


def _runs(batches: Iterator[pa.RecordBatch], width: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """What each slice of the corpus puts to each block: documents and the hashes of their runs.

    A run that several documents of the slice have is sent for the first one only.  The others
    are ``known`` to repeat it, which goes to the block that answers for the document.
    """
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            whole = whole_windows(words, width)
            hashes = window_hashes(word_hashes(words), width)[whole]
            doc = np.repeat(part.column("doc").to_numpy(), words.counts())[: len(whole)][whole]
            first, later = _first_of_equals(hashes, doc)
            yield _packed((hashes[first] % np.uint64(blocks)).astype(np.int64), doc[first], hashes[first], False)
            yield _packed(_home(doc[later], blocks), doc[later], hashes[later], True)


def _answers(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """From the runs of one block: those that a smaller document has, sent to where their document is."""
    docs, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch in batches:
        yield batch.filter(batch.column("known"))
        for row in batch.filter(pc.invert(batch.column("known"))).to_pylist():
            owner, own = _unpacked(row)
            docs.append(owner)
            hashes.append(own)
    doc, run = np.concatenate(docs), np.concatenate(hashes)
    _, later = _first_of_equals(run, doc)
    yield _packed(_home(doc[later], blocks), doc[later], run[later], True)


def repeated_passages(docs: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, ``kept_text``, ``n_words``, ``n_removed`` and ``factors`` for every row of ``docs``.

    A word goes if it lies in a run of ``width`` words that also starts in a document with a
    smaller doc_id.  ``factors`` lists the removed passages as first word and number of words,
    ``kept_text`` joins the other words by a space.  Words are what ASCII white space separates.
    Null texts have none; rows without a doc_id count as the last document, and rows with the
    same doc_id as one, which repeats nothing from itself.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // block_bytes))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    sent = docs.select(doc.alias("doc"), "text").mapInArrow(lambda batches: _runs(batches, width, blocks), _PACKED)
    answers = sent.repartitionById(blocks, F.col("block")).mapInArrow(lambda batches: _answers(batches, blocks), _PACKED)
    texts = docs.select(_home(doc, blocks).alias("block"), F.lit(True).alias("is_text"), "doc_id", "text")
    met = answers.withColumn("is_text", F.lit(False)).unionByName(texts, allowMissingColumns=True)
    # Each task reads the answers for its documents first and then passes the documents through.
    met = met.repartitionById(blocks, F.col("block")).sortWithinPartitions("is_text")
    schema = StructType([
        docs.schema["doc_id"], StructField("kept_text", StringType()), StructField("n_words", LongType()),
        StructField("n_removed", LongType()),
        StructField("factors", ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType())]))),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[tuple[np.ndarray, np.ndarray]] = []
        doc, runs = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            known += map(_unpacked, batch.filter(pc.invert(batch.column("is_text"))).select(["docs", "counts", "hashes"]).to_pylist())
            batch = batch.filter(batch.column("is_text")).select(["doc_id", "text"])
            if known and batch.num_rows:
                doc, runs = (np.concatenate(x) for x in zip(*known, strict=True))
                order, known = np.argsort(doc, kind="stable"), []
                doc, runs = doc[order], runs[order]
            for part in slices(batch, "text"):
                yield _without_repeats(part, doc, runs, width, schema.names)

    return met.mapInArrow(cut, schema)


def _without_repeats(part: pa.RecordBatch, doc: np.ndarray, known: np.ndarray, width: int, names: list[str]) -> pa.RecordBatch:
    """The result for some documents; ``known`` holds the repeated runs of each ``doc``, sorted by it."""
    words = split_words(part.column("text"))
    whole = whole_windows(words, width)
    runs = window_hashes(word_hashes(words), width)
    found = np.zeros(len(runs), dtype=bool)
    own = pc.fill_null(part.column("doc_id").cast(pa.int64()), _LAST).to_numpy()
    edges = zip(np.searchsorted(doc, own).tolist(), np.searchsorted(doc, own, side="right").tolist(), strict=True)
    for row, (a, b) in enumerate(edges):
        if a < b:
            low, high = words.first[row], min(words.first[row + 1], len(runs))
            found[low:high] = np.isin(runs[low:high], known[a:b])
    gone = covered(np.flatnonzero(found & whole), width, len(words.starts))
    texts, factors = [], []
    data = words.data.tobytes()
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        kept = np.flatnonzero(~gone[low:high]) + low
        texts.append(b" ".join([data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)]))
        edges = np.flatnonzero(np.diff(gone[low:high].astype(np.int8), prepend=0, append=0))
        factors.append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
    removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts()), pa.array(removed),
        pa.array(factors, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
    ], names)
