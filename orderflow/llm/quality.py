"""Quality classifier: boosted trees over statistics of each document's whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orderflow.llm import boosted_trees
from orderflow.llm.tables import labelled_sample, with_columns_added
from orderflow.llm.words import byte_set, slices, split_words, text_bytes, word_hashes

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000

_CLASSES = {
    "upper": byte_set((0x41, 0x5A)),
    "digit": byte_set((0x30, 0x39)),
    "sentence_end": byte_set((0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F)),
    "comma": byte_set((0x2C, 0x2C), (0x3A, 0x3B)),
    "symbol": byte_set((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5C, 0x5C), (0x5E, 0x60), (0x7C, 0x7C)),
    "bracket": byte_set((0x28, 0x29), (0x5B, 0x5D), (0x7B, 0x7D)),
    "line_end": byte_set((0x0A, 0x0A)),
    "non_ascii": byte_set((0x80, 0xFF)),
}
FEATURES = [
    "bytes", "words", "word_length", "word_length_spread", "long_words", "distinct_words", "distinct_pairs",
    *_CLASSES,
]


def _distinct(keys: np.ndarray) -> int:
    keys = np.sort(keys)
    return int(np.count_nonzero(keys[1:] != keys[:-1])) + bool(len(keys))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, as shares where sizes differ; null and empty texts give zeros."""
    words = split_words(texts)
    hashes = word_hashes(words)
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    lengths = words.ends - words.starts
    data, edges = text_bytes(texts)
    classes = np.stack(list(_CLASSES.values()), axis=1).astype(float)
    rows = np.zeros((len(texts), len(FEATURES)))
    for at in range(len(texts)):
        low, high = words.first[at], words.first[at + 1]
        if low == high:
            continue
        count, size, length = high - low, edges[at + 1] - edges[at], lengths[low:high]
        rows[at, :7] = (
            np.log1p(size), np.log1p(count), length.mean(), length.std(), np.count_nonzero(length > 14) / count,
            _distinct(hashes[low:high]) / count, _distinct(pairs[low : high - 1]) / count,
        )
        rows[at, 7:] = np.bincount(data[edges[at] : edges[at + 1]], minlength=256) @ classes / size
    return rows


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id and one double column per feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *FEATURES])

    fields = [docs.schema["doc_id"], *[StructField(name, DoubleType()) for name in FEATURES]]
    return docs.select("doc_id", "text").mapInArrow(run, StructType(fields))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> boosted_trees.Trees:
    """Fit on the documents that ``labels`` (doc_id, quality 0 or 1) covers, ``sample_rows`` of them at most.

    Without labelled documents every text gets the score 0.5.
    """
    ids = labelled_sample(docs.select("doc_id"), labels, "quality", sample_rows).select("doc_id").distinct()
    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi")  # so that only these texts are read; ``sample_rows`` ids at most
    sample = labelled_sample(document_features(chosen), labels, "quality", sample_rows).toArrow()
    rows = np.stack([sample.column(name).to_numpy() for name in FEATURES], axis=1)
    return boosted_trees.fit(rows, sample.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: boosted_trees.Trees) -> DataFrame:
    """``docs`` with ``score``, the likelihood (0 to 1) that a reader would call the text good.

    Null texts score as empty ones.  A ``score`` column in the input is replaced; repeated
    rows and other columns stay as they are.
    """
    rest, schema = with_columns_added(docs, [StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.score(text_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], schema.names)

    return rest.mapInArrow(run, schema)
