"""Quality rules: counts that betray boilerplate and junk, and an isolation forest over them.

Fixed rules reject texts that are too short or mostly repetition.  The rest is judged
by how unusual its counts are together, with the limit set from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from orderflow.llm import isolation_forest
from orderflow.llm.tables import with_labels, written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GOOD_LOST = 0.01
OTHER_SHARE = 0.005
SCORE_RANGES = 10_000
TREE_PARTS = ("feature", "threshold", "path")

_WHITE = bytes([0x20, *range(0x09, 0x0E)])


class Rules(NamedTuple):
    forest: isolation_forest.Forest
    limit: float


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a run of ``width`` words found twice or more in the text, the first run included."""
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = ids
    for at in range(1, width):  # number the distinct runs of at + 1 words
        pairs = runs[: len(ids) - at] * len(known) + ids[at:]
        runs = np.unique(pairs, return_inverse=True)[1]
    often = np.bincount(runs)[runs] > 1
    inside = np.zeros(len(words), dtype=bool)
    for at in range(width):
        inside[at : at + len(often)] |= often
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of one whole text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    white = len(data) - len(data.translate(None, _WHITE))
    return (
        len(words), len(text or "") - white, len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


def rule_counts(docs: DataFrame) -> DataFrame:
    """doc_id, ``COUNTS`` and ``base_failed`` (too short, or over half of it repeated) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column("text")], dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T)], ["doc_id", *COUNTS])

    schema = StructType([docs.schema["doc_id"], *[StructField(name, LongType(), False) for name in COUNTS]])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("base_failed", failed)


def _shares(counts: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The forest's features: counts relative to the text's size."""
    words, chars, symbols, lines, repeats = (counts.column(name).to_numpy().astype(float) for name in COUNTS)
    words, chars_or_one = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([
        chars / words, np.log1p(100 * symbols / words), np.log1p(1000 * symbols / chars_or_one), (lines + repeats) / words,
    ], axis=1)


def _grow_forest(labelled: DataFrame, good: int, other: int) -> isolation_forest.Forest:
    """Deal all labelled rows to the trees and grow each tree in a task; only the trees come back."""
    if good + other < 2:
        return isolation_forest.forest_of([], 0)
    share, total = isolation_forest.trees_per_row(good + other), isolation_forest.tree_weight(good + other)
    other_weight = min(1.0, max(1.0, OTHER_SHARE * good) / max(other, 1))
    unit = total * isolation_forest.TREES / (share * (good + other_weight * other))
    first = F.pmod(F.xxhash64("doc_id"), F.lit(isolation_forest.TREES))
    trees = F.transform(F.sequence(F.lit(0), F.lit(share - 1)), lambda k: F.pmod(first + k, F.lit(isolation_forest.TREES)))

    def grow(rows: pa.Table) -> pa.Table:
        weights = unit * np.where(rows.column("label").to_numpy() == 1, 1.0, other_weight)
        number = rows.column("tree")[0].as_py()
        parts = isolation_forest.grow(_shares(rows), weights, number)
        return pa.table({"tree": [number], **{name: [part] for name, part in zip(TREE_PARTS, parts, strict=True)}})

    schema = "tree BIGINT, feature ARRAY<BIGINT>, threshold ARRAY<DOUBLE>, path ARRAY<DOUBLE>"
    grown = labelled.select(F.explode(trees).alias("tree"), "label", *COUNTS).groupBy("tree").applyInArrow(grow, schema).collect()
    parts = [tuple(np.array(row[name]) for name in TREE_PARTS) for row in sorted(grown, key=lambda row: row["tree"])]
    return isolation_forest.forest_of(parts, total)


def _with_anomaly(counts: DataFrame, forest: isolation_forest.Forest) -> DataFrame:
    schema = StructType([*counts.schema.fields, StructField("anomaly", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(_shares(batch)))], schema.names)

    return counts.mapInArrow(run, schema)


def fit_rules(counts: DataFrame, labels: DataFrame, good_lost: float = GOOD_LOST) -> Rules:
    """Fit on all documents that pass the fixed rules and that ``labels`` (doc_id, quality) covers.

    The forest learns from all of them, but those not labelled good weigh little together, so that junk
    stays unusual however common it is.  The limit may reject at most the share ``good_lost`` of the good ones.
    """
    labelled = written(with_labels(counts.where(~F.col("base_failed")), labels, "quality"), "labelled-counts")
    rows, good = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    forest = _grow_forest(labelled, good, rows - good)
    ranges = _with_anomaly(labelled, forest).groupBy(F.floor(F.col("anomaly") * SCORE_RANGES)).agg(
        F.min("anomaly").alias("lowest"), F.max("anomaly").alias("highest"),
        F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("other"),
    ).toPandas().sort_values("lowest")
    return Rules(forest, isolation_forest.limit_for(*(ranges[name].to_numpy() for name in ("lowest", "highest", "good", "other")), good_lost))


def apply_rules(counts: DataFrame, rules: Rules) -> DataFrame:
    """``counts`` with ``anomaly`` (0 to 1) and ``kept``: passes the fixed rules and is not an anomaly."""
    return _with_anomaly(counts, rules.forest).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= rules.limit))
