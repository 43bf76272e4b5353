"""Token files: the ids of a corpus in document order, compressed by a grammar, readable from any place.

Re-Pair compression: frequent pairs of neighbouring ids are replaced by new symbols, over and
over, in blocks of about a million ids.  A block keeps the pair behind each new symbol and
how many ids it expands to, so that a reader finds any token and expands only what it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from orderflow.llm.tokens import Encoder
from orderflow.llm.words import slices

BLOCK_IDS = 1 << 20
#: Bytes of text that one task sorts and compresses, about.
PART_BYTES = 64 << 20
#: A pair is frequent if a block has it so often; compression ends when a round shortens the block by less than one id in this many.
LEAST, WORTHWHILE = 16, 100
_BUCKET_BITS = 18
_FACTOR = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """Ids below ``first`` stand for themselves, ``first + i`` for the pair ``rules[i]``, which expands to ``sizes[i]`` ids."""

    symbols: np.ndarray
    rules: np.ndarray
    sizes: np.ndarray
    first: int


def _frequent(keys: np.ndarray, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs, and for each place the rank of its pair among them (or their number).

    Pairs are counted in hashed buckets, one pair for each; another factor deals them anew.
    """
    bucket = ((keys * np.uint64(factor)) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    owner = np.zeros(1 << _BUCKET_BITS, dtype=np.uint64)
    owner[bucket] = keys
    owned = owner[bucket] == keys
    count = np.bincount(bucket[owned], minlength=len(owner))
    pick = np.flatnonzero(count >= LEAST)
    pick = pick[np.argsort(-count[pick], kind="stable")]
    rank = np.full(len(owner), len(pick), dtype=np.int32)
    rank[pick] = np.arange(len(pick))
    out = rank[bucket]
    out[~owned] = len(pick)
    return owner[pick], out


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs by new symbols, round after round; where pairs overlap, the more frequent one goes first."""
    first = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, count, factor = ids.astype(np.uint32), [], 0, _FACTOR
    length = 2 * len(symbols)
    while len(symbols) > 1 and (length - len(symbols)) * WORTHWHILE >= length:
        length = len(symbols)
        pairs, rank = _frequent((symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:], factor)
        if not len(pairs):
            break
        factor = (factor * _FACTOR | 1) % 2**64
        first_of_both = rank < len(pairs)
        first_of_both[1:] &= rank[1:] <= rank[:-1]
        first_of_both[:-1] &= rank[:-1] <= rank[1:]
        hit = np.flatnonzero(first_of_both)
        # Neighbouring hits are one id over and over; every other one is replaced.
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, hit, 0))
        hit = hit[(hit - run) % 2 == 0]
        symbols[hit] = first + count + rank[hit]
        symbols = np.delete(symbols, hit + 1)
        rules.append(pairs)
        count += len(pairs)
    pairs = np.concatenate([np.zeros(0, dtype=np.uint64), *rules])
    rules = np.stack([pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)], axis=1).astype(np.int64)
    sizes, at = np.ones(first + count, dtype=np.int64), first
    for _, rule in _generations(rules, first):
        sizes[at : at + len(rule)] = sizes[rule].sum(axis=1)
        at += len(rule)
    return Grammar(symbols, rules, sizes[first:], first)


def _generations(rules: np.ndarray, first: int) -> Iterator[tuple[int, np.ndarray]]:
    """Cut the rules into runs that only use symbols from before the run."""
    newest, start = rules.max(axis=1, initial=-1), 0
    while start < len(rules):
        later = np.flatnonzero(newest[start:] >= first + start)
        stop = start + (int(later[0]) if len(later) else len(rules) - start)
        yield start, rules[start:stop]
        start = stop


def _unfolded(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """Replace new symbols by their pairs until none is left."""
    while (new := symbols >= first).any():
        at = np.cumsum(1 + new) - 1
        wider = np.empty(at[-1] + 1, dtype=np.int64)
        wider[at[~new]] = symbols[~new]
        wider[at[new] - 1], wider[at[new]] = rules[symbols[new] - first].T
        symbols = wider
    return symbols


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only symbols in that range are expanded, each kind once."""
    symbols, rules, sizes, first = grammar
    size = np.append(np.ones(first, dtype=np.int64), sizes)[symbols]
    ends = np.cumsum(size)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    symbols, size, skipped = symbols[low:high], size[low:high], int(ends[low - 1]) if low else 0
    used = np.zeros(first + len(rules), dtype=bool)
    used[symbols] = True
    kinds = first + np.flatnonzero(used[first:])
    pool = np.append(np.arange(first), _unfolded(kinds, rules, first)).astype(np.uint32)
    place = np.arange(first + len(rules))  # where in the pool a symbol's ids start
    place[kinds] = first + np.cumsum(sizes[kinds - first]) - sizes[kinds - first]
    at = np.repeat(place[symbols] - (np.cumsum(size) - size), size)
    at += np.arange(len(at))
    return pool[at][start - skipped : max(start, stop) - skipped]


def write_tokens(docs: DataFrame, encoder: Encoder, end_id: int, path: str) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, in ascending order of doc_id.

    A null text gives ``end_id`` alone.  Rows with the same doc_id are all written, in the order of
    a hash of their text; those without one come first.  Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-total // PART_BYTES))
    order = ["doc_id", F.xxhash64("text")]
    schema = StructType([
        *[StructField(name, LongType()) for name in ("part", "start", "tokens", "first")],
        *[StructField(name, BinaryType()) for name in ("symbols", "rules", "sizes", "doc_tokens")],
    ])
    kind = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0

        def block() -> pa.RecordBatch:
            symbols, rules, sizes, first = compress(np.concatenate(ids))
            numbers = [pa.array([x], pa.int64()) for x in (part, start, held, first)]
            binary = [symbols.astype("<u4"), rules.astype("<u4"), sizes.astype("<i8"), np.array([len(x) for x in ids], dtype="<i8")]
            return pa.RecordBatch.from_arrays([*numbers, *[pa.array([x.tobytes()], pa.binary()) for x in binary], pa.array([names], kind)],
                                              [*schema.names, "doc_ids"])

        for batch in batches:
            for piece in slices(batch, "text"):
                for doc_id, found in zip(piece.column("doc_id").to_pylist(), encoder.encode(piece.column("text").to_pylist()), strict=True):
                    ids.append(np.append(found, np.uint32(end_id)))
                    names.append(doc_id)
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield block()
                        start, held, ids, names = start + held, 0, [], []
        if ids:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    blocks = ordered.mapInArrow(run, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, doc_ids array<bigint>")
    blocks.write.option("compression", "zstd").parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file, with ``start`` counted from the first token of all."""
    blocks = spark.read.parquet(path)
    # One row for each task that wrote the file.
    totals = blocks.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    before = totals.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("before"))
    return blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def _grammar(row: dict) -> Grammar:
    rules = np.frombuffer(row["rules"], dtype="<u4").astype(np.int64).reshape(-1, 2)
    return Grammar(np.frombuffer(row["symbols"], dtype="<u4"), rules, np.frombuffer(row["sizes"], dtype="<i8"), row["first"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a token file: doc_id, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            count = np.frombuffer(row["doc_tokens"], dtype="<i8")
            ends = np.cumsum(count)
            data = expand(_grammar(row)).astype("<u4").tobytes()
            ids = [data[4 * (end - size) : 4 * end] for size, end in zip(count.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - count), pa.array(count), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids from ``start`` to ``stop`` of a whole token file, as rows of ``start`` and ``ids``; only the blocks that hold them are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            low, high = max(start - row["start"], 0), min(stop - row["start"], row["tokens"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["start"] + low]), pa.array([expand(_grammar(row), low, high).astype("<u4").tobytes()], pa.binary())], ["start", "ids"]
            )

    inside = (F.col("start") < stop) & (F.col("start") + F.col("tokens") > start)
    return _blocks(spark, path).where(inside).mapInArrow(run, "start long, ids binary")
