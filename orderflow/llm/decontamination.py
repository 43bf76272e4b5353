"""Benchmark decontamination: document passages that also stand in benchmark items.

Every run of ten words of an item is a set of tokens to be found whole.  Its rarest
word, by counts over the whole corpus, must occur in a document before anything else
needs comparing; the word's place then fixes where the run would start and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField, StructType

from orderflow.llm.tables import with_columns_added
from orderflow.llm.words import LOWER_ALNUM, Words, covered, slices, split_words, window_hashes, word_hashes

WINDOW_WORDS = 10
#: Benchmark text that one pass over the documents looks for; a larger benchmark takes several.  Its index is about ten times as large.
BLOCK_BYTES = 8 << 20


class Windows(NamedTuple):
    """The distinct word runs of a block of benchmark items, ordered by hash."""

    hashes: np.ndarray
    place: np.ndarray  # where in the run its rarest word is
    length: np.ndarray
    start: np.ndarray  # its first word in ``words``
    words: Words  # of all items
    rarest: np.ndarray  # hashes of all rarest words, in order
    first: np.ndarray  # its first item in ``item``, and after the last run their number
    item: np.ndarray


def _item_runs(texts: pa.Array, width: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and item of every run; an item shorter than ``width`` is one run."""
    words = split_words(texts, LOWER_ALNUM, lower=True)
    counts = words.counts()
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), runs)
    start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
    return words, start, np.minimum(counts[item], width), item


def word_counts(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How often each of the ``wanted`` (sorted) word hashes occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = word_hashes(split_words(part.column("text"), LOWER_ALNUM, lower=True))
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                total += np.bincount(np.where(wanted[at] == hashes, at, len(wanted)), minlength=len(total))
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["at", "times"])

    counts = docs.select("text").mapInArrow(run, "at long, times long").groupBy("at").agg(F.sum("times").alias("times"))
    return {int(wanted[row["at"]]): row["times"] for row in counts.collect()}  # as many rows as the items have words


def index_windows(items: pa.Table, docs: DataFrame, width: int = WINDOW_WORDS) -> Windows:
    """The distinct runs of ``items`` (text), each with the word that is rarest in ``docs`` and the items that hold it."""
    words, start, length, item = _item_runs(items.column("text").combine_chunks(), width)
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(_joined(words, *run), len(numbers)) for run in zip(start, length, strict=True)], dtype=np.int64)
    del numbers
    once = np.unique(number, return_index=True)[1]
    start, length = start[once], length[once]
    hashes = word_hashes(words)
    places = np.arange(width)
    inside = places < length[:, None]
    runs = np.where(inside, np.append(hashes, np.zeros(width, np.uint64))[start[:, None] + places], np.uint64(0))
    known = np.unique(hashes)
    times = word_counts(docs, known) if len(known) else {}
    often = np.array([times.get(int(h), 0) for h in known])
    weight = np.where(inside, often[np.searchsorted(known, runs.ravel()).clip(max=len(known) - 1)].reshape(runs.shape), np.iinfo(np.int64).max)
    place = weight.argmin(axis=1) if len(runs) else np.zeros(0, np.int64)
    rarest = np.unique(runs[np.arange(len(runs)), place])
    key = np.zeros(len(runs), dtype=np.uint64)
    for size in np.unique(length):
        key[length == size] = window_hashes(hashes, size)[start[length == size]]
    order = np.argsort(key, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    by_run = np.argsort(rank[number], kind="stable") if len(number) else number
    first = np.append(0, np.cumsum(np.bincount(number, minlength=len(order))[order]))
    return Windows(key[order], place[order], length[order], start[order], words, rarest, first, item[by_run])


def _joined(words: Words, start: int, length: int) -> bytes:
    spans = zip(words.starts[start : start + length], words.ends[start : start + length], strict=True)
    return b" ".join(words.data[a:b].tobytes() for a, b in spans)


def find_windows(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence in the given texts.

    Only runs around a rarest word are looked up, once for each place that it can have in a run.
    """
    hashes = word_hashes(words)
    hit = np.flatnonzero(windows.rarest[np.minimum(np.searchsorted(windows.rarest, hashes), len(windows.rarest) - 1)] == hashes)
    text = np.searchsorted(words.first, hit, side="right") - 1
    low, high = words.first[text], words.first[text + 1]
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in np.unique(windows.length) if len(hit) else ():
        runs = window_hashes(hashes, length)
        for place in np.unique(windows.place[windows.length == length]):
            start = hit - place
            start = start[(start >= low) & (start + length <= high)]
            window = np.minimum(np.searchsorted(windows.hashes, runs[start]), len(windows.hashes) - 1)
            same = (windows.hashes[window] == runs[start]) & (windows.place[window] == place) & (windows.length[window] == length)
            start, window = start[same], window[same]
            right = [_joined(words, s, length) == _joined(windows.words, windows.start[w], length) for s, w in zip(start, window, strict=True)]
            starts.append(start[np.array(right, dtype=bool)])
            found.append(window[np.array(right, dtype=bool)])
    return np.concatenate(starts), np.concatenate(found)


def _in_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The benchmark's rows in blocks of about ``block_bytes`` of text."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()


def find_benchmark_text(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what it shares with the benchmark ``items`` (item_id, text).

    Adds ``n_words``, ``n_hit`` (words inside a run of ``width`` words of an item; an item with
    fewer words is one run), ``hit_mask`` (a bit per word), ``items`` (ids of the items found, as
    sorted strings) and ``contaminated``.  Null texts and items have no words.  Input columns of
    these names are replaced, repeated rows stay.  A benchmark beyond ``block_bytes`` is looked
    for in several passes over the documents.
    """
    added = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("hit_mask", BinaryType()),
             StructField("items", ArrayType(StringType())), StructField("contaminated", BooleanType())]
    rest, schema = with_columns_added(docs, added)
    found = rest.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    for block in _in_blocks(items, block_bytes):
        found = found.mapInArrow(_search(index_windows(block, docs, width), block.column("item_id").to_pylist(), schema), schema)
    return found


def _search(windows: Windows, item_ids: list[str], schema: StructType):
    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(part.column("text"), LOWER_ALNUM, lower=True)
        start, window = find_windows(words, windows) if len(windows.length) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        hit = covered(start, windows.length[window], len(words.starts))
        text = np.searchsorted(words.first, start, side="right") - 1
        items = [set(x or ()) for x in part.column("items").to_pylist()]
        for row, run in set(zip(text.tolist(), window.tolist(), strict=True)):
            items[row].update(item_ids[item] for item in windows.item[windows.first[run] : windows.first[run + 1]])
        masks = []
        for row, before in enumerate(part.column("hit_mask").to_pylist()):
            mask = np.packbits(hit[words.first[row] : words.first[row + 1]])
            masks.append(mask | np.frombuffer(before, np.uint8) if before else mask)
        n_hit = np.array([int(np.bitwise_count(mask).sum()) for mask in masks])
        own = {
            "n_words": pa.array(words.counts()), "n_hit": pa.array(n_hit),
            "hit_mask": pa.array([mask.tobytes() for mask in masks], pa.binary()),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())), "contaminated": pa.array(n_hit > 0),
        }
        return pa.RecordBatch.from_arrays([own.get(name, part.column(name)) for name in schema.names], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(search, slices(batch, "text"))

    return run
