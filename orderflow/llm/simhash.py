"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints within the radius agree in at least one of four bands, and the rest of
the bits again in one of four parts; rows that share such a key meet in one task.
There the bits are stored in planes, 64 fingerprints to a machine word, so one
operation updates 64 distances at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderflow.llm.components import components
from orderflow.llm.tables import written

RADIUS = 3
SHINGLE_WORDS = 3
#: Fingerprints that one task compares with each other for one key; larger groups are dealt out in pairs of parts.
GROUP_ROWS = 8192

_BLOCKS = 1 << 19
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text, 0 without words; ``A`` to ``Z`` count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(width, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    often = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little")
        often += part.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * often > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], StructField("bits", LongType())]))


def _groups_end(keys: np.ndarray) -> np.ndarray:
    """For each row of sorted keys, the index after the last row with the same key."""
    last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) + 1
    return np.repeat(last, np.diff(np.append(0, last)))


def close_pairs(bits: np.ndarray, end: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j < end[i] of fingerprints that differ in ``radius`` bits or fewer."""
    count = len(bits)
    lanes = np.zeros((-(-count // 64) * 64, 64), dtype=np.uint8)
    lanes[:count] = np.unpackbits(bits.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.packbits(np.ascontiguousarray(lanes.T), axis=1, bitorder="little").view("<u8")
    first = (np.arange(count) + 1) // 64
    words = np.where(end > np.arange(count) + 1, (end - 1) // 64 - first + 1, 0)
    places = max(1, radius.bit_length())
    start = 2**places - 1 - radius  # the counters run over exactly when a distance passes the radius
    total = np.cumsum(words)
    low = 0
    while low < count:
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + _BLOCKS, side="right")))
        query = np.repeat(np.arange(low, high), words[low:high])
        word = first[query] + np.arange(len(query)) - np.repeat(np.cumsum(words[low:high]) - words[low:high], words[low:high])
        counters = [np.full(len(query), _ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(places)]
        over = np.zeros(len(query), dtype=np.uint64)
        for plane in range(64):
            carry = planes[plane][word] ^ (np.uint64(0) - (bits[query] >> np.uint64(plane) & np.uint64(1)))
            for counter in counters:
                kept = counter & carry
                counter ^= carry
                carry = kept
            over |= carry
            if plane % 8 == 7:
                near = over != _ALL  # a block whose 64 distances all passed the radius is done
                query, word, over = query[near], word[near], over[near]
                counters = [counter[near] for counter in counters]
        block, lane = np.nonzero(np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64))
        i, j = query[block], word[block] * 64 + lane
        right = (j > i) & (j < end[i])
        yield i[right], j[right]
        low = high


def _join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of linked rows; ``root`` holds each row's group as its smallest row."""
    while True:
        a, b = root[i], root[j]
        open_links = a != b
        if not open_links.any():
            return root
        i, j = i[open_links], j[open_links]
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node: links that join all close fingerprints of each key."""
    held: list[pa.RecordBatch] = []

    def found(rows: pa.Table) -> pa.RecordBatch:
        node, bits, key = (rows.column(name).to_numpy() for name in ("node", "bits", "key"))
        root = np.arange(len(node))
        for i, j in close_pairs(bits.view(np.uint64), _groups_end(key), radius):
            root = _join_groups(root, i, j)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        key = rows.column("key").to_numpy()
        whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on in the next batch
        if whole:
            yield found(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield found(pa.Table.from_batches(held))


def _keys(bits: str) -> F.Column:
    """Sixteen keys: each of four 16-bit bands with each quarter of the other 48 bits."""
    keys = []
    for band in range(4):
        own = F.shiftrightunsigned(bits, 16 * band).bitwiseAND(0xFFFF)
        low = F.col(bits).bitwiseAND((1 << 16 * band) - 1)
        high = F.shiftleft(F.shiftrightunsigned(F.shiftrightunsigned(bits, 16 * band), 16), 16 * band)
        rest = low.bitwiseOR(high)
        for part in range(4):
            quarter = F.shiftrightunsigned(rest, 12 * part).bitwiseAND(0xFFF)
            keys.append(F.shiftleft(own, 16).bitwiseOR(quarter).bitwiseOR(F.lit((4 * band + part) << 32)))
    return F.array(*keys)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most ``radius`` (3 or less)
    differing bits lead to.  Texts without words share the fingerprint 0.  A row without
    a doc_id gets the component of its fingerprint, null if no row with an id is near.
    """
    if not 0 <= radius <= 3:
        raise ValueError("keys are made for a radius of 3 bits or less")
    each = written(fingerprints(docs, width), "fingerprints")
    nodes = each.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    nodes = written(nodes, "distinct-fingerprints")
    keyed = nodes.select("node", "bits", F.explode(_keys("bits")).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
    parts = large.select("key", F.ceil(F.col("count") / (GROUP_ROWS // 2)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    dealt = (
        keyed.join(parts, "key", "left").fillna(1, ["parts"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("key", F.when(F.col("parts") == 1, F.col("key")).otherwise(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))))
    )
    links = (
        dealt.select("node", "bits", "key").repartition("key").sortWithinPartitions("key", "node")
        .mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    )
    groups = components(links)
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    text = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return each.join(named, "bits", "left").select("doc_id", text, "component_id")
