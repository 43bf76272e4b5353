"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are integer inner products.  Every vector is stored with its angles to a few reference
directions.  By the triangle inequality two such angles bound the angle between two vectors,
and with their norms the score.  Vectors with like angles lie together in small windows, and an
anchor is scored against a window only where the bounds reach a score that it looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import written

REFERENCES = 16
#: Vectors per window, per stored chunk, and per group of chunks that one task compares.
WINDOW, CHUNK, GROUP = 128, 4096, 1 << 20
ANCHOR_BLOCK = 1024
#: Products below this are whole numbers in double precision.
_EXACT = 2.0**53
#: More than the rounding of a stored angle, near 0 and pi too.
_SLACK = 1e-6

PACKED = (
    "part int, ids binary, labels binary, vectors binary, angles binary, norms binary, wanted binary"
)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``floor(256 * x)``, shorter ones filled up with zeros."""
    flat = np.asarray(vectors.flatten(), dtype=np.float64)
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return np.floor(256 * out)


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each vector to each direction; a vector of length zero stands upright on all."""
    scale = np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip((vectors / scale) @ directions.T, -1, 1))


def _packer(directions: np.ndarray, size: int, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack rows of like direction into chunks of ``size``, dealt out over ``groups``."""
    names = [field.split()[0] for field in PACKED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for batch in (x for x in batches if x.num_rows):
            ids, labels = (batch.column(name).to_numpy() for name in ("id", "label"))
            vectors = _matrix(batch.column("vector"), directions.shape[1])
            wanted = np.asarray(batch.column("wanted").flatten(), dtype=np.int64).reshape(len(ids), -1)
            norms = np.linalg.norm(vectors, axis=1)
            angles = _angles(vectors, norms, directions)
            order = np.lexsort([angles.min(axis=1), angles.argmin(axis=1)])
            for at in range(0, len(order), size):
                pick = order[at : at + size]
                columns = [ids, labels, vectors, angles, norms, wanted]
                part += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part % groups], pa.int32()), *[pa.array([x[pick].tobytes()], pa.binary()) for x in columns]], names
                )

    return run


def _unpack(row: dict, prefix: str) -> tuple[np.ndarray, ...]:
    def read(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(row[prefix + name], dtype=kind)

    ids = read("ids", np.int64)
    shape = (len(ids), -1)
    return (ids, read("labels", np.int64), read("vectors", np.float64).reshape(shape), read("angles", np.float64).reshape(shape),
            read("norms", np.float64), read("wanted", np.int64).reshape(shape))


def score_bounds(angles: np.ndarray, norms: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each vector with any member of a window.

    ``angles`` and ``norms`` belong to the vectors, ``others`` and ``sizes`` to the window's members.
    """
    low, high = others.min(axis=0), others.max(axis=0)
    near = np.maximum(0, np.maximum(low - angles, angles - high)).max(axis=1) - _SLACK
    opposite = np.maximum(0, np.maximum(angles + low - np.pi, np.pi - angles - high)).max(axis=1) - _SLACK
    most, least = np.cos(np.maximum(near, 0)), -np.cos(np.maximum(opposite, 0))
    small, large = sizes.min(), sizes.max()
    top = norms * most * np.where(most > 0, large, small)
    bottom = norms * least * np.where(least > 0, small, large)
    room = 1 + 1e-9 * norms * large
    return bottom - room, top + room


def _scores(left: np.ndarray, right: np.ndarray, most: float) -> np.ndarray:
    """Integer inner products; ``most`` bounds them.  Those that a long can't hold count as its nearest value."""
    if most < _EXACT:
        return np.rint(left @ right.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in right.tolist()]
    limit = np.iinfo(np.int64)
    return np.array([[min(max(sum(int(x) * y for x, y in zip(row, other, strict=True)), limit.min), limit.max) for other in whole]
                     for row in left.tolist()], dtype=np.int64)


def _first(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the first ``count`` rows of each key, higher scores first, then smaller ids; an id counts once."""
    order = np.lexsort([~scores, ids, keys])
    k, i = keys[order], ids[order]
    order = order[np.append(True, (k[1:] != k[:-1]) | (i[1:] != i[:-1]))[: len(order)]]
    order = order[np.lexsort([ids[order], ~scores[order], keys[order]])]
    k = keys[order]
    start = np.flatnonzero(np.append(True, k[1:] != k[:-1])[: len(k)])
    rank = np.arange(len(k)) - np.repeat(start, np.diff(np.append(start, len(k))))
    return order[rank < count]


class _Best:
    """The best rows found so far for each place (an anchor, or one of its positives)."""

    def __init__(self, places: int, count: int):
        self.count = count
        self.place, self.score, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.full(places, np.iinfo(np.int64).min)  # what a row must reach to be among the best

    def add(self, place: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(place):
            return
        place, score, ids = np.append(self.place, place), np.append(self.score, score), np.append(self.id, ids)
        keep = _first(place, score, ids, self.count)
        self.place, self.score, self.id = place[keep], score[keep], ids[keep]
        full = np.flatnonzero(np.bincount(self.place, minlength=len(self.least)) == self.count)
        worst = np.full(len(self.least), np.iinfo(np.int64).max)
        np.minimum.at(worst, self.place, self.score)
        self.least[full] = worst[full]


def _positives(anchors: tuple, chunk: tuple, best: _Best) -> None:
    """Add the chunk's rows of each anchor's own label to its best ones."""
    ids, labels, vectors, angles, norms, _ = anchors
    for at in range(0, len(chunk[0]), WINDOW):
        other, label, others, their, sizes, _ = (x[at : at + WINDOW] for x in chunk)
        top = score_bounds(angles, norms, their, sizes)[1]
        pick = np.flatnonzero((top >= best.least) & np.isin(labels, label))
        if len(pick):
            score = _scores(vectors[pick], others, norms[pick].max() * sizes.max())
            a, b = np.nonzero((score >= best.least[pick, None]) & (labels[pick, None] == label) & (ids[pick, None] != other))
            best.add(pick[a], score[a, b], other[b])


def _negatives(low: int, high: int) -> Callable[[tuple, tuple, _Best], None]:
    """Add the chunk's rows of other labels that score between ``low`` and ``high`` percent of a positive."""

    def run(anchors: tuple, chunk: tuple, best: _Best) -> None:
        _, labels, vectors, angles, norms, wanted = anchors
        each = wanted.shape[1]
        hundreds, rest = np.divmod(wanted, 100)
        floor, ceiling = low * hundreds - (-low * rest // 100), high * hundreds + high * rest // 100  # both inclusive, in whole scores
        none = wanted < 0
        for at in range(0, len(chunk[0]), WINDOW):
            other, label, others, their, sizes, _ = (x[at : at + WINDOW] for x in chunk)
            bottom, top = score_bounds(angles, norms, their, sizes)
            needed = np.maximum(floor, best.least.reshape(-1, each))
            overlap = (top[:, None] >= needed) & (bottom[:, None] <= ceiling) & ~none
            pick = np.flatnonzero(overlap.any(axis=1))
            if not len(pick):
                continue
            score = _scores(vectors[pick], others, norms[pick].max() * sizes.max())
            differ = labels[pick, None] != label
            for place in range(each):
                fits = (score >= needed[pick, place, None]) & (score <= ceiling[pick, place, None]) & differ & ~none[pick, place, None]
                a, b = np.nonzero(fits)
                best.add(pick[a] * each + place, score[a, b], other[b])

    return run


def _search(anchors: DataFrame, chunks: DataFrame, groups: int, look: Callable[[tuple, tuple, _Best], None], count: int) -> DataFrame:
    """Best rows of each anchor and place: ``anchor``, ``place``, ``id``, ``score``, ``count`` of them from every group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known, best = None, (), None

        def found() -> pa.RecordBatch:
            each = known[5].shape[1]
            columns = [known[0][best.place // each], best.place % each, best.id, best.score]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "place", "id", "score"])

        for batch in batches:
            for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                if row["a_ids"] != block:  # Spark pairs one block of anchors with all chunks of a group, then the next
                    if best:
                        yield found()
                    block, known = row["a_ids"], _unpack(row, "a_")
                    best = _Best(known[5].size, count)
                look(known, _unpack(row, ""), best)
        if best:
            yield found()

    everywhere = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    blocks = everywhere.withColumnsRenamed({c: f"a_{c}" for c in anchors.columns if c != "part"})
    pairs = blocks.hint("merge").join(chunks, "part").drop("part")
    return pairs.mapInArrow(run, "anchor long, place long, id long, score long")


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows over all groups, with their ``rank`` from 1; an id counts once, with its highest score."""
    single = found.groupBy(*keys, "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and positive, the ``negatives`` highest-scoring rows between ``low`` and ``high`` percent of the positive's score.

    ``rows`` has ``id`` and ``label`` (whole numbers) and ``vector`` (numbers); ``is_anchor`` tells
    which rows are anchors.  A component x counts as ``floor(256 * x)``.  An anchor's positives are
    the first ``positives`` other rows of its label.  Higher scores come first, then smaller ids.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component, or a component that is no finite number, take
    no part.  Missing components of shorter vectors are zeros.  Rows with the same id count as one,
    with the highest of their scores; as an anchor, the one with the greatest label and vector.
    Other columns are ignored.
    """
    known = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                        F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
    anchors = known.where("is_anchor").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = written(anchors, "anchors")
    size = known.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    # A few rows, picked by a hash of their id, give the directions.
    some = known.orderBy(F.xxhash64("id"), "id", "vector").limit(REFERENCES).select("vector").toArrow().column("vector").combine_chunks()
    directions = _matrix(some, width)
    length = np.linalg.norm(directions, axis=1)
    directions = directions[length > 0] / length[length > 0, None] if length.any() else np.eye(1, width)
    groups = max(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-size["rows"] // GROUP))

    def packed(frame: DataFrame, wanted: Column, many: int) -> DataFrame:
        return frame.select("id", "label", "vector", wanted.alias("wanted")).mapInArrow(_packer(directions, many, groups), PACKED)

    blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    chunks = written(packed(known, F.array(F.lit(0).cast("long")), CHUNK), "vectors")
    first = packed(anchors.repartition(blocks, "id"), F.array(F.lit(0).cast("long")), ANCHOR_BLOCK)
    found = _search(first, chunks, groups, _positives, positives)
    best = written(_ranked(found, ["anchor"], positives), "positives")
    scores = best.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    wanted = F.array(*[F.coalesce(F.try_element_at("scores", F.lit(rank + 1)), F.lit(-1).cast("long")) for rank in range(positives)])
    second = packed(anchors.join(scores, anchors["id"] == scores["anchor"]).repartition(blocks, "id"), wanted, ANCHOR_BLOCK)
    hard = _ranked(_search(second, chunks, groups, _negatives(low, high), negatives), ["anchor", "place"], negatives)
    hard = hard.select("anchor", (F.col("place") + 1).alias("of"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"),
                       F.col("rank").alias("at"))
    return best.join(hard, (best["anchor"] == hard["anchor"]) & (best["rank"] == hard["of"])).select(
        best["anchor"].alias("anchor_id"), best["id"].alias("positive_id"), F.col("at").cast("int").alias("rank"), "negative_id",
        best["score"].alias("positive_score"), "negative_score",
    )
