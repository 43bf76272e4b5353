"""Line deduplication: passages of several lines that occur more than once in the corpus.

Every run of ``min_lines`` lines is compared with all others, so a repeated passage goes
whole, wherever it stands and however short it is.  Runs count as equal when their SHA-256
digests are.  Of equal runs the first stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.common import fence

#: Shorter passages are never removed: single lines repeat for good reasons.
MIN_LINES = 2


def _with_lines(rows: DataFrame) -> DataFrame:
    """Add ``lines`` to rows that hold a document in ``row``; a null text has none."""
    # The fence keeps the next step from splitting the text again for every line.
    return fence(rows.withColumn("lines", F.split("row.text", "\n", -1)))


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """doc_id, ``text_hash`` and ``starts``: the sorted indexes of lines where a run begins that stands earlier in the corpus."""
    rows = _with_lines(docs.select(F.struct("doc_id", "text").alias("row")))
    last = F.size("lines") - min_lines

    def run(_: Column, at: Column) -> Column:
        return F.when(at <= last, F.array_join(F.slice("lines", at + 1, min_lines), "\n"))

    runs = rows.select("row.doc_id", F.xxhash64("row.text").alias("text_hash"), F.posexplode(F.transform("lines", run)).alias("at", "run"))
    places = runs.where(F.col("run").rlike(r"\S")).select(
        F.unhex(F.sha2("run", 256)).alias("digest"), F.struct("doc_id", "text_hash", "at").alias("place")
    )
    first = places.groupBy("digest").agg(F.count("*").alias("times"), F.min("place").alias("first")).where("times > 1")
    # The fence has the first places dealt out anew, which lets Spark split the join where one run is very common.
    found = places.join(fence(first.select("digest", "first")), "digest")
    # Within a document, a run that overlaps the first one is still part of it.
    later = F.struct("place.doc_id", "place.text_hash", (F.col("place.at") - min_lines).alias("at")) >= F.col("first")
    return found.where(later).groupBy("place.doc_id", "place.text_hash").agg(F.array_sort(F.collect_set("place.at")).alias("starts"))


def _kept_lines(min_lines: int) -> Column:
    """``lines`` without the runs at ``starts``: what lies before, between and after them."""

    def between(at: Column) -> Column:
        begin = F.when(at == 0, 0).otherwise(F.get("starts", at - 1) + min_lines)
        end = F.coalesce(F.get("starts", at), F.size("lines"))
        return F.slice("lines", begin + 1, F.greatest(end - begin, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size("starts")), between))


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without passages of ``min_lines`` or more lines that stand earlier in the corpus.

    Documents count in the order of doc_id (null first), then of a hash of the text.  Rows equal
    in both are one document, so all of them keep the same lines.  Adds ``n_lines`` and ``n_removed``
    (lines); input columns of these names are replaced.  Null texts stay null, and a text that
    goes whole becomes empty.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    repeated = repeated_runs(docs, min_lines)
    same = F.col("row.doc_id").eqNullSafe(repeated["doc_id"]) & (F.xxhash64("row.text") == repeated["text_hash"])
    marked = rows.join(repeated, same, "left").select("row", F.coalesce("starts", F.array().cast("array<int>")).alias("starts"))
    cut = fence(_with_lines(marked).withColumn("kept", _kept_lines(min_lines)))
    n_lines, n_kept = (F.when(F.col(c).isNull(), 0).otherwise(F.size(c)) for c in ("lines", "kept"))
    return cut.select(
        *[F.array_join("kept", "\n").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns],
        n_lines.alias("n_lines"),
        (n_lines - n_kept).alias("n_removed"),
    )
