"""Spelling variants: words of a corpus grouped under the frequent word that they are one edit away from.

Two words that differ by one edit have letter multisets that differ in two letters at most.  A
multiset is read as a binary vector (one place per letter and occurrence), the places are
dealt to a few parts, and a signature leaves some parts out: words that differ in no more
places than that share a signature.  A join on equal signatures finds the candidates, and
the edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import written
from orderflow.sources.tables import spread

WORDS = r"[A-Za-zÀ-ÿ]+"
#: A word is cut into so many pieces; one edit leaves all but one of them as they are.
PIECES = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, A to Z in lower case; a null text has no words."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    words = runs.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where((F.length("word") >= least_length) & (F.col("n") >= least_count))


def _parts(word: Column, count: int) -> list[Column]:
    """The letters of a word, each with its occurrence number, dealt to ``count`` parts."""
    letters = F.array_sort(F.split(word, ""))
    places = F.transform(letters, lambda letter, at: F.concat(letter, (at - F.array_position(letters, letter)).cast("string")))
    dealt = F.transform(places, lambda x: F.struct(F.pmod(F.xxhash64(x), F.lit(count)).alias("part"), x.alias("place")))

    def part(number: int) -> Column:
        return F.array_join(F.transform(F.filter(dealt, lambda x: x["part"] == number), lambda x: x["place"]), "")

    return [part(number) for number in range(count)]


def _signatures() -> list[Column]:
    """Signatures of a word that has the columns ``word``, ``size``, ``a0``.. and ``b0``..

    Words of equal length differ in two places, so two of three parts are left out; if one
    word is a letter longer they differ in one, and one of two parts is left out.  Each
    signature also holds the letters outside one piece of the word, the piece with the edit.
    """
    word, out = F.col("word"), []
    for longer, shared, parts, gone in ((0, F.col("size"), 3, 2), (0, F.col("size"), 2, 1), (1, F.col("size") - 1, 2, 1)):
        for piece in range(PIECES):
            start, end = (F.floor(shared * at / PIECES).cast("int") for at in (piece, piece + 1))
            rest = (F.substring(word, F.lit(1), start), F.substring(word, end + 1 + longer, F.col("size")))
            for left in combinations(range(parts), parts - gone):
                kept = [F.col(f"{'ab'[parts == 2]}{at}") for at in left]
                out.append(F.xxhash64(F.lit(parts), F.lit(piece), shared, F.lit(str(left)), *rest, *kept))
    return out


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced character: ``word``, ``near`` and the count ``near_n``, both ways round."""
    parts = {f"{name}{at}": part for name, count in (("a", 3), ("b", 2)) for at, part in enumerate(_parts(F.col("word"), count))}
    signed = words.select("word", "n", F.length("word").alias("size"), *[part.alias(name) for name, part in parts.items()])
    signed = signed.select("word", "n", F.explode(F.array_distinct(F.array(*_signatures()))).alias("signature"))
    left, right = signed.alias("l"), signed.alias("r")
    near = (F.col("l.word") < F.col("r.word")) & (F.levenshtein("l.word", "r.word", 1) == 1)
    pairs = left.join(right, (F.col("l.signature") == F.col("r.signature")) & near).select(
        F.col("l.word").alias("a"), F.col("l.n").alias("a_n"), F.col("r.word").alias("b"), F.col("r.n").alias("b_n")
    ).distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts with the word that each is probably a misspelling of.

    A word's ``form`` is its most frequent near word (the first in code-point order, if several), if
    that is at least ``ratio`` (2 or more) times as frequent; ``root`` follows the forms to the last one.
    Returns word, form, root, n, n_near (near words) and form_n.

    Null and empty texts have no words; repeated rows count as often as they occur; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = written(word_counts(docs, least_length, least_count), "words")
    best = near_words(spread(words)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    joined = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    formed = written(joined.select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    ), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    steps = 1
    while ratio**steps < 2**63:  # counts grow by the ratio at each step, so no path is longer; each join doubles what is followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        steps *= 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
