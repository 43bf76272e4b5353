"""JSON helpers over Spark's VARIANT type.

Raw shop payloads are schemaless: a field may be absent, JSON null, a string, a
number, a boolean, an array or an object, and several spellings of one field
coexist.  Parsing each body once into a VARIANT keeps all of these apart (absent
vs. null, ``0`` vs. ``"0"``), which a fixed ``from_json`` schema cannot.

An object is turned once into a *field map*: ``map<string, entry>`` where each
entry holds the value (``v``), its text (``s``: strings unquoted, numbers and
booleans as written, containers as JSON), whether it is a string (``q``) or a
container (``c``), and its truthiness under the Python rule (``t``: ``""``, zeros,
``false``, null, ``[]`` and ``{}`` are falsy).  Under the JavaScript rule empty
containers count as values too.  Alias chains are then cheap map lookups, so the
plan stays small and every value is serialized once.  Everything is a native
Column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import utrim

ENTRY_TYPE = "struct<v:variant,s:string,q:boolean,c:boolean,t:boolean>"


def elements(x: Column) -> Column:
    """A JSON array as ``array<variant>``; NULL when ``x`` is not an array."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_object(x: Column) -> Column:
    """True when the VARIANT holds a JSON object (a cheap shape test, no serialization)."""
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def fields(v: Column) -> Column:
    """The field map of a JSON object; NULL when ``v`` is not an object."""
    raw = F.try_variant_get(v, "$", "map<string,variant>")
    # The kind tells strings, containers and plain values apart without writing each value as JSON.
    with_text = F.transform_values(
        raw,
        lambda k, x: F.struct(
            x.alias("v"), F.schema_of_variant(x).alias("kind"), F.try_variant_get(x, "$", "string").alias("s")
        ),
    )

    def judged(k: Column, e: Column) -> Column:
        # JSON has no infinity: a number beyond the range of a double is written as a string.
        is_text = (e["kind"] == "STRING") | e["s"].isin("Infinity", "-Infinity")
        is_container = F.startswith(e["kind"], F.lit("OBJECT")) | F.startswith(e["kind"], F.lit("ARRAY"))
        # Read as numbers, zeros and false are 0 and null is NULL.
        is_nonzero = F.coalesce(F.try_variant_get(e["v"], "$", "double") != 0, F.lit(False))
        filled = F.when(e["kind"] == "STRING", e["s"] != "").when(is_container, ~e["s"].isin("[]", "{}")).otherwise(is_nonzero)
        return F.struct(
            e["v"].alias("v"), e["s"].alias("s"), is_text.alias("q"), is_container.alias("c"), filled.alias("t")
        )

    return F.transform_values(with_text, judged)


def entry(m: Column, key: str) -> Column:
    """The entry under ``key`` (NULL when absent)."""
    return F.element_at(m, F.lit(key))


def truthy(e: Column, js: bool = False) -> Column:
    return F.coalesce(e["t"] | e["c"] if js else e["t"], F.lit(False))


def first(m: Column, keys: Sequence[str], js: bool = False) -> Column:
    """The entry of the first truthy alias in ``keys`` (NULL if none)."""
    picks = [F.when(truthy(entry(m, k), js), entry(m, k)) for k in keys]
    return F.coalesce(*picks) if len(picks) > 1 else picks[0]


def text(e: Column) -> Column:
    return e["s"]


def first_text(m: Column, keys: Sequence[str], default: str | None = "", js: bool = False) -> Column:
    """Text of the first truthy alias, else ``default`` (NULL when ``default`` is None)."""
    picks = [F.when(truthy(entry(m, k), js), entry(m, k)["s"]) for k in keys]
    t = F.coalesce(*picks) if len(picks) > 1 else picks[0]
    return t if default is None else F.coalesce(t, F.lit(default))


def is_string(e: Column) -> Column:
    return F.coalesce(e["q"], F.lit(False))


def is_number(e: Column) -> Column:
    return F.coalesce(~e["q"] & e["s"].rlike(r"^-?[0-9]"), F.lit(False))


_INT_TEXT = r"^[+-]?[0-9]+$"
_NUM_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_int(e: Column) -> Column:
    """Integer value of an entry: numbers truncate toward zero, integer text is read.

    NULL when the value cannot be converted (fractional text, words, booleans,
    containers, null); callers decide whether that rejects the record.
    """
    trimmed = utrim(e["s"])
    return (
        F.when(is_number(e), F.try_variant_get(e["v"], "$", "bigint"))
        .when(is_string(e) & trimmed.rlike(_INT_TEXT), trimmed.try_cast("bigint"))
    )


def to_double(e: Column) -> Column:
    """Numeric value of a JSON number or numeric text; NULL otherwise."""
    trimmed = utrim(e["s"])
    return (
        F.when(is_number(e), F.try_variant_get(e["v"], "$", "double"))
        .when(is_string(e) & trimmed.rlike(_NUM_TEXT), trimmed.try_cast("double"))
    )


def as_list(e: Column) -> Column:
    """An entry's array as ``array<variant>``, a lone object wrapped in a list, else NULL."""
    return F.coalesce(elements(e["v"]), F.when(is_object(e["v"]), F.array(e["v"])))


def is_array(e: Column) -> Column:
    return elements(e["v"]).isNotNull()
