"""JSON column expressions, all built on Spark's VARIANT functions (JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from strata.spec import FlattenField

# JSON kinds reported by json_kind().
NULL, EMPTY_OBJECT, EMPTY_ARRAY, SCALAR, OBJECT, ARRAY = (
    "null", "empty_object", "empty_array", "scalar", "object", "array")


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL for malformed text. An object that repeats a key has the last value for it.

    Spark takes such objects only under a session setting, which is read when the query runs, so it is left on.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def json_kind(text: Column) -> Column:
    """Classify JSON text: null (SQL NULL, JSON null or not JSON), empty_object,
    empty_array, scalar, object or array.

    The parsed value decides validity; the first non-blank character decides the
    container kind, so no object is materialised just to be classified.
    """
    v = parse(text)
    head = F.regexp_extract(text, r"^\s*(.)", 1)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(NULL))
        .when(text.rlike(r"^\s*\{\s*\}\s*$"), F.lit(EMPTY_OBJECT))
        .when(text.rlike(r"^\s*\[\s*\]\s*$"), F.lit(EMPTY_ARRAY))
        .when(head == "{", F.lit(OBJECT))
        .when(head == "[", F.lit(ARRAY))
        .otherwise(F.lit(SCALAR))
    )


def has_content(text: Column) -> Column:
    """True when the text is a JSON object or array with at least one entry.

    This is the net effect of a lateral flatten over the column: rows whose JSON
    is NULL, null, {}, [] or a scalar yield no entries and so drop out.
    """
    return json_kind(text).isin(OBJECT, ARRAY)


def value_type(v: Column) -> Column:
    """JSON type name of a VARIANT value: object, array, boolean, number, string or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "STRING", F.lit("string"))
        .otherwise(F.lit("number"))
    )


def extract(v: Column, f: FlattenField, strict: bool = True) -> Column:
    """Read one configured field from a parsed JSON column and cast it.

    A missing key, JSON null or a non-object gives NULL. With ``strict`` a value
    that cannot be converted fails the job; otherwise it gives NULL.
    """
    getter = F.variant_get if strict else F.try_variant_get
    return getter(v, f.json_path, f.data_type.simpleString()).alias(f.alias)


def entry_list(v: Column) -> Column:
    """The top-level entries of a VARIANT, as an array of (ENTRY_KEY, ENTRY_INDEX, ENTRY_VALUE).

    An object gives its keys, an array its elements by 0-based position, anything else NULL.
    """
    as_map, as_array = entries(v)
    kind = "array<struct<ENTRY_KEY:string,ENTRY_INDEX:int,ENTRY_VALUE:variant>>"
    from_map = F.transform(F.map_entries(as_map), lambda e: F.struct(e["key"], F.lit(None).cast("int"), e["value"]))
    from_array = F.transform(as_array, lambda x, i: F.struct(F.lit(None).cast("string"), i, x))
    return F.coalesce(from_map.cast(kind), from_array.cast(kind))


def entries(v: Column) -> tuple[Column, Column]:
    """The object (key -> value map) and array views of a VARIANT, NULL when it is not one."""
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    as_array = F.try_variant_get(v, "$", "array<variant>")
    return as_map, as_array
