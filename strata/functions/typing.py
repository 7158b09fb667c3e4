"""Text -> type checks and conversions used by schema inference and typed loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_TEXT = r"(?i)^(true|false)$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_END = "\u2404 end of value"

# Inference candidates, tried in this order; a column takes the first whose text
# form every non-NULL value has, else string.
INFERENCE_ORDER = (
    (T.LongType(), INTEGER_TEXT),
    (T.DoubleType(), NUMBER_TEXT),
    (T.BooleanType(), BOOLEAN_TEXT),
    (T.TimestampNTZType(), TIMESTAMP_TEXT),
)


def is_json_text(text: Column) -> Column:
    """True if the whole text is one JSON value of any kind; objects may repeat a key.

    A parser stops after the first value, so the text is read as the first of two elements: whatever
    follows it, or cuts it short, then breaks the list or changes its length.
    """
    listed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    return F.coalesce((F.json_array_length(listed) == 2) & (F.get_json_object(listed, "$[1]") == _END), F.lit(False))


def convert(text: Column, data_type: T.DataType, is_json: bool = False) -> tuple[Column, Column]:
    """(value, ok) for a text field loaded into ``data_type``.

    ``ok`` is False when a non-NULL text does not convert; NULL text is always ok.
    JSON columns keep their text and only check that it parses.
    """
    if is_json or isinstance(data_type, T.VariantType):
        ok = is_json_text(text)
        value = text
    elif isinstance(data_type, T.LongType | T.IntegerType | T.ShortType | T.ByteType):
        value = text.try_cast(data_type.simpleString())
        ok = text.rlike(INTEGER_TEXT) & value.isNotNull()
    elif isinstance(data_type, T.DoubleType | T.FloatType | T.DecimalType):
        value = text.try_cast(data_type.simpleString())
        ok = text.rlike(NUMBER_TEXT) & value.isNotNull()
    elif isinstance(data_type, T.BooleanType):
        value = F.lower(text) == "true"
        ok = text.rlike(BOOLEAN_TEXT)
    elif isinstance(data_type, T.TimestampNTZType | T.TimestampType):
        value = text.try_cast(data_type.simpleString())
        ok = text.rlike(TIMESTAMP_TEXT) & value.isNotNull()
    elif isinstance(data_type, T.StringType):
        value, ok = text, F.lit(True)
    else:
        value = text.try_cast(data_type.simpleString())
        ok = value.isNotNull()
    return F.when(text.isNotNull(), value), text.isNull() | ok


def recast(value: Column, given: T.DataType, wanted: T.DataType, is_json: bool = False) -> tuple[Column, Column]:
    """(value of type ``given`` as ``wanted``, whether that loses nothing); JSON columns take nested values as their JSON text."""
    if is_json and isinstance(given, T.StructType | T.ArrayType | T.MapType):
        return F.to_json(value), F.lit(True)
    if given == wanted and not is_json:
        return value, F.lit(True)
    if isinstance(given, T.StringType):
        return convert(value, wanted, is_json)
    new = value.try_cast(wanted)
    return new, new.try_cast(given).eqNullSafe(value)


def physical(data_type: T.DataType) -> T.DataType:
    """Storage type of a RAW column: JSON (VARIANT) columns are kept as their text."""
    return T.StringType() if isinstance(data_type, T.VariantType) else data_type
