"""Expressions for the datasets' CSV dialect.

Header row; comma separated; records end at a newline outside quotes. A field
may be enclosed in double quotes: inside, ``\\"`` and ``""`` each stand for one
quote, ``\\\\`` for one backslash, and commas and newlines are data. Unenclosed
fields are literal. Spaces, tabs and carriage returns around a field are
trimmed; enclosed content is kept as is. The fields ``''``, ``NULL`` and
``null`` (after trimming, enclosed or not) are NULL.

All matching is done with Java regular expressions inside Spark SQL functions,
so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null tokens of the dialect.
NULL_TOKENS = ("", "NULL", "null")

# Stands in a text for bytes that are not UTF-8: three code points that Unicode keeps out of texts.
INVALID_BYTES = "\ufdd0\uffff\ufdd1"

# Begins a record that isn't one: its quotes don't close, or close in a later record. It has one field, its whole text.
UNTERMINATED = "\ufdd2\uffff\ufdd3"

_WS = r"[ \t\r]"
# Content of an enclosed field: any char but quote or backslash, an escaped char, or a doubled quote.
_QUOTED_BODY = r'(?:[^"\\]|\\.|"")*+'
_QUOTED_FIELD = _WS + r'*"' + _QUOTED_BODY + r'"[^,]*'
_PLAIN_FIELD = r'(?!' + _WS + r'*")[^,]*'
_FIELD = r"(?:" + _QUOTED_FIELD + "|" + _PLAIN_FIELD + ")"

# A physical line read from a record start is complete when all its quotes close.
COMPLETE_FROM_RECORD_START = r"(?s)^" + _FIELD + r"(?:," + _FIELD + r")*+\z"
# A line that starts inside an enclosed field is complete when that field and all later ones close.
COMPLETE_FROM_INSIDE_QUOTES = r"(?s)^" + _QUOTED_BODY + r'"[^,]*(?:,' + _FIELD + r")*+\z"
# A record over several lines is sound if nothing stands between a closing quote and the next comma. Otherwise the quote that
# closed its field was meant to open one, in a record that follows.
_SOUND_FIELD = r"(?:" + _WS + r'*"' + _QUOTED_BODY + r'"' + _WS + "*|" + _PLAIN_FIELD + ")"
SOUND_RECORD = r"(?s)^" + _SOUND_FIELD + r"(?:," + _SOUND_FIELD + r")*+\z"
# One field followed by its separator (a comma is appended to every record).
FIELD_TOKEN = r"(?s)(" + _FIELD + r"),"
_ENCLOSED_CONTENT = r"(?s)^" + _WS + r'*"(' + _QUOTED_BODY + r')"'
_ESCAPE = r'\\(["\\])|"(")'


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """True when a physical line leaves an enclosed field open at its end."""
    pattern = COMPLETE_FROM_INSIDE_QUOTES if starts_inside else COMPLETE_FROM_RECORD_START
    return ~line.rlike(pattern)


def field_value(token: Column) -> Column:
    """The text of one field token: enclosed content unescaped, or plain text trimmed."""
    enclosed = token.rlike(r"^" + _WS + r'*"')
    content = F.regexp_replace(F.regexp_extract(token, _ENCLOSED_CONTENT, 1), _ESCAPE, "$1$2")
    plain = F.trim(token, F.lit(" \t\r"))
    return F.when(enclosed, content).otherwise(plain)


def split_fields(record: Column) -> Column:
    """Array of field texts of a record (none NULL)."""
    tokens = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_TOKEN), 1)
    return F.when(record.startswith(UNTERMINATED), F.array(record)).otherwise(F.transform(tokens, field_value))


def null_tokens(fields: Column) -> Column:
    """Replace the dialect's null tokens by NULL, keeping field count and order."""
    return F.transform(fields, lambda f: F.when(~F.trim(f, F.lit(" \t\r")).isin(*NULL_TOKENS), f))
