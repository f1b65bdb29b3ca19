"""Text helpers shared by the feed parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's trim sees it: ASCII and Unicode spaces, line
# breaks and the byte-order mark. Java's \s alone misses the Unicode spaces.
WS = r"[\s\x{0B}\p{Z}\x{FEFF}]"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces and BOMs included."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def blank_to_null(c: Column) -> Column:
    """Null for null or the empty string."""
    return F.nullif(c, F.lit(""))


def absent_id(c: Column) -> Column:
    """Marketplace ids as text: null, '' and '0' all mean no id."""
    return F.when(c.isNull() | c.isin("", "0"), F.lit(None).cast("string")).otherwise(c)


def literal_pattern(c: Column) -> Column:
    """A regex that matches the text of ``c`` literally (Java \\Q...\\E quoting)."""
    return F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def whole_json(text: str) -> Column:
    """A text as a variant if it is one JSON value and nothing else, else null.

    The parser stops after the first value. Inside an array and inside an object
    it also has to accept what comes after it.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), F.col(text), F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))
