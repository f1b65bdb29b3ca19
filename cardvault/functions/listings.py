"""Column rules for marketplace listings: language, label, code match and grade prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardvault.functions.catalog import variant_slug
from cardvault.functions.text import absent_id, literal_pattern

# A bracketed label: '[' then one or more characters other than ']' then ']'.
BRACKET_GROUP = r"\[([^\]]+)\]"

# Listing price columns (cents as text) and the (grading company, grade) each one prices.
GRADE_COLUMNS = [
    ("loose-price", None, None),
    ("manual-only-price", "PSA", "10.0"),
    ("graded-price", "PSA", "9.0"),
    ("box-only-price", "PSA", "9.5"),
    ("bgs-10-price", "BGS", "10.0"),
    ("condition-17-price", "CGC", "10.0"),
    ("condition-18-price", "SGC", "10.0"),
]


def flat_name(feed_name: str) -> str:
    return feed_name.replace("-", "_")


def listing_language(console_name: Column) -> Column:
    """JP when the console name mentions 'japanese' in any case; every other listing is EN."""
    return F.when(F.coalesce(F.lower(console_name).contains("japanese"), F.lit(False)), "JP").otherwise("EN")


def listing_label(product_name: Column) -> Column:
    """Inner text of the first bracketed group, untrimmed; null when there is none."""
    return F.nullif(F.regexp_extract(F.coalesce(product_name, F.lit("")), BRACKET_GROUP, 1), F.lit(""))


def listing_variant(label: str) -> Column:
    """Variant slug of the named label column."""
    return variant_slug(label)


def listing_tcg_id(tcg_id: Column) -> Column:
    return absent_id(tcg_id)


def names_code(product_name: Column, code: Column) -> Column:
    """The name holds the code literally at an occurrence not followed by an ASCII letter or digit."""
    pattern = F.concat(literal_pattern(code), F.lit("(?![A-Za-z0-9])"))
    return F.regexp_like(F.coalesce(product_name, F.lit("")), pattern)


def cents_to_price(cents: Column) -> Column:
    """Cents as text to money, rounded half up; null unless a number above zero."""
    value = cents.try_cast("decimal(30,6)")
    return F.when(value > 0, F.round(value / F.lit(100), 2).cast("decimal(12,2)"))
