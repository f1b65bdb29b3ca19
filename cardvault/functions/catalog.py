"""Column rules for catalog feed items: names, variants, origins, taxonomy, references.

The rule tables below are part of the data contract with the catalog feed:
their values and their order decide results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardvault.functions.text import WS, absent_id

# A parenthesised group: '(' then one or more characters other than ')' then ')'.
PAREN_GROUP = r"\(([^)]+)\)"
ALL_DIGITS = r"^[0-9]+\z"


def trim_sql(x: str) -> str:
    """SQL text stripping white space (Unicode spaces and BOMs included) from both ends."""
    return f"regexp_replace({x}, r'^{WS}+|{WS}+$', '')"


def variant_label_sql(name: str) -> str:
    """SQL text: the last trimmed parenthesised group not only made of ASCII digits."""
    groups = f"transform(regexp_extract_all(coalesce({name}, ''), r'{PAREN_GROUP}', 1), g -> {trim_sql('g')})"
    return f"try_element_at(filter({groups}, g -> NOT g rlike r'{ALL_DIGITS}'), -1)"


def clean_name_sql(name: str) -> str:
    """SQL text: the name without any '(...)' run and the white space before it, trimmed."""
    return trim_sql(f"regexp_replace(coalesce({name}, ''), r'{WS}*\\([^)]*\\)', '')")


def variant_slug_sql(label: str) -> str:
    """SQL text: lower-cased label, runs outside a-z0-9 as '_', ends stripped; else 'normal'."""
    return (f"coalesce(nullif(regexp_replace(regexp_replace(lower({label}), '[^a-z0-9]+', '_'), "
            f"'^_+|_+$', ''), ''), 'normal')")


def variant_label(name: str) -> Column:
    return F.expr(variant_label_sql(name))


def clean_name(name: str) -> Column:
    return F.expr(clean_name_sql(name))


def variant_slug(label: str) -> Column:
    return F.expr(variant_slug_sql(label))


# Print-origin rules, tried in this order; the first match wins. Keywords are
# substrings of the lower-cased set name.
ORIGIN_RULES = [
    ("TOURNAMENT", ["tournament"], None),
    ("BATTLE_EVENT", ["winner", "battle", "event", "prize", "champion"], None),
    ("PREMIUM_COLLECTION", ["premium"], "contains:PRB"),
    ("MAGAZINE", ["magazine", "jump"], None),
    ("PRODUCT_EXCLUSIVE", ["pre-release", "pre release", "starter", "deck", "gift", " tin"], None),
    ("PROMO", ["promo"], "equals:OP-PR"),
]
DEFAULT_ORIGIN = "STANDARD"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def print_origin_sql(set_code: str, set_name: str) -> str:
    """SQL text of the print-origin rules over two column names (one expression, one JVM call)."""
    n = f"lower({set_name})"
    branches = []
    for origin, words, code_rule in ORIGIN_RULES:
        tests = [f"coalesce(contains({n}, {_sql_text(w)}), false)" for w in words]
        if code_rule:
            kind, value = code_rule.split(":", 1)
            test = f"contains({set_code}, {_sql_text(value)})" if kind == "contains" else f"{set_code} = {_sql_text(value)}"
            tests.insert(0, f"coalesce({test}, false)")
        branches.append(f"WHEN {' OR '.join(tests)} THEN {_sql_text(origin)}")
    return f"CASE {' '.join(branches)} ELSE {_sql_text(DEFAULT_ORIGIN)} END"


def print_origin(set_code: str, set_name: str) -> Column:
    """Print origin from the named set code and set name columns by the ordered keyword rules."""
    return F.expr(print_origin_sql(set_code, set_name))


# Feed card types to card categories (exact, case-sensitive). DON is never produced.
CARD_CATEGORIES = {"Leader": "LEADER", "Character": "CHARACTER", "Event": "EVENT", "Stage": "STAGE"}

# Feed sealed types to product types (exact, case-sensitive); anything else is OTHER.
SEALED_TYPES = {
    "booster_box": "BOOSTER_BOX",
    "booster_pack": "BOOSTER_PACK",
    "starter_deck": "STARTER_DECK",
    "structure_deck": "STARTER_DECK",
    "theme_deck": "STARTER_DECK",
    "collection_box": "CARD_COLLECTION_SET",
    "tin": "CARD_COLLECTION_SET",
    "bundle": "GIFT_COLLECTION",
    "elite_trainer_box": "GIFT_COLLECTION",
    "blister": "PROMO_PACK",
    "prerelease_kit": "PROMO_PACK",
}


def _lookup(table: dict[str, str], key: Column) -> Column:
    pairs = ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in table.items())
    return F.when(key.isNotNull(), F.try_element_at(F.expr(f"map({pairs})"), key))


def card_category(card_type: Column) -> Column:
    return _lookup(CARD_CATEGORIES, card_type)


def product_type(sealed_type: Column) -> Column:
    return F.coalesce(_lookup(SEALED_TYPES, sealed_type), F.lit("OTHER"))


def catalog_source_ref(tcgplayer_id: Column, item_id: Column) -> Column:
    """'tcgplayer:<id>' when the marketplace id is present, else 'apitcg:<_id>', else null."""
    tcg = absent_id(tcgplayer_id)
    return (F.when(tcg.isNotNull(), F.concat(F.lit("tcgplayer:"), tcg))
            .when(item_id.isNotNull() & (item_id != ""), F.concat(F.lit("apitcg:"), item_id)))


def listing_source_ref(listing_id: Column) -> Column:
    """'pricecharting:<id>' for a listing with an id."""
    return F.when(listing_id.isNotNull() & (listing_id != ""), F.concat(F.lit("pricecharting:"), listing_id))
