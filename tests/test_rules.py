"""Hand-derived cases for the per-row rules and the table scenarios of the syncs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardvault.functions import catalog as cat
from cardvault.functions import listings as lst
from cardvault.plans import feeds


def one_col(spark, values, expr, name="v"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return [r[0] for r in df.select(expr(F.col(name))).collect()]


NAME_CASES = [
    ("Mira", "Mira", None, "normal"),
    ("Mira (016)", "Mira", None, "normal"),
    ("Mira (016) (Alternate Art)", "Mira", "Alternate Art", "alternate_art"),
    ("Mira (Parallel) (Manga) (2)", "Mira", "Manga", "manga"),
    ("Mira (Manga) ( )", "Mira", "", "normal"),
    ("Mira ()", "Mira", None, "normal"),
    ("Mira (A (B))", "Mira)", "A (B", "a_b"),
    ("(Promo)", "", "Promo", "promo"),
    ("Mira (パラレル)", "Mira", "パラレル", "normal"),
    ("Mira (Édition Spéciale)", "Mira", "Édition Spéciale", "dition_sp_ciale"),
    (None, "", None, "normal"),
    ("Mira　(﻿Foil )", "Mira", "Foil", "foil"),
]


@pytest.mark.parametrize("name,clean,label,variant", NAME_CASES)
def test_name_parse(spark, name, clean, label, variant):
    df = spark.createDataFrame([(name,)], "name string")
    row = df.select(cat.clean_name("name"), cat.variant_label("name").alias("label")).select(
        "*", cat.variant_slug("label")).first()
    assert tuple(row) == (clean, label, variant)


ORIGIN_CASES = [
    ("OP-PR", "Tournament Winner Promo", "TOURNAMENT"),
    ("ST10", "Battle Deck", "BATTLE_EVENT"),
    ("OP07", "Seventh Sea", "BATTLE_EVENT"),
    ("PRB01", "The Best", "PREMIUM_COLLECTION"),
    ("prb01", "The Best", "STANDARD"),
    ("P", "Jump Promo", "MAGAZINE"),
    ("T1", "Mini Tin", "PRODUCT_EXCLUSIVE"),
    ("T1", "Mini-Tin", "STANDARD"),
    ("OP-PR", "Extras", "PROMO"),
    ("X1", "Pre-Release Kit", "PRODUCT_EXCLUSIVE"),
]


@pytest.mark.parametrize("code,name,origin", ORIGIN_CASES)
def test_print_origin(spark, code, name, origin):
    df = spark.createDataFrame([(code, name)], "c string, n string")
    assert df.select(cat.print_origin("c", "n")).first()[0] == origin


CODE_CASES = [
    ("OP01-016", "Mira [Manga] OP01-016", True),
    ("OP01-016", "Mira OP01-0161", False),
    ("OP01-016", "Mira OP01-016a", False),
    ("OP01-016", "Mira OP01-016_p1", True),
    ("OP01-016", "Mira op01-016", False),
    ("OP01-016", "OP01-0161 OP01-016", True),
    ("P-001", "Mira OP-001", True),
    ("A.1", "Card AX1", False),
    ("A\\E.1", "Card A\\E.1 x", True),
    ("OP01-016", None, False),
]


@pytest.mark.parametrize("code,name,kept", CODE_CASES)
def test_listing_code_match(spark, code, name, kept):
    df = spark.createDataFrame([(code, name)], "code string, name string")
    assert df.select(lst.names_code(F.col("name"), F.col("code"))).first()[0] is kept


def test_taxonomy(spark):
    cards = one_col(spark, ["Leader", "leader", "Stage", None, "DON"], cat.card_category)
    assert cards == ["LEADER", None, "STAGE", None, None]
    sealed = one_col(spark, ["booster_box", "Booster_Box", "tin", "blister", None], cat.product_type)
    assert sealed == ["BOOSTER_BOX", "OTHER", "CARD_COLLECTION_SET", "PROMO_PACK", "OTHER"]


def test_listing_language_and_label(spark):
    df = spark.createDataFrame([("Corsair Cards JAPANESE", "A [Manga] [x] OP-1"), ("Chinese Cards", "B []] OP"),
                                (None, "C [ 01 ]")], "console string, name string")
    rows = df.select(lst.listing_language(F.col("console")), lst.listing_label(F.col("name"))).collect()
    assert [tuple(r) for r in rows] == [("JP", "Manga"), ("EN", None), ("EN", " 01 ")]


def test_cents_to_price(spark):
    # loose 1999, graded 0, box-only 5000, BGS -1: raw 19.99 and PSA 9.5 at 50.00
    vals = one_col(spark, ["1999", "0", "5000", "-1", "", "12.5", "n/a", None], lst.cents_to_price)
    assert vals == [Decimal("19.99"), None, Decimal("50.00"), None, None, Decimal("0.13"), None, None]


def test_coercion(spark):
    dates = one_col(spark, ["2024-05-17", "2024", "17/05/2024", "2024-05-17T10:00:00Z", "2024-05-17 10:00",
                            "2024-02-30", "2024-05-17x"], feeds.coerce_date)
    assert dates == [dt.date(2024, 5, 17), None, None, dt.date(2024, 5, 17), dt.date(2024, 5, 17), None, None]
    prices = one_col(spark, ["0", "0.125", "-3.5", "1,200.00", "1e3", ".5", "12"], feeds.coerce_price)
    assert prices == [Decimal("0.00"), Decimal("0.13"), Decimal("-3.50"), None, None, None, Decimal("12.00")]
