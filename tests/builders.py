"""Small landed feeds built in tests. All names, ids and prices here are made up for the tests."""

import datetime as dt

from cardvault.sources.tables import table_schema

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def item(_id, code, name, set_code="OP01", set_name="Romance Dawn", date=None, card_type="Character",
         rarity="C", image=None, tcg=None, price=None, sealed_type=None):
    return {"_id": _id, "code": code, "name": name, "sealed_type": sealed_type,
            "set": {"code": set_code, "name": set_name, "release_date": date},
            "attributes": {"CardType": card_type, "Rarity": rarity},
            "images": [{"large": image, "medium": None}] if image is not None else [],
            "markets": {"tcgplayer": {"id": tcg, "prices": {"market": price}}}}


def page(run_id, page_no, items, kind="card", status=200, minutes=0):
    return {"run_id": run_id, "kind": kind, "page": page_no, "status": status,
            "fetched_at": T0 + dt.timedelta(minutes=minutes), "data": items}


def pages_df(spark, rows):
    return spark.createDataFrame(rows, table_schema("catalog_page"))


def empty(spark, name):
    return spark.createDataFrame([], table_schema(name))


def rows_df(spark, name, rows):
    schema = table_schema(name)
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(full, schema)
