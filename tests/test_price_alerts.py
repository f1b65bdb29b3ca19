"""Price change alerts on built price rows, checked against a brute-force statement of the rule.

All ids, printings and prices here are made up for the tests.
"""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from cardvault.plans.analytics import price_change_alerts
from tests.builders import T0, rows_df

KEYS = ["printing_id", "market", "source", "grading_company", "grade", "currency"]


def price(_id, printing, value, day, market="JP", source="PRICECHARTING", company=None, grade=None,
          currency="USD"):
    return {"id": _id, "printing_id": printing, "market": market, "source": source, "grading_company": company,
            "grade": Decimal(grade) if grade else None, "currency": currency,
            "price": Decimal(value) if value is not None else None,
            "captured_at": T0 + dt.timedelta(days=day) if day is not None else None}


def brute_force(rows, share=Decimal("0.2")):
    series = {}
    for r in rows:
        if r["printing_id"] is None or r["price"] is None or r["captured_at"] is None:
            continue
        series.setdefault(tuple(r[k] for k in KEYS), []).append(r)
    out = set()
    for key, obs in series.items():
        obs.sort(key=lambda r: (r["captured_at"], r["id"]))
        newest = obs[-1]
        older = [r for r in obs if (r["captured_at"], r["id"]) < (newest["captured_at"], newest["id"])
                 and r["id"] != newest["id"]]
        if not older:
            continue
        prev = older[-1]
        p, n = prev["price"], newest["price"]
        if p > 0 and abs(n - p) > share * p:
            change = ((n - p) / p).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            out.add((*key, p, prev["captured_at"], n, newest["captured_at"], change))
    return out


ROWS = [
    # a hot series: many observations, the last two decide
    *[price(f"h{i:03d}", "hot", "10.00", i) for i in range(200)],
    price("h999", "hot", "13.00", 300),
    # exactly 20 % is no alert; 20.01 % is
    price("b1", "edge", "10.00", 1), price("b2", "edge", "12.00", 2),
    price("c1", "edge2", "10.00", 1), price("c2", "edge2", "7.99", 2),
    # a replayed copy of the newest observation is not its previous one
    price("r1", "replay", "5.00", 1), price("r2", "replay", "9.00", 2), price("r2", "replay", "9.00", 2),
    # one observation only; a zero previous price
    price("s1", "single", "4.00", 1),
    price("z1", "zero", "0.00", 1), price("z2", "zero", "3.00", 2),
    # raw and graded, and two currencies, are separate series
    price("g1", "split", "100.00", 1, company="PSA", grade="10.0"), price("g2", "split", "50.00", 2),
    price("e1", "split", "1.00", 3, currency="EUR"), price("e2", "split", "2.00", 4, currency="EUR"),
    # same time: the id breaks the tie
    price("t1", "tie", "1.00", 5), price("t2", "tie", "3.00", 5),
    # rows without printing, price or time are not observations
    price("n1", None, "1.00", 1), price("n2", None, "9.00", 2),
    price("n3", "nulls", None, 3), price("n4", "nulls", "1.00", 1), price("n5", "nulls", "9.00", None),
]


def test_alerts_match_brute_force(spark):
    got = {tuple(r) for r in price_change_alerts(rows_df(spark, "price_point", ROWS)).collect()}
    got = {(*g[:6], g[6], g[7].replace(tzinfo=dt.timezone.utc) if g[7].tzinfo is None else g[7], g[8],
            g[9].replace(tzinfo=dt.timezone.utc) if g[9].tzinfo is None else g[9], g[10]) for g in got}
    want = brute_force(ROWS)
    assert got == want
    assert {g[0] for g in got} == {"hot", "edge2", "replay", "split", "tie"}


def test_share_sign_and_rounding(spark):
    rows = [price("a", "p", "2.56", 1), price("b", "p", "0.26", 2)]
    out = price_change_alerts(rows_df(spark, "price_point", rows)).collect()
    assert [r["change_share"] for r in out] == [Decimal("-0.898438")]
