"""The pseudonymous export: same figures per person, nothing that leads back to a customer."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest

from tests.seed import loyalty_tables, ts
from tillbook.plans import export
from tillbook.sources import SCHEMAS, SourceTables


def person(customer: str, secret: str) -> str:
    return hmac.new(secret.encode(), customer.encode(), hashlib.sha256).hexdigest()[:32]


@pytest.mark.parametrize("secret", ["made up for the test", "ü" * 50])
def test_same_purchases_under_other_names(spark, sf0001, secret):
    t = SourceTables(spark, sf0001)
    people = {person(r.customer_id, secret): r.customer_id for r in t.purchases.select("customer_id").union(t.members.select("customer_id")).distinct().collect()}
    moves = defaultdict(set)
    for table, date in (("purchases", "order_date"), ("members", "join_date")):
        before, after = getattr(t, table), export.pseudonymous(getattr(t, table), date, secret)
        assert after.columns == ["person", *before.columns[1:]]
        old, new = defaultdict(list), defaultdict(list)
        for r in before.collect():
            old[r.customer_id].append(r)
        for r in after.collect():
            new[people[r.person]].append(r)
        assert old.keys() == new.keys()
        for c in old:
            dates = [sorted(r[date] for r in rows if r[date]) for rows in (old[c], new[c])]
            moves[c] |= {b - a for a, b in zip(*dates, strict=True)}
            move = min(moves[c], default=None)
            assert (Counter((r[date] and r[date] + move, *r[2:]) for r in old[c]) == Counter(tuple(r[1:]) for r in new[c]))
    assert all(len(m) <= 1 for m in moves.values())
    weeks = {m.days / 7 for move in moves.values() for m in move}
    assert weeks <= set(range(-26, 27)) and len(weeks) > 20


def test_stable_and_without_original_order(spark):
    purchases = loyalty_tables(spark)[0]
    rows = export.pseudonymous(purchases, "order_date", "one").collect()
    assert rows == export.pseudonymous(purchases.orderBy("product_id", "order_date").coalesce(1), "order_date", "one").collect()
    more = purchases.union(spark.createDataFrame([("D", ts("2021-03-01"), 1)], SCHEMAS["purchases"]))
    assert not Counter(rows) - Counter(export.pseudonymous(more, "order_date", "one").collect())
    assert not {r.person for r in rows} & {r.person for r in export.pseudonymous(purchases, "order_date", "two").collect()}
    assert export.pseudonymous(purchases.limit(0), "order_date", "one").count() == 0


def test_secret_is_not_in_the_plan(spark, capsys):
    export.pseudonymous(loyalty_tables(spark)[0], "order_date", "hidden").explain("extended")
    inner = bytes(b ^ 0x36 for b in b"hidden")
    shown = capsys.readouterr().out.lower()
    assert "hash" in shown and "hidden" not in shown and inner.hex() not in shown
