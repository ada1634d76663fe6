"""Cancellations against a plain replay of random histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tillwright.operators.returns import net_cancellations
from tillwright.plans import jobs

SCHEMA = """invoice_no string, stock_code string, quantity int, invoice_date timestamp_ntz, customer_id string,
    line_total decimal(21,2), is_cancellation int"""


def replay(lines):
    orders = {}
    for invoice, code, quantity, time, customer, total, cancels in lines:
        if invoice is not None:
            o = orders.setdefault((customer, code, invoice), [time, 0, Decimal(0), cancels])
            orders[customer, code, invoice] = [min(o[0], time), o[1] + quantity, o[2] + total, cancels]
    found, taken = Counter(), defaultdict(int)
    cancellations = sorted(((o[0], key[2], key, -o[1]) for key, o in orders.items() if o[3] and o[1] < 0),
                           key=lambda c: c[:2])
    for time, invoice, (customer, code, _), units in cancellations:
        sales = sorted(((o[0], key[2]) for key, o in orders.items() if key[:2] == (customer, code) and code is not None
                        and not o[3] and o[1] > 0 and o[0] <= time), reverse=True)
        for _, sale in sales:
            _, sold, total, _ = orders[customer, code, sale]
            n = min(units, sold - taken[customer, code, sale])
            if n:
                taken[customer, code, sale] += n
                units -= n
                found[customer, code, invoice, sale, n, round(n * float(total) / sold, 6)] += 1
        if units:
            found[customer, code, invoice, None, units, None] += 1
    return found


def rows(df):
    return Counter((*r[:5], None if r[5] is None else round(r[5], 6)) for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_random_histories(spark, seed):
    r = random.Random(seed)
    lines = []
    for i in range(600):
        cancels = int(r.random() < 0.4)
        quantity = r.choice([1, 1, 2, 5, 30, -1 if not cancels else 4]) * (-1 if cancels else 1)
        invoice = r.choice([f"{'C' * cancels}{r.randrange(150)}"] * 30 + [None])
        lines.append((invoice, r.choice(["A", "B", None]), quantity,
                      dt.datetime(2011, 1, 1) + dt.timedelta(hours=r.randrange(60)), r.choice("xyz"),
                      Decimal(quantity) * Decimal("1.10"), cancels))
    found = rows(net_cancellations(spark.createDataFrame(lines, SCHEMA)))
    expected = replay(lines)
    assert len(expected) > 100 and found == expected


def test_stored_lines(spark, odd_dir):
    clean = jobs.warehouse(spark, odd_dir).clean
    columns = [c.split()[0] for c in SCHEMA.replace("\n", " ").split(", ")]
    assert rows(jobs.net_cancellations(spark, odd_dir)) == replay(list(map(tuple, clean.select(*columns).collect())))
    assert net_cancellations(clean.limit(0)).count() == 0
