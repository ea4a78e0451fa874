"""What a year of runs did to facts and members, on made-up feeds."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from starloom.plans.replay import region_moves, replayed_orders, waiting_by_run
from starloom.specs import CUSTOMERS, ORDERS, PRODUCTS

RANDOM = random.Random(8)
DAYS = [datetime(2024, 1, 1, 6) + timedelta(days=n) for n in range(12)]


@pytest.fixture(scope="module")
def raw(spark):
    """Customers who move and move back, members who come late or never, and one
    customer with most of the orders."""
    customers = [
        (str(c), f"Name {c}", RANDOM.choice(["EAST", " east ", "WEST"]), f"c{d}.csv", DAYS[d])
        for c in range(8)
        for d in sorted(RANDOM.sample(range(12), 3))
    ]
    products = [(str(p), "Mug", "Home", f"p{p}.csv", DAYS[2 * p]) for p in range(5)]
    orders = [
        (str(o), RANDOM.choice("1111234567"), RANDOM.choice("012349"), "2024-01-01", "1", "2.50", "o.csv", RANDOM.choice(DAYS[:9]))
        for o in range(300)
    ]
    return {
        "customers": spark.createDataFrame(customers, CUSTOMERS.raw_schema),
        "products": spark.createDataFrame(products, PRODUCTS.raw_schema),
        "orders": spark.createDataFrame(orders, ORDERS.raw_schema),
    }


def test_waiting_orders_equal_a_count_for_every_run(raw):
    orders = replayed_orders(raw).collect()
    for run in waiting_by_run(raw).collect():
        missing = Counter()
        for o in orders:
            if o.landed_on <= run.run_date and (o.inserted_on is None or o.inserted_on > run.run_date):
                lacks = [n for n, since in (("customer", o.customer_since), ("product", o.product_since)) if since is None or since > run.run_date]
                missing["both" if len(lacks) == 2 else lacks[0]] += 1
        assert (run.missing_customer, run.missing_product, run.missing_both) == tuple(missing[k] for k in ("customer", "product", "both"))
        assert run.waiting_orders == missing.total()
    assert waiting_by_run(raw).count() == len({d for rows in raw.values() for (d,) in rows.select("load_timestamp").distinct().collect()})


def test_region_moves_equal_a_look_up_for_every_fact(raw):
    region = {}
    for c in sorted(raw["customers"].collect(), key=lambda r: r.load_timestamp):
        region.setdefault(int(c.customer_id), []).append((c.load_timestamp.date(), c.region.strip().upper()))
    expected = Counter()
    for o in replayed_orders(raw).where("inserted_on is not null").collect():
        versions = region[int(o.customer_id)]
        expected[[r for day, r in versions if day <= o.inserted_on][-1], versions[-1][1]] += 1
    moves = region_moves(raw).collect()
    assert {(r.region_when_inserted, r.region_now): r.orders for r in moves} == expected
    assert all(r.sales_amount * 2 == 5 * r.orders for r in moves)
