"""Queries on a folder of made-up tables, against results worked out in plain Python."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from starloom.plans import queries, scenarios
from starloom.plans.jobs import run_pipeline, system_clock
from starloom.sources.tables import FACT_TABLE, Warehouse
from starloom.specs import CUSTOMERS, FACT_SCHEMA, LOG_SCHEMA, ORDERS, PRODUCTS

RANDOM = random.Random(15)
EARLY, LATE = datetime(2024, 6, 1, 6), datetime(2024, 8, 1, 6)
# Customer 4 moves; customer 5 and product 13 come late; customer 6 and product 14 arrive only as rejected rows.
CUSTOMER_ROWS = [(str(i), f"Name {i}", "EAST", "c1.csv", EARLY) for i in (1, 2, 3, 4)] + [
    ("4", "Name 4", " west", "c2.csv", LATE),
    ("5", "Name 5", "EAST", "c2.csv", LATE),
    ("6", "  ", "EAST", "c1.csv", EARLY),
    ("6", None, "EAST", "c2.csv", LATE),
    ("none", "Nobody", "EAST", "c2.csv", LATE),
]
PRODUCT_ROWS = [(str(i), f"Thing {i}", "Home" if i % 2 else "Office", "p1.csv", EARLY) for i in (10, 11, 12)] + [
    ("13", "Thing 13", "Home", "p2.csv", LATE),
    ("14", None, "Home", "p2.csv", LATE),
]
ORDER_ROWS = [
    (str(o), RANDOM.choice("1111123456"), str(RANDOM.randint(10, 14)), f"2024-0{1 + o % 2}-10", "1", f"{o % 90 + 1}.50", "o.csv", EARLY)
    for o in range(100, 400)
] + [("900", "1", "10", "2024-01-10", "1", "free", "o.csv", EARLY)]
MEMBERS = {"1", "2", "3", "4", "5"}, {"10", "11", "12", "13"}
FACTS = [o for o in ORDER_ROWS[:-1] if o[1] in MEMBERS[0] and o[2] in MEMBERS[1]]
REGION = {c: "WEST" if c == "4" else "EAST" for c in MEMBERS[0]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    steps = [("CUSTOMERS_STAGING", 0), ("PRODUCTS_STAGING", 1), ("ORDERS_STAGING", 2), ("CORE", 3)]
    log = [
        (f"{day}-{layer}", layer, "SUCCESS", day, 0, None, *(datetime(2024, 6, day, 6, minute + m) for m in (0, 1)))
        for day in (1, 2, 5)
        for layer, minute in steps
    ]
    # The run of 2 June stopped at the orders.
    log = [r for r in log if r[0] != "2-CORE"]
    log = [(*r[:2], "FAILED", None, None, "lost", *r[6:]) if r[0] == "2-ORDERS_STAGING" else r for r in log]
    for name, rows, schema in (
        ("customers_raw", CUSTOMER_ROWS, CUSTOMERS.raw_schema),
        ("products_raw", PRODUCT_ROWS, PRODUCTS.raw_schema),
        ("orders_raw", ORDER_ROWS, ORDERS.raw_schema),
        ("load_log", log, LOG_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_top_customers_and_heavy_customers(spark, folder):
    orders = Counter(int(o[1]) for o in FACTS)
    top = [(int(r.customer_id), r.orders, r.share) for r in queries.top_customers_share(spark, folder).orderBy("rank").collect()]
    ranked = sorted(orders.items(), key=lambda item: (-item[1], item[0]))
    assert top == [(c, n, pytest.approx(n / len(FACTS))) for c, n in ranked]
    valid = Counter(int(o[1]) for o in ORDER_ROWS[:-1])
    heavy = {int(r.customer_id): r.share for r in queries.approx_heavy_customers(spark, folder).collect()}
    assert heavy == {c: pytest.approx(n / 300) for c, n in valid.items() if n >= 3}


def test_estimates_are_close(spark, folder):
    customers, amounts = defaultdict(set), defaultdict(list)
    for o in FACTS:
        customers[REGION[o[1]], o[3][:7]].add(o[1])
        amounts["Home" if int(o[2]) % 2 else "Office"].append(float(o[5]))
    counted = queries.approx_distinct_customers_by_region(spark, folder).collect()
    assert sorted(round(r.approx_customers) for r in counted) == sorted(map(len, customers.values()))
    found = {r.category: r for r in queries.approx_amount_quantiles_by_category(spark, folder).collect()}
    assert found.keys() == amounts.keys()
    for category, values in amounts.items():
        values.sort()
        assert found[category].orders == len(values)
        for share, value in ((0.5, found[category].p50), (0.9, found[category].p90), (0.99, found[category].p99)):
            assert abs(values.index(value) - share * len(values)) <= max(2, values.count(value))


def test_order_keys_and_previews(spark, folder):
    resolved = queries.resolve_order_keys(spark, folder).collect()
    assert {str(r.order_id) for r in resolved} == {o[0] for o in FACTS} and len(resolved) == len(FACTS)
    for kind in ("customer", "product"):
        pairs = {(r[f"{kind}_id"], r[f"{kind}_key"]) for r in resolved}
        assert len(pairs) == len({i for i, _ in pairs}) == len({k for _, k in pairs})
    report = {tuple(r) for r in queries.one_run_star(spark, folder).report().collect()}
    preview = [tuple(r) for r in queries.table_preview(spark, folder).collect()]
    assert len(set(preview)) == 10 and set(preview) <= report
    rows = defaultdict(list)
    for r in scenarios.core_and_reject_previews(spark, folder).collect():
        rows[r.table_name].append(json.loads(r.row_data))
    assert {name: len(found) for name, found in rows.items()} == {
        "dim_customer": 5, "dim_product": 4, "fact_order": 10, "rejected_records": 5,
    }
    assert {r["customer_name"] for r in rows["dim_customer"]} == {f"Name {i}" for i in range(1, 6)}


def test_members_keep_their_keys_over_two_runs(spark, folder):
    customers = {int(r.customer_id): r for r in scenarios.dim_customer_upsert(spark, folder).collect()}
    assert {c: r.region for c, r in customers.items()} == {int(c): region for c, region in REGION.items()}
    products = scenarios.dim_product_upsert(spark, folder).collect()
    assert sorted(int(r.product_id) for r in products) == [10, 11, 12, 13]
    keys = {(r.entity, int(r.natural_id)): (r.key_run1, r.key_run2) for r in scenarios.surrogate_key_stability(spark, folder).collect()}
    new = {("customer", 5), ("product", 13)}
    assert len(keys) == 9 and all((first is None) if k in new else (first == second) for k, (first, second) in keys.items())
    assert all(second is not None for _, second in keys.values())


def test_ids_that_arrived_only_as_rejects(spark, folder):
    got = {(r.entity, int(r.natural_id)): (r.rejected_rows, r.last_load_timestamp, r.blocked_orders) for r in queries.unrecovered_rejects(spark, folder).collect()}
    assert got == {
        ("customers", 6): (2, LATE, sum(o[1] == "6" for o in ORDER_ROWS)),
        ("products", 14): (1, LATE, sum(o[2] == "14" for o in ORDER_ROWS)),
        ("orders", 900): (1, EARLY, 1),
    }


def test_runs_joined_from_the_log(spark, folder):
    chains = queries.run_chain_history(spark, folder).orderBy("run_start").collect()
    assert [(r.run_start.day, r.steps, r.status, r.failed_layer, r.missed_days) for r in chains] == [
        (1, 4, "SUCCESS", None, None),
        (2, 3, "FAILED", "ORDERS_STAGING", 0),
        (5, 4, "SUCCESS", None, 2),
    ]
    recent = queries.recent_steps_one_layer(spark, folder).orderBy("position").collect()
    assert [(r.position, r.run_id) for r in recent] == [(n, f"{day}-ORDERS_STAGING") for n, day in ((1, 5), (2, 2), (3, 1))]


def test_every_integrity_check_finds_its_fault(spark, folder):
    wh = Warehouse.fresh(spark)
    run = run_pipeline(wh, queries.raw_tables(spark, folder), system_clock)
    count = lambda: {r.check_name: r.violations for r in scenarios.integrity_checks(wh).collect()}
    assert set(count().values()) == {0}
    for spec in (CUSTOMERS, PRODUCTS):
        members = wh.dimension(spec)
        first, second, *others = members.collect()
        # One id with two keys, and one key with two ids.
        wrong = [first, (7001, *first[1:]), second, (second[0], Decimal(7002), *second[2:]), *others]
        wh.write_dimension(spark.createDataFrame(wrong, members.schema), spec, f"wrong-{spec.name}")
    facts = scenarios.committed_facts(wh).select(*FACT_SCHEMA.names).collect()
    orphans = [facts[0].asDict() | {"order_id": Decimal(8001), "customer_key": -1}, facts[0].asDict() | {"order_id": Decimal(8002), "product_key": -1}]
    rows = [tuple(f) for f in [*facts, facts[0]]] + [tuple(o[c] for c in FACT_SCHEMA.names) for o in orphans]
    wh.write_run(spark.createDataFrame(rows, FACT_SCHEMA), FACT_TABLE, run.results[-1].run_id)
    found = count()
    # Members that stand there twice repeat an unknown number of report rows and waiting orders.
    assert found.pop("report_fact_count_gap") > 0 > found.pop("staged_not_accounted")
    assert set(found.values()) == {1} and len(found) == 7
