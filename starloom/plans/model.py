"""The star schema that one run over all landed rows produces, as lazy plans.

A daily run into an empty warehouse stages the newest valid version of every
key, builds both dimensions from those versions, and appends every staged
order whose customer and product are members.  For read-only analysis of
that state there is no need to write anything: this module composes the
same operators into one plan and lets Catalyst optimise it end to end
(column pruning reaches the raw scans).  Building a plan starts no job.

Surrogate keys are one-to-one with natural ids, so the report joined on
natural ids has exactly the rows and columns of the report joined on keys;
``dimension`` and ``resolved_orders`` add the keys when a query needs them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dimensional import (
    assign_keys,
    dimension_join,
    resolve_keys,
    waiting_orders,
)
from starloom.operators.incremental import latest_valid
from starloom.specs import CUSTOMERS, ORDERS, PRODUCTS, REPORT_COLUMNS, EntitySpec


@dataclass
class OneRunStar:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def from_raw(cls, raw: dict[str, DataFrame]) -> "OneRunStar":
        return cls(
            customers=latest_valid(raw["customers"], CUSTOMERS),
            products=latest_valid(raw["products"], PRODUCTS),
            orders=latest_valid(raw["orders"], ORDERS),
        )

    def staged(self, spec: EntitySpec) -> DataFrame:
        return {"customers": self.customers, "products": self.products, "orders": self.orders}[spec.name]

    def facts(self) -> DataFrame:
        """Staged orders whose customer and product are both members."""
        with_customer = dimension_join(self.orders, self.customers.select("customer_id"), "customer_id", "left_semi")
        return dimension_join(with_customer, self.products.select("product_id"), "product_id", "left_semi")

    def report(self) -> DataFrame:
        """The sales report: each fact with its member's current attributes."""
        o = self.orders.select("order_id", "order_date", "customer_id", "product_id", "quantity", "sales_amount")
        c = self.customers.select("customer_id", "customer_name", "region")
        p = self.products.select("product_id", "product_name", "category")
        with_customer = dimension_join(o, c, "customer_id")
        return dimension_join(with_customer, p, "product_id").select(*REPORT_COLUMNS)

    def waiting(self) -> DataFrame:
        return waiting_orders(self.orders, self.customers, self.products)

    def dimension(self, spec: EntitySpec) -> DataFrame:
        d = spec.dimension
        assert d is not None
        members = self.staged(spec).select(spec.key, *d.attributes)
        return assign_keys(members, spec.key, d.surrogate_key, F.lit(0))

    def resolved_orders(self) -> DataFrame:
        return resolve_keys(self.orders, self.dimension(CUSTOMERS), self.dimension(PRODUCTS))
