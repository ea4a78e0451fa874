"""Entity specifications and table schemas of the warehouse.

An :class:`EntitySpec` describes one feed once: its business columns in file
order, its natural key, how a raw row is judged valid, how a valid row is
typed and tidied, how versions are ranked, the reject labels, and whether the
staging load tracks changes (dimension feeds) or inserts new keys only (the
order feed).  Every operator is written against a spec, so the three feeds
share one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.functions import feed_date, money, non_blank, trim_spaces, whole_number

ID_TYPE = DecimalType(38, 0)
MONEY_DECIMAL = DecimalType(12, 2)


@dataclass(frozen=True)
class DimensionSpec:
    """Where a dimension feed lands in the star schema."""

    table: str
    surrogate_key: str
    attributes: tuple[str, ...]


@dataclass(frozen=True)
class EntitySpec:
    """One feed of the warehouse, described once for every operator."""

    name: str
    raw_table: str
    staging_table: str
    layer_name: str
    source_label: str
    reject_reason: str
    columns: tuple[str, ...]
    key: str
    rule: Callable[[], Column]
    typed: Callable[[], list[Column]]
    typed_rule: Callable[[], Column]
    attributes: tuple[str, ...]
    track_changes: bool
    rule_checks: tuple[tuple[str, Callable[[], Column]], ...] = ()
    dimension: DimensionSpec | None = None
    raw_extra: tuple[str, ...] = field(default=("file_name", "load_timestamp"))

    def is_valid(self) -> Column:
        """The validity predicate; never null (a null input fails a rule)."""
        return F.coalesce(self.rule(), F.lit(False))

    def typed_is_valid(self) -> Column:
        """The same predicate stated on typed columns (after ``typed``), so a
        cleaning pass parses every field once."""
        return F.coalesce(self.typed_rule(), F.lit(False))

    def broken_rules(self) -> list[tuple[str, Column]]:
        """Each rule of the feed as (name, predicate true when the rule is
        broken); a row is valid exactly when it breaks none of them."""
        return [(name, ~F.coalesce(check(), F.lit(False))) for name, check in self.rule_checks]

    def ranking(self) -> list[Column]:
        """Ordering that puts the newest version of a key first: load time,
        then file name, then the typed attributes, all descending with nulls
        last, so ties resolve the same way under any partitioning."""
        cols = ["load_timestamp", "file_name", *self.attributes]
        return [F.col(c).desc_nulls_last() for c in cols]

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(c, StringType(), True) for c in self.columns]
            + [
                StructField("file_name", StringType(), True),
                StructField("load_timestamp", TimestampNTZType(), True),
            ]
        )

    @property
    def staged_schema(self) -> StructType:
        return _STAGED_SCHEMAS[self.name]


def _customer_rule() -> Column:
    return (
        whole_number("customer_id").isNotNull()
        & non_blank("customer_name")
        & non_blank("region")
    )


def _customer_typed() -> list[Column]:
    return [
        whole_number("customer_id").alias("customer_id"),
        trim_spaces("customer_name").alias("customer_name"),
        F.upper(trim_spaces("region")).alias("region"),
    ]


def _customer_typed_rule() -> Column:
    return (
        F.col("customer_id").isNotNull()
        & (F.col("customer_name") != F.lit(""))
        & (F.col("region") != F.lit(""))
    )


def _product_rule() -> Column:
    return (
        whole_number("product_id").isNotNull()
        & non_blank("product_name")
        & non_blank("category")
    )


def _product_typed() -> list[Column]:
    return [
        whole_number("product_id").alias("product_id"),
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("category").alias("category"),
    ]


def _product_typed_rule() -> Column:
    return (
        F.col("product_id").isNotNull()
        & (F.col("product_name") != F.lit(""))
        & (F.col("category") != F.lit(""))
    )


def _order_rule() -> Column:
    return (
        whole_number("order_id").isNotNull()
        & whole_number("customer_id").isNotNull()
        & whole_number("product_id").isNotNull()
        & feed_date("order_date").isNotNull()
        & (whole_number("quantity") > F.lit(0))
        & (money("sales_amount") >= F.lit(0))
    )


def _order_typed() -> list[Column]:
    return [
        whole_number("order_id").alias("order_id"),
        whole_number("customer_id").alias("customer_id"),
        whole_number("product_id").alias("product_id"),
        feed_date("order_date").alias("order_date"),
        whole_number("quantity").alias("quantity"),
        money("sales_amount").alias("sales_amount"),
    ]


def _order_typed_rule() -> Column:
    return (
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("order_date").isNotNull()
        & (F.col("quantity") > F.lit(0))
        & (F.col("sales_amount") >= F.lit(0))
    )


CUSTOMERS = EntitySpec(
    name="customers",
    raw_table="customers_raw",
    staging_table="customers_stg",
    layer_name="CUSTOMERS_STAGING",
    source_label="CUSTOMERS_RAW",
    reject_reason="INVALID CUSTOMER DATA",
    columns=("customer_id", "customer_name", "region"),
    key="customer_id",
    rule=_customer_rule,
    typed=_customer_typed,
    typed_rule=_customer_typed_rule,
    attributes=("customer_name", "region"),
    track_changes=True,
    rule_checks=(
        ("customer_id_not_numeric", lambda: whole_number("customer_id").isNotNull()),
        ("customer_name_blank", lambda: non_blank("customer_name")),
        ("region_blank", lambda: non_blank("region")),
    ),
    dimension=DimensionSpec("dim_customer", "customer_key", ("customer_name", "region")),
)

PRODUCTS = EntitySpec(
    name="products",
    raw_table="products_raw",
    staging_table="products_stg",
    layer_name="PRODUCTS_STAGING",
    source_label="PRODUCTS_RAW",
    reject_reason="INVALID PRODUCT DATA",
    columns=("product_id", "product_name", "category"),
    key="product_id",
    rule=_product_rule,
    typed=_product_typed,
    typed_rule=_product_typed_rule,
    attributes=("product_name", "category"),
    track_changes=True,
    rule_checks=(
        ("product_id_not_numeric", lambda: whole_number("product_id").isNotNull()),
        ("product_name_blank", lambda: non_blank("product_name")),
        ("category_blank", lambda: non_blank("category")),
    ),
    dimension=DimensionSpec("dim_product", "product_key", ("product_name", "category")),
)

ORDERS = EntitySpec(
    name="orders",
    raw_table="orders_raw",
    staging_table="orders_stg",
    layer_name="ORDERS_STAGING",
    source_label="ORDERS_RAW",
    reject_reason="INVALID ORDER DATA",
    columns=("order_id", "customer_id", "product_id", "order_date", "quantity", "sales_amount"),
    key="order_id",
    rule=_order_rule,
    typed=_order_typed,
    typed_rule=_order_typed_rule,
    attributes=("customer_id", "product_id", "order_date", "quantity", "sales_amount"),
    track_changes=False,
    rule_checks=(
        ("order_id_not_numeric", lambda: whole_number("order_id").isNotNull()),
        ("customer_id_not_numeric", lambda: whole_number("customer_id").isNotNull()),
        ("product_id_not_numeric", lambda: whole_number("product_id").isNotNull()),
        ("order_date_invalid", lambda: feed_date("order_date").isNotNull()),
        ("quantity_not_positive", lambda: whole_number("quantity") > F.lit(0)),
        ("sales_amount_invalid", lambda: money("sales_amount") >= F.lit(0)),
    ),
)

ENTITIES: tuple[EntitySpec, ...] = (CUSTOMERS, PRODUCTS, ORDERS)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}

CORE_LAYER = "CORE"
LAYER_ORDER = (CUSTOMERS.layer_name, PRODUCTS.layer_name, ORDERS.layer_name, CORE_LAYER)

_PROVENANCE = [
    StructField("file_name", StringType(), True),
    StructField("load_timestamp", TimestampNTZType(), True),
]

_STAGED_SCHEMAS = {
    "customers": StructType(
        [
            StructField("customer_id", ID_TYPE, True),
            StructField("customer_name", StringType(), True),
            StructField("region", StringType(), True),
        ]
        + _PROVENANCE
    ),
    "products": StructType(
        [
            StructField("product_id", ID_TYPE, True),
            StructField("product_name", StringType(), True),
            StructField("category", StringType(), True),
        ]
        + _PROVENANCE
    ),
    "orders": StructType(
        [
            StructField("order_id", ID_TYPE, True),
            StructField("customer_id", ID_TYPE, True),
            StructField("product_id", ID_TYPE, True),
            StructField("order_date", DateType(), True),
            StructField("quantity", ID_TYPE, True),
            StructField("sales_amount", MONEY_DECIMAL, True),
        ]
        + _PROVENANCE
    ),
}

REJECT_SCHEMA = StructType(
    [
        StructField("reject_id", StringType(), True),
        StructField("source_table", StringType(), True),
        StructField("raw_data", StringType(), True),
        StructField("reject_reason", StringType(), True),
        StructField("rejected_at", TimestampNTZType(), True),
    ]
)

LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), True),
        StructField("layer_name", StringType(), True),
        StructField("status", StringType(), True),
        StructField("rows_processed", LongType(), True),
        StructField("rows_rejected", LongType(), True),
        StructField("error_message", StringType(), True),
        StructField("start_time", TimestampNTZType(), True),
        StructField("end_time", TimestampNTZType(), True),
    ]
)


def dimension_schema(spec: EntitySpec) -> StructType:
    dim = spec.dimension
    assert dim is not None
    staged = spec.staged_schema
    return StructType(
        [StructField(dim.surrogate_key, LongType(), True), staged[spec.key]]
        + [staged[a] for a in dim.attributes]
        + [StructField("updated_at", TimestampNTZType(), True)]
    )


FACT_SCHEMA = StructType(
    [
        StructField("order_id", ID_TYPE, True),
        StructField("customer_id", ID_TYPE, True),
        StructField("product_id", ID_TYPE, True),
        StructField("customer_key", LongType(), True),
        StructField("product_key", LongType(), True),
        StructField("order_date", DateType(), True),
        StructField("quantity", ID_TYPE, True),
        StructField("sales_amount", MONEY_DECIMAL, True),
        StructField("load_timestamp", TimestampNTZType(), True),
    ]
)

BATCH_SCHEMA = StructType(
    [
        StructField("entity", StringType(), True),
        StructField("file_name", StringType(), True),
        StructField("load_timestamp", TimestampNTZType(), True),
    ]
)

REPORT_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "region",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "sales_amount",
)
