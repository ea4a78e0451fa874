"""Star-schema operators: surrogate keys, Type 1 upserts, key resolution,
fact appends and the denormalised sales report.

Surrogate keys are assigned without a global ``row_number`` (which would move
every new member into one task).  New natural keys are hashed into a fixed
number of buckets by the first hex digits of ``md5`` of the id; each bucket's
members are numbered by id inside that bucket, and the bucket's offset is the
cumulative size of the buckets before it.  Only the bucket sizes (at most
``16 ** BUCKET_HEX_DIGITS`` rows) pass through a single-partition window and a
broadcast.  Keys start above the highest existing key, so they are unique,
permanent and never depend on partitioning.

One customer can hold a large share of all orders, so joins of facts or orders
against dimensions (``dimension_join``) are written in a form whose partitions
adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.specs import REPORT_COLUMNS, EntitySpec

BUCKET_HEX_DIGITS = 3

_BUCKET = "_key_bucket"
_SIZE = "_bucket_size"
_OFFSET = "_bucket_offset"
_IN_SOURCE = "_in_source"


def key_bucket(id_col: str) -> Column:
    """Stable hash bucket of a natural id, from the hex digits of its md5."""
    digits = F.substring(F.md5(F.col(id_col).cast("string")), 1, BUCKET_HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("int")


def assign_keys(members: DataFrame, id_col: str, key_name: str, start: Column) -> DataFrame:
    """Give every row of ``members`` (one per natural id) a unique bigint key
    greater than ``start``."""
    tagged = members.withColumn(_BUCKET, key_bucket(id_col))
    sizes = tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(
        _BUCKET, (F.sum(_SIZE).over(before) - F.col(_SIZE)).alias(_OFFSET)
    )
    in_bucket = Window.partitionBy(_BUCKET).orderBy(F.col(id_col).asc())
    return (
        tagged.join(F.broadcast(offsets), _BUCKET)
        .withColumn(
            key_name,
            (start + F.col(_OFFSET) + F.row_number().over(in_bucket)).cast("bigint"),
        )
        .drop(_BUCKET, _OFFSET)
    )


def scd1_merge(dim: DataFrame, source: DataFrame, spec: EntitySpec, now: Column) -> DataFrame:
    """Type 1 upsert.  ``source`` holds one row per natural id.  A matched id
    takes the source's attributes and ``now`` as ``updated_at`` and keeps its
    surrogate key; a new id gets a fresh key; nothing is deleted.  A presence
    flag, not ``coalesce``, decides which side wins, so a source null does
    overwrite."""
    d = spec.dimension
    assert d is not None
    key, sk, attrs = spec.key, d.surrogate_key, d.attributes
    src = source.select(key, *attrs).withColumn(_IN_SOURCE, F.lit(True))

    existing = (
        dim.alias("d")
        .join(src.alias("s"), key, "left")
        .select(
            F.col(f"d.{sk}").alias(sk),
            F.col(key),
            *[
                F.when(F.col(f"s.{_IN_SOURCE}"), F.col(f"s.{a}"))
                .otherwise(F.col(f"d.{a}"))
                .alias(a)
                for a in attrs
            ],
            F.when(F.col(f"s.{_IN_SOURCE}"), now)
            .otherwise(F.col("d.updated_at"))
            .alias("updated_at"),
        )
    )

    start = dim.select(F.coalesce(F.max(sk), F.lit(0)).cast("bigint")).scalar()
    new_members = src.join(dim.select(key), key, "left_anti").drop(_IN_SOURCE)
    added = assign_keys(new_members, key, sk, start).select(
        sk, key, *attrs, now.alias("updated_at")
    )
    return existing.unionByName(added)


def dimension_join(big: DataFrame, member: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a large table to a dimension-like table (one row per ``key``).

    A plain equi-join, left to adaptive execution: a member side that turns out
    small is broadcast, and a partition that a hot key makes large is split.
    Splitting needs a shuffle on either side made for this join alone, so the
    members are rebalanced first; else Spark would reuse the partitioning that
    their own deduplication left."""
    return big.join(member.hint("rebalance"), key, how)


def resolve_keys(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Orders with both natural ids swapped for (and kept beside) surrogate
    keys.  Orders with an unknown customer or product drop out."""
    with_customer = dimension_join(orders, dim_customer.select("customer_id", "customer_key"), "customer_id")
    return dimension_join(with_customer, dim_product.select("product_id", "product_key"), "product_id")


def fact_rows(
    staged_orders: DataFrame,
    existing_facts: DataFrame | None,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    loaded_at: Column,
) -> DataFrame:
    """Facts to append: staged orders not yet in the fact table whose customer
    and product are known.  Facts are never updated, so a rerun adds none.
    ``existing_facts`` may be None when the caller already passes only orders
    that are not facts."""
    pending = staged_orders
    if existing_facts is not None:
        pending = pending.join(existing_facts.select("order_id"), "order_id", "left_anti")
    return resolve_keys(pending, dim_customer, dim_product).select(
        "order_id",
        "customer_id",
        "product_id",
        "customer_key",
        "product_key",
        "order_date",
        "quantity",
        "sales_amount",
        loaded_at.alias("load_timestamp"),
    )


def waiting_orders(
    pending_orders: DataFrame,
    customer_ids: DataFrame,
    product_ids: DataFrame,
) -> DataFrame:
    """Staged orders not yet facts that are held out because their customer
    or product is not a dimension member yet; ``missing`` says which."""
    known_c = customer_ids.select("customer_id").withColumn("_has_c", F.lit(True))
    known_p = product_ids.select("product_id").withColumn("_has_p", F.lit(True))
    with_customer = dimension_join(pending_orders, known_c, "customer_id", "left")
    joined = dimension_join(with_customer, known_p, "product_id", "left")
    missing = (
        F.when(F.col("_has_c").isNull() & F.col("_has_p").isNull(), F.lit("both"))
        .when(F.col("_has_c").isNull(), F.lit("customer"))
        .when(F.col("_has_p").isNull(), F.lit("product"))
    )
    return joined.select(
        "order_id", "customer_id", "product_id", missing.alias("missing")
    ).filter(F.col("missing").isNotNull())


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, attribute: str) -> DataFrame:
    """``events`` with the ``attribute`` of their key as it was ``at`` their
    date (``<attribute>_then``) and as it is in the newest version
    (``<attribute>_now``); null before the first version.

    Events and versions of a key are put in one order of dates, where each event
    takes the version last passed, so no event meets all versions of its key.
    One task handles a key: add up the events of a hot key by date first."""
    moments = events.withColumns({"_at": F.col(at), "_event": F.lit(True), "_value": F.lit(None)}).unionByName(
        versions.select(
            key, F.col(valid_from).alias("_at"), F.lit(False).alias("_event"), F.col(attribute).alias("_value")
        ),
        allowMissingColumns=True,
    )
    in_order = Window.partitionBy(key).orderBy("_at", "_event")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    passed = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn(f"{attribute}_then", F.last("_value", ignorenulls=True).over(passed))
        .withColumn(f"{attribute}_now", F.last("_value", ignorenulls=True).over(whole))
        .filter("_event")
        .drop("_at", "_event", "_value")
    )


def sales_report(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each fact with the current customer and product attributes, joined on
    surrogate keys.  Old orders show today's attributes (Type 1)."""
    f = fact.select("order_id", "order_date", "quantity", "sales_amount", "customer_key", "product_key")
    c = dim_customer.select("customer_key", "customer_id", "customer_name", "region")
    p = dim_product.select("product_key", "product_id", "product_name", "category")
    with_customer = dimension_join(f, c, "customer_key")
    return dimension_join(with_customer, p, "product_key").select(*REPORT_COLUMNS)
