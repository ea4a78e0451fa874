"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duck_connection(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ("customers_raw", "products_raw", "orders_raw", "feed_lines", "load_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
