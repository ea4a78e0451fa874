"""DuckDB SQL that states what some queries return, for testing.

Each ``sql/<query>.sql`` file beside this module is written against views
named like the landed tables (``customers_raw``, ``products_raw``,
``orders_raw``, ``feed_lines``, ``load_log``) and computes the same result as
the query of the same name, independently of Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file present."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
