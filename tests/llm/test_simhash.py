import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.simhash import as_hex, drop_near_duplicates, near_duplicate_groups, near_links, text_fingerprint


def plain_fingerprint(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    """Smallest index reachable over all pairs within ``distance`` bits."""
    group = list(range(len(values)))
    for a, b in itertools.combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= distance:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


# Texts made up for the tests.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO",
    "a b c d e f g",
    "a b c d e f g",
    "ÄÖ ß x\x0by z É",
    "word " * 70_000,
    "the quick brown fox jumps over the lazy dog again and again until night falls",
]


def test_fingerprints_match_a_plain_version():
    for text in TEXTS:
        for width in (1, 3, 5):
            assert text_fingerprint(text, width) % 2**64 == plain_fingerprint(text, width)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    for distance in (0, 1, 3, 4):
        values = [0, 2**63, 2**64 - 1]
        for _ in range(25):
            value = rng.getrandbits(64)
            for _ in range(rng.randint(1, 12)):
                values.append(value)
                for bit in rng.sample(range(64), rng.randint(1, distance + 1)):
                    value ^= 1 << bit
        values = sorted({v - 2**64 if v >= 2**63 else v for v in values})
        df = spark.createDataFrame([(v,) for v in values], "value bigint")
        roots = {r.node: r.root for r in connected_components(near_links(df, distance)).collect()}
        unsigned = [v % 2**64 for v in values]
        assert [roots.get(v, v) for v in values] == [values[g] for g in plain_groups(unsigned, distance)]


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.simhash.TILE_ROWS", 16)
    values = [int(v) for v in np.random.default_rng(1).choice(2**12, 300, replace=False)]
    df = spark.createDataFrame([(v,) for v in values], "value bigint")
    links = near_links(df, 3)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    order = sorted(values)
    assert [roots.get(v, v) for v in order] == [order[g] for g in plain_groups(order, 3)]


def test_components_of_a_long_path_loops_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(7, 7), (5, 4), (100, 101), (101, 100)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_groups_and_survivors_with_odd_rows(spark):
    rows = [(i + 10, t, "extra") for i, t in enumerate(TEXTS)] + [(15, TEXTS[5], None), (None, TEXTS[9], None), (None, "lone text here", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = near_duplicate_groups(docs).withColumn("digits", as_hex(F.col("fingerprint"))).collect()
    assert len(got) == len(rows)
    group = {r.doc_id: r.group_id for r in got if r.doc_id}
    assert group[10] == group[11] == group[12] == 10
    assert group[15] == group[16] == 15 and group[19] == 19
    assert all(len(r.digits) == 16 and int(r.digits, 16) == r.fingerprint % 2**64 for r in got)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect() if r.doc_id != 10) == sorted(
        (i, t or "") for i, t in [(0, "lone text here"), *((i, rows[i - 10][1]) for i in sorted(set(group.values()) - {10}))]
    )
    assert near_duplicate_groups(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0
