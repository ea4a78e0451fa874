import math
import random
import re
from collections import Counter

import pytest

from starloom.llm import text_search
from starloom.llm.text_search import build_index, search

RANDOM = random.Random(9)


def plain_search(rows, queries, k):
    """BM25 by its formula over all documents."""
    lower = {capital: capital + 32 for capital in range(65, 91)}
    words = lambda t: re.findall(r"[a-z0-9\x80-\uffff]+", (t or "").translate(lower))
    docs = [(i, Counter(words(t))) for i, t in rows if i is not None]
    mean = sum(sum(c.values()) for _, c in docs) / len(docs)
    having = Counter(w for _, c in docs for w in c)
    found = {}
    for q, text in queries:
        scores = []
        for i, c in docs:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(
                n * math.log(1 + (len(docs) - having[w] + 0.5) / (having[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm)
                for w, n in Counter(words(text)).items()
                if w in c
            )
            if score:
                scores.append((-score, i))
        found[q] = sorted(scores)[:k]
    return found


@pytest.mark.parametrize("shard_documents", [50, 8192])
def test_results_equal_the_formula_over_all_documents(spark, monkeypatch, shard_documents):
    """Texts are made up from a skewed vocabulary, with copies and odd rows."""
    monkeypatch.setattr(text_search, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(text_search, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(text_search, "QUERY_TERMS", 300)
    vocabulary = [f"w{int(RANDOM.paretovariate(0.6))}é" for _ in range(4000)]
    rows = [(i, " ".join(RANDOM.choices(vocabulary, k=RANDOM.randint(1, 60))) + ".") for i in range(700)]
    rows += [(i, rows[3][1].upper()) for i in range(700, 730)]
    rows += [(None, "w1é"), (731, None), (732, ""), (733, "rare word " * 30_000), (734, "w1é"), (734, "w1é")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, id int").repartition(3)
    queries = [(i, t) for i, t in dict(reversed(rows)).items() if i is not None and (i % 20 == 0 or i > 729)]
    got = {}
    for r in search(build_index(docs), spark.createDataFrame(queries, "doc_id int, text string"), 7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.id)
    for q, expected in plain_search(rows, queries, 7).items():
        assert sorted(got.get(q, {})) == list(range(1, len(expected) + 1))
        assert [got[q][n + 1][0] for n in range(len(expected))] == pytest.approx([-s for s, _ in expected])
        if q == 3 or q > 699:
            assert [got[q][n + 1][1] for n in range(len(expected))] == [i for _, i in expected]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert search(build_index(docs.limit(0)), docs).count() == 0
    assert search(build_index(docs), docs.limit(0)).count() == 0
