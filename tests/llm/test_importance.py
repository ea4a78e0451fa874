import hashlib
import math
import random
import re
import zlib
from collections import Counter

from starloom.llm.importance import BUCKETS, resample

RANDOM = random.Random(5)
WORDS = ["the", "The", "of", "a1", "été", "ÉTÉ", "x-y", "don't", "日本", "graph", "tensor", "cat"]


def made_up_texts():
    yield from (None, "", " \n", "one", "Same words " * 9000, "Same words " * 9000)
    for _ in range(300):
        yield RANDOM.choice([" ", ", ", "\n"]).join(RANDOM.choices(WORDS, k=RANDOM.randint(1, 60)))


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def plain(texts, targets, percent, min_words):
    """(n_features, weight, score, rank) straight from the definition."""
    held = [features(t) for t in texts]
    source, target = Counter(b for _, f in held for b in f), Counter(b for t in targets for b in features(t)[1])
    all_source, all_target = source.total() + BUCKETS, target.total() + BUCKETS
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * all_source / ((source[b] + 1) * all_target)))
    rows = []
    for i, (_, found) in enumerate(held):
        weight = sum(map(gain, found)) // len(found) if found else 0
        uniform = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([len(found), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None])
    may_go = sorted((-rows[i][2], i) for i, (words, _) in enumerate(held) if words >= min_words)
    for rank, (_, i) in enumerate(may_go[: percent * len(may_go) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_equals_the_definition(spark):
    texts, targets = list(made_up_texts()), [None, "the graph of tensor", "Tensor graph, été"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, rank int, planes string").repartition(5)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    got = resample(docs, target, percent=25, min_words=20).orderBy("doc_id").collect()
    assert [[r.n_features, r.weight, r.score, r["rank"]] for r in got] == plain(texts, targets, 25, 20)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 4 + [(None, "word " * 30)], "doc_id int, text string")
    target = spark.createDataFrame([], "text string")
    assert resample(docs.limit(0), target).count() == 0
    got = resample(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]
    assert len({r.score for r in got if r.doc_id == 1}) == 1


def test_the_draw_favours_texts_like_the_target(spark):
    # Two made-up kinds of text, one of them like the target.
    kinds = [["graph", "tensor", "kernel", "matrix"], ["cat", "tree", "river", "song"]]
    docs = spark.createDataFrame(
        [(i, " ".join(RANDOM.choices(kinds[i % 2], k=30))) for i in range(400)], "doc_id int, text string"
    )
    drawn = resample(docs, docs.where("doc_id % 2 = 0"), percent=25).where("rank is not null").collect()
    assert len(drawn) == 100
    assert sum(r.doc_id % 2 == 0 for r in drawn) > 60
