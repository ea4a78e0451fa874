import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import language_model
from starloom.llm.language_model import score_texts

RANDOM = random.Random(12)
# Texts made up for the tests.
TEXTS = [None, "", " \t", "A b\x0bC  d", "é\x00É", "new 東京 words", "abc " * 9000] + [
    " ".join("".join(RANDOM.choices("aabcde ", k=RANDOM.randint(1, 9))) for _ in range(RANDOM.randint(1, 20)))
    for _ in range(60)
]


class PlainModel:
    """Prediction by partial matching, one byte at a time."""

    def __init__(self, texts):
        self.follow = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for size in range(6):
                    self.follow[context[5 - size :]][symbol] += 1

    @staticmethod
    def steps(text):
        data = b"\xff" * 5 + b" ".join((text or "").encode().lower().split()) + b"\n"
        return [(data[i - 5 : i], data[i]) for i in range(5, len(data))]

    def chance(self, context, symbol):
        ruled_out, chance = set(), 1.0
        for size in range(5, -1, -1):
            left = {s: n for s, n in self.follow[context[5 - size :]].items() if s not in ruled_out}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if symbol in left:
                return chance * left[symbol] / total
            chance *= len(left) / total
            ruled_out |= set(left)
        return chance / (256 - len(ruled_out))

    def score(self, text):
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.mark.parametrize("chunk_bytes", [500, 1 << 25])
def test_scores_equal_a_plain_version(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(language_model, "SLICE_BYTES", chunk_bytes // 3)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 == 2).collect()}
    train = [t for i, t in enumerate(TEXTS) if i % 3 != 2]
    model, counts = PlainModel(train), Counter(w for t in train for w in tokens(t))
    total = sum(counts.values())
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = tokens(text)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (i % 3 == 2, len(words), total)
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(model.score(text), rel=1e-5)


def test_chances_of_all_next_bytes_add_up_to_one():
    model = PlainModel(TEXTS[3:30])
    for context in (b"\xff" * 5, b"abcde", b"zzzzz", b"\xffa bc"):
        assert sum(model.chance(context, s) for s in range(256)) == pytest.approx(1)


def test_no_training_rows_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "ab"), (None, None)], "doc_id bigint, text string")
    scores = [r.score for r in score_texts(docs, F.lit(True)).orderBy("n_tokens").collect()]
    assert scores == pytest.approx([-math.log10(256), -3 * math.log10(256), -3 * math.log10(256)])
    assert score_texts(docs.limit(0), F.lit(None).cast("boolean")).count() == 0
