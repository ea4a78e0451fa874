import random
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm.line_dedup import LineRuns, drop_repeated_lines, line_hashes

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(texts, min_documents):
    """Kept text, lines before and lines dropped, straight from the rule."""
    lines = [(t or "").split("\n") for t in texts]
    seen = Counter(k for ls in lines for k in {key(x) for x in ls} if k)
    kept = [[x for x in ls if not key(x) or seen[key(x)] < min_documents] for ls in lines]
    return [("\n".join(k), len(ls), len(ls) - len(k)) for ls, k in zip(lines, kept)]


# Texts made up for the tests.
RANDOM = random.Random(3)
LINES = ["Menu", " menu\t", "MENU\r", "É menu", "é menu", "", "  ", " menu", "a b", "a  b", *(f"line {i}" for i in range(40))]
TEXTS = [None, "", "\n", "\n\n", "only line", "Menu\n" * 3000 + "tail", "Menu"] + [
    "\n".join(RANDOM.choices(LINES, k=RANDOM.randint(1, 9))) for _ in range(120)
]


def test_lines_go_as_the_rule_says(spark):
    rows = [(i, t, 7, "other") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_lines int, line string").repartition(5)
    for batches in (1, 5):
        got = drop_repeated_lines(docs, min_documents=10, batches=batches)
        assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
        found = [(r.text, r.n_lines, r.n_dropped) for r in got.orderBy("doc_id").collect()]
        assert found == plain(TEXTS, 10)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_merge_by_level_and_count_earlier_batches(spark):
    runs = LineRuns(fanout=2)
    batch = spark.createDataFrame([("shared\nnotice",)] * 3, "text string")
    for expected in ([1], [0, 1], [1, 1], [0, 0, 1]):
        runs.add(batch.select(F.explode(F.lit([1, 2])).alias("line")))
        assert [len(level) for level in runs.levels] == expected
    assert {r.line for r in runs.repeated(12).collect()} == {1, 2}
    assert runs.repeated(13).count() == 0
    kept = LineRuns(fanout=2)
    assert {r.n_dropped for r in drop_repeated_lines(batch, 4, runs=kept).collect()} == {0}
    assert {r.n_dropped for r in drop_repeated_lines(batch, 4, runs=kept).collect()} == {2}


def test_blank_lines_have_no_hash():
    assert list(line_hashes(None)) == list(line_hashes(" \r")) == [0]
    assert line_hashes("A b\n a B ")[0] == line_hashes("A b\n a B ")[1] != 0


def test_texts_are_joined_in_the_same_way_however_few_lines_go(spark):
    docs = spark.createDataFrame([("Menu\nown",)] * 3, "text string")
    cleaned = drop_repeated_lines(docs, min_documents=3)
    assert [tuple(r) for r in cleaned.collect()] == [("", 2, 2)] * 3
    assert "SortMergeJoin" in cleaned._jdf.queryExecution().executedPlan().toString()
