import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run

RANDOM = random.Random(4)


def prose(n=60):
    return " ".join("".join(RANDOM.choices("aeioulmnrst", k=RANDOM.randint(3, 8))) for _ in range(n))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    """Documents are made up: clean prose, junk, insults, copies, a footer."""
    rows, labels = [], []
    for i in range(600):
        text, quality, toxic = prose(), 1, 0
        if i % 5 == 1:
            text, quality = " | ".join(["buy now !!!"] * 20), 0
        elif i % 5 == 2:
            text, toxic = text + " you grobnik and grobnak", 1
        elif i % 5 == 3 and i > 5:
            text = rows[3][1].split("\n")[0]
        rows.append((i, text + "\nSubscribe to our letter", "en", "made up", 5, None))
        if i < 400:
            labels.append((i, quality, toxic))
    rows += [(None, None, None, None, None, None), (601, "", "en", "x", 0, "x"), (602, prose(40_000), "en", "x", 0, "x")]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, selected string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    ids, now = [], docs
    for _, stage in STAGES[:-1]:
        path = f"{tmp_path}/{len(ids)}"
        stage(spark, now, str(tmp_path)).write.parquet(path)
        now = spark.read.parquet(path)
        assert now.columns == docs.columns
        ids.append({r.doc_id for r in now.select("doc_id").collect()})
    clean = {i for i in range(600) if i % 5 in (0, 4)}
    assert clean <= ids[3] and not {i for i in ids[0] if i and i < 600 and i % 5 == 1}
    assert not {i for i in ids[1] if i and i < 600 and i % 5 == 2}
    assert now.where(F.col("text").contains("Subscribe")).count() == 0
    assert now.where("n_chars <> length(text)").count() == 0
    assert {i for i in ids[3] if i and i < 600 and i % 5 == 3} == {3}
    packed = run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[3]
    assert all(len(np.frombuffer(r.ids, "<u2")) == r.length for r in packed.limit(50).collect())


def test_stages_take_an_empty_table(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_tables).count() == 0
