"""From raw documents to packed training sequences.

Five stages, each a function of ``(spark, docs, tables_dir)``.  Those before
the last take and return rows with the columns of ``documents``: they drop
documents of low quality, drop toxic ones, remove lines that many documents
repeat, and keep one document of each group of near duplicates.  The last cuts
the tokens of what is left into sequences.  ``labels`` in the tables folder
rates some of the documents; it teaches the first two stages.

Any stage takes documents with null, empty, very long and repeated texts, with
or without ids, and an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.packing import pack
from starloom.llm.quality import fit_quality, score_quality
from starloom.llm.queries import END_ID, TOXIC_FROM, read, tokenizer_file
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.storage import limit_batches, store
from starloom.llm.toxicity import learn_lexicon, score_toxicity


def _labels(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read(spark, tables_dir, "labels").select("doc_id", F.col(kind).alias("label"))


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely than not of the upper quality grade."""
    model = fit_quality(docs.select("doc_id", "text"), _labels(spark, tables_dir, "quality"))
    return score_quality(docs, model, wanted_grade=1).where("selected").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below the limit."""
    lexicon = learn_lexicon(docs.select("doc_id", "text"), _labels(spark, tables_dir, "toxic"))
    return score_toxicity(docs, lexicon).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share;
    ``n_chars`` follows the text."""
    limit_batches(spark)
    cleaned = drop_repeated_lines(docs, min_documents=10)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that SimHash fingerprints link."""
    limit_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens, with their ids."""
    limit_batches(spark)
    return pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality classifier", keep_quality),
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before wrote."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.lower().replace(" ", "-")).frame
    return docs
