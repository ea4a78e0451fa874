"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, tables_dir)`` and returns the operator's result
over a whole table of that folder (``documents``, ``labels`` or ``embeddings``,
as Parquet), with long outputs such as texts and token ids reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, sentence_pieces, simhash, text_search
from starloom.llm.importance import resample
from starloom.llm.language_model import score_texts
from starloom.llm.licenses import find_licenses
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.packing import ids_crc32, pack
from starloom.llm.quality import fit_quality, score_quality
from starloom.llm.storage import limit_batches
from starloom.llm.toxicity import learn_lexicon, score_toxicity
from starloom.llm.vector_search import nearest_neighbours

#: The id that ends a packed document.
END_ID = 2
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int = 2) -> Column:
    """Whether a document is kept from training; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, for operators that run Python on its texts."""
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select(
        "doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), F.col("group_id").alias("component_id")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by a byte model and by single tokens,
    both learned from six in seven documents."""
    return score_texts(read(spark, tables_dir, "documents"), held_out(7))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected quality grade, its chance of the upper grade
    and whether a selection by quality keeps it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    ratings = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, ratings), wanted_grade=1).drop("text")


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens by a byte-level vocabulary, with
    digests of the ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read(spark, tables_dir, "documents")
    coded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return coded.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of a document in sequences of 4096 tokens, with a checksum
    of its ids."""
    pieces = pack(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.withColumn("ids_crc32", ids_crc32("ids", "length")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity by a lexicon learned from three in four
    labelled documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(~held_out(4)).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, learn_lexicon(docs, labels)).select(
        "doc_id",
        held_out(4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them ten or more documents
    share, and a digest of the text without those."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licences and the known licence sentences it has."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    found = nearest_neighbours(read(spark, tables_dir, "embeddings"), "id % 100 = 0", k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match every hundredth document best, itself
    among them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = text_search.search(text_search.build_index(docs), docs.where("doc_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("doc_id"), "score")


def sentence_piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of SentencePiece ids, with digests of the ids and
    of the text decoded from them, and the bytes of the text that the pieces
    cover."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read(spark, tables_dir, "documents")
    coded = docs.select("doc_id", sentence_pieces.encode(F.col("text"), model).alias("pieces"))
    ids = F.col("pieces.ids")
    return coded.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode(ids, model), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("pieces.ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"),
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank in a draw
    of a quarter of the documents that favours those most like them."""
    drawn = resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), percent=25, min_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
