import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import PieceIds, PrefixTable, decode, encode

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANDOM = random.Random(2)


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def rank_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def library(rank_file):
    ranks = PieceIds.of(rank_file).vocabulary.ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    """Texts made up of letters, signs and spaces of many kinds."""
    alphabets = ["abcdefghij theing", "aA  \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　'stre", "éüßñçÄøłßжщяαβγ", "0123456789²½٣", "東京都日本語🙂👩‍💻́", "!?.,;:$%&*###--__"]
    for _ in range(1500):
        letters = "".join(RANDOM.sample(alphabets, RANDOM.randint(1, 3)))
        yield "".join(RANDOM.choices(letters, k=RANDOM.randint(1, 60)))
    yield from (None, "", " ", "a" * 5000, " " * 3000 + "x", "<|endoftext|>", "long words " * 20_000)


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file):
    texts = list(made_up_texts())
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    coded = rows.withColumn("ids", encode(F.col("text"), rank_file)).withColumn("bytes", decode(F.col("ids"), rank_file))
    expected = library(rank_file)
    for r in coded.collect():
        text = texts[r.doc_id] or ""
        assert r.ids == expected.encode_ordinary(text), repr(text)
        assert bytes(r.bytes) == text.encode()
    assert coded.limit(0).count() == 0


def test_appends_and_edits_equal_encoding_anew(rank_file):
    vocabulary = PieceIds.of(rank_file).vocabulary
    table = PrefixTable.of(vocabulary, b"")
    assert table.ids() == []
    for _ in range(300):
        new = "".join(RANDOM.choices("theingstaunré", k=RANDOM.randint(0, 12))).encode()
        start = RANDOM.randint(0, len(table.data))
        stop = RANDOM.randint(start, min(len(table.data), start + 9))
        table.edit(start, stop, new)
        table.append(new[:3])
        assert table.last == PrefixTable.of(vocabulary, table.data).last
        assert table.ids() == vocabulary.merge(table.data)
