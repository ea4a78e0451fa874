import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.packing import WordTokens, ids_crc32, pack

END = 2
# Texts made up for the tests.
TEXTS = [
    None,
    "",
    " \n",
    "Hello World! it's FINE, don't",
    "<|endoftext|> and <|ENDOFTEXT|>x<|startoftext|>",
    "é ́a İstanbul ΣΑΣ Σ a b c\x1cd\x85e 123 ½ 東京 🙂🙃",
    "tie tie",
    "tie tie",
    "a long text of words " * 900,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_word_by_word_gives_the_ids_of_whole_texts(tokenizer_file):
    tokens = WordTokens(tokenizer_file)
    for _ in range(2):
        assert [np.frombuffer(tokens.encode(t), tokens.dtype).tolist() for t in TEXTS] == whole_ids(tokenizer_file)


@pytest.mark.parametrize("length", [1, 7, 4096])
def test_pieces_hold_every_id_once_and_fill_the_sequences(spark, tokenizer_file, length):
    rows = [(i, t, 3, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, part int, ids string").repartition(4)
    got = pack(docs, tokenizer_file, END, length).withColumn("crc", ids_crc32("ids", "length")).collect()
    documents, sequences = {}, {}
    for r in got:
        ids = np.frombuffer(r.ids, f"<u{len(r.ids) // r.length}")
        assert len(ids) == r.length and r.crc == zlib.crc32(ids.astype("<u4"))
        documents.setdefault(r.doc_id, []).append((r.start, ids.tolist(), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in enumerate(whole_ids(tokenizer_file)):
        pieces = sorted(documents[i])
        assert sum((p for _, p, _ in pieces), []) == [*ids, END]
        assert [s for s, _, _ in pieces] == [sum(len(p) for _, p, _ in pieces[:k]) for k in range(len(pieces))]
        assert {n for _, _, n in pieces} == {len(ids) + 1}
    assert sorted(sequences) == list(range(len(sequences)))
    for number, pieces in sequences.items():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        total = sum(n for _, n in pieces)
        assert total == length if number < len(sequences) - 1 else 0 < total <= length


def test_repeated_rows_and_no_rows(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id bigint, text string")
    assert pack(docs, tokenizer_file, END).agg(F.sum("length")).first()[0] == 8
    assert pack(docs.limit(0), tokenizer_file, END).count() == 0
