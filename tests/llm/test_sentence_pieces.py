import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from starloom.llm.recent import Recent
from starloom.llm.sentence_pieces import PieceModel, decode, encode

RANDOM = random.Random(4)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(count):
    """Texts made up of letters, signs and spaces of many kinds."""
    alphabets = ["abcdefghij theing", "aA  \t\n\r\x0b\x85\xa0 　'stre▁", "éüßñçÄøłßжщ", "01²½٣", "ﬁℌ㌀①ｶﾞΩ한ﷺ", "東京🙂👩‍💻́\x00", "!?.,<s></s><unk><0x0A>"]
    for _ in range(count):
        letters = "".join(RANDOM.sample(alphabets, RANDOM.randint(1, 3)))
        yield "".join(RANDOM.choices(letters, k=RANDOM.randint(1, 60)))
    yield from ("", " ", "   ", " a", "a  ", "▁", "▁ a", "a" * 30_000, " " * 3000 + "x", "long words " * 20_000)


def test_ids_and_texts_equal_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, *made_up_texts(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    coded = rows.withColumn("pieces", encode(F.col("text"), model_file)).withColumn(
        "bytes", decode(F.col("pieces.ids"), model_file)
    )
    for r in coded.collect():
        text = texts[r.doc_id] or ""
        assert r.pieces.ids == library.encode(text), repr(text)
        assert bytes(r.bytes).decode() == library.decode(r.pieces.ids)
        ends = r.pieces.ends
        assert ends == sorted(ends) and (not text or ends[-1] == len(text.encode()))
        for piece, start, end in zip(library.id_to_piece(r.pieces.ids), [0, *ends], ends):
            if not piece.startswith("<0x") and start:
                assert text.encode()[start:end].decode().replace(" ", "▁") == piece
    assert coded.limit(0).count() == 0


@pytest.mark.parametrize("tidy", [True, False])
def test_a_character_map_is_applied_as_by_the_library(model_file, tidy):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf")
    with open(model_file, "rb") as file:
        proto = ModelProto.FromString(file.read())
    spec = ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = tidy
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    model = PieceModel(proto.SerializeToString())
    for text in made_up_texts(1500):
        packed, ends = model.encode(text)
        assert np.frombuffer(packed, "<i4").tolist() == library.encode(text), repr(text)
        assert list(ends) == sorted(ends)


def test_offsets_point_through_replacements(model_file):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    with open(model_file, "rb") as file:
        proto = ModelProto.FromString(file.read())
    spec = ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    model = PieceModel(proto.SerializeToString())
    marked, sources = model.normalise("a ﬁ b")
    assert marked == "▁a▁fi▁b"
    assert list(sources) == [0, 0, 0, 0, 1, 1, 1, 2, 2, 5, 5, 5, 6, 7]


def test_frequent_arguments_are_computed_once():
    asked = []
    recent = Recent(lambda n: asked.append(n) or -n, size=3)
    for n in (1, 2, 3, 1, 4, 1, 5, 1, 6, 1, 7, 1, 2):
        assert recent[n] == -n
    assert asked.count(1) == 1 and asked.count(2) == 2
    assert len(recent) + len(recent.older) <= 6
