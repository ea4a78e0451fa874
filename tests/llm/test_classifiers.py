import random
import time

import numpy as np
import pytest

from starloom.llm.quality import fit_ordinal, fit_quality, score_quality, text_features
from starloom.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity

RANDOM = random.Random(8)
PLAIN = "the river runs past old mills and quiet gardens where people walk in summer evenings".split()
JUNK = "click buy now !!! $$$ win free | offer | best".split()


def sentence(words, n=30):
    return " ".join(RANDOM.choices(words, k=n))


def graded(n):
    """Made-up texts of three grades: junk, half junk, plain."""
    texts = [(i, i % 3, sentence(JUNK, 30 - 15 * (i % 3)) + " " + sentence(PLAIN, 1 + 15 * (i % 3))) for i in range(n)]
    return [(i, t, g) for i, g, t in texts]


def test_grades_of_unseen_texts(spark):
    rows = spark.createDataFrame(graded(360), "doc_id bigint, text string, label int")
    model = fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "label").where("doc_id < 240"))
    assert list(model.grades) == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    scored = score_quality(rows, model, wanted_grade=2).where("doc_id >= 240").collect()
    assert np.mean([round(r.expected_grade) == r.label for r in scored]) > 0.95
    assert np.mean([r.selected == (r.label == 2) for r in scored]) > 0.95
    lower = {r.doc_id: r.tail_probability for r in score_quality(rows, model, wanted_grade=1).collect()}
    assert all(r.tail_probability <= lower[r.doc_id] for r in scored)


def test_gradient_reaches_the_best_thresholds():
    grades = np.repeat([1.0, 2.0, 5.0], [50, 30, 20])
    empty = [np.zeros(0, np.int64)] * 100
    model = fit_ordinal(grades, empty, [np.zeros(0, np.float32)] * 100, steps=400)
    tails = model.tails(None)
    assert model.grades.tolist() == [1, 2, 5] and np.all(np.diff(tails) < 0)
    assert 1 / (1 + np.exp(model.thresholds)) == pytest.approx([0.5, 0.2], abs=0.01)


def test_classifiers_take_odd_rows_and_labels(spark):
    rows = [(1, None, 1), (2, "", 0), (2, "", 0), (None, "x", 1), (3, "long " * 100_000, None), (4, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int").withColumnRenamed("label", "selected")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, label int")
    for known in (labels, labels.limit(0), labels.where("label = 1")):
        scored = score_quality(docs, fit_quality(docs, known), wanted_grade=1)
        assert scored.columns == ["doc_id", "text", "expected_grade", "tail_probability", "selected"]
        assert scored.where("tail_probability between 0 and 1").count() == len(rows)
        toxic = score_toxicity(docs, learn_lexicon(docs.select("doc_id", "text"), known))
        assert toxic.where("toxicity between 0 and 1").count() == len(rows)
    assert score_toxicity(docs.limit(0), Lexicon({})).count() == 0
    positions, values = text_features(None)
    assert len(positions) == len(values) == 3


def test_folding_undoes_disguises():
    assert fold("1D10T, yоu\tidiοt!") == " idiot you idiot "
    assert fold(None) == fold(" - ") == "  "


def test_exceptions_and_longest_entries():
    lexicon = Lexicon({" ass": 2.0, " assassi": 5.0, "hole ": 1.0}, frozenset({" assist ", " black hole "}))
    found = lambda text: [weight for _, _, weight in lexicon.hits(fold(text))]
    assert found("assist a black hole") == []
    assert found("ass hole") == [2.0, 1.0]
    assert found("assassin") == [5.0]
    assert lexicon.score("ass") > lexicon.score("ass " + "fine " * 300) > lexicon.score("fine")


def plain_hits(lexicon, folded):
    """Entries outside exceptions, the longest of those that begin together, by
    looking for each at every place."""
    at = lambda phrase: [i for i in range(len(folded)) if folded.startswith(phrase, i)]
    spared = [(i, i + len(e)) for e in lexicon.exceptions for i in at(e)]
    found = {}
    for entry in sorted(lexicon.weights.keys() - lexicon.exceptions, key=len):
        found |= {i: (i, i + len(entry) - 1, lexicon.weights[entry]) for i in at(entry)}
    return [hit for _, hit in sorted(found.items()) if not any(a <= hit[0] and hit[1] < b for a, b in spared)]


def test_hits_equal_a_plain_search():
    for _ in range(300):
        phrases = {"".join(RANDOM.choices(" ab", k=RANDOM.randint(1, 5))) for _ in range(12)}
        entries = set(RANDOM.sample(sorted(phrases), len(phrases) // 2))
        lexicon = Lexicon({e: float(i) for i, e in enumerate(sorted(entries))}, frozenset(phrases - entries))
        folded = fold(" ".join("".join(RANDOM.choices("ab", k=RANDOM.randint(1, 4))) for _ in range(20)))
        assert sorted(lexicon.hits(folded)) == plain_hits(lexicon, folded)


def test_long_text_full_of_hits_and_exceptions():
    lexicon = Lexicon({" grob": 1.0}, frozenset({" grobian "}))
    start = time.monotonic()
    assert lexicon.measures("grobian groblix " * 150_000)[0] == pytest.approx(np.log1p(150_000))
    assert time.monotonic() - start < 20


def test_whole_words_tell_where_beginnings_do_not(spark):
    """Made-up words: the toxic one begins like a harmless one that is as common."""
    words = {0: "grobianistik", 1: "grobianisch"}
    rows = [(i, f"{sentence(PLAIN)} {words[i % 2]} {sentence(PLAIN)}", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    lexicon = learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    assert lexicon.score("so grobianisch") >= 0.3 > lexicon.score("so grobianistik")


def test_learned_lexicon_finds_unseen_toxic_texts(spark):
    """Insults are made up: a stem with changing ends, sometimes disguised."""
    rows = []
    for i in range(400):
        words = RANDOM.choices(PLAIN, k=40)
        if i % 4 == 0:
            for place in RANDOM.sample(range(40), 3):
                words[place] = "grob" + RANDOM.choice(["lix", "nak", "ut", "0s", "iv"])
        if i % 32 == 1:
            words[5] = "grobian"
        rows.append((i, " ".join(words).upper() if i % 5 == 0 else " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    lexicon = learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "label").where("doc_id < 300"))
    assert " grobian " in lexicon.exceptions
    scored = score_toxicity(docs, lexicon).where("doc_id >= 300").collect()
    assert all((r.toxicity >= 0.3) == (r.label == 1) for r in scored)
