"""The toxicity classifier on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketnest.llm import toxicity
from marketnest.llm.toxicity import fit

RNG = random.Random(2)
# Stand-ins for insults: one stem with many endings, so that tests need no real ones.
INSULTS = [f"zorg{end}" for end in ("o", "a", "ing", "ed", "ish", "est")]


def sentence(*extra, n=12):
    """Made-up words with ``extra`` among them."""
    words = ["".join(RNG.choice("abdeilmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(n)] + list(extra)
    RNG.shuffle(words)
    return " ".join(words)


def chances(model, texts):
    raw = [t.encode() for t in texts]
    return model.scores(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))


def labelled(groups_in_toxic, groups_in_clean, n=300):
    toxic = [sentence(RNG.choice(INSULTS[:4]), *(["muslims"] if RNG.random() < groups_in_toxic else [])) for _ in range(n)]
    clean = [sentence(*(["muslims"] if RNG.random() < groups_in_clean else [])) for _ in range(n)]
    return toxic + clean, np.repeat([True, False], n)


def test_finds_new_forms_of_insults_in_texts_of_any_length():
    model = fit(*labelled(0, 0))
    assert (chances(model, [sentence(INSULTS[4]), sentence(INSULTS[5], n=3000)]) > 0.5).all()
    assert (chances(model, [sentence() for _ in range(100)]) < 0.5).all()
    assert chances(model, ["", " ", "123 !"]).tolist() == [0, 0, 0]


def test_groups_are_no_insults():
    """Toxic texts of which some have no insult at all, but name a group: a plain classifier blames the name."""
    texts, toxic = labelled(1, 0.02)
    texts[:150] = [sentence("muslims") for _ in range(150)]
    neutral = [sentence("muslims") for _ in range(50)]
    plain, fair = fit(texts, toxic, swap_penalty=0), fit(texts, toxic)
    assert chances(plain, neutral).mean() > 0.8
    assert chances(fair, neutral).mean() < 0.3
    assert chances(fair, [sentence(INSULTS[0]) for _ in range(50)]).mean() > 0.8


def test_slopes_of_swaps_use_known_names():
    words = toxicity.TrainingWords(["the muslims and women came", "no names"])
    names = {w.decode(): k for w, k in words.codes.items()}
    replaced = {(a, b) for a, b in words.swaps().tolist()}
    names = {w.decode(): k for w, k in words.codes.items()}
    assert {(names["muslims"], names["people"]), (names["women"], names["persons"])} <= replaced
    assert {a for a, _ in replaced} == {names["muslims"], names["women"]}


def test_odd_rows(odd_docs, spark):
    labels = odd_docs.select("doc_id", F.pmod("doc_id", F.lit(2)).cast("int").alias("toxic"), F.lit(None).alias("text"))
    model = toxicity.train_model(odd_docs, labels)
    found = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert [r.score for r in found if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    empty = odd_docs.where("false")
    assert toxicity.score_toxicity(empty, toxicity.train_model(empty, labels)).count() == 0
