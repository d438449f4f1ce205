"""Trained corpus operators: exact parts against plain versions, the rest by held-out accuracy.

All texts, insults in disguise among them, are made up for the test.
"""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from storelens.llm.language import fit_tagger, forward_backward, identify_languages
from storelens.llm.toxicity import fit_reader, score_toxicity

ENDINGS = {"en": ["the", "ing", "tion", "and", "wh"], "de": ["ung", "ich", "und", "keit", "sch"], "es": ["ción", "que", "los", "ado", "ñ"]}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(language, n, chosen):
    return " ".join("".join(chosen.choices(ENDINGS[language], k=chosen.randint(1, 3))) for _ in range(n))


def labelled(spark, n=150):
    chosen = random.Random(1)
    rows = [(i, prose(lang := chosen.choice(list(ENDINGS)), 40, chosen), lang, "taken") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_forward_backward_equals_enumeration():
    random_ = np.random.default_rng(3)
    lengths, k = np.array([3, 1, 4, 0]), 3
    scores, step = random_.normal(size=(8, k)), random_.normal(size=(k, k))
    marginal, pairs = forward_backward(scores, step, lengths)
    expected, both, at = np.zeros_like(scores), np.zeros((k, k)), 0
    for n in lengths[:3]:
        paths = {p: math.exp(sum(scores[at + i, y] for i, y in enumerate(p)) + sum(step[a, b] for a, b in zip(p, p[1:])))
                 for p in product(range(k), repeat=int(n))}
        whole = sum(paths.values())
        for p, weight in paths.items():
            for i, y in enumerate(p):
                expected[at + i, y] += weight / whole
            for a, b in zip(p, p[1:]):
                both[a, b] += weight / whole
        at += n
    assert np.allclose(marginal, expected) and np.allclose(pairs, both)


def test_languages_of_unseen_and_mixed_texts(spark):
    tagger, chosen = fit_tagger(labelled(spark)), random.Random(9)
    tests = [(i, prose(lang, 30, chosen), lang) for i, lang in enumerate([*ENDINGS] * 10)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "123 !!", "und"), (None, prose("de", 9, chosen), "de")]
    found = identify_languages(spark.createDataFrame(tests + odd, "doc_id long, text string, switches string"), tagger).collect()
    assert all(r.lang_pred == r.doc.switches and 0 <= r.score <= 1 for r in found)
    mixed = f"{prose('en', 12, chosen)} {prose('es', 12, chosen)}"
    marginal, lettered, lengths = tagger.tag(pa.array([mixed]))
    labels = [tagger.languages[i] for i in marginal.argmax(axis=1)]
    assert labels == ["en"] * 12 + ["es"] * 12 and lettered.all() and lengths.tolist() == [24]


def test_pipeline_keeps_mixed_and_unlabelled_texts(spark):
    docs, chosen = labelled(spark), random.Random(4)
    manual = " ".join(prose(lang, n, chosen) for lang, n in (("en", 40), ("de", 30), ("es", 30)))
    more = docs.unionByName(spark.createDataFrame([(900, manual, None, ""), (901, "12 !!", None, ""), (902, None, None, "")], docs.schema))
    ids = lambda kept: {r.doc_id for r in kept.collect()}
    assert ids(keep_known_languages(spark, more, "")) == {*range(150), 900}
    assert ids(keep_known_languages(spark, more.withColumn("lang", F.lit(None).cast("string")), "")) == {*range(150), 900}


def test_languages_without_labels(spark):
    docs = labelled(spark, 3).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(docs, fit_tagger(docs)).collect()} == {"und"}


def test_disguised_insults_are_read(spark):
    chosen = random.Random(6)
    insults = ["stupid", "idiot", "moron"]
    rows = []
    for i in range(300):
        words, toxic = prose("en", 25, chosen).split(), int(i % 5 == 0)
        if toxic:
            words[3:3] = chosen.sample(insults, 2)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    reader = fit_reader(docs)
    assert [reader.restore(w) for w in ("1d10t", "stuuupid", "m0r0n", "s.t.u.p.i.d", "the")] == ["idiot", "stupid", "moron", "stupid", "the"]
    tests = [(0, "the ing s t u p i d and"), (1, "the 1d10t ing stuuupid"), (2, "the ing and tion"), (3, None), (4, ""), (None, "M0R0N!! the idi0t"), (2, "the ing and tion")]
    scored = spark.createDataFrame(tests + [(i + 1000, t) for i, t, _ in rows], "doc_id long, text string")
    found = [(r.doc_id, r.score >= 0.3) for r in score_toxicity(scored, docs.withColumn("doc_id", F.col("doc_id") + 1000)).collect() if (r.doc_id or 0) < 1000]
    assert len(found) == len(tests) and dict(found) == {0: True, 1: True, 2: False, 3: False, 4: False, None: True}


def test_rare_insults_count_beside_many_telling_words(spark):
    chosen, rows = random.Random(7), []
    word = lambda: "".join(chosen.choices("abcdefghijklmnopqrstuvwxyz", k=10))
    common = [word() for _ in range(150)]
    for i in range(1000):
        rows.append((i, " ".join(chosen.sample(common, 60) if i % 4 == 0 else [word(), "plain"]), int(i % 4 == 0)))
    rows += [(i, "zounderkite plain", 1) for i in range(2000, 2012)] + [(i, None, 0) for i in range(4000, 4500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, docs).collect()}
    assert len(score) == len(rows) and score[0] > 0.5 and score[2000] > 0.5 and score[1] < 0.3 and score[4000] < 0.3


def test_many_copies_of_one_insult_count(spark):
    text = F.when(F.col("id") % 4 == 0, "zounderbite").when(F.col("id") % 4 == 1, F.concat(F.lit("plain "), F.col("id")))
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    score = {r.doc_id: r.score for r in score_toxicity(docs, docs).where("doc_id < 4").collect()}
    assert score[0] > 0.5 and max(score[1], score[2], score[3]) < 0.3


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = score_toxicity(docs, docs.withColumn("toxic", F.lit(0)).where("false")).collect()
    assert len(found) == 2 and all(0 <= r.score < 0.3 for r in found)
