"""Licence search against all blocks and notices, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from storelens.llm.licenses import BLOCK_WORDS, NOTICES, PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, words string, notice string"


def texts():
    chosen, common = random.Random(3), "the of this license and software under mit gnu public terms version".split()
    found = [None, "", " ", "...", "mit", "MIT License, mit-license MIT  license", "İ K mit\nlicense", "all rights", "x" * 5000]
    for _, notice in NOTICES:
        words = notice.split()
        found.append(" ".join(words).title())
        found.append(" ".join(chosen.choices(common, k=37)) + "\n// " + "\n// ".join(words) + ". " + " ".join(chosen.choices(common, k=60)))
        for _ in range(3):
            kept = [w for w in words if chosen.random() > 0.12]
            chosen.shuffle(kept)
            found.append(" ".join(chosen.choices(common, k=chosen.randint(0, 90)) + kept))
    return found


def plain_version(text, threshold):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = {label: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for label, p in PHRASES.items()}
    matches = set()
    for at in range(0, len(words), BLOCK_WORDS // 2):
        block = set(words[at:at + BLOCK_WORDS])
        for label, notice in NOTICES:
            share = len(block & set(notice.split())) / len(set(notice.split()))
            if share >= threshold - 1e-9:
                matches.add((at, label, round(share, 9)))
    return len(words), str(places), str(sorted(matches))


@pytest.mark.parametrize("threshold", [0.9, 0.6])
def test_all_blocks_above_the_threshold_are_found(spark, threshold):
    rows = [(i, t, "taken", "taken") for i, t in enumerate(texts())]
    rows += [rows[5], (None, rows[-1][1], None, None)]
    found = find_licenses(spark.createDataFrame(rows, SCHEMA), threshold=threshold).collect()
    got = Counter((r.doc_id, r.n_words, str({p.label: p["at"] for p in r.places}),
                   str(sorted((m.first_word, m.label, round(m.containment, 9)) for m in r.matches))) for r in found)
    assert got == Counter((r[0], *plain_version(r[1], threshold)) for r in rows)
    assert sum(len(r.matches) for r in found) > len(NOTICES)


def test_empty_table_and_very_long_text(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "filler license " * 100_000 + "released under the MIT license"
    found, = find_licenses(spark.createDataFrame([(1, text, "", "")], SCHEMA)).collect()
    assert found.n_words == 200_005 and {m.label for m in found.matches} == {"mit"}


def test_notices_must_be_plain_words(spark):
    for notice in ("", "Upper Case", "a  b", "word " * 30):
        with pytest.raises(ValueError):
            find_licenses(spark.createDataFrame([], SCHEMA), notices=[("x", notice)])
