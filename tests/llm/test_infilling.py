"""Rearranged texts against a plain version; all texts are made up for the test."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from storelens.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from storelens.llm.infilling import fill_in_middle, original_text, word_ends

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", " \n\t", "one", " one ", "a b  c\n", "é 漢字 😀 end", "no\xa0break\x85 here", "has <P> mark", "< S> <", "a<P b> <M",
         "word " * 200_000, "\x00 \x1f x"]


def plain_version(doc_id, text):
    text, number = text or "", "" if doc_id is None else doc_id
    digest = hashlib.sha256(f"42:{number}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = map("".join, (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    form, new = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), new


def test_rearranged_texts(spark):
    rows = [(i * 100 + j, t, "taken") for i, t in enumerate(TEXTS) for j in range(3 if len(t or "") > 1000 else 12)]
    rows += [rows[-1], (None, "no id at all", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle(docs).withColumn("restored", original_text("output", "form")).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(plain_version(i, t) for i, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((i, t or "") for i, t, _ in rows)
    assert fill_in_middle(docs.where("false")).collect() == []


def test_word_ends():
    for text in filter(None, TEXTS):
        assert word_ends(text).tolist() == [m.end() for m in UNIT.finditer(text)]


@pytest.mark.parametrize("share, kind", [(0.01, ArrayContainer), (0.4, BitmapContainer), (1.0, RunContainer)])
def test_kth_position_in_every_container(share, kind):
    chosen = np.random.default_rng(1)
    positions = np.flatnonzero(chosen.random(3 << 16) < share)
    positions = positions[(positions < 1 << 16) | (positions > 140_000)]
    found = BoundarySet(positions)
    assert {type(c) for c in found.containers} == {kind} and len(found) == len(positions)
    for k in [0, len(positions) - 1, *chosen.integers(0, len(positions), 500).tolist()]:
        assert found.select(k) == positions[k]
    for k in (-1, len(positions)):
        with pytest.raises(IndexError):
            found.select(k)
