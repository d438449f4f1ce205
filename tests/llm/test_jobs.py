"""Corpus jobs over a small folder of tables: columns, digests and folds. All texts are made up for the test."""

import hashlib
import math
import random
from collections import Counter

import pytest

from storelens.llm import jobs

TEXTS = ["Released under the MIT License.", None, "", "see the Apache License, or the apache-license", "plain words only", "GNU General\nPublic License!"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, TEXTS[i % len(TEXTS)], "en", "s", 0) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    chosen = random.Random(1)
    vectors = [(i, [chosen.gauss(0, 0.3) for _ in range(8)], i % 3) for i in range(301)]
    vectors += [(900, None, 1), (1000, [1.0, None], 1), (1100, [math.nan] * 8, 1), (1200, [math.inf] * 8, 1), (1300, [0.5] * 8, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_license_notices(spark, folder):
    found = {r.doc_id: tuple(r)[1:] for r in jobs.license_notices(spark, folder).collect()}
    assert len(found) == 60
    assert [found[i] for i in range(6)] == [
        (5, 1, 3, 3, "mit", "mit", 1.0), (0, 0, None, None, "", "", 0.0), (0, 0, None, None, "", "", 0.0),
        (8, 2, 2, 6, "apache", "apache", 1.0), (3, 0, None, None, "", "", 0.0), (4, 1, 1, 1, "gpl", "gpl", 1.0)]


def test_infilling_texts(spark, folder):
    found = jobs.infilling_texts(spark, folder).collect()
    assert Counter((r.doc_id, r.restored_sha256) for r in found) == Counter((i, digest(TEXTS[i % len(TEXTS)] or "")) for i in range(60))
    assert all((r.output_sha256 == r.restored_sha256) == (r.form == "plain") == (r.prefix_chars is None) for r in found)


def test_hard_negatives(spark, folder):
    found = jobs.hard_negatives(spark, folder).collect()
    assert found and {r.anchor_id for r in found} <= {0, 100, 200, 300}
    label = lambda i: (i % 3 + 1) % 10 if i % 7 == 0 else i % 3
    for r in found:
        assert label(r.anchor_id) == label(r.positive_id) != label(r.negative_id) and 1 <= r["rank"] <= 10
        assert 30 * r.positive_score <= 100 * r.negative_score <= 90 * r.positive_score
