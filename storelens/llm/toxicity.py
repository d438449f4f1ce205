"""Toxicity of texts, read through disguises such as "1d10t" or "s t u p i d".

Writing a word in disguise is treated as a noisy channel. Signs that may stand
for letters, letters drawn out, and separators between letters open a lattice
of readings; Viterbi search picks the reading that a character model of the
whole corpus finds most probable. A word without such signs has one reading,
itself. A logistic model then scores the set of restored words and of their
beginnings, which catch inflected and compound insults.

The character model counts all documents. Which of these tell toxic from clean
texts is tested over all labelled training documents, and all that do get a
weight, fitted on all of these documents. Documents with the same telling signs
and label are merged into one weighted row first, so copies and empty texts cost
no more than one.

A null text is empty and gets the score of a text without telling words.
Without labels of both kinds every score is the smoothed share of toxic labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, functions as F

from storelens.runtime import new_run_dir

MIN_EVIDENCE = 20.0
"""Likelihood ratio (G squared) from which a word tells toxic from clean texts."""
THRESHOLD = 0.3
BEGINNINGS = range(5, 9)
"""Lengths of word beginnings that may tell."""
CACHED_WORDS = 300_000
RIDGE = 0.5
"""Penalty on the square of each weight, beside the summed loss of all rows."""
MAX_STEPS = 100

LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e"}
"""Letters for which a sign may stand."""
SEPARATORS = ".-_*~'"
_EDGES = ".,;:?!\"'()[]{}<>*~_-&%#…"
_DISGUISED = re.compile(rf"[{re.escape(''.join(LOOKALIKES) + SEPARATORS)}]|(.)\1\1")
_SPACED = re.compile(rf"(?<!\S)[a-z{re.escape(''.join(LOOKALIKES))}](?: [a-z{re.escape(''.join(LOOKALIKES))}]){{2,}}(?!\w)")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_KINDS = len(_LETTERS) + 2  # a boundary, a to z, any other letter


def _kind(char: str) -> int:
    return _LETTERS.find(char) + 1 if char in _LETTERS else _KINDS - 1 if char.isalpha() else 0


class Reader:
    """Restores disguised words with a trigram model of characters."""

    def __init__(self, trigrams: np.ndarray):
        counts = trigrams.reshape(_KINDS, _KINDS, _KINDS) + 0.1
        self.log = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()

    def __getstate__(self) -> dict:
        return {"log": self.log}

    @cached_property
    def _known(self) -> dict[str, str]:
        return {}

    def restore(self, word: str) -> str:
        """The most probable reading of a lower-case word."""
        readings = {(0, 0): (0.0, "")}
        for char, run in groupby(word):
            times = sum(1 for _ in run)
            letters = LOOKALIKES.get(char, char if char.isalpha() else "")
            lengths = (times,) if times < 3 else (1, 2)
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in readings.items():
                for option in [x * n for x in letters for n in lengths] or [""]:
                    u, v, total = a, b, score
                    for kind in map(_kind, option):
                        total += self.log[u][v][kind]
                        u, v = v, kind
                    if (u, v) not in following or following[u, v][0] < total:
                        following[u, v] = total, text + option
            readings = following
        return max((score + self.log[a][b][0], text) for (a, b), (score, text) in readings.items())[1]

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text."""
        text, known, found = text.lower(), self._known, set()
        for word in set(text.split()):
            plain = known.get(word)
            if plain is None:
                plain = word.rstrip(_EDGES).lstrip(_EDGES)
                if _DISGUISED.search(plain) and any(map(str.isalpha, plain)):
                    plain = self.restore(plain)
                if len(known) >= CACHED_WORDS:
                    known.clear()
                known[word] = plain
            found.add(plain)
        found.update(self.restore(m[0].replace(" ", "")) for m in _SPACED.finditer(text))
        return found


def word_signs(word: str) -> list[str]:
    """A word, and its beginnings marked as such."""
    return [word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) > n)]


class Telling:
    """Finds the signs of a fixed list in sets of words."""

    def __init__(self, signs: list[str]):
        self.place = {sign: i for i, sign in enumerate(signs)}

    def __getstate__(self) -> dict:
        return {"place": self.place}

    @cached_property
    def _known(self) -> dict[str, list[int]]:
        return {}

    def find(self, words: set[str]) -> list[int]:
        """Places in the list of all signs that the words show."""
        known, found = self._known, set()
        for word in words:
            own = known.get(word)
            if own is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                own = known[word] = [self.place[s] for s in word_signs(word) if s in self.place]
            if own:
                found.update(own)
        return sorted(found)


def fit_reader(docs: DataFrame) -> Reader:
    """Count the characters of every text, three in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = np.array([_kind(chr(i).lower()) for i in range(0x250)], np.int32)
        total = np.zeros(_KINDS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                points = np.frombuffer(f"  {text or ''} ".encode("utf-32-le"), np.uint32)
                k = np.where(points < len(kinds), kinds[np.minimum(points, len(kinds) - 1)], _KINDS - 1)
                total += np.bincount((k[:-2] * _KINDS + k[1:-1]) * _KINDS + k[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"code": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    trigrams = np.zeros(_KINDS ** 3)
    for code, n in docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        trigrams[code] = n
    return Reader(trigrams)


def _telling_signs(docs: DataFrame, labels: DataFrame, reader, toxic: int, clean: int) -> list[str]:
    """All signs whose presence depends on the label."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words = [" ".join(sorted(reader.value.words(x or ""))) for x in part["text"].to_pylist()]
                yield pa.record_batch({"doc_id": part["doc_id"], "words": pa.array(words, pa.string())})

    # Each document's distinct words meet the labels, not its text. Both grow with the
    # corpus, so neither side is broadcast, however small it happens to be.
    words = docs.mapInArrow(restore, "doc_id long, words string").hint("merge").join(labels, "doc_id")
    shown = F.array_distinct(F.flatten(F.transform(F.split("words", " "), lambda w: F.array(w, *(
        F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("~"))) for n in BEGINNINGS)))))
    counts = words.select("toxic", F.explode(shown).alias("sign")).where("sign <> ''").groupBy("sign").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    both, rows = F.col("t") + F.col("c"), toxic + clean
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("t"), both * toxic / rows) + part(F.col("c"), both * clean / rows)
                    + part(toxic - F.col("t"), (rows - both) * toxic / rows) + part(clean - F.col("c"), (rows - both) * clean / rows))
    return sorted(r["sign"] for r in counts.where(evidence >= MIN_EVIDENCE).select("sign").collect())


def _fit_weights(labelled: DataFrame, signs: int, rows: int, path: str) -> np.ndarray:
    """Ridge logistic regression over ``toxic`` and ``own``, the places of each
    row's signs; the last weight is the bias."""
    # Written first, so that every step of the fit reads few partitions.
    labelled.groupBy("toxic", "own").agg(F.count("*").cast("double").alias("n")).write.parquet(path)
    merged = labelled.sparkSession.read.parquet(path)
    places = CountVectorizerModel.from_vocabulary([str(i) for i in range(signs)], inputCol="places", outputCol="present")
    present = places.setBinary(True).transform(merged.withColumn("places", F.col("own").cast("array<string>")))
    model = LogisticRegression(featuresCol="present", labelCol="toxic", weightCol="n", regParam=RIDGE / rows,
                               standardization=False, maxIter=MAX_STEPS).fit(present)
    return np.append(model.coefficients.toArray(), model.intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for all ``docs``; ``labels`` has the ``doc_id`` and
    ``toxic`` (0 or 1) of those from which to learn."""
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "toxicity")
    docs = docs.select("doc_id", "text")
    reader = spark.sparkContext.broadcast(fit_reader(docs))
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct()
    rows, toxic = docs.select("doc_id").hint("merge").join(labels, "doc_id").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    signs = _telling_signs(docs, labels, reader, toxic, rows - toxic) if 0 < toxic < rows else []
    telling = spark.sparkContext.broadcast(Telling(signs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [telling.value.find(reader.value.words(x or "")) for x in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "own": pa.array(own, pa.list_(pa.int32()))})

    # Written without texts, so they are read once and only small rows meet their labels.
    docs.mapInArrow(find, "doc_id long, own array<int>").write.parquet(f"{run_dir}/signs")
    found = spark.read.parquet(f"{run_dir}/signs")
    if signs:
        fitted = _fit_weights(found.hint("merge").join(labels, "doc_id"), len(signs), rows, f"{run_dir}/merged")
    else:
        fitted = np.array([np.log((toxic + 1) / (rows - toxic + 9))])
    weights = spark.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [weights.value[-1] + weights.value[own].sum() if own else weights.value[-1] for own in batch["own"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))})

    return found.mapInArrow(score, "doc_id long, score double")
