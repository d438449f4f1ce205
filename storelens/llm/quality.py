"""Quality rules that learn what is normal for each language and source.

Counts of words, symbols and repetition are turned into a vector of shares, and
for every pair of language and source a minimum-covariance-determinant estimate
gives the centre and spread of its most concentrated three quarters. The search
for these runs from several starts, and the least determinant wins. A document
whose vector lies too far from that centre, by Mahalanobis distance, is an
outlier and goes; so does one that breaks a plain limit.

Null texts count as empty and fail the limit on words. Null languages or
sources form a group of their own. Spreads never fall below ``SPREAD_FLOOR``,
so groups of one row or of equal rows have a defined, tolerant estimate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from storelens.llm.words import split_words, utf8
from storelens.runtime import new_run_dir

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CONCENTRATED_SHARE = 0.75
"""Share of a group's rows, at least, on which its estimate rests."""
CONSISTENCY = 1.485
"""Makes the covariance of the inner 75 % of a normal cloud in 4 dimensions match the whole."""
MAX_DISTANCE = 5.0
MOST_STEPS = 12
LEAST_GAIN = 0.001
"""Share by which some group's determinant must fall for the search to go on."""
MEASURES = ("word_length", "symbol_share", "line_share", "repeat_share")
SPREAD_FLOOR = (0.08, 0.05, 0.08, 0.08)
"""Least standard deviation of each measure that counts as normal variation; small
enough that each measure can reject a document by itself."""

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BINS_PER_DOUBLING = 8


def count_text(text: str) -> tuple[int, ...]:
    """The :data:`COUNTS` of one text, and its number of lines with a word."""
    words = split_words(text.encode())
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated, covered = 0, 0
    for at, window in enumerate(windows if len(times) < len(windows) else ()):
        if times[window] > 1:
            repeated += at + 3 - max(at, covered)
            covered = at + 3
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines))


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the :data:`COUNTS` and ``n_lines``."""
    names = [*COUNTS, "n_lines"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([count_text(x.decode()) for x in utf8(batch["text"])], np.int64).reshape(-1, len(names))
            yield pa.record_batch([batch["doc_id"], batch["lang"], batch["source"], *map(pa.array, counts.T)],
                                  names=["doc_id", "lang", "source", *names])

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{n} long" for n in names))


def _measures() -> list[Column]:
    share = lambda part, whole: F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.lit(1), F.col(whole))))
    return [F.log1p(F.col("word_chars") / F.greatest(F.lit(1), F.col("n_words"))).alias("word_length"),
            share("n_symbols", "word_chars").alias("symbol_share"), share("n_dup_lines", "n_lines").alias("line_share"),
            share("n_repeat_words", "n_words").alias("repeat_share")]


def _distance() -> Column:
    """Mahalanobis distance of the measures from ``center``; ``whiten`` holds the
    rows of the inverse Cholesky factor."""
    off = [F.col(m) - F.col("center")[i] for i, m in enumerate(MEASURES)]
    p = len(off)
    along = [sum((F.col("whiten")[i * p + j] * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(p)]
    return F.sqrt(sum((x * x for x in along), F.lit(0.0)))


def _estimate(sums: pd.DataFrame) -> pd.DataFrame:
    """Centre and spread of a group's innermost rows, from sums by distance bin."""
    p = len(MEASURES)
    sums = sums.sort_values("bin")
    enough = int(np.searchsorted(sums["n"].cumsum(), CONCENTRATED_SHARE * sums["n"].sum())) + 1
    inner = sums.iloc[:enough].drop(columns=["lang", "source", "start", "bin"]).sum()
    center = np.array([inner[f"s{i}"] for i in range(p)]) / inner["n"]
    spread = np.array([[inner[f"s{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)]) / inner["n"]
    spread = CONSISTENCY * (spread - np.outer(center, center)) + np.diag(np.square(SPREAD_FLOOR))
    whiten = np.linalg.inv(np.linalg.cholesky(spread))
    return pd.DataFrame({"lang": sums["lang"].iloc[:1], "source": sums["source"].iloc[:1], "start": sums["start"].iloc[:1],
                         "center": [center.tolist()], "whiten": [whiten.ravel().tolist()], "determinant": [np.linalg.det(spread)]})


def _join_estimates(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    e = estimates.withColumnsRenamed({"lang": "e_lang", "source": "e_source"})
    return rows.join(e, F.col("lang").eqNullSafe(F.col("e_lang")) & F.col("source").eqNullSafe(F.col("e_source")))


def _starts(rows: DataFrame) -> DataFrame:
    """First guesses for every group: medians, means and lower quartiles as centres."""
    found = rows.groupBy("lang", "source").agg(*(F.struct(
        F.percentile(F.round(m, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("quartiles"),
        F.avg(m).alias("mean"), F.stddev_pop(m).alias("deviation")).alias(m) for m in MEASURES))
    between = lambda m: (F.col(m)["quartiles"][2] - F.col(m)["quartiles"][0]) / 1.349
    guesses = [(lambda m: F.col(m)["quartiles"][1], between), (lambda m: F.col(m)["mean"], lambda m: F.col(m)["deviation"]),
               (lambda m: F.col(m)["quartiles"][0], between)]
    p = range(len(MEASURES))

    def guess(number: int) -> Column:
        center, spread = guesses[number]
        scale = [F.greatest(spread(m), F.lit(floor)) for m, floor in zip(MEASURES, SPREAD_FLOOR, strict=True)]
        return F.struct(F.lit(number).alias("start"), F.array(*(center(m) for m in MEASURES)).alias("center"),
                        F.array(*(1 / scale[i] if i == j else F.lit(0.0) for i in p for j in p)).alias("whiten"),
                        F.lit(float("inf")).alias("determinant"))

    return found.select("lang", "source", F.inline(F.array(*map(guess, range(len(guesses))))))


def fit_concentrated(rows: DataFrame, run_dir: str) -> DataFrame:
    """``(lang, source, center, whiten)`` for every group of ``rows``.

    Each step measures all rows from the last estimates and fits the next ones to
    the nearest three quarters, which lowers the determinant of the covariance. When
    no determinant falls any more, each group keeps the least one of its starts. Rows
    are summed by group and distance bin where they lie, so a group of any size
    costs a few hundred rows of sums.
    """
    spark, p = rows.sparkSession, range(len(MEASURES))
    sums = [F.count("*").alias("n"), *(F.sum(MEASURES[i]).alias(f"s{i}") for i in p),
            *(F.sum(F.col(MEASURES[i]) * F.col(MEASURES[j])).alias(f"s{i}_{j}") for i in p for j in p if i <= j)]
    stored = lambda step: spark.read.parquet(f"{run_dir}/estimate-{step}")
    _starts(rows).write.parquet(f"{run_dir}/estimate-0")
    for step in range(1, MOST_STEPS + 1):
        binned = _join_estimates(rows, stored(step - 1)).groupBy(
            "lang", "source", "start", F.floor(F.log2(_distance() + 0.01) * _BINS_PER_DOUBLING).alias("bin")).agg(*sums)
        binned.groupBy("lang", "source", "start").applyInPandas(
            _estimate, "lang string, source string, start int, center array<double>, whiten array<double>, determinant double"
        ).write.parquet(f"{run_dir}/estimate-{step}")
        before = stored(step - 1).select(F.struct("lang", "source", "start").alias("group"), F.col("determinant").alias("before"))
        now = stored(step).select(F.struct("lang", "source", "start").alias("group"), "determinant")
        if now.join(before, "group").where(F.col("determinant") < (1 - LEAST_GAIN) * F.col("before")).isEmpty():
            break
    # A step may end a little above an earlier one, since rows are cut at whole bins.
    steps = spark.read.parquet(*(f"{run_dir}/estimate-{i}" for i in range(1, step + 1)))
    best = steps.groupBy("lang", "source").agg(F.min_by(F.struct("center", "whiten"), F.struct("determinant", "start")).alias("best"))
    return best.select("lang", "source", "best.*")


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Every document's counts, ``base_failed``, ``distance`` from what is normal
    for its language and source, and ``kept``."""
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "quality")
    with_counts(docs).write.parquet(f"{run_dir}/counts")
    rows = spark.read.parquet(f"{run_dir}/counts").select("*", *_measures())
    judged = _join_estimates(rows, fit_concentrated(rows, run_dir)).withColumn("distance", _distance())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & (F.col("distance") <= max_distance)).alias("kept"), "lang", "source", "distance")
