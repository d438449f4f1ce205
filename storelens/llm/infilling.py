"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two random boundaries between words. Its parts then stand
either as prefix, suffix, middle or as suffix, prefix, middle, each behind its
mark. The ends of all words form a compressed set (``boundaries``), which turns
the numbers of the two chosen boundaries into places in the text.

The choices depend on the seed and ``doc_id`` alone, so a lost task or a later
run repeats them. Texts that are empty, null or hold a mark themselves stay as
they are. Rows without an id share the choices of an empty one; repeated rows
get equal results; texts of any length are cut as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from storelens.llm.boundaries import BoundarySet
from storelens.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
FILLED_PERCENT = 50
"""Percent of texts that are rearranged."""
SUFFIX_FIRST_PERCENT = 80
"""Percent of these whose suffix comes first."""


def word_ends(text: str) -> np.ndarray:
    """Where each word ends, blanks before it included; blanks after the last
    word, or a text of blanks alone, end one more."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = (points == 0x20) | (points >= 0x09) & (points <= 0x0D)
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(points)) if len(points) and blank[-1] else ends


def _choices(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearrange(text: str, doc_id: int | None, seed: int = SEED, filled: int = FILLED_PERCENT,
              suffix_first: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """Number of words, form, characters of prefix and middle, and the new text."""
    ends = word_ends(text)
    first, second, form, order = _choices(seed, doc_id)
    if not text or form % 100 >= filled or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    boundaries = BoundarySet(np.concatenate(([0], ends)))
    a, b = sorted((boundaries.select(first % len(boundaries)), boundaries.select(second % len(boundaries))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return len(ends), "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends), "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = SEED, filled: int = FILLED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every document:
    its number of words, ``plain``, ``psm`` or ``spm``, the lengths of its first two
    parts (null if plain), and the text to train on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["text"]):
                rows = [(i, *rearrange(text or "", i, seed, filled, suffix_first))
                        for i, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str, form: str) -> Column:
    """The text from which ``output`` was made."""
    part = lambda i: F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), F.lit(i))
    return (F.when(F.col(form) == "psm", F.concat(part(1), part(3), part(2)))
            .when(F.col(form) == "spm", F.concat(part(2), part(3), part(1))).otherwise(F.col(output)))
