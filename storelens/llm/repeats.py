"""Remove passages that occur more than once in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash, the hashes
are counted over all documents, and overlapping repeated windows merge into
maximal intervals, which are cut out. Every occurrence of a passage goes, the
first one included. Two different windows share a 64-bit hash with a chance of
about 5e-20.

Null texts count as empty; texts shorter than a window are never cut; copies
of a text (repeated rows too) lose every word that a window covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storelens.llm.shards import into_shards, with_corpus_counts
from storelens.llm.words import hash_words, split_words, utf8, word_spans

WINDOW_WORDS = 35
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n - 1, 0), base, np.uint64))), dtype=np.uint64)[:n]


def rolling_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of every window of word hashes.

    A window's sum of word * base**position is the difference of two running
    sums; multiplying by the inverse power makes it independent of where the
    window starts.
    """
    if len(words) < window:
        return np.empty(0, np.uint64)
    inverse = pow(int(_BASE), -1, 1 << 64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)))
    n = len(words) - window + 1
    found = (sums[window:] - sums[:n]) * _powers(np.uint64(inverse), n)
    return (found ^ (found >> np.uint64(32))) * _MIX


def covered_words(repeated: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a repeated window: the merged removal intervals."""
    change = np.zeros(n_words + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:n_words] > 0


def cut_words(raw: bytes, removed: np.ndarray) -> bytes:
    """``raw`` without the removed words and the blanks that follow them."""
    starts, _ = word_spans(raw)
    bounds = np.append(starts, len(raw))
    change = np.flatnonzero(np.diff(np.concatenate(([True], removed, [True])).astype(np.int8)))
    return b"".join(raw[bounds[a]:bounds[b]] for a, b in zip(change[::2], change[1::2], strict=True))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document's ``text`` after every repeated passage is cut, ``n_words``
    before that, ``n_removed`` of them, and its other columns as struct ``rest``."""

    def keys(rows: pa.Table) -> tuple[np.ndarray, None]:
        found = [rolling_hashes(hash_words(split_words(x)), window) for x in utf8(rows["text"])]
        return np.concatenate(found), None

    def finish(rows: pa.Table, known: np.ndarray, counts: np.ndarray, _: int) -> pa.Table:
        texts, n_words, n_removed = [], [], []
        for raw in utf8(rows["text"]):
            words = split_words(raw)
            hashes = rolling_hashes(hash_words(words), window)
            repeated = counts[np.searchsorted(known, hashes)] > 1
            removed = covered_words(repeated, len(words), window)
            n_words.append(len(words))
            n_removed.append(int(removed.sum()))
            texts.append(cut_words(raw, removed) if n_removed[-1] else raw)
        return pa.table({"rest": rows["rest"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    rest = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text")).alias("rest")
    sharded = into_shards(docs.select("doc_id", "text", rest)).select("rest", "text", "shard")
    kind = sharded.schema["rest"].dataType.simpleString()
    return with_corpus_counts(sharded, keys, finish, f"rest {kind}, text string, n_words long, n_removed long")
