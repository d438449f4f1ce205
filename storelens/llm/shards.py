"""Look up corpus-wide counts of very many keys for every document.

Texts are dealt into shards of bounded size. Each shard sends every distinct
key once, with its count, to the bucket that owns the key's hash range; the
bucket adds the counts of all shards and answers each shard in the order in
which it asked. Keys travel packed in binary columns, so a lookup of billions
of keys costs a few bytes each, a key that occurs everywhere costs one entry
per shard, and no table of keys is ever broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SHARD_CHARS = 6_000_000
"""Characters of text in a shard on average; one task holds one shard."""
KEYS_AT_ONCE = 1 << 19


def into_shards(docs: DataFrame, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """``docs`` with a ``shard`` number; rows spread by id and text, so neither
    copies of a text nor rows without an id gather in one shard."""
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / shard_chars))
    return docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, highest bytes together: blocks of zeros that
    the shuffle's compression removes."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def add_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each shard's sorted distinct ``keys`` the sums of all shards' ``counts``,
    and for how many keys that count at all the shard is the first to hold them.

    Sorting needs several times the memory of the keys, so it takes a range of
    ``KEYS_AT_ONCE`` or so at a time.
    """
    totals, firsts = [np.empty(len(k), np.uint64) for k in keys], np.zeros(len(keys), np.int64)
    held = [k for k in keys if len(k)]
    lowest, highest = min((int(k[0]) for k in held), default=0), max((int(k[-1]) for k in held), default=0)
    ranges = max(1, math.ceil(sum(map(len, keys)) / KEYS_AT_ONCE))
    inner = np.array([lowest + (highest - lowest) * i // ranges for i in range(1, ranges)], np.uint64)
    bounds = [np.concatenate(([0], np.searchsorted(k, inner), [len(k)])) for k in keys]
    for i in range(ranges):
        parts = [slice(b[i], b[i + 1]) for b in bounds]
        _, first, place = np.unique(np.concatenate([k[p] for k, p in zip(keys, parts)]), return_index=True, return_inverse=True)
        sums = np.bincount(place, weights=np.concatenate([c[p] for c, p in zip(counts, parts)])).astype(np.uint64)
        ends = np.cumsum([p.stop - p.start for p in parts])
        for total, part, found in zip(totals, parts, np.split(sums[place], ends[:-1])):
            total[part] = found
        firsts += np.bincount(np.searchsorted(ends, first[sums > 0], side="right"), minlength=len(keys))
    return totals, firsts


def with_corpus_counts(
    sharded: DataFrame,
    keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    finish: Callable[[pa.Table, np.ndarray, np.ndarray, int], pa.Table],
    schema: str,
    bucket_shards: int = 4,
) -> DataFrame:
    """Apply ``finish(shard rows, keys, counts, firsts)`` to every shard.

    ``keys_of`` gives the uint64 keys of rows, repeats included, and which of
    them count (None: all). ``finish`` gets a shard's distinct keys in order,
    how often each counts in the whole corpus, and for how many that do count
    this shard is the first to ask; those add up to the corpus's distinct keys.
    ``bucket_shards`` is how many shards' worth of keys one bucket owns.
    """
    shards = sharded.agg(F.max("shard")).first()[0]
    bits = max(0, math.ceil(math.log2(max(1, (shards or 0) + 1) / bucket_shards)))

    def buckets(keys: np.ndarray) -> np.ndarray:
        """Bounds of each bucket's part of the sorted keys."""
        first = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
        return np.append(np.searchsorted(keys, first), len(keys))

    def ask(rows: pa.Table) -> pa.Table:
        found, counted = keys_of(rows)
        if counted is None:
            keys, counts = np.unique(found, return_counts=True)
        else:
            keys, place = np.unique(found, return_inverse=True)
            counts = np.bincount(place[counted], minlength=len(keys))
        counts = counts.astype(np.uint32)
        at = buckets(keys)
        full = np.flatnonzero(at[1:] > at[:-1])
        return pa.table({
            "shard": pa.array(np.full(len(full), rows["shard"][0].as_py()), pa.int64()),
            "bucket": pa.array(full, pa.int64()),
            "keys": pa.array([_pack(keys[at[b]:at[b + 1]]) for b in full], pa.binary()),
            "counts": pa.array([counts[at[b]:at[b + 1]].view(np.uint8).reshape(-1, 4).T.tobytes() for b in full], pa.binary()),
        })

    def answer(rows: pa.Table) -> pa.Table:
        totals, firsts = add_counts([_unpack(x) for x in rows["keys"].to_pylist()],
                                    [np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in rows["counts"].to_pylist()])
        return pa.table({
            "shard": rows["shard"], "bucket": rows["bucket"], "firsts": pa.array(firsts, pa.int64()),
            "totals": pa.array([x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in totals], pa.binary()),
        })

    def receive(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.unique(keys_of(rows)[0])
        parts = answers.sort_by("bucket")["totals"].to_pylist()
        totals = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in parts]
        return finish(rows, keys, np.concatenate(totals) if totals else np.empty(0, np.uint64),
                      sum(answers["firsts"].to_pylist()))

    asked = sharded.groupBy("shard").applyInArrow(ask, "shard long, bucket long, keys binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "shard long, bucket long, firsts long, totals binary")
    return sharded.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(receive, schema)
