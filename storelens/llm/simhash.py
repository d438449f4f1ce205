"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's fingerprint has bit i set if more than half of its word shingles'
hashes have it set. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form groups.

Finding the links: equal fingerprints are merged first. Two fingerprints that
differ in few bits agree wholly in some part of their bits, so each is filed
under several of its parts. What shares a part is sorted by Gray rank, which
puts fingerprints with common bits side by side, and a hierarchical index is
built over that order: every node keeps the bits on which all fingerprints
below it agree. Two nodes are compared by those bits alone; when they already
differ too often, everything below both is skipped.

Null and blank texts have fingerprint zero and are linked like any other.
Copies and repeated rows share a fingerprint and so a group. A group's id is
its smallest ``doc_id``, null where no member has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from storelens.llm.components import connected_components
from storelens.llm.words import split_words, utf8
from storelens.runtime import new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
FAN_OUT = 8
"""Nodes, or fingerprints, below one node of the index."""

_PAIRS_AT_ONCE = 1 << 20


def fingerprint(raw: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text in which A-Z count as a-z."""
    words = split_words(raw.lower())
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (``doc_id`` and ``text``) as ``(doc_id, bits)``, bits a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x, shingle) for x in utf8(batch["text"])], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of a[i] and b[i]; labels point to smaller positions."""
    while len(a):
        x, y = label[a], label[b]
        high, low = np.maximum(x, y), np.minimum(x, y)
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up


class GrayIndex:
    """Hierarchical index over the fingerprints of several groups at once.

    ``codes`` are sorted by group, then by Gray rank; a node never spans groups.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        size = np.diff(np.append(first, len(codes)))
        #: For each level from the fingerprints up: bits that are all one, all zero, first child, end of children.
        self.levels = [(codes, ~codes, None, None)]
        while size.max() > 1:
            ones, zeros, _, _ = self.levels[-1]
            nodes = -(-size // FAN_OUT)
            inside = np.arange(nodes.sum()) - np.repeat(np.cumsum(nodes) - nodes, nodes)
            start = np.repeat(np.cumsum(size) - size, nodes) + inside * FAN_OUT
            self.levels.append((np.bitwise_and.reduceat(ones, start), np.bitwise_and.reduceat(zeros, start),
                                start, np.append(start[1:], len(ones))))
            size = nodes

    def _labels(self, label: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest component label below each node of each level."""
        found = [(label, label)]
        for _, _, start, _ in self.levels[1:]:
            low, high = found[-1]
            found.append((np.minimum.reduceat(low, start), np.maximum.reduceat(high, start)))
        return found

    def components(self, max_bits: int) -> np.ndarray:
        """For each fingerprint the position of its component's first one.

        Pairs of nodes are followed downwards from the roots. A pair goes no
        further if the bits shared within each node differ more than
        ``max_bits`` times, or if all below both is connected already.
        """
        label = np.arange(len(self.levels[0][0]))
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        work = [(top, roots, roots)]
        seen = self._labels(label)
        while work:
            level, a, b = work.pop()
            if len(a) > _PAIRS_AT_ONCE:
                half = len(a) // 2
                work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            ones, zeros, start, end = self.levels[level]
            near = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= max_bits
            if level == 0:
                near &= a != b
                if near.any():
                    _connect(label, a[near], b[near])
                    seen = self._labels(label)
                continue
            low, high = seen[level]
            near &= (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            a, b = a[near], b[near]
            if not len(a):
                continue
            # Children of a node sit side by side: lay out every pair of children, each once.
            i, j = np.meshgrid(np.arange(FAN_OUT), np.arange(FAN_OUT), indexing="ij")
            below_a, below_b = start[a, None] + i.ravel(), start[b, None] + j.ravel()
            real = (below_a < end[a, None]) & (below_b < end[b, None]) & (below_a <= below_b)
            work.append((level - 1, below_a[real], below_b[real]))
        return label


def _parts(max_bits: int, pieces: int) -> list[int]:
    """Bit masks such that codes differing in ``max_bits`` bits agree on one.

    64 bits are cut into ``pieces``; differences spoil at most ``max_bits`` of
    them, so some choice of ``pieces - max_bits`` is untouched.
    """
    edges = [64 * i // pieces for i in range(pieces + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(pieces)]
    return [sum(chosen) for chosen in combinations(masks, pieces - max_bits)]


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(u, v)`` that join distinct fingerprints ``bits`` into the groups
    which all links within ``max_bits`` would form."""
    masks = _parts(max_bits, max_bits + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        codes = rows["bits"].to_numpy().view(np.uint64)
        part = rows["part"].to_numpy()
        mask = np.array(masks, np.uint64)[part]
        shared = codes & mask
        order = np.lexsort((gray_rank(codes), shared, part))
        codes, part, shared = codes[order], part[order], shared[order]
        change = np.concatenate(([False], (part[1:] != part[:-1]) | (shared[1:] != shared[:-1])))
        root = GrayIndex(np.cumsum(change), codes).components(max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.record_batch({"u": pa.array(codes[linked].view(np.int64)), "v": pa.array(codes[root[linked]].view(np.int64))})

    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.array(*(F.col("bits").bitwiseAND(F.lit(m).cast("long")) for m in signed))
    filed = distinct.select("bits", F.posexplode(shared).alias("part", "shared"))
    return filed.repartition("part", "shared").select("bits", "part").mapInArrow(run, "u long, v long").distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, bits, root, component_id)`` for each document: its fingerprint,
    a fingerprint naming its group, and the group's smallest ``doc_id``."""
    spark = docs.sparkSession
    # Written once: texts are hashed a single time, however often links are followed.
    path = new_run_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("bits"), max_bits))
    rooted = (distinct.join(roots, distinct["bits"] == roots["node"], "left")
              .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.select("bits", "root").join(least, "root"), "bits").select("doc_id", "bits", "root", "component_id")
