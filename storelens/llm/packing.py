"""Pack token sequences of power-of-two length without crossing documents.

A document's length in tokens, written in binary, says how to cut it: whole
sequences of ``max_length`` first, then one piece for each binary digit that is
one. Every piece is a sequence of its own, so no sequence mixes documents and
none needs padding, and sequences of equal length form a bucket from which a
trainer draws uniform batches.

Names of special tokens that stand in a text are encoded as those tokens. Texts
may have any length; long runs of blanks, which exhaust the splitting pattern's
stack, are encoded apart with the same result.

A null text is an empty document of one end token. Repeated rows are packed
once each; their sequences differ in ``sequence_id``.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

MAX_LENGTH = 2048
END_ID = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
ADDED_TOKENS_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary splits text before merging."""

_PARTITION_BITS, _PIECE_BITS = 24, 34
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteEncoder:
    """Encodes texts with a byte-level vocabulary and its added tokens."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        self.whole = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.added = tuple(added)

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in _LONG_BLANKS.finditer(text) if len(text) >= 10_000 else ():
            # The last blank belongs to what follows, unless the text or an added token ends there.
            last = run.end() == len(text) or text.startswith(self.added, run.end())
            end = run.end() if last else run.end() - 1
            ids += self.whole.encode(text[at:run.start()], allowed_special="all")
            ids += self.blanks.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.whole.encode(text[at:], allowed_special="all")


@functools.cache
def byte_encoder(tokenizer_dir: str) -> ByteEncoder:
    """The byte-level vocabulary, loaded once in each Python worker."""
    with open(os.path.join(tokenizer_dir, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(tokenizer_dir, ADDED_TOKENS_FILE), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return ByteEncoder(ranks, added)


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Lengths of the pieces of ``n`` tokens, longest first."""
    return [longest] * (n // longest) + [1 << i for i in reversed(range(longest.bit_length() - 1)) if n % longest >> i & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """One row for each piece: ``doc_id``, ``start`` and ``length`` in the
    document, ``doc_tokens``, its ``sequence_id`` and ``offset`` there, and its
    token ids as bytes (``ids``, little-endian, 32 bits each).

    ``sequence_id`` holds the length's exponent in its upper bits, so sorting by
    it lines up the buckets; below are the input partition and a running number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_dir)
        partition, numbered = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids, start = np.array([*encoder.encode(text or ""), END_ID], "<u4"), 0
                    for length in binary_lengths(len(ids), max_length):
                        sequence = ((length.bit_length() - 1) << _PARTITION_BITS | partition) << _PIECE_BITS | numbered
                        rows.append((doc_id, start, length, len(ids), sequence, 0, ids[start:start + length].tobytes()))
                        start, numbered = start + length, numbered + 1
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64()] * 6 + [pa.binary()], strict=True)],
                                      names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
