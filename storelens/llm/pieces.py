"""Encode text with a SentencePiece BPE model, and decode it again.

A merge-type vocabulary has exactly one valid encoding: the one in which every
two neighbouring tokens would come out unchanged if their joint text were
merged from single characters. It is found from left to right: take the longest
token that matches, keep it if it is compatible with the one before, else try
shorter ones, and step back where none fits. Positions that proved to be dead
ends are remembered in a bit field, so none is tried twice.

Null texts count as empty and encode to the end id alone.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
CACHED_WORDS = 400_000
CACHED_LENGTH = 64
_NEVER = float("-inf")  # score of a pair that is no piece
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class PieceCodec:
    """A SentencePiece BPE model's pieces, encoded and decoded."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.end_id = model.eos_id()
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._pieces = {model.id_to_piece(i): i for i in plain}
        self._score = {p: model.get_score(i) for p, i in self._pieces.items()}
        self._byte = {int(_BYTE_PIECE.fullmatch(model.id_to_piece(i))[1], 16): i for i in ids if model.is_byte(i)}
        #: Per id: its text, its length, and the bytes that it decodes to.
        self._text = [""] * len(ids)
        for piece, i in self._pieces.items():
            self._text[i] = piece
        self._length = [len(p) for p in self._text]
        self._decoded = [p.encode() for p in self._text]
        for value, i in self._byte.items():
            self._decoded[i] = bytes([value])
        self._matcher = ahocorasick.Automaton()
        for piece, i in self._pieces.items():
            self._matcher.add_word(piece, i)
        self._matcher.make_automaton()
        self._characters = {p for p in self._pieces if len(p) == 1}
        #: Pieces that merging can reach; only they can stand alone.
        self._whole = {i for p, i in self._pieces.items() if self._merge(p) == [p]}
        #: Per id: the longest reachable piece that is a proper prefix of it.
        self._shorter = [next((i for n in range(length - 1, 0, -1) if (i := self._pieces.get(piece[:n])) in self._whole), None)
                         for piece, length in zip(self._text, self._length, strict=True)]
        self._fits: dict[int, bool] = {}
        self._known: dict[str, tuple[bytes, bytes]] = {}

    def _merge(self, text: str, border: int = 0) -> list[str] | None:
        """Merge characters pair by pair, best score first, leftmost on ties. None
        if a merge crosses the ``border``, counted in characters."""
        parts, score = list(text), self._score.get
        scores = [score(a + b, _NEVER) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > _NEVER:
            i = scores.index(best)
            if i + 1 == border:
                return None
            border -= i + 1 < border
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their joint text is merged."""
        if len(self._fits) > 4 * CACHED_WORDS:
            self._fits.clear()
        a, b = self._text[left], self._text[right]
        fits = self._fits[left << 32 | right] = self._merge(a + b, len(a)) is not None
        return fits

    def _backtrack(self, text: str) -> list[int]:
        """Token ids of a text whose characters are all pieces."""
        whole, shorter, length, fits = self._whole, self._shorter, self._length, self._fits
        tokens, at, size = [], 0, len(text)
        failed = bytearray(size // 8 + 1)
        longest = self._matcher.iter_long(text)
        while at < size:
            first = token = next(longest)[1]
            if token not in whole:
                token = shorter[token]
            while True:
                while token is not None:
                    end = at + length[token]
                    if not failed[end >> 3] >> (end & 7) & 1:
                        if not tokens:
                            break
                        fit = fits.get(tokens[-1] << 32 | token)
                        if fit or fit is None and self._compatible(tokens[-1], token):
                            break
                    token = shorter[token]
                if token is not None:
                    break
                # Nothing fits here: never come back, and shorten the token before.
                failed[at >> 3] |= 1 << (at & 7)
                token, first = tokens.pop(), None
                at -= length[token]
                token = shorter[token]
            tokens.append(token)
            at = end
            if token != first:  # matches go on from where this token ends
                longest = self._matcher.iter_long(text, at)
        return tokens

    def _encode_chunk(self, chunk: str) -> list[int]:
        """Characters that are no piece become their bytes; merges never cross them."""
        if self._characters.issuperset(chunk):
            return self._backtrack(chunk)
        ids = []
        for known, run in groupby(chunk, self._characters.__contains__):
            ids += self._backtrack("".join(run)) if known else [self._byte[b] for b in "".join(run).encode()]
        return ids

    def _chunks(self, text: str) -> list[str]:
        """Parts between which no piece reaches: each starts at a blank."""
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            return _CHUNKS.findall((SPACE + text).replace(" ", SPACE))
        return [SPACE + word for word in text.split(" ")]

    def _decode_chunk(self, ids: list[int]) -> bytes:
        return b"".join(map(self._decoded.__getitem__, ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, the end id last."""
        return [i for chunk in self._chunks(text) for i in self._encode_chunk(chunk)] + [self.end_id]

    def decode(self, ids: list[int]) -> str:
        """Text of ids; control ids have none, and the first blank is not text."""
        return self._decode_chunk(ids).decode(errors="replace").replace(SPACE, " ").removeprefix(" ")

    def _learn(self, chunk: str) -> tuple[bytes, bytes]:
        ids = self._encode_chunk(chunk)
        found = array("i", ids).tobytes(), self._decode_chunk(ids)
        if len(chunk) <= CACHED_LENGTH:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[chunk] = found
        return found

    def round_trip(self, text: str) -> tuple[bytes, str]:
        """Ids of a text as 32-bit integers, end id last, and the text they decode
        to. Chunks seen before come from a bounded cache."""
        chunks = self._chunks(text)
        found = list(map(self._known.get, chunks))
        for i, known in enumerate(found):
            if known is None:
                found[i] = self._known.get(chunks[i]) or self._learn(chunks[i])
        ids = b"".join([x[0] for x in found]) + array("i", [self.end_id]).tobytes()
        return ids, b"".join([x[1] for x in found]).decode(errors="replace").replace(SPACE, " ").removeprefix(" ")


@functools.cache
def piece_codec(model_file: str) -> PieceCodec:
    """One codec, and its caches, for all tasks of a Python worker."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: each text's token ids, and the text that they
    decode to. ``model_file`` is read by every worker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, texts = zip(*(codec.round_trip(x or "") for x in part["text"].to_pylist()), strict=True)
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), values),
                                       "decoded": pa.array(texts, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
