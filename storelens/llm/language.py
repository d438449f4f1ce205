"""Language of every word, and so of every document, by a linear-chain CRF.

Each word is described by its affixes, its letter n-grams and, as a lexicon,
itself. Features are byte strings hashed into a table of fixed size, so the
different words of many texts are described at once. A conditional random field
weighs them for every language, together with transitions between the languages of
neighbouring words, and forward-backward gives each word's probabilities. A
document gets the language that holds most of its words; code-switched texts
show in the score and in the number of switches.

Training texts carry one label each, so sequences with switches are spliced
from runs of words of differently labelled texts. The runs are a sample of
bounded size, drawn from all training texts at an even rate in each language.

A text that is null or has no letter is ``und`` with score 0, as is every text
when nothing could be learned. Repeated rows are labelled alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from storelens.llm.words import hash_words, slices, split_words, utf8

UNDETERMINED = "und"
SAMPLE_CHARS = 400_000
"""Text in the training sample for each language, about."""
RUN_WORDS = 40
MIN_FEATURE_COUNT = 2
EPOCHS = 4
BATCH_RUNS = 128
LEARNING_RATE = 0.3
SWITCH_EVERY = 25
"""Words between two switches in spliced training sequences, on average."""
FEATURE_BITS = 20
"""The table of feature weights has two to this power rows."""

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of all words' features, the word each belongs to, and which words
    have a letter; the others have no features.

    Features are runs of two and three bytes, the first and the last four bytes,
    and the whole word. Marks at both ends tell affixes from what is inside.
    """
    lettered = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    marked = pc.binary_join_element_wise("^", pc.utf8_lower(words.filter(pa.array(lettered))), "$", "").cast(pa.large_binary())
    ends = np.frombuffer(marked.buffers()[1], np.int64)[:len(marked) + 1]
    text = np.frombuffer(marked.buffers()[2] or b"", np.uint8)[:ends[-1]].astype(np.uint64)
    sizes = np.diff(ends)
    owner = np.repeat(np.arange(len(marked)), sizes)
    left = np.repeat(ends[1:], sizes) - np.arange(len(text))
    padded = np.concatenate((text, np.zeros(3, np.uint64)))
    two = text << np.uint64(8) | padded[1:len(text) + 1]
    three = two << np.uint64(8) | padded[2:len(text) + 2]
    four = three << np.uint64(8) | padded[3:]
    long = np.flatnonzero(sizes > 4)
    found = [(two[left > 1], owner[left > 1]), (three[left > 2], owner[left > 2]), (four[ends[long]], long),
             (four[ends[long + 1] - 4], long), (hash_words(marked.to_pylist()), np.arange(len(marked)))]
    codes, owners = (np.concatenate(x) for x in zip(*found, strict=True))
    return (codes * _SPREAD >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.flatnonzero(lettered)[owners], lettered


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray,
                     with_pairs: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Marginal label probabilities of all words of several texts, and (zero
    unless ``with_pairs``) summed probabilities of neighbouring labels.

    ``scores`` holds the texts' words one after another; every step advances
    all texts that are long enough.
    """
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    first = np.concatenate(([0], np.cumsum(active)))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = first[inside] + np.repeat(rank, lengths)
    local = np.empty(scores.shape)
    local[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    ahead, back, pairs = np.empty_like(local), np.ones_like(local), np.zeros_like(step)
    for t in range(longest):
        own = slice(first[t], first[t + 1])
        ahead[own] = local[own] if t == 0 else (ahead[first[t - 1]:first[t - 1] + active[t]] @ step) * local[own]
        ahead[own] /= ahead[own].sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        own, before = slice(first[t], first[t + 1]), slice(first[t - 1], first[t - 1] + active[t])
        later = back[own] * local[own]
        later /= later.sum(axis=1, keepdims=True)
        back[before] = later @ step.T
        if with_pairs:
            norm = (ahead[before] * back[before]).sum(axis=1, keepdims=True)
            pairs += (ahead[before] / norm).T @ later * step
    marginal = ahead * back
    marginal /= marginal.sum(axis=1, keepdims=True)
    return marginal[place], pairs


class WordTagger:
    """A trained field: languages, feature weights and transitions."""

    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray):
        self.languages, self.weights, self.transitions = languages, weights, transitions

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word of all texts its label probabilities and whether it has a
        letter; per text its number of words (an empty text has one, empty)."""
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        rows, owner, lettered = word_features(words.dictionary)
        scores = np.stack([np.bincount(owner, w[rows], len(lettered)) for w in self.weights], axis=1)
        place, lengths = words.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)
        marginal, _ = forward_backward(scores[place], self.transitions, lengths, with_pairs=False)
        return marginal, lettered[place], lengths

    def judge(self, texts: pa.Array) -> tuple[list[str], list[float], list[int], list[float]]:
        """Language, score, number of switches and sureness of each text."""
        marginal, lettered, lengths = self.tag(texts)
        text_of = np.repeat(np.arange(len(texts)), lengths)[lettered]
        marginal = marginal[lettered]
        sums = np.stack([np.bincount(text_of, marginal[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        words = np.bincount(text_of, minlength=len(texts))
        best, label = sums.argmax(axis=1), marginal.argmax(axis=1)
        switch = (text_of[1:] == text_of[:-1]) & (label[1:] != label[:-1])
        switches = np.bincount(text_of[1:][switch], minlength=len(texts))
        score = np.clip(sums.max(axis=1, initial=0) / np.maximum(words, 1), 0, 1)
        sureness = np.bincount(text_of, marginal.max(axis=1), len(texts)) / np.maximum(words, 1)
        return ([self.languages[b] if n else UNDETERMINED for b, n in zip(best, words, strict=True)], score.tolist(),
                switches.tolist(), sureness.tolist())


def _splice(runs: list[tuple[int, list[str]]], random: np.random.Generator) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words, labels and lengths of sequences of which some change language."""
    words, labels, lengths = [], [], []
    order = random.permutation(len(runs))
    for own, other in zip(order, random.permutation(order), strict=True):
        (a, left), (b, right) = runs[own], runs[other]
        cut = min(int(random.exponential(SWITCH_EVERY)), len(left))
        right = right[cut:]
        words += left[:cut] + right
        labels += [a] * cut + [b] * len(right)
        lengths.append(cut + len(right))
    return words, np.array(labels, np.int64), np.array(lengths, np.int64)


def train_tagger(runs: list[tuple[str, str]]) -> WordTagger | None:
    """Maximum likelihood by gradient steps on spliced sequences. ``runs`` are
    pairs of a language and blank-separated words."""
    languages = sorted({language for language, _ in runs})
    if not languages:
        return None
    random = np.random.default_rng(0)
    number = {language: i for i, language in enumerate(languages)}
    words, labels, lengths = _splice([(number[a], b.split(" ")) for a, b in sorted(runs)], random)
    coded = pa.array(words, pa.string()).dictionary_encode()
    place = coded.indices.to_numpy()
    flat, owner, _ = word_features(coded.dictionary)
    used, flat = np.unique(flat, return_inverse=True)
    often = np.bincount(flat, np.bincount(place)[owner])[flat] >= MIN_FEATURE_COUNT
    order = np.argsort(owner[often], kind="stable")
    flat, sizes = flat[often][order], np.bincount(owner[often], minlength=len(coded.dictionary))
    starts = np.cumsum(sizes) - sizes
    k = len(languages)
    weights, transitions = np.zeros((len(used), k)), np.zeros((k, k))
    w_square, t_square = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    ends = np.cumsum(lengths)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(lengths)), max(1, len(lengths) // BATCH_RUNS)):
            at = np.concatenate([np.arange(ends[i] - lengths[i], ends[i]) for i in batch])
            size = sizes[place[at]]
            owner = np.repeat(np.arange(len(at)), size)
            rows = flat[np.arange(size.sum()) + np.repeat(starts[place[at]] - np.cumsum(size) + size, size)]
            scores = np.stack([np.bincount(owner, weights[rows, j], len(at)) for j in range(k)], axis=1)
            marginal, pairs = forward_backward(scores, transitions, lengths[batch])
            error = np.eye(k)[labels[at]] - marginal
            slope = np.stack([np.bincount(rows, error[owner, j], len(weights)) for j in range(k)], axis=1)
            inside = np.ones(len(at), bool)
            inside[np.cumsum(lengths[batch])[lengths[batch] > 0] - 1] = False
            follow = np.flatnonzero(inside)
            seen = np.bincount(labels[at[follow]] * k + labels[at[follow + 1]], minlength=k * k).reshape(k, k)
            for value, gradient, square in ((weights, slope, w_square), (transitions, seen - pairs, t_square)):
                square += gradient ** 2
                value += LEARNING_RATE * gradient / np.sqrt(square)
    table = np.zeros((k, 1 << FEATURE_BITS), np.float32)
    table[:, used] = weights.T
    return WordTagger(languages, table, transitions)


def _sample_runs(labelled: DataFrame) -> list[tuple[str, str]]:
    """Runs of words of every labelled text, thinned to about ``SAMPLE_CHARS`` in each language."""
    size = dict(labelled.groupBy("lang").agg(F.sum(F.length("text"))).collect())
    rate = {language: min(1.0, SAMPLE_CHARS / max(n or 0, 1)) for language, n in size.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for language, raw in zip(batch["lang"].to_pylist(), utf8(batch["text"]), strict=True):
                words = split_words(raw)
                for at in range(0, len(words), RUN_WORDS):
                    piece = b" ".join(words[at:at + RUN_WORDS])
                    if xxhash.xxh3_64_intdigest(piece) < rate[language] * 2 ** 64:
                        kept.append((language, piece.decode()))
            yield pa.record_batch({"lang": pa.array([x[0] for x in kept], pa.string()), "run": pa.array([x[1] for x in kept], pa.string())})

    return [tuple(x) for x in labelled.select("lang", "text").mapInArrow(run, "lang string, run string").distinct().collect()]


def fit_tagger(labelled: DataFrame) -> WordTagger | None:
    """Learn from ``text`` and non-null ``lang``; None if there is nothing to learn."""
    return train_tagger(_sample_runs(labelled.where("lang IS NOT NULL AND text IS NOT NULL")))


def identify_languages(docs: DataFrame, tagger: WordTagger | None) -> DataFrame:
    """All columns of ``docs`` as the struct ``doc``, with ``lang_pred``, ``score``,
    ``switches`` and ``sureness`` found from its ``text``. The last is the mean
    probability of each word's own best language, high in code-switched texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["doc"].field("text")):
                docs, n = part["doc"], part.num_rows
                found = shared.value.judge(docs.field("text")) if shared.value else ([UNDETERMINED] * n, [0.0] * n, [0] * n, [0.0] * n)
                yield pa.record_batch([docs, pa.array(found[0]), pa.array(found[1], pa.float64()), pa.array(found[2], pa.int64()),
                                       pa.array(found[3], pa.float64())], names=["doc", "lang_pred", "score", "switches", "sureness"])

    kind = whole.schema["doc"].dataType.simpleString()
    return whole.mapInArrow(run, f"doc {kind}, lang_pred string, score double, switches long, sureness double")
