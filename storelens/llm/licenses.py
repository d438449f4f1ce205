"""Find licence notices in texts: phrases, and blocks close to known notices.

A set-similarity join finds every block of words that contains enough of a
notice's distinct words. Words are ordered by how many documents hold them, the
rarest first. A block can only reach the threshold if it shares one of the first
few words of the notice in that order (prefix filter), has enough known words
(length filter), and has enough of them left after the first shared one
(positional filter). Few pairs pass, and these are counted exactly.

Blocks overlap by half, so each run of up to ``LONGEST_NOTICE`` words lies in
one of them whole, however its lines are broken.

Only built-in functions run here. Null and empty texts hold no words and no
notices; repeated rows are returned as often as they occur; texts of any length
are searched whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from storelens.runtime import new_run_dir

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
"""Labels given wherever these words stand in a row."""

NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("reserved", "all rights reserved"),
]
"""Labels and telling sentences of common licences, in lower case without punctuation."""

THRESHOLD = 0.9
"""Share of a notice's distinct words that a block must hold. Notices of different
licences differ in one or two words, so a lower share would mix them up."""
LONGEST_NOTICE = 25
BLOCK_WORDS = 2 * LONGEST_NOTICE - 2

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Runs of characters between words of lower-cased text: ASCII other than digits and letters."""
_MATCHES = "array<struct<first_word:int,label:string,containment:double>>"


def words_of(text: str) -> Column:
    """Lower-case words of a text column in order; none for null."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), _BETWEEN), ""), F.array().cast("array<string>"))


def _places(phrase: str) -> Column:
    """Numbers of the ``words`` at which a phrase starts."""
    parts = phrase.split()

    def starts(i: Column) -> Column:
        found = F.get("words", i + len(parts) - 1) == parts[-1]
        for at, part in enumerate(parts[:-1]):
            found &= F.get("words", i + at) == part
        return found

    some = F.when(F.array_contains("words", parts[0]) & F.array_contains("words", parts[-1]),
                  F.filter(F.sequence(F.lit(0), F.size("words") - 1), starts))
    return F.coalesce(some, F.array().cast("array<int>"))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _rarest_first(words: DataFrame, known: Sequence[str]) -> list[str]:
    """The ``known`` words by the number of documents that hold them. One row for
    each of these words reaches the driver, whatever the corpus's size."""
    held = words.select(F.explode(F.array_intersect("words", _strings(known))).alias("word")).groupBy("word").count()
    counts = dict(held.collect())
    return sorted(known, key=lambda word: (counts.get(word, 0), word))


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``n_words``, ``places`` (for each
    phrase a struct of ``label`` and the word numbers ``at`` which it stands), and
    ``matches`` (``first_word`` of a block, ``label`` and ``containment`` of each
    notice that it holds to at least ``threshold``)."""
    split = [(label, list(dict.fromkeys(notice.split()))) for label, notice in notices]
    for label, notice in notices:
        if not 0 < len(notice.split()) <= LONGEST_NOTICE or notice != " ".join(re.split(_BETWEEN, notice)):
            raise ValueError(f"notice of {label!r} must be 1 to {LONGEST_NOTICE} lower-case words joined by blanks")
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'licenses')}/found"
    words = docs.select("doc_id", words_of("text").alias("words"))
    order = _rarest_first(words, sorted({word for _, notice in split for word in notice}))

    index = []
    for number, (label, notice) in enumerate(split):
        notice.sort(key=order.index)
        needed = math.ceil(threshold * len(notice) - 1e-9)
        index += [(word, place, number, label, notice, needed) for place, word in enumerate(notice[:len(notice) - needed + 1])]
    telling = _strings(sorted({row[0] for row in index}))
    least = min((row[5] for row in index), default=1)

    # The rarest words of each block come first, as in the notices.
    step = BLOCK_WORDS // 2
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / step).cast("int")), lambda i: F.struct(
        (i * step).alias("first_word"), F.array_intersect(_strings(order), F.slice("words", i * step + 1, BLOCK_WORDS)).alias("known")))
    worth = F.filter(blocks, lambda b: (F.size(b["known"]) >= least) & F.arrays_overlap(b["known"], telling))
    places = F.array(*(F.struct(F.lit(label).alias("label"), _places(phrase).alias("at")) for label, phrase in phrases.items()))
    # Written without texts, so they are searched once more and only small rows move.
    words.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"),
                 F.when(F.arrays_overlap("words", telling), worth).alias("blocks")).write.parquet(path)
    found = spark.read.parquet(path)

    # A few rows for each notice, so this side of the join is small at any size of the corpus.
    notices_by_word = F.broadcast(spark.createDataFrame(
        index, "word string, place int, number int, label string, notice array<string>, needed int"))
    pairs = (found.select("row", F.explode("blocks").alias("block")).select("row", "block.*")
             .select("row", "first_word", "known", F.posexplode("known").alias("block_place", "word")).join(notices_by_word, "word")
             .where(F.least(F.size("notice") - F.col("place"), F.size("known") - F.col("block_place")) >= F.col("needed")))
    matches = (pairs.withColumn("shared", F.size(F.array_intersect("known", "notice"))).where("shared >= needed")
               .select("row", F.struct("first_word", "label", (F.col("shared") / F.size("notice")).alias("containment")).alias("match"))
               .groupBy("row").agg(F.array_sort(F.collect_set("match")).alias("matches")))
    none = F.array().cast(_MATCHES)
    with_blocks = found.where("size(blocks) > 0").join(matches, "row", "left").withColumn("matches", F.coalesce("matches", none))
    without = found.where("coalesce(size(blocks), 0) <= 0").withColumn("matches", none)
    return with_blocks.unionByName(without).select("doc_id", "n_words", "places", "matches")
