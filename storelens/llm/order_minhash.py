"""Fingerprints that follow edit distance: order MinHash of word k-mers.

Every run of three words is numbered by its occurrence in the text, so repeats
count. Under each of ``HASHES`` hash functions the two smallest numbered k-mers
are selected and, in the order in which they stand in the text, hashed into one
part of the fingerprint. Moving passages about changes the fingerprint although
the set of k-mers stays the same.

Only built-in functions run here. Null texts count as empty; texts shorter than
a k-mer form one from the words they have, and a text with a single k-mer
selects that one alone; equal texts have equal fingerprints, repeated rows
included. The k-mers of a very long text spill to disk rather than fill memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.operators.ordinals import number_sorted
from storelens.runtime import new_run_dir

HASHES = 32
_PLACE = (1 << 31) - 1
"""Low bits that hold a k-mer's place; no text has more words than that."""
_TASK_CHARS = 8_000_000


def hash_masks() -> list[int]:
    """What each hash function flips in a k-mer's hash before hashes are compared.

    The masks spread evenly over the leading bits, so the functions select their
    k-mers in different regions of the hash space, independently of each other.
    """
    return [((i * 0x9E3779B97F4A7C15 + 0x5851F42D4C957F2D) % (1 << 64) & ~_PLACE) - (1 << 63) for i in range(HASHES)]


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the fingerprint ``parts`` of each row's ``text``. Rows are
    told apart by ``keys``; nothing moves if one of them already partitions the rows."""
    words = texts.select(*keys, F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("w"))
    runs = words.select(*keys, F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b"),
                                            F.slice("w", 3, F.size("w")).alias("c")).alias("runs"))
    kmers = (runs.select(*keys, F.posexplode_outer("runs").alias("place", "run"))
             .select(*keys, F.coalesce("place", F.lit(0)).alias("place"), F.xxhash64("run.a", "run.b", "run.c").alias("kmer")))
    occurrence = F.row_number().over(Window.partitionBy(*keys, "kmer").orderBy("place"))
    # A k-mer's place rides below its hash: it breaks ties and tells the text's order.
    numbered = kmers.select(*keys, F.xxhash64("kmer", occurrence).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.col("place")).alias("code"))
    hashed = [F.col("code").bitwiseXOR(F.lit(mask)) for mask in hash_masks()]
    text = Window.partitionBy(*keys)
    least = numbered.select(*keys, "code", *(F.min(h).over(text).alias(f"a{i}") for i, h in enumerate(hashed)))
    two = least.groupBy(*keys).agg(*(F.first(f"a{i}").alias(f"a{i}") for i in range(HASHES)),
                                   *(F.min(F.when(h != F.col(f"a{i}"), h)).alias(f"b{i}") for i, h in enumerate(hashed)))
    return two.select(*keys, F.array(*(_in_text_order(F.col(f"a{i}"), F.col(f"b{i}")) for i in range(HASHES))).alias("parts"))


def _in_text_order(a: Column, b: Column) -> Column:
    """One hash of two selected k-mers, the earlier one first; ``b`` may be null."""
    place, kmer = lambda h: h.bitwiseAND(F.lit(_PLACE)), lambda h: F.shiftright(h, 31)
    return F.when(place(b) < place(a), F.hash(kmer(b), kmer(a))).otherwise(F.hash(kmer(a), kmer(b)))


def likeness(a: str, b: str) -> Column:
    """Share of equal parts of two fingerprints."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.lit(float(HASHES))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, whose second half is
    replaced by the beginning of the next document in descending ``doc_id``.

    The document after the last is the first; documents without an id come last,
    and rows that agree in id and text count as one but are all returned.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as
    ``parts`` and ``edited_parts``, and ``next_parts``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text", F.isnull("doc_id")))
    # Order the documents by narrow rows; texts move once, to where their row's key belongs.
    rows = texts.groupBy("doc_id", "row").agg(F.count("*").alias("copies"), F.max(F.length("text")).alias("n"))
    numbered = number_sorted(rows.select(F.struct("doc_id", "row", "copies", "n").alias("key")), "key").select("ordinal", "key.*").checkpoint()
    count, chars = numbered.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    after = numbered.select(((F.col("ordinal") + 1) % max(count, 1)).alias("ordinal"), F.col("row").alias("next_row"))
    order = numbered.join(after, "ordinal").withColumn("half", F.floor(F.col("n") / 2).cast("int"))

    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(chars / _TASK_CHARS))
    placed = texts.select("row", "text").repartition(tasks, "row").groupBy("row").agg(F.first("text").alias("text"))
    begins = (order.select(F.col("next_row").alias("row"), F.col("row").alias("for_row"), "half").join(placed, "row")
              .select(F.col("for_row").alias("row"), F.substring("text", F.lit(1), F.col("half")).alias("begin")))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n") - F.col("half")), "begin")
    both = (placed.join(order.select("row", "n", "half"), "row").join(begins, "row")
            .select("row", F.posexplode(F.array("text", edited)).alias("edited", "text")))
    marked = fingerprints(both, ["row", "edited"]).groupBy("row").agg(*(
        F.first(F.when(F.col("edited") == i, F.col("parts")), ignorenulls=True).alias(name) for i, name in enumerate(("parts", "edited_parts"))))
    digests = both.where("edited = 1").select("row", F.sha2(F.encode("text", "UTF-8"), 256).alias("edited_sha256"))
    path = f"{new_run_dir(docs.sparkSession, 'order_minhash')}/marked"
    marked.join(digests, "row").write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    following = marked.select(F.col("row").alias("next_row"), F.col("parts").alias("next_parts"))
    return (order.join(marked, "row").join(following, "next_row")
            .select("doc_id", F.col("n").cast("long").alias("n_chars"), "edited_sha256", "parts", "edited_parts", "next_parts",
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy"))
