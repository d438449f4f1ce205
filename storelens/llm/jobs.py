"""Each corpus operator applied to a folder of tables, with production settings.

Every job takes a session and the folder, reads ``documents`` (``labels`` too
where it learns from them; ``embeddings`` for hard negatives) whole, and returns
one DataFrame. Files of public
vocabularies are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storelens.llm.hard_negatives import mine_hard_negatives
from storelens.llm.infilling import fill_in_middle, original_text
from storelens.llm.language import fit_tagger, identify_languages
from storelens.llm.licenses import find_licenses
from storelens.llm.order_minhash import compare_with_edits, likeness
from storelens.llm.packing import pack_documents
from storelens.llm.pieces import encode_documents
from storelens.llm.quality import judge_quality
from storelens.llm.repeats import remove_repeats
from storelens.llm.secrets import PLAIN_KINDS, find_secrets, span_text
from storelens.llm.simhash import group_near_duplicates
from storelens.llm.suffix_tree import score_texts
from storelens.llm.toxicity import THRESHOLD, score_toxicity


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _hex(text: str | Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def outlier_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are worth keeping, by plain limits and robust outliers."""
    return judge_quality(_documents(spark, source_dir))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    grouped = group_near_duplicates(_documents(spark, source_dir))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document goes when packed for training."""
    packed = pack_documents(_documents(spark, source_dir), os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the rest."""
    left = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(_documents(spark, source_dir)).select("rest.doc_id", "n_words", "n_removed", _hex(left).alias("kept_sha256"))


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of their decoded text."""
    encoded = encode_documents(_documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _hex(F.array_join("ids", " ")).alias("ids_sha256"), _hex("decoded").alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id; documents without one are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds


def suffix_tree_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable every text is, learned from nine tenths of the documents."""
    return score_texts(_documents(spark, source_dir).withColumn("held_out", _fold(10) == 0))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths."""
    docs = _documents(spark, source_dir)
    tagger = fit_tagger(docs.where(_fold(5) != 0))
    found = identify_languages(docs.select("doc_id", "text"), tagger)
    return found.select("doc.doc_id", "lang_pred", "score", "switches").withColumn("held_out", _fold(5) == 0)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters."""
    docs = _documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic").where(_fold(4) != 2)
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def owned_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, and which of them look live."""
    found = find_secrets(_documents(spark, source_dir))
    of_kind = lambda i: F.filter("plain", lambda s: s["order"] == i)
    counts = [F.size(of_kind(i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PLAIN_KINDS)]
    return found.select("doc_id", *counts, _hex(span_text("plain")).alias("base_sha256"), span_text("spans").alias("spans"),
                        span_text("live").alias("live"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy, and how alike they are."""
    text = lambda parts: F.array_join(F.transform(parts, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
    return compare_with_edits(_documents(spark, source_dir)).select(
        "doc_id", "n_chars", "edited_sha256", text("parts").alias("fingerprint"), text("edited_parts").alias("edited_fingerprint"),
        likeness("parts", "edited_parts").alias("near_edited"), likeness("parts", "next_parts").alias("near_next"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    at = F.sort_array(F.flatten("places.at"))
    named = F.transform(F.filter("places", lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    quoted = F.col("matches.label")
    text = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return find_licenses(_documents(spark, source_dir)).select(
        "doc_id", "n_words", F.size(at).cast("long").alias("n_base"), F.get(at, F.lit(0)).cast("long").alias("first_word"),
        F.get(at, F.size(at) - 1).cast("long").alias("last_word"), text(named).alias("base_labels"),
        text(F.concat(named, quoted)).alias("labels"),
        F.when(F.size(at) > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"))


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh has a shifted label,
    as noisy labels would."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(spark.read.parquet(f"{source_dir}/embeddings.parquet").where(whole).select(
        F.col("vec_id").alias("id"), label.cast("long").alias("label"), (F.col("vec_id") % 100 == 0).alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))


def infilling_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the result and of
    the text rebuilt from it."""
    return fill_in_middle(_documents(spark, source_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", _hex("output").alias("output_sha256"),
        _hex(original_text("output", "form")).alias("restored_sha256"))
