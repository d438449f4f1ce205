"""Turn raw documents into packed token sequences for language-model training.

``run`` applies the stages in order. Each one's result is written as Parquet in
the cluster's shared folder and read again, so a stage that fails can be run
again from what the one before has left. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.llm.language import UNDETERMINED, fit_tagger, identify_languages
from storelens.llm.packing import pack_documents
from storelens.llm.repeats import remove_repeats
from storelens.llm.secrets import mask_secrets
from storelens.llm.simhash import group_near_duplicates
from storelens.runtime import new_run_dir

MIN_SURENESS = 0.5
"""Mean probability of each word's best language below which a text is in none that is known."""


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, their lengths in step with the texts."""
    lengths = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return changed.withColumns(lengths).select(*(f"`{c}`" for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose words fit no known language.
    Texts in several languages stay, as do all with letters if none is known."""
    tagger = fit_tagger(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, tagger)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("sureness") >= MIN_SURENESS)).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, repeated rows included."""
    row = F.xxhash64("doc_id", F.isnull("doc_id"), "text")
    groups = group_near_duplicates(docs.select(row.alias("doc_id"), "text"))
    chosen = groups.select(F.col("component_id").alias("row")).distinct()
    whole = docs.select(row.alias("row"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))
    return whole.join(chosen, "row").dropDuplicates(["row"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that stand in several places; documents stay, if only in part."""
    cut = remove_repeats(docs)
    return _like(docs, cut.select("rest.*", "text"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials that look live."""
    return _like(docs, mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, with their ids."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_live_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs, run_dir = spark.read.parquet(f"{source_dir}/documents.parquet"), new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
