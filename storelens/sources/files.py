"""Landing point-of-sale CSV files into the bronze table.

Files arrive in a landing folder, each with a header line. The stream reads
every new file once (the checkpoint records what was read). Columns are bound
by the names in each file's own header rather than by position, so a file
with reordered columns cannot swap values, and a file with a new trailing
column widens the kept schema while older rows read that column as NULL.

Rows are parsed without a header into a wide row of positional text fields,
which grows until the widest header fits; a file's header is its first row. Every value stays the
file's text. ``source_file`` is the file's name and ``landed_at`` its
modification time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from storelens.runtime import path_exists, with_settings
from storelens.sources.tables import ANY_FILE_AGE
from storelens.streaming.sinks import read_batches, run_available, write_batch

# Positional text fields tried first; wider headers are read again with more. Setting
# up a field costs time for each file, so there are few at first.
FIRST_WIDTH = 16
# An unquoted empty field is NULL and a quoted empty field ("") is an empty
# string. Spark maps both to its null marker when that marker is the empty
# string, so the marker is set to a character that never occurs in text.
NULL_MARKER = "\u0000"
# Landed files are many and small. The reader's own buffer of a million characters
# takes longer to set up than such a file to read, and opening one costs as much as
# reading this many bytes: so many more files go to each task.
READ_BUFFER = 16_384
SMALL_FILES = {"spark.sql.files.openCostInBytes": "65536"}


def _raw_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def load_schema(spark: SparkSession, schema_path: str) -> list[str]:
    """Column names kept from earlier runs (empty before the first file).
    Every saved list extends the one before, so the longest is current."""
    if not path_exists(spark, schema_path):
        return []
    saved = spark.read.text(f"{schema_path}/*").select("value", F.length("value").alias("n"))
    newest = saved.orderBy(F.desc("n")).first()
    return json.loads(newest["value"]) if newest else []


def save_schema(spark: SparkSession, schema_path: str, columns: list[str], batch_id: int) -> None:
    """Keep the column list as of ``batch_id`` in its own folder (a replayed
    batch rewrites only its own folder)."""
    spark.createDataFrame([(json.dumps(columns),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{schema_path}/batch={batch_id}")


def widen(columns: list[str], seen: list[str]) -> list[str]:
    """Append names not kept yet, in the order first seen."""
    out = list(columns)
    for name in seen:
        if name not in out:
            out.append(name)
    return out


def read_landing_stream(spark: SparkSession, landing_glob: str, width: int = FIRST_WIDTH,
                        max_files_per_trigger: int | None = None, multiline: bool = True) -> DataFrame:
    """New CSV files under ``landing_glob`` as rows of positional text, without the
    empty fields at a row's end. The pattern may name the files or, which lists
    many files faster, the folders that hold them.

    Files count as new however old their modification time is. Quoted fields
    may hold doubled quotes and, with ``multiline``, line breaks.
    """
    reader = (spark.readStream.schema(_raw_schema(width))
              .option("header", False).option("multiLine", multiline)
              .option("escape", '"').option("maxFileAge", ANY_FILE_AGE)
              .option("nullValue", NULL_MARKER).option("inputBufferSize", READ_BUFFER)
              .option("mode", "PERMISSIVE"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(landing_glob)
    fields = [F.col(f"_c{i}") for i in range(width)]
    filled = F.greatest(F.lit(0), *(F.when(c.isNotNull(), i) for i, c in enumerate(fields, 1)))
    return raw.select(
        F.slice(F.array(*fields), 1, filled).alias("_values"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"))


def file_headers(rows: DataFrame) -> DataFrame:
    """The first row of each file among ``rows``, which ``_row`` numbers."""
    return (rows.filter(F.col("_block") == 0).groupBy("_file")
            .agg(F.min_by("_values", "_row").alias("_header"), F.min("_row").alias("_header_row")))


def bind_by_header(rows: DataFrame, headers: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with their values named by their file's header. Where each column
    stands is looked up once for each file."""
    places = F.map_from_entries(F.filter(F.transform("_header", lambda name, i: F.struct(name.alias("name"), i.alias("i"))),
                                         lambda e: e["name"].isNotNull()))
    found = headers.select("_file", "_header_row", places.alias("_places")).select(
        "_file", "_header_row", F.array(*(F.element_at("_places", F.lit(c)) for c in columns)).alias("_at"))
    return (rows.join(found, "_file").filter(F.col("_row") != F.col("_header_row"))
            .select(*(F.get("_values", F.get("_at", F.lit(i))).alias(c) for i, c in enumerate(columns)), "source_file", "landed_at"))


@dataclass
class IngestResult:
    table: DataFrame
    rows: int
    columns: list[str]


def ingest_csv(spark: SparkSession, landing_glob: str, bronze_path: str, checkpoint: str,
               schema_path: str, width: int = FIRST_WIDTH,
               max_files_per_trigger: int | None = None, multiline: bool = True) -> IngestResult:
    """Land every CSV file not processed yet into the bronze table, then stop.

    Each micro-batch learns the headers of its files, widens and saves the
    kept column list, binds values by name and writes its own folder, so a
    replayed batch rewrites the same rows. Returns the bronze table, its row
    count and the kept columns.
    """
    too_wide = []
    while width <= len(load_schema(spark, schema_path)):
        width *= 4

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_row", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
        headers = file_headers(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            names = (headers.select(F.posexplode("_header").alias("pos", "name")).filter(F.col("name").isNotNull())
                     .groupBy("name").agg(F.min("pos").alias("pos")).orderBy("pos", "name").collect())
            if any(r["pos"] >= width - 1 for r in names):
                too_wide.append(width)
                raise ValueError(f"a header has {width} or more columns")
            columns = widen(load_schema(spark, schema_path), [r["name"] for r in names])
            save_schema(spark, schema_path, columns, batch_id)
            write_batch(bind_by_header(rows, headers, columns), bronze_path, batch_id)
        finally:
            headers.unpersist()
            rows.unpersist()

    while True:
        try:
            with with_settings(spark, SMALL_FILES):
                run_available(read_landing_stream(spark, landing_glob, width, max_files_per_trigger, multiline), process, checkpoint)
            break
        except StreamingQueryException:
            if width not in too_wide:
                raise
            width *= 4  # the failed batch is replayed with room for its header
    table = read_batches(spark, bronze_path)
    columns = load_schema(spark, schema_path)
    table = table.select(*[F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in columns],
                         "source_file", "landed_at")
    return IngestResult(table, table.count(), columns)
