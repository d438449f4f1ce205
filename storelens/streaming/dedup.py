"""First landed copy of each transaction from the bronze stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.streaming.sinks import read_batches, run_available, write_batch


def first_copies(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str,
                 key: str = "transaction_id", order: str = "landed_at") -> DataFrame:
    """Append, per micro-batch, the earliest-landed row of every key not seen
    in earlier batches; rows without a key are dropped.

    Within a batch the earliest copy is a partially aggregated ``min_by``.
    Keys already emitted are read back from the output itself (only the key
    column, from earlier batch folders), so a replayed batch neither repeats
    nor loses rows, and a file landed twice adds nothing.
    """
    columns = [c for c in stream.columns if c != "batch"]

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(key).isNotNull())
        earliest = (rows.groupBy(key)
                    .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_r"))
                    .select(*[F.col(f"_r.{c}").alias(c) for c in columns]))
        if batch_id > 0:
            seen = read_batches(spark, out_path, rows.select(*columns).schema, before=batch_id).select(key)
            earliest = earliest.join(seen, key, "left_anti")
        write_batch(earliest, out_path, batch_id)

    run_available(stream, process, checkpoint)
    return read_batches(spark, out_path)
