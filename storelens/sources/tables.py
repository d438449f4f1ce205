"""Reading source and layer tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# File streams ignore files much older than the newest one they have seen unless
# told otherwise; backfills and copies that keep file times must be read too.
ANY_FILE_AGE = "36500d"

SOURCE_TABLES = {
    "transactions": "pos_transactions",
    "products": "product_catalog",
    "inventory": "stock_levels",
    "accounts": "crm_accounts",
    "opportunities": "crm_opportunities",
}


def stream_parquet(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Files appended under a Parquet folder (or one Parquet file) as a
    stream. A single file is addressed through a one-file glob so the file
    source can list it."""
    if schema is None:
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    trimmed = path.rstrip("/")
    parent, _, leaf = trimmed.rpartition("/")
    glob = f"{parent}/{leaf[:-1]}[{leaf[-1]}]"
    return (spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE).options(**options)
            .option("basePath", parent).parquet(glob))


@dataclass(frozen=True)
class RetailSources:
    """The five raw inputs of the retail job."""

    transactions: DataFrame
    products: DataFrame
    inventory: DataFrame
    accounts: DataFrame
    opportunities: DataFrame


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_sources(spark: SparkSession, source_dir: str) -> RetailSources:
    """Snapshots of the five sources stored as ``<source_dir>/<table>.parquet``."""
    return RetailSources(**{
        attr: spark.read.parquet(source_path(source_dir, table)) for attr, table in SOURCE_TABLES.items()
    })
