"""Helpers for reading the corpus tables and building small lookup tables to join to them."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from parcelclock.operators.columns import require_columns
from parcelclock.runtime import materialize, save_with_metrics

BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``. Raises ``InputError`` if either column is missing."""
    require_columns(docs, ["doc_id", "text"], "the table of documents")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def materialise_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame before joining it to document text.

    Adds a broadcast hint if the row count is at most ``BROADCAST_ROWS``, to avoid shuffling the
    text. Above that threshold, the join shuffles both sides.
    """
    materialized_df, metrics = save_with_metrics(materialize, rows, size=F.count("*"))
    return (
        F.broadcast(materialized_df)
        if metrics["size"] <= BROADCAST_ROWS
        else materialized_df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` derived from job arguments, without a Python worker."""
    schema = StructType.fromDDL(columns)
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
