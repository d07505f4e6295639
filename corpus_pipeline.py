"""Pipeline that turns raw documents into a cleaned, mixed and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves the input schema. Stages accept null and empty text, duplicate rows and
empty tables; see the underlying operators for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelclock.llm.exact_dedup import drop_exact_duplicates
from parcelclock.llm.jobs import QUALITY_THRESHOLD, cyclic_weights, train_quality_model
from parcelclock.llm.mixing import mix_sources
from parcelclock.llm.near_dedup import drop_near_duplicates
from parcelclock.llm.tables import read_table
from parcelclock.llm.tokenizer import encode, load_vocabulary
from parcelclock.runtime import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return train_quality_model(spark, sf_dir).accepted(docs, QUALITY_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. A document appears at most three times."""
    return mix_sources(docs, cyclic_weights(docs)).documents


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with SentencePiece token ids, verified by round-trip decoding."""
    return encode(docs, load_vocabulary(spark)).drop("text")


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix", resample_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    never recomputes an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
