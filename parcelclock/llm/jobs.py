"""Jobs that run each corpus operator on the full tables of a data directory with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelclock.errors import InputError
from parcelclock.llm.embedding_dedup import find_embedding_duplicates
from parcelclock.llm.exact_dedup import find_exact_duplicates
from parcelclock.llm.language_model import compute_backoff_scores
from parcelclock.llm.minhash import SimilarityConfig
from parcelclock.llm.mixing import Source, mix_sources
from parcelclock.llm.near_dedup import find_near_duplicates
from parcelclock.llm.quality import QualityModel, fit_quality_model
from parcelclock.llm.secret_scan import RANDOM_KIND, RULES, find_secrets
from parcelclock.llm.sharding import assign_shards
from parcelclock.llm.tables import read_table
from parcelclock.llm.tokenizer import encode, load_vocabulary
from parcelclock.llm.toxicity import fit_toxicity_model
from parcelclock.operators.joins import look_up

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
_MAX_SOURCES = 100_000


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.98, and keep one per cluster."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity >= 0.8, and keep one per cluster."""
    return find_near_duplicates(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by ``cyclic_weights``, and report how many words each document contributes.

    Each row has the document's ``size``, its ``source_size`` and its source's ``target``, the words
    ``taken`` including repeats, and the ``shards`` that contain its copies.
    """
    docs = _read_documents(spark, data_dir)
    mix = mix_sources(docs, cyclic_weights(docs))
    shards_by_doc = mix.draws.groupBy("row.doc_id").agg(
        F.collect_list("shard").alias("shards")
    )
    shards = F.sort_array(F.coalesce("shards", F.array()))
    return look_up(mix.inputs, shards_by_doc, ["doc_id"]).select(
        *mix.inputs.columns,
        (F.col("size") * F.size(shards)).alias("taken"),
        shards.alias("shards"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff trigram model."""
    return compute_backoff_scores(_read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, and keep the document with the largest id in each group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split, and score every document."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(model.score(docs), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split, and score every document."""
    score = train_quality_model(spark, data_dir).score("text").alias("score")
    return _to_predictions(
        _read_documents(spark, data_dir).select("doc_id", score), QUALITY_THRESHOLD
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans as ``kind:start:end``, and count the matches per rule.

    ``base_sha256`` is the digest of that list, excluding spans detected only by their randomness.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(
            format_spans(F.filter("spans", lambda s: s["kind"] != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND).alias(f"n_{RANDOM_KIND}"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, co-locating equal texts.

    ``size`` is the text's byte length plus one for a terminator. ``law`` names the balanced metric.
    ``grown_shard`` is null, because with bounded loads a row's shard in a larger hash ring also
    depends on the other rows.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64(content).alias("text_hash"),
    )
    sharded = assign_shards(doc_metadata, shards, key="text_hash").drop("text_hash")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece ``model``, and decode it as a round-trip check."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return encode(docs, load_vocabulary(spark, model)).drop("text")


def cyclic_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources of ``docs`` in code point order, null last."""
    source_rows = (
        docs.select(F.col("source").cast("string")).distinct().take(_MAX_SOURCES + 1)
    )
    if len(source_rows) > _MAX_SOURCES:
        raise InputError(
            f"cannot weigh over {_MAX_SOURCES} sources one by one; group them first"
        )
    sources = sorted(
        (source for (source,) in source_rows), key=lambda name: (name is None, name)
    )
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the training split of a data directory."""
    labels = _read_training_labels(spark, data_dir, "quality")
    return fit_quality_model(_read_documents(spark, data_dir), labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
