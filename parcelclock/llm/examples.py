"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.llm.tables import materialise_for_join, select_texts
from parcelclock.operators.columns import require_columns

_HASH_RANGE = 1 << 53
_OVERSAMPLE_MARGIN = 100


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_examples`` labelled ids, sampled by hash.

    Labels other than 0 and 1, and those with a null id or no matching document, are ignored. If an
    id has both labels, 1 takes precedence.
    """
    require_columns(labels, ["doc_id", "label"], "the table of labels")
    label = F.col("label").cast("double")
    valid_labels = labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
    # Downsample first so that the sort and limit stay cheap, however many labels there are.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    fraction = (2 * max_examples + _OVERSAMPLE_MARGIN) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(sample_key < fraction)
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return select_texts(docs).join(materialise_for_join(sampled_labels), "doc_id")
