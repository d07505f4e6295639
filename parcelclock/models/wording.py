"""Text classification of remedies by the stage they address."""

from collections import Counter

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.stages import named_stage, value_for_stage
from parcelclock.layout import STAGES
from parcelclock.models.folds import predict_out_of_fold
from parcelclock.operators.fill import forward_fill

# Chinese has no spaces between words, so tokenize into overlapping character bigrams.
_CHAR_BIGRAM_PATTERN = r"(?s)(?=(..?))."

# Feature hashing keeps the model size fixed regardless of the number of distinct bigrams.
_NUM_FEATURES = 1 << 15


def predict_stages_from_text(raw_plan: DataFrame) -> DataFrame:
    """Return the named stage and out-of-fold predicted stage for each row with a non-null action."""
    actions = (
        forward_fill(
            raw_plan.select("row_no", "core_stage", "action"), ["core_stage"], "row_no"
        )
        .filter(F.col("action").isNotNull())
        .withColumn("named_stage", named_stage(F.col("core_stage")))
        .select(
            "row_no",
            "named_stage",
            F.xxhash64("action").alias("text_hash"),
            value_for_stage(
                F.col("named_stage"), lambda stage: F.lit(STAGES.index(stage))
            ).alias("label"),
            F.regexp_extract_all(
                F.lower("action"), F.lit(_CHAR_BIGRAM_PATTERN), 1
            ).alias("pairs"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="pairs", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    featurized = hashing_tf.transform(actions).drop("pairs")
    predictions = predict_out_of_fold(
        featurized, F.col("text_hash"), _fit_predict_naive_bayes
    )
    return predictions.select("row_no", "named_stage", "fold", "predicted_stage")


def _fit_predict_naive_bayes(
    training: DataFrame, labels: Counter, rows: DataFrame
) -> DataFrame:
    # The model indexes only the classes present in the training data, in label order.
    class_names = [STAGES[label].name for label in sorted(labels)] or [STAGES[0].name]
    if len(class_names) == 1:
        return rows.withColumn("predicted_stage", F.lit(class_names[0]))
    predictions = NaiveBayes(smoothing=0.1).fit(training).transform(rows)
    return predictions.withColumn(
        "predicted_stage", F.get(F.lit(class_names), F.col("prediction").cast("int"))
    )
