"""Out-of-fold prediction: score each row with a model that was not trained on its label."""

from collections import Counter
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.runtime import checkpoint, run_concurrently

NUM_FOLDS = 3

# Takes the labelled training rows, their label counts and the rows to score.
FitPredictFn = Callable[[DataFrame, Counter, DataFrame], DataFrame]


def predict_out_of_fold(
    df: DataFrame, fold_key: Column, fit_predict: FitPredictFn
) -> DataFrame:
    """Assign each row a ``fold`` and score it with a model trained on the other folds' ``label``.

    Rows with the same ``fold_key`` share a fold, which prevents label leakage between duplicates.
    """
    fold_id = F.pmod(F.xxhash64(fold_key), F.lit(NUM_FOLDS)).cast("int")
    df = checkpoint(df.withColumn("fold", fold_id))
    labelled_df = df.filter(F.col("label").isNotNull())
    fold_label_counts = labelled_df.groupBy("fold", "label").count().collect()

    def score_fold(fold: int) -> DataFrame:
        label_counts = sum(
            (Counter({label: n}) for f, label, n in fold_label_counts if f != fold),
            Counter(),
        )
        is_held_out = F.col("fold") == fold
        return fit_predict(
            labelled_df.filter(~is_held_out), label_counts, df.filter(is_held_out)
        )

    scored_dfs = run_concurrently(
        df.sparkSession, *(partial(score_fold, fold) for fold in range(NUM_FOLDS))
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scored_dfs)
