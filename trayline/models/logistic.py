"""Logistic regression over hashed features with a time-based train/holdout split."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.session import materialize

SCORE_FROM = "2026-03-09"

# Feature hashing bounds model size regardless of item and location cardinality, and handles unseen values.
NUM_HASHED_FEATURES = 2**18
# Precision of the Gaussian prior on the weights. The L2 penalty weakens as the training set grows.
PRIOR_PRECISION = 10.0
# Training stops when the relative loss improvement falls below this. The iteration limit is only a safeguard.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000


def fit_and_score_holdout(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str], score_from: str
) -> DataFrame:
    """Fit on examples with a ``businessdate`` before ``score_from`` and return the holdout with a ``probability``.

    ``label_col`` must be boolean. String and boolean features are categorical, numeric features are continuous,
    and nulls are ignored. If the training set lacks either class, every holdout row gets the smoothed base rate.
    """
    examples = materialize(examples)
    is_train = F.col("businessdate") < score_from
    train_df = examples.filter(is_train)
    holdout_df = examples.filter(~is_train)
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, train_count):
        return holdout_df.withColumn(
            "probability", F.lit((positive_count + 1) / (train_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / train_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(
        hasher.transform(train_df).withColumn("label", F.col(label_col).cast("double"))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The model of {label_col} has not converged after {MAX_ITERATIONS} iterations."
        )
    # Clear the summary: it references the session, which is not serializable once it has observed a write.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(hasher.transform(holdout_df))
    return scored.select(
        *holdout_df.columns, vector_to_array("probability")[1].alias("probability")
    )
