"""The binary classifier for all risk estimates: logistic regression on hashed categorical features.

Feature hashing needs no extra pass to index categories, and gives missing or unseen values zero
weight instead of raising an error.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from visitweave.models.fitted import strip_training_summary
from visitweave.storage import checkpoint

_NUM_FEATURES = 2**14
_MAX_ITERATIONS = 30
# The precision of a normal prior on each weight (L2 regularisation). It shrinks the weights of
# rare and mistyped codes towards zero, and has less effect as the training set grows.
_PRIOR_PRECISION = 10


def train_classifier(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Train a model to predict the boolean `label_col` from the categorical `feature_cols`."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    # One featureless pseudo-example per class acts as a uniform prior. It keeps the fit defined
    # when the training data is empty or has only one class.
    prior_df = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    labelled_df = examples.select(
        *feature_cols, col(label_col).cast("bigint").alias("label")
    )
    training_df = labelled_df.unionByName(prior_df, allowMissingColumns=True)
    # Collapse duplicates into weighted rows, so iteration cost doesn't grow with the visit count.
    weighted_df = checkpoint(training_df.groupBy(*feature_cols, "label").count())
    regression = LogisticRegression(
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        regParam=_PRIOR_PRECISION / weighted_df.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-4,
        probabilityCol="probabilities",
    )
    model = regression.fit(hasher.transform(weighted_df))
    return PipelineModel([hasher, strip_training_summary(examples.sparkSession, model)])


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add a `probability` column with the predicted probability of the positive class."""
    return model.transform(examples).withColumn(
        "probability", vector_to_array("probabilities")[1]
    )


def save_and_load(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new directory and reload it, so that callers use the persisted copy."""
    model.save(path)
    return PipelineModel.load(path)
