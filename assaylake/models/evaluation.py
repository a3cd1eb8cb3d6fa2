"""Model evaluation on held-out data against a naive baseline."""

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, get, lit

from assaylake.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


class EvaluationResult(NamedTuple):
    """Predictions with model and baseline scores. Both scores are None if the test set is empty."""

    rows: DataFrame
    metric: str
    score: float | None
    baseline_score: float | None


def fit_and_evaluate_classifier(
    examples: DataFrame, label_col: str, stages: list
) -> EvaluationResult:
    """Fit Spark ML stages on the train split, add `predicted_<label_col>` to all rows and compute test accuracy.

    The last stage must be a classifier of the `label` column. The baseline predicts the majority
    class of the training set, and replaces the model when that set has fewer than two classes.
    """
    examples = materialize(examples)
    train = examples.filter(col("split") == TRAIN)
    indexer = StringIndexer(
        inputCol=label_col, outputCol="label", stringOrderType="frequencyDesc"
    ).fit(train)
    labels = lit(indexer.labels).cast("array<string>")
    if len(indexer.labels) < 2:
        scored = examples.withColumn("prediction", lit(0))
    else:
        scored = (
            Pipeline(stages=stages).fit(indexer.transform(train)).transform(examples)
        )
    prediction_col = f"predicted_{label_col}"
    predictions = scored.select(
        *examples.columns,
        get(labels, col("prediction").cast("int")).alias(prediction_col),
    )
    accuracies = (
        avg((col(label_col) == pred).cast("double"))
        for pred in (col(prediction_col), get(labels, 0))
    )
    return EvaluationResult(
        predictions,
        "test accuracy",
        *predictions.filter(col("split") == TEST).agg(*accuracies).first(),
    )
