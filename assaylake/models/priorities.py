"""Priority prediction for runs without an analysis, trained on priorities from earlier analyses."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from assaylake import schemas
from assaylake.models.evaluation import (
    TEST,
    TRAIN,
    UNLABELLED,
    EvaluationResult,
    fit_and_evaluate_classifier,
)
from assaylake.operators.analysis import PRIORITIES, RESPONSE_ORDER, parse_responses
from assaylake.operators.ranking import keep_last


def predict_priorities(
    audits: DataFrame, responses: DataFrame, test_from: datetime
) -> EvaluationResult:
    """Predict each run's priority from its audit metrics, training on audits stored before `test_from`.

    Uses a shallow decision tree because triage is threshold-based and the labels are noisy.
    """
    priorities = parse_responses(responses).select(
        "pipeline_run_id", *RESPONSE_ORDER, "priority"
    )
    labels = keep_last(
        priorities.filter(col("priority").isin(*PRIORITIES)),
        ["pipeline_run_id"],
        RESPONSE_ORDER,
    )
    split = (
        when(isnull("priority"), UNLABELLED)
        .when(col("modified_at") < test_from, TRAIN)
        .otherwise(TEST)
    )
    examples = audits.join(labels, "pipeline_run_id", "left").select(
        "pipeline_run_id", split.alias("split"), "priority", *schemas.AUDIT_METRICS
    )
    stages = [
        FeatureHasher(
            inputCols=["top_rejection_reason"], outputCol="reason", numFeatures=64
        ),
        VectorAssembler(
            inputCols=["dq_score", *schemas.AUDIT_COUNTS, "reason"],
            outputCol="features",
        ),
        DecisionTreeClassifier(maxDepth=3, minInstancesPerNode=5, maxBins=128, seed=0),
    ]
    result = fit_and_evaluate_classifier(examples, "priority", stages)
    return result._replace(rows=result.rows.drop(*schemas.AUDIT_METRICS))
