"""Track model evaluation scores."""

import logging

from assaylake import schemas
from assaylake.models.evaluation import EvaluationResult
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run
from assaylake.sources.tables import create_single_row_df

logger = logging.getLogger(__name__)


def record_score(
    lake: Lake, run: Run, model_name: str, evaluation: EvaluationResult
) -> None:
    """Log and store a model's holdout score along with the baseline score."""
    logger.info(
        "%s: %s %s, baseline %s",
        model_name,
        evaluation.metric,
        evaluation.score,
        evaluation.baseline_score,
    )
    scores = evaluation._asdict() | {"model": model_name, "pipeline_run_id": run.id}
    lake.model_scores.replace_batch(
        create_single_row_df(lake.spark, schemas.MODEL_SCORES, scores),
        f"{run.id}.{model_name}",
    )
