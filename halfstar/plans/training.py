"""Jobs that train the final model on the rating history.

The history is split into development and validation sets, and the development set into train and
test. Models are compared and tuned on the inner split. The validation set is scored only once, for
the final evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.ratings import number
from halfstar.models import selection
from halfstar.models.effects import EffectModel
from halfstar.models.selection import Design, Selected
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import stage, temporary_tables
from halfstar.sources.tables import RATING_COLUMNS, read_catalogue, read_ratings


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Compare six models on the test set, then evaluate the final model on the validation set."""
    folder = Output(spark, output)
    with temporary_tables():
        scores = selection.leaderboard(*_train(spark, data_dir, folder, design))
        return folder.publish("leaderboard", {"scores": scores})["scores"].orderBy(
            "step"
        )


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Tune the penalty, refit on the full development set, and save the model for scoring."""
    folder = Output(spark, output)
    with temporary_tables():
        selection_result = _train(spark, data_dir, folder, design)
        model = EffectModel.load(
            folder.publish("model", selection_result.model.tables())
        )
    parameters = {"mu": number(model.summary.mu), "penalty": lit(model.penalty)}
    return model.effects().withColumns(parameters)


def final_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Score the validation set with the final model and record the validation error."""
    folder = Output(spark, output)
    columns = [*RATING_COLUMNS, "raw_prediction", "prediction"]
    with temporary_tables():
        _, model, validation = _train(spark, data_dir, folder, design)
        predictions = stage(model.predict(validation).select(columns))
        error = selection.validation_error(predictions, model.penalty)
        return folder.publish(
            "validation", {"predictions": predictions, "error": error}
        )["predictions"]


def _train(
    spark: SparkSession, data_dir: str, folder: Output, design: Design
) -> Selected:
    ratings = read_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    selection_result = selection.select_model(ratings, catalogue, design)
    folder.publish(
        "tuning", {"curves": selection_result.curves, "settings": design.table(spark)}
    )
    return selection_result
