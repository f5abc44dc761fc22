"""Online learning: incremental model updates from the live feed between full refits."""

from __future__ import annotations

from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, unix_date, zeroifnull

from halfstar.models.effects import EffectModel
from halfstar.operators.joins import lookup, semi_join
from halfstar.operators.merge import UpsertTable, newest_rows
from halfstar.sources.outputs import Output, Snapshot, read_from_snapshots
from halfstar.sources.scratch import stage, temporary_tables
from halfstar.streaming import runner
from halfstar.streaming.scoring import fit_serving_model, load_or_fit_model

# Days of logged_at time between model updates. Periods are aligned to the Unix epoch.
PERIOD_DAYS = 14

_ARRIVALS = "online_arrivals"
_DELIVERIES = "online_deliveries"
_PREDICTIONS = "online_predictions"
_GROUP_KEYS = ("dimension", "group_id")
# Group id expression for each dimension, in fitting order. Movies without a year use group -1.
_GROUP_ID_EXPRS = {
    "movie": "movie_id",
    "user": "user_id",
    "year": "BIGINT(coalesce(movie_year, -1))",
}


def stream_online_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Predict and then learn from each feed rating, starting from a fit on historical ratings."""
    store = Output(spark, output)
    model = load_or_fit_model(
        store, "serving_model", lambda: fit_serving_model(spark, data_dir)
    )
    return learn_online(
        runner.stream_deduplicated_events(spark, data_dir), model, store, period_days
    )


def learn_online(
    events: DataFrame,
    model: EffectModel,
    output: Output,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Score the new ``events`` period by period, updating the effects after each period.

    All events received since the last run form one *delivery*, which is processed in ``logged_at``
    order. Predictions therefore do not depend on micro-batch boundaries.

    ``model`` is not modified. For each movie, user and year seen in the feed, a corrections table
    stores the number of new ratings (``n``) and the adjustment to its effect (``shift``).

    Returns one row per event: the ``prediction`` made before learning from it, and the
    ``fixed_prediction`` of the uncorrected model for comparison.
    """
    if period_days < 1:
        raise ValueError(f"A period must last at least a day: {period_days}")
    if (last_delivery := output.latest(_DELIVERIES)) is not None:
        _process_delivery(last_delivery, model, output)

    def append_batch(batch: runner.MicroBatch) -> None:
        runner.append_once(output, _ARRIVALS, batch.tag, lambda: batch.rows)

    runner.for_each_batch(events, output, _ARRIVALS, append_batch)
    # A delivery is tagged with the number of the last arrivals snapshot it includes.
    high_water_mark = 0 if last_delivery is None else int(last_delivery.tag)
    if pending := [
        *takewhile(
            lambda snapshot: snapshot.number > high_water_mark,
            output.snapshots(_ARRIVALS),
        )
    ]:
        period = floor(unix_date(col("logged_at").cast("date")) / period_days)
        rows = (
            read_from_snapshots(pending, "rows")
            .withColumn("period", period)
            .sortWithinPartitions("period")
        )
        _process_delivery(
            output.publish(_DELIVERIES, {"rows": rows}, str(pending[0].number)),
            model,
            output,
        )
    return runner.read_log(output, _PREDICTIONS).select(
        "event_id",
        "user_id",
        "movie_id",
        "rating",
        "logged_at",
        "prediction",
        "fixed_prediction",
    )


def _process_delivery(delivery: Snapshot, model: EffectModel, output: Output) -> None:
    """Process a delivery period by period, resuming at the last period an earlier run started."""
    corrections = UpsertTable(
        output, "corrections", _GROUP_KEYS, _get_latest_corrections
    )
    rows = delivery["rows"]
    period_counts = sorted(rows.groupBy("period").count().collect()) or [(0, 0)]
    batches = [
        runner.MicroBatch(
            rows.where(col("period") == period), n, f"{delivery.number}.{period}"
        )
        for period, n in period_counts
    ]
    latest = output.latest(_PREDICTIONS)
    resume_indices = [
        i
        for i, batch in enumerate(batches)
        if latest is not None and batch.tag == latest.tag
    ]
    for batch in batches[max(resume_indices, default=0) :]:
        with temporary_tables():
            predict = partial(_predict, batch, model, corrections)
            # Updates depend only on the stored predictions, so replaying a period is idempotent.
            predictions = runner.append_once(output, _PREDICTIONS, batch.tag, predict)
            corrections.merge(_update_corrections(predictions, batch.n, model.penalty))


def _predict(
    batch: runner.MicroBatch, model: EffectModel, corrections: UpsertTable
) -> DataFrame:
    """Score a batch, keeping each row's group ids and their current counts and shifts."""
    group_columns = {
        f"{dimension}_group": F.expr(expr)
        for dimension, expr in _GROUP_ID_EXPRS.items()
    }
    scored = model.narrowed_to(batch.rows, batch.n).predict_with_fallback(batch.rows)
    scored = _with_corrections(scored.withColumns(group_columns), batch.n, corrections)
    raw_prediction = sum(
        (col(f"{dimension}_shift") for dimension in _GROUP_ID_EXPRS),
        col("raw_prediction"),
    )
    output_columns = {
        "fixed_prediction": col("prediction"),
        "prediction": model.summary.adjust(raw_prediction),
        "error": col("rating") - raw_prediction,
    }
    return scored.withColumns(output_columns).drop("raw_prediction")


def _with_corrections(
    rows: DataFrame, n_rows: int, corrections: UpsertTable
) -> DataFrame:
    """Add ``<dimension>_new`` and ``<dimension>_shift``, using 0 for groups with no correction."""
    if not corrections.exists():
        count_exprs = (f"0L AS {dimension}_new" for dimension in _GROUP_ID_EXPRS)
        return rows.selectExpr(
            "*",
            *count_exprs,
            *(f"0D AS {dimension}_shift" for dimension in _GROUP_ID_EXPRS),
        )

    stored_corrections = corrections.read()
    corrected = rows = stage(rows)
    for dimension in _GROUP_ID_EXPRS:
        group_key = f"{dimension}_group"
        state_columns = [f"{dimension}_new", f"{dimension}_shift"]
        lookup_table = stored_corrections.where(col("dimension") == dimension).select(
            "group_id", "n", "shift"
        )
        lookup_table = semi_join(
            lookup_table.toDF(group_key, *state_columns), rows, [group_key], n_rows
        )
        corrected = lookup(
            corrected, lookup_table, group_key, max_rows=n_rows, like=rows
        ).fillna(0, state_columns)
    return corrected


def _update_corrections(
    predictions: DataFrame, n_rows: int, penalty: float
) -> DataFrame:
    """Compute updated corrections for the groups in a scored batch.

    Each effect changes by ``sum(error) / (total count + penalty)``, which makes it the regularized
    mean of the old and new residuals combined. Dimensions are updated in order (movie, user, year),
    each on the residuals of the previous one.
    """
    residuals, updates = predictions, []
    for dimension in _GROUP_ID_EXPRS:
        group_key = f"{dimension}_group"
        n_new = F.max(f"{dimension}_new") + count("*")
        step = F.sum("error") / (zeroifnull(F.max(f"{dimension}_n")) + n_new + penalty)
        shift = F.max(f"{dimension}_shift") + step
        steps = stage(
            residuals.groupBy(group_key)
            .agg(n_new, step, shift)
            .toDF(group_key, "n", "step", "shift")
        )
        updates.append(steps.select(lit(dimension), group_key, "n", "shift"))
        residuals = lookup(
            residuals,
            steps.select(group_key, "step"),
            group_key,
            max_rows=n_rows,
            like=predictions,
        )
        residuals = residuals.withColumn("error", col("error") - col("step")).drop(
            "step"
        )
    return reduce(DataFrame.union, updates).toDF(*_GROUP_KEYS, "n", "shift")


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    return newest_rows(corrections, _GROUP_KEYS, ["n"])
