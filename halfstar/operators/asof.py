"""Forward as-of join: match each row to the first event at or after its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, spark_partition_id, struct

from halfstar.operators.ranking import with_preceding_min


def with_next_event(
    df: DataFrame,
    ts_col: str,
    events: DataFrame,
    event_ts_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add ``event``: a struct of the first event with the same keys at or after the row's time.

    Ties are broken by the events' remaining columns, from left to right. Both timestamp columns
    must be TIMESTAMP_NTZ. Timestamps and join keys must not be null.

    Rows and events are unioned into one timeline instead of being joined, so the cost stays linear
    for a hot key. The timeline is partitioned into ranges of roughly equal size, which also spreads
    rows with the same key and timestamp across tasks.
    """
    fields = [
        event_ts_col,
        *(name for name in events.columns if name not in (*keys, event_ts_col)),
    ]
    timeline = events.select(
        *keys, col(event_ts_col).alias(ts_col), struct(*fields).alias("_event")
    )
    # Sort by timestamp descending, with events before input rows at the same timestamp.
    sort_keys = {
        "_age": expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - `{ts_col}`"),
        "_is_row": isnull("_event"),
        "_scatter": F.hash(spark_partition_id(), "_event", *df.columns),
    }
    timeline = timeline.unionByName(df, allowMissingColumns=True).withColumns(sort_keys)
    matched = with_preceding_min(
        timeline, list(sort_keys), {"event": col("_event")}, keys
    )
    return matched.where("_is_row").select(*df.columns, "event")
