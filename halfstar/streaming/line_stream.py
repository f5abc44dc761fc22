"""Streaming ingestion of raw rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from halfstar.sources.lines import parse_ratings, get_rejected_lines
from halfstar.sources.outputs import Output
from halfstar.sources.tables import stream_table
from halfstar.streaming import runner


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append valid lines to a typed table and invalid lines to a quarantine table, exactly once.

    Both are Spark file sinks, ``<output>/ratings`` and ``<output>/quarantined_lines``. Returns a
    summary of their contents per source file.
    """
    lines = stream_table(spark, data_dir, "rating_lines")
    loaded, quarantined = runner.append_to_files(
        Output(spark, output),
        ratings=parse_ratings(lines, "line_id", "file_name"),
        quarantined_lines=get_rejected_lines(lines),
    )
    return (
        loaded.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("rating").alias("n_loaded"),
            count("reason").alias("n_quarantined"),
            avg("rating").alias("mean_rating"),
            F.max("ts").alias("max_ts"),
        )
    )
