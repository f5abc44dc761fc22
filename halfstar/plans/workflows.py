"""End-to-end pipelines that start from raw input files."""

from __future__ import annotations

import zlib
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import selection
from halfstar.models.effects import EffectModel, movie_totals, summarise_movies
from halfstar.models.selection import Design
from halfstar.operators.profile import enrich, profile_columns
from halfstar.operators.splits import (
    SampleSpec,
    holdout_split,
    label_subsets,
    train_test,
)
from halfstar.plans.exploration import build_exploration_tables
from halfstar.plans.fitting import build_effect_tables
from halfstar.session import run_concurrently
from halfstar.sources import archives, lines
from halfstar.sources.outputs import Output, Snapshot, Tables
from halfstar.sources.scratch import stage, temporary_tables
from halfstar.sources.tables import RATING_COLUMNS, table_path

# Published histograms, as (stage, table, SQL expression for the figure name, count column).
_HISTOGRAMS = (
    ("exploration", "activity_histograms", "dimension || '_count'", "n_groups"),
    ("exploration", "movie_activity_zoom", "'movie_count_zoom'", "n_movies"),
    ("exploration", "year_activity_histogram", "'year_count'", "n_years"),
    ("effects", "effect_histograms", "dimension || '_effect'", "n_groups"),
    ("effects", "shrunk_effect_histogram", "'shrunk_movie_effect'", "n_movies"),
)


def prepare_from_files(
    spark: SparkSession,
    rating_path: str,
    movie_path: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Build and profile the development and validation sets from rating and catalogue files.

    Publishes ``datasets`` and ``profile``; a rerun supersedes both. Returns the published
    development and validation rows, labelled by subset.
    """
    folder = Output(spark, output)
    rating_lines = lines.read_rating_text(spark, rating_path)
    catalogue = lines.catalogue_from_lines(lines.read_movie_text(spark, movie_path))
    with temporary_tables():
        datasets = folder.publish(
            "datasets", _build_dataset_tables(rating_lines, catalogue, design.draws[0])
        )
    folder.publish("profile", _build_profile_tables(datasets))
    return label_subsets(dev=datasets["dev"], validation=datasets["validation"])


def analyse_archives(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Run the full analysis on the zip archives under ``path`` and return the leaderboard.

    Publishes ``datasets``, ``profile``, ``exploration``, ``effects``, ``tuning``, ``model`` and
    ``leaderboard``. Each is tagged with a fingerprint of the input files and the design. A restart
    skips completed stages with a matching tag; changing the inputs or design reruns every stage.
    """
    folder = Output(spark, output)
    tag = f"{archives.fingerprint(spark, path)}-{zlib.crc32(repr(design).encode()):x}"

    def ingest_archives() -> Tables:
        unpacked = archives.unpack(archives.read_archives(spark, path))
        catalogue = lines.catalogue_from_lines(unpacked.movie_lines.drop("file_name"))
        tables = _build_dataset_tables(
            unpacked.rating_lines, catalogue, design.draws[0]
        )
        return {**tables, "quarantined_archives": unpacked.unreadable}

    def run_eda_stages() -> None:
        dev = datasets["dev"].select(*RATING_COLUMNS)
        catalogue = datasets["catalogue"]
        folder.publish_once("profile", tag, lambda: _build_profile_tables(datasets))
        folder.publish_once(
            "exploration", tag, lambda: build_exploration_tables(dev, catalogue)
        )

    with temporary_tables():
        datasets = folder.publish_once("datasets", tag, ingest_archives)
    with temporary_tables():
        run_concurrently(
            spark, run_eda_stages, lambda: _run_model_stages(folder, datasets, design)
        )
    return folder["leaderboard"]["scores"].orderBy("step")


def prepare_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Publish and profile development and validation sets from the raw files in ``data_dir``."""
    paths = table_path(data_dir, "rating_lines"), table_path(data_dir, "movie_lines")
    return prepare_from_files(spark, *paths, output, design=design)


def archive_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Run the full analysis as one restartable job, from zip archives to the leaderboard."""
    return analyse_archives(
        spark, table_path(data_dir, "rating_archives"), output, design=design
    )


def archive_report_figures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Publish the data for every report figure and return the union of the eight histograms."""
    folder = Output(spark, output)
    archive_to_leaderboard(spark, data_dir, folder.path, design=design)
    histograms = (
        folder[stage_name][table].selectExpr(
            figure_expr, "bin_no", "DOUBLE(lo)", "DOUBLE(hi)", count_col
        )
        for stage_name, table, figure_expr, count_col in _HISTOGRAMS
    )
    return reduce(DataFrame.union, histograms).toDF(
        "figure", "bin_no", "lo", "hi", "n_groups"
    )


def _run_model_stages(folder: Output, datasets: Snapshot, design: Design) -> None:
    dev, validation = (
        datasets[name].select(*RATING_COLUMNS) for name in ("dev", "validation")
    )
    catalogue = datasets["catalogue"]
    tag = datasets.tag
    get_inner_split = cache(lambda: train_test(dev, design.draws[1]))

    def tune_penalties() -> Tables:
        totals = movie_totals(get_inner_split().train)
        curves = selection.tuning_curves(
            get_inner_split(), totals, catalogue, design.penalties
        )
        return {"curves": curves, "settings": design.table(folder.spark)}

    def refit_model() -> Tables:
        totals = summarise_movies(movie_totals(dev), catalogue)
        return selection.fit_final_model(dev, totals, curves).tables()

    curves = folder.publish_once("tuning", tag, tune_penalties)["curves"]
    folder.publish_once(
        "effects", tag, lambda: build_effect_tables(get_inner_split().train, catalogue)
    )
    final_model = EffectModel.load(folder.publish_once("model", tag, refit_model))
    folder.publish_once(
        "leaderboard",
        tag,
        lambda: {"scores": selection.leaderboard(curves, final_model, validation)},
    )


def _build_dataset_tables(
    rating_lines: DataFrame, catalogue: DataFrame, sample_spec: SampleSpec
) -> Tables:
    split, staged_catalogue = run_concurrently(
        catalogue.sparkSession,
        lambda: holdout_split(lines.parse_ratings(rating_lines), sample_spec),
        lambda: stage(catalogue),
    )
    return {
        "dev": enrich(split.dev, staged_catalogue),
        "validation": enrich(split.validation, staged_catalogue),
        "catalogue": staged_catalogue,
        "quarantined_lines": lines.get_rejected_lines(rating_lines),
    }


def _build_profile_tables(datasets: Snapshot) -> Tables:
    profiles = {name: profile_columns(datasets[name]) for name in ("dev", "validation")}
    return {"columns": label_subsets(**profiles)}
