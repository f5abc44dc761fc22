"""Sampling, dataset splitting and split diagnostics for the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.selection import Design
from halfstar.operators import splits
from halfstar.sources.tables import read_probe, read_ratings


def stratified_sample(
    spark: SparkSession, data_dir: str, *, design: Design = Design()
) -> DataFrame:
    """Return a deterministic, exact-size 10% sample of ratings, stratified by rating quartile."""
    flagged = splits.flag_stratified_sample(
        read_ratings(spark, data_dir), design.draws[0]
    )
    return flagged.where("drawn").drop("drawn")


def approx_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 10% of each rating value by hash, so new ratings never reassign existing rows."""
    return splits.hash_sample(read_ratings(spark, data_dir))


def holdout_split(
    spark: SparkSession, data_dir: str, *, design: Design = Design()
) -> DataFrame:
    """Split the ratings 90/10 into 'dev' and a 'validation' set that a dev model can score."""
    split = splits.train_test(read_ratings(spark, data_dir), design.draws[0])
    return split.labelled(train="dev", test="validation", dropped="dev")


def train_test_split(
    spark: SparkSession, data_dir: str, *, design: Design = Design()
) -> DataFrame:
    """Split the development set 80/20 into 'train' and 'test', dropping unscorable test rows."""
    _, inner = splits.nested_split(read_ratings(spark, data_dir), *design.draws)
    return inner.labelled(train="train", test="test")


def unseen_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start probe ratings, whose user or movie is missing from the history."""
    flagged = splits.flag_unseen(
        read_probe(spark, data_dir), read_ratings(spark, data_dir)
    )
    return flagged.where("unseen IS NOT NULL")


def split_balance(
    spark: SparkSession, data_dir: str, *, design: Design = Design()
) -> DataFrame:
    """Compare rating distributions across both splits, including rows the inner split drops."""
    outer, inner = splits.nested_split(read_ratings(spark, data_dir), *design.draws)
    labelled = splits.label_subsets(
        validation=outer.validation,
        train=inner.train,
        test=inner.test,
        dropped=inner.dropped,
    )
    return splits.subset_balance(labelled)
