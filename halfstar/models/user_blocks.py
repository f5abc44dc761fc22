"""Compute user effects for a large training set with one bundled shuffle, partitioned by user."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_type

from halfstar.operators.bundles import (
    Batches,
    shuffle_bundles_by_key,
    coalesce_batches,
    deserialize_bundles,
)
from halfstar.workers import map_batches


def user_effects(ratings: DataFrame, n_ratings: int, penalty: float) -> DataFrame:
    """Compute the regularized mean of ``left_over`` per ``user_id``, and sums per ``movie_year``.

    User rows have ``n`` and ``effect``. Rows with a null ``n`` hold a block's sum of user effects
    over one year's ratings. Rows are pre-aggregated map-side, so no user can become a hot key.
    """
    fields = {
        **_kinds(ratings, "user_id", "movie_year"),
        "n": pa.int64(),
        "effect": pa.float64(),
    }
    blocks = shuffle_bundles_by_key(
        ratings, "user_id", n_ratings, _aggregate_user_years
    )
    schema = pa.schema(fields)
    return map_batches(
        blocks, _fit_block, schema, penalty=float(penalty), fields=schema
    )


def _aggregate_user_years(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count rows per user and year. A user's first output row holds their total ``left_over``."""
    (user_codes, user_ids), (year_codes, years) = map(
        _factorize, (rows["user_id"], rows["movie_year"])
    )
    group_codes, n = np.unique(user_codes * len(years) + year_codes, return_counts=True)
    user_idx, year_idx = np.divmod(group_codes, len(years))
    routes = np.empty(len(user_ids), np.int32)
    residual_sums = np.zeros(len(group_codes))
    routes[user_codes] = rows["route"].to_numpy()
    residual_sums[np.diff(user_idx, prepend=-1) > 0] = np.bincount(
        user_codes, rows["left_over"].fill_null(0.0)
    )
    keys = {"user_id": user_ids.take(user_idx), "movie_year": years.take(year_idx)}
    totals = {"n": n.astype(np.int32), "left_over": residual_sums}
    return pa.record_batch({"route": routes[user_idx], **keys, **totals})


def _fit_block(batches: Batches, penalty: float, fields: pa.Schema) -> Batches:
    for batch in coalesce_batches(deserialize_bundles(batches)):
        user_codes, user_ids = _factorize(batch["user_id"])
        year_codes, years = _factorize(batch["movie_year"])
        n = np.bincount(user_codes, counts := batch["n"].to_numpy()).astype(np.int64)
        effects = np.bincount(user_codes, batch["left_over"]) / (n + penalty)
        yield pa.record_batch([user_ids, pa.nulls(len(n)), n, effects], schema=fields)
        nulls = pa.nulls(len(years))
        year_sums = np.bincount(year_codes, counts * effects[user_codes])
        yield pa.record_batch([nulls, years, nulls, year_sums], schema=fields)


def _kinds(rows: DataFrame, *columns: str) -> dict[str, pa.DataType]:
    return {name: to_arrow_type(rows.schema[name].dataType) for name in columns}


def _factorize(keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``keys`` into integer codes and distinct values. Null gets its own code."""
    encoded = keys.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary


class UserEffectSweep:
    """Computes each user's effects at all ``penalties`` within the block that holds their rows.

    Training and test rows have ``user_id``, ``rating``, ``mu``, ``movie_n`` and ``movie_sum``.
    They are shuffled together, and both outputs reuse that shuffle. Inputs must exclude hot users.
    """

    def __init__(
        self, train: DataFrame, test: DataFrame, penalties: Sequence[float], n_rows: int
    ) -> None:
        train = train.drop("movie_id").withColumn("is_test", lit(False))
        combined = test.withColumn("is_test", lit(True)).unionByName(
            train, allowMissingColumns=True
        )
        self._blocks = shuffle_bundles_by_key(combined, "user_id", n_rows)
        self._kinds = _kinds(combined, *test.columns)
        self._penalties = list(penalties)

    def test_rows(self) -> DataFrame:
        """Return the test rows with ``user_n`` and ``user_effects``, both null for unseen users."""
        return self._each_block(
            _with_test_effects, {**self._kinds, "user_n": pa.int64()}
        )

    def year_sums(self) -> DataFrame:
        """Sum ``user_effects`` over the training rows per block and ``movie_year``."""
        return self._each_block(
            _sums_by_year, {"movie_year": self._kinds["movie_year"]}
        )

    def _each_block(
        self, func: Callable, column_types: Mapping[str, pa.DataType]
    ) -> DataFrame:
        schema = pa.schema({**column_types, "user_effects": pa.list_(pa.float64())})
        return map_batches(
            self._blocks, func, schema, penalties=self._penalties, fields=schema
        )


def _sweep_block(
    rows: pa.RecordBatch, penalties: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Return per-row user codes, the training mask, and per-user counts and effects by penalty."""
    user_codes, user_ids = _factorize(rows["user_id"])
    train_mask = ~np.asarray(rows["is_test"]) & np.asarray(rows["user_id"].is_valid())
    rating, mu, movie_n, movie_sum = (
        np.asarray(rows[name], np.float64)[train_mask]
        for name in ("rating", "mu", "movie_n", "movie_sum")
    )
    train_users = user_codes[train_mask]
    effects = np.empty((len(penalties), len(user_ids)))
    n, centred_sums = (
        np.bincount(train_users, weights, len(user_ids))
        for weights in (None, rating - mu)
    )
    for penalty_effects, penalty in zip(effects, penalties):
        movie_effect_sums = np.bincount(
            train_users, movie_sum / (movie_n + penalty), len(user_ids)
        )
        penalty_effects[:] = (centred_sums - movie_effect_sums) / (
            np.maximum(n, 1) + penalty
        )
    return user_codes, train_mask, n, effects


def _with_test_effects(
    batches: Batches, penalties: Sequence[float], fields: pa.Schema
) -> Batches:
    for batch in coalesce_batches(deserialize_bundles(batches)):
        user_codes, _, n, effects = _sweep_block(batch, penalties)
        test_idx = np.flatnonzero(np.asarray(batch["is_test"]))
        effect_lists = _to_list_array(effects)
        for start in range(0, len(test_idx), chunk_size := 4096):
            test_users = user_codes[chunk_idx := test_idx[start : start + chunk_size]]
            user_idx = pa.array(test_users, mask=n[test_users] == 0)
            input_cols = batch.select(fields.names[:-2]).take(chunk_idx).columns
            yield pa.record_batch(
                [*input_cols, pa.array(n).take(user_idx), effect_lists.take(user_idx)],
                schema=fields,
            )


def _sums_by_year(
    batches: Batches, penalties: Sequence[float], fields: pa.Schema
) -> Batches:
    for batch in coalesce_batches(deserialize_bundles(batches)):
        user_codes, train_mask, _, effects = _sweep_block(batch, penalties)
        year_codes, years = _factorize(batch["movie_year"].filter(pa.array(train_mask)))
        train_users = user_codes[train_mask]
        sums = np.array(
            [
                np.bincount(year_codes, penalty_effects[train_users])
                for penalty_effects in effects
            ],
            float,
        )
        yield pa.record_batch([years, _to_list_array(sums)], schema=fields)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2-D array to an Arrow list array with one list per column."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())
