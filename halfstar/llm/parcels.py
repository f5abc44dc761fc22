"""Shuffle many small records between numbered blocks, batched to keep Spark's row count low.

Each block packs records with the same next block into one row, a *parcel*. With millions of blocks,
direct routing would leave about one record per parcel. Records are therefore routed in *hops*, each
of which swaps one digit of the block id with the same digit of the record's *peer* id. The peer id
starts as the record's destination block and holds its source block after the last hop.

Each hop is one shuffle. By default one hop supports 32,768 blocks, and two support a billion.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from halfstar.llm.arrays import run_start_mask, pack_binary, unpack_binary
from halfstar.session import Setting
from halfstar.workers import pickle_by_value

# Maximum parcels a block sends per hop. An extra hop shuffles every record again, which is only
# worthwhile when parcels are so small that per-row overhead outweighs the payload.
FAN_OUT = Setting("spark.halfstar.parcelFanOut", 1 << 15)


class ShuffleRoute(NamedTuple):
    """A routing plan for blocks whose ids have ``n_hops`` digits in base ``radix``."""

    n_tasks: int
    radix: int
    n_hops: int

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group rows by ``block``, distributing blocks evenly across partitions."""
        return df.repartitionById(self.n_tasks, "block").groupBy("block")

    def post(
        self,
        block_id: int,
        peer_ids: np.ndarray,
        fields: Mapping[str, np.ndarray],
        hop: int = 0,
    ) -> pa.Table:
        """Pack a block's records into one row per next ``block``, with ``peers`` and the fields."""
        place_value = self.radix ** (self.n_hops - 1 - hop)
        peer_ids = peer_ids.astype(np.int32, copy=False)
        digits = peer_ids // place_value % self.radix
        order = np.argsort(digits.astype(np.min_scalar_type(self.radix)), kind="stable")
        deltas = (digits[order] - block_id // place_value % self.radix) * place_value
        offsets = np.append(np.flatnonzero(run_start_mask(deltas)), len(deltas))
        return pa.table(
            {
                "block": block_id + deltas[offsets[:-1]],
                "peers": pack_binary(peer_ids[order] - deltas, offsets),
                **{
                    name: pack_binary(values[order], offsets)
                    for name, values in fields.items()
                },
            }
        )

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Route parcels from `post` through their remaining hops and group them by destination."""
        for hop in range(1, self.n_hops):
            parcels = self._relay(parcels, hop)
        return self.by_block(parcels)

    def _relay(self, parcels: DataFrame, hop: int) -> DataFrame:
        def repack(incoming: pa.Table) -> pa.Table:
            peer_ids, fields = get_peer_ids(incoming), {}
            for name in incoming.drop_columns(["block", "peers"]).column_names:
                data, _ = unpack_binary(incoming[name], np.uint8)
                fields[name] = data.view(f"u{len(data) // len(peer_ids)}")
            return self.post(get_block_id(incoming), peer_ids, fields, hop)

        return self.by_block(parcels).applyInArrow(
            pickle_by_value(repack), parcels.schema
        )


def plan_route(spark: SparkSession, n_blocks: int, n_tasks: int) -> ShuffleRoute:
    """Return the route with the fewest hops that stays within `FAN_OUT`."""
    fan_out = FAN_OUT.get(spark)
    if fan_out < 2:
        raise ValueError(f"{FAN_OUT.key} must be at least 2: {fan_out}")
    n_hops = next(n for n in count(1) if fan_out**n >= n_blocks)
    min_radix = math.floor(n_blocks ** (1 / n_hops))
    return ShuffleRoute(
        n_tasks, next(r for r in count(min_radix) if r**n_hops >= n_blocks), n_hops
    )


def parcel_schema(*fields: str) -> str:
    """Return the DDL schema of `ShuffleRoute.post` output for the given field names."""
    return ", ".join(["block INT", *(f"{name} BINARY" for name in ("peers", *fields))])


def get_block_id(group: pa.Table) -> int:
    """Return the block id shared by a group of rows."""
    return group["block"][0].as_py()


def get_peer_ids(parcels: pa.Table) -> np.ndarray:
    """Return each record's peer id. After the last hop, this is the id of its source block."""
    return unpack_binary(parcels["peers"], np.int32)[0]
