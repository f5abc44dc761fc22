from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.blocks import BLOCK_BYTES, KeyOccurrences, with_key_totals
from halfstar.llm.parcels import (
    FAN_OUT,
    get_block_id,
    parcel_schema,
    get_peer_ids,
    plan_route,
)
from halfstar.llm.repeats import find_repeats
from halfstar.session import settings
from halfstar.workers import pickle_by_value
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_random_text,
)
from tests.support import tuples

MULTI_STAGE_FAN_OUT_CONF = {BLOCK_BYTES.key: 1000, FAN_OUT.key: 4}


@pytest.mark.parametrize(
    ("n_blocks", "radix", "n_hops"),
    [
        (1, 1, 1),
        (32_768, 32_768, 1),
        (32_769, 182, 2),
        (12_500_000, 3536, 2),
        (1100**3, 1100, 3),
    ],
)
def test_route_uses_fewest_hops_within_fan_out_limit(spark, n_blocks, radix, n_hops):
    assert plan_route(spark, n_blocks, 8) == (8, radix, n_hops)


def test_fan_out_below_two_raises(spark):
    with settings(spark, {FAN_OUT.key: 1}), pytest.raises(
        ValueError, match="at least 2"
    ):
        plan_route(spark, 2, 1)


def test_records_stay_batched_with_millions_of_blocks(spark):
    n_blocks, n_records = 12_500_000, 1_000_000
    peers = np.random.default_rng(0).integers(n_blocks, size=n_records)
    parcels = plan_route(spark, n_blocks, 8).post(n_blocks - 1, peers, {})
    assert (
        len(get_peer_ids(parcels)) == n_records and n_records / parcels.num_rows > 250
    )


@pytest.mark.parametrize("fan_out", [3, 5, 23])
def test_records_are_delivered_exactly_once_with_source_block_id(spark, fan_out):
    n_blocks = 23
    with settings(spark, {FAN_OUT.key: fan_out}):
        route = plan_route(spark, n_blocks, 4)
    peers = np.random.default_rng(fan_out).integers(n_blocks, size=(n_blocks, 50))
    values = np.arange(peers.size).reshape(peers.shape) - 2**40
    outgoing = pa.concat_tables(
        route.post(block, peers[block], {"value": values[block]})
        for block in range(n_blocks)
    )

    def decode_parcels(parcels):
        decoded = np.frombuffer(b"".join(parcels["value"].to_pylist()), np.int64)
        destination_ids = np.full(len(decoded), get_block_id(parcels))
        return pa.table(
            {
                "origin": get_peer_ids(parcels),
                "destination": destination_ids,
                "value": decoded,
            }
        )

    delivered = route.deliver(spark.createDataFrame(outgoing, parcel_schema("value")))
    schema = "origin INT, destination BIGINT, value BIGINT"
    expected = [
        (block, peer, values[block, i]) for (block, i), peer in np.ndenumerate(peers)
    ]
    assert tuples(
        delivered.applyInArrow(pickle_by_value(decode_parcels), schema)
    ) == sorted(expected)


def test_multi_stage_shuffle_counts_keys_across_all_blocks(spark):
    texts = {i: str(0 if i % 3 == 0 else i % 700) for i in range(1000)}
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64())])

    def extract_keys(block):
        hashes = block["text"].cast(pa.uint64()).to_numpy()
        return KeyOccurrences(
            hashes, np.ones(len(hashes), np.uint8), np.arange(len(hashes))
        )

    def attach_totals(block, lookup):
        return pa.table(
            [block["doc_id"], lookup(extract_keys(block).hashes).counts], schema=schema
        )

    with settings(spark, MULTI_STAGE_FAN_OUT_CONF):
        actual = with_key_totals(
            create_documents_df(spark, texts.items()),
            extract_keys,
            attach_totals,
            schema,
        )
    counts = Counter(texts.values())
    assert collect_by_id(actual) == {i: (counts[text],) for i, text in texts.items()}


def test_repeats_match_brute_force_with_multi_stage_shuffle(spark):
    texts = [
        f"{make_random_text(i, 20)} {make_random_text(f'shared {i % 7}', 30)} {make_random_text(-i, 5)}"
        for i in range(60)
    ]
    corpus = dict(enumerate([*texts, *EDGE_CASE_TEXTS]))
    with settings(spark, MULTI_STAGE_FAN_OUT_CONF):
        actual = collect_by_id(find_repeats(create_documents_df(spark, corpus.items())))
    assert actual == brute_force.repeats(corpus)
