import io
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer, normalizers
from tokenizers.pre_tokenizers import WhitespaceSplit

from halfstar.llm import blobs, tokens
from halfstar.llm.queries import stored_tokens
from halfstar.llm.seekable import DamagedFile, SeekableReader, SeekableWriter
from halfstar.llm.token_store import read_token_store, write_token_store
from halfstar.llm.tokens import Encoder, default_tokenizer
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_random_text,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import sample_dir


def to_stored_format(token_ids_by_doc):
    offsets = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    return {
        doc_id: (offset, len(ids), np.array(ids, "<u4").tobytes())
        for offset, (doc_id, ids) in zip(offsets, token_ids_by_doc.items())
    }


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def both_encoders():
    tokenizer_json = Path(default_tokenizer()).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@hypothesis_settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aJs'.,~ \n\u030c") | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, fragments):
    encoder, reference = both_encoders
    text = "".join(fragments)
    assert encode(encoder, [text]) == [
        [*reference.encode(text, add_special_tokens=False).ids, 1]
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_is_exact_under_word_cache_collisions_and_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    monkeypatch.setattr(tokens, "_N_SLOTS", 8)
    path = Path(default_tokenizer()).with_name(name)
    encoder = Encoder(path.read_text())
    texts = [*EDGE_CASE_TEXTS, make_random_text(0, 50)] * 2
    expected = brute_force.token_ids(dict(enumerate(texts)), str(path))
    assert [encode(encoder, [text])[0] for text in texts] == list(expected.values())


TOKENIZER_MODIFICATIONS = {
    "cased token": lambda tokenizer: tokenizer.add_special_tokens(["User:"]),
    "two words": lambda tokenizer: tokenizer.add_tokens(["new york"]),
    "final stop": lambda tokenizer: tokenizer.add_tokens(["-etc."]),
    "phrase": lambda tokenizer: setattr(
        tokenizer, "normalizer", normalizers.Replace("w Y", "wy")
    ),
    "cased": lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
    "cleaned": lambda tokenizer: setattr(
        tokenizer, "normalizer", normalizers.BertNormalizer()
    ),
    "spaces only": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", WhitespaceSplit()
    ),
}


@pytest.mark.parametrize("change", TOKENIZER_MODIFICATIONS)
def test_encoding_matches_reference_for_modified_tokenizers(change):
    TOKENIZER_MODIFICATIONS[change](
        reference := Tokenizer.from_file(default_tokenizer())
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "User: hi, user: In New York, new\n york -etc. the\x0bme. McX,",
    ]
    expected = [
        [*enc.ids, 1] for enc in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert encode(Encoder(reference.to_str()), texts) == expected


def test_default_tokenizer_encodes_long_text_in_chunks(both_encoders):
    encoder, reference = both_encoders
    text = make_random_text("long", 2000) + ". "
    ids = reference.encode(text, add_special_tokens=False).ids
    assert encoder._cut is tokens._split_normalized_words
    assert encode(encoder, [text * 200, None, text]) == [
        [*ids * 200, 1],
        [1],
        [*ids, 1],
    ]


def build_seekable_file(*payloads):
    writer = SeekableWriter(stream := io.BytesIO())
    for payload in payloads:
        writer.add(payload)
    writer.add_note(b"note")
    writer.finish()
    return stream.getvalue()


def test_seek_table_follows_zstd_seekable_format():
    data = build_seekable_file(b"first", b"second")
    assert data[-9:] == struct.pack("<IBI", 3, 0x80, 0x8F92EAB1)
    assert data[-53:-45] == struct.pack("<II", 0x184D2A5E, 45)
    first_entry, second_entry, _ = struct.iter_unpack("<III", data[-45:-9])
    assert second_entry[1:] == (6, xxhash.xxh64(b"second").intdigest() % 2**32)
    assert zstandard.decompress(data[first_entry[0] :][: second_entry[0]]) == b"second"

    reader = SeekableReader(pa.BufferReader(data))
    assert (reader.read(3, 8), reader.last_note()) == (b"stsec", b"note")


def test_detects_truncated_files_and_checksum_mismatches():
    data = build_seekable_file(b"first")
    # Simulate file corruption.
    for corrupted in (b"", data[:-1], data[1:], data[:-25] + b"XXXX" + data[-21:]):
        with pytest.raises(DamagedFile):
            SeekableReader(pa.BufferReader(corrupted)).read(0, 5)


def test_round_trip_in_id_order_across_frames_and_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text("long", 60_000),
        *(make_random_text(i, i) for i in range(80)),
    ]
    corpus = {(i * 37 % 211 - 100) * 10**10: text for i, text in enumerate(texts)}
    rows = [*corpus.items(), *corpus.items(), (None, "no id")]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    write_token_store(docs_df, str(tmp_path), frame_bytes=1000, file_bytes=5000)
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "part-000000-lost.tokens.zst").write_bytes(b"half a fi")

    expected = to_stored_format(brute_force.token_ids(corpus))
    assert collect_by_id(read_token_store(spark, str(tmp_path))) == expected
    files = blobs.read_manifest(spark, str(tmp_path)).orderBy("first_doc_id").collect()
    compressed = b"".join((tmp_path / row.file).read_bytes() for row in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 2 and decompressed == b"".join(
        ids for *_, ids in expected.values()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, str(tmp_path))


def test_reads_only_frames_of_requested_documents(spark, tmp_path):
    corpus = {i: make_random_text(i, 100) for i in range(20)}
    write_token_store(
        create_documents_df(spark, corpus.items()), tmp_path.as_uri(), frame_bytes=2000
    )
    with min(tmp_path.glob("*.zst")).open("r+b") as file:
        # Simulate corruption in the first frame.
        file.seek(30)
        file.write(b"XXXX")

    expected = to_stored_format(brute_force.token_ids(corpus))
    actual = collect_by_id(read_token_store(spark, str(tmp_path), [17, 5, 5, 999]))
    assert actual == {5: expected[5], 17: expected[17]}
    with pytest.raises(PythonException, match="DamagedFile"):
        read_token_store(spark, str(tmp_path), [0]).collect()


def test_empty_input_creates_empty_store(spark, tmp_path):
    write_token_store(create_documents_df(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stored_tokens_matches_reference_tokenizer_on_sample_data(spark):
    stored = to_stored_format(brute_force.token_ids(read_sample_texts()))
    expected = {
        i: (offset, n, zlib.crc32(ids)) for i, (offset, n, ids) in stored.items()
    }
    assert collect_by_id(stored_tokens(spark, sample_dir("sf0.01"))) == expected
