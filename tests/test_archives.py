import random
import zipfile

import pyarrow as pa

from halfstar.plans import ingest, ingest_sql
from halfstar.session import settings
from halfstar.sources import archives, unzip
from halfstar.sources.outputs import Output
from tests.awkward import make_zip
from tests.support import assert_same_table, run_sql, tuples
from tests.unzipped import read_archives, build_lines_table, extract_member_lines


def test_audit_matches_in_memory_extraction(spark, data_dir):
    expected, first_id_by_content = [], {}
    for archive_id, _, content in map(dict.values, read_archives(data_dir)):
        members = extract_member_lines(content)
        if members is None:
            audit_fields = ("unreadable", None, None)
        else:
            counts = (
                len(members.get(name, [])) for name in ("ratings.dat", "movies.dat")
            )
            audit_fields = ("ok" if len(members) == 2 else "incomplete", *counts)
        expected.append((archive_id, *audit_fields, first_id_by_content.get(content)))
        if content is not None:
            first_id_by_content.setdefault(content, archive_id)
    assert tuples(ingest.archive_audit(spark, data_dir)) == expected


def test_every_line_and_archive_is_loaded_or_quarantined(spark, data_dir, tmp_path):
    raw_lines = build_lines_table(data_dir, "ratings.dat")

    loaded = ingest.read_archive_ratings(spark, data_dir, str(tmp_path)).toArrow()

    valid_lines = run_sql(
        ingest_sql.READ_RATING_LINES_SQL, data_dir, rating_lines=raw_lines
    )
    assert_same_table(loaded, valid_lines)
    stored = Output(spark, str(tmp_path))["loaded_archives"]
    assert loaded.num_rows + stored["quarantined_lines"].count() == raw_lines.num_rows
    assert tuples(
        stored["quarantined_archives"].where("reason <> ''").drop("reason")
    ) == [
        (archive["archive_id"], archive["file_name"])
        for archive in read_archives(data_dir)
        if extract_member_lines(archive["zip_bytes"]) is None
    ]


def test_every_file_in_directory_is_loaded_or_quarantined_in_natural_order(
    spark, tmp_path
):
    valid_names = [
        "2023-01-full.zip",
        "2024-01.zip",
        "B.ZIP",
        "_c.zip",
        "_d/.e",
        "e-9.zip",
        "e-10.zip",
    ]
    (tmp_path / "_d").mkdir()
    for user_id, name in enumerate(valid_names, start=1):
        (tmp_path / name).write_bytes(make_zip([("ratings.dat", f"{user_id}::1::2::")]))
    # Simulate corrupted input files.
    corrupted = {
        "e-11.zip": b"PK cut off",
        "f é%20.zip": b"",
        "notes.txt": b"not an archive",
    }
    for name, content in corrupted.items():
        (tmp_path / name).write_bytes(content)

    output = Output(spark)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 20}):
        loaded_df = ingest.load_archive_files(spark, str(tmp_path), output.path)

    names = list(
        enumerate(
            (name.rpartition("/")[2] for name in [*valid_names, *corrupted]), start=1
        )
    )
    archives_df = archives.read_archives(spark, str(tmp_path))
    assert tuples(archives_df.select("archive_id", "file_name")) == names
    assert tuples(loaded_df) == [(user_id, 1, 2.0, None) for user_id in range(1, 8)]
    quarantine_df = output["loaded_archives"]["quarantined_archives"]
    assert tuples(quarantine_df) == [
        (*row, "BadZipFile: File is not a zip file") for row in names[7:]
    ]
    statuses = [row[1] for row in tuples(archives.audit(archives_df))]
    assert statuses == ["incomplete"] * 7 + ["unreadable"] * 3


def test_directory_fingerprint_changes_when_hidden_file_is_added(spark, tmp_path):
    before = archives.fingerprint(spark, str(tmp_path))
    (tmp_path / "_hidden.zip").write_bytes(b"")
    assert archives.fingerprint(spark, str(tmp_path)) != before


def unpack_archive_blocks(content):
    batch = pa.record_batch(
        {"archive_id": [1], "file_name": ["a.zip"], "zip_bytes": [content]}
    )
    return pa.Table.from_batches(unzip.unpack_blocks([batch])).to_pylist()


def test_large_member_is_split_into_blocks_on_line_boundaries():
    lines = ["é" * (n % 50) for n in range(60_000)] + ["x" * 600_000, "", "last"]
    blocks = unpack_archive_blocks(make_zip([("ratings.dat", "\r\n".join(lines))]))
    assert len(blocks) > 4
    assert [line for block in blocks for line in block["text"].split("\n")] == lines


def test_corruption_never_raises_or_silently_alters_lines():
    # Simulate corruption by overwriting one random byte of a valid archive at a time.
    text = "1::2::3::4\n5::6::1::8"
    rng = random.Random(1)
    valid_zip = make_zip([("ratings.dat", text), ("movies.dat", text)])
    for _ in range(3000):
        corrupted = bytearray(valid_zip)
        corrupted[rng.randrange(len(valid_zip))] = rng.randrange(256)
        actual = {
            block["member"] and block["text"]
            for block in unpack_archive_blocks(bytes(corrupted))
        }
        assert None in actual or actual <= {text}


def test_large_archive_is_decompressed_once(monkeypatch):
    content = make_zip([("ratings.dat", "1::2::3::4\n" * 2_000_000)])
    opened_members = []
    original_open = zipfile.ZipFile.open

    def spy_open(archive, entry):
        opened_members.append(entry.filename)
        return original_open(archive, entry)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    assert (
        sum(block["text"].count("\n") + 1 for block in unpack_archive_blocks(content))
        == 2_000_000
    )
    assert opened_members == ["ratings.dat"]


def test_members_use_separate_tasks_and_late_crc_failure_rejects_whole_archive(
    spark, either_route, tmp_path
):
    with zipfile.ZipFile(tmp_path / "1.zip", "w") as archive:
        for part in range(4):
            lines = map(str, range(part * 60_000, (part + 1) * 60_000))
            archive.writestr(f"{part}/ratings.dat", "\n".join(lines))
    # Simulate corruption in the last line of the last member.
    (tmp_path / "2.zip").write_bytes(
        (tmp_path / "1.zip").read_bytes().replace(b"239999", b"X" * 6)
    )
    archives_df = archives.read_archives(spark, str(tmp_path))

    shards_df = archives._split_into_shards(archives_df).selectExpr(
        "archive_id", "spark_partition_id()"
    )
    assert len(set(shards_df.collect())) == 2 * 4
    lines, _, unreadable_df = archives.unpack(archives_df)
    actual = lines.orderBy("block_no", "line_no").toArrow()["line_text"].to_pylist()
    assert actual == list(map(str, range(240_000)))
    assert tuples(unreadable_df) == [
        (2, "2.zip", "BadZipFile: Bad CRC-32 for file '3/ratings.dat'")
    ]
