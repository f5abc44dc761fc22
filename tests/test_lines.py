from halfstar.plans.ingest import load_movie_files, load_rating_files
from halfstar.session import create_literal_df, settings
from halfstar.sources import lines
from halfstar.sources.outputs import Output
from tests.awkward import BAD_RATING_LINES, GOOD_RATING_LINES, MOVIE_LINES
from tests.support import tuples


def make_lines_df(spark, raw_lines):
    return create_literal_df(spark, [(line,) for line in raw_lines], "line_text STRING")


def test_every_rating_line_is_parsed_or_rejected_with_reason(spark):
    lines_df = make_lines_df(spark, [*GOOD_RATING_LINES, *BAD_RATING_LINES])
    parsed = lines.parse_ratings(lines_df, "line_text").collect()
    assert {row[0]: tuple(row[1:]) for row in parsed} == GOOD_RATING_LINES
    assert dict(lines.get_rejected_lines(lines_df).collect()) == BAD_RATING_LINES


def test_rejects_rating_above_five_that_rounds_to_five_as_double(spark):
    lines_df = make_lines_df(spark, ["1::2::5.00000000000000000001::4"])
    assert lines.get_rejected_lines(lines_df).first().reason == "rating_range"


def test_movie_lines_are_split_into_exactly_three_fields(spark):
    parsed = lines.parse_movies(
        make_lines_df(spark, MOVIE_LINES), "line_text"
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in parsed} == MOVIE_LINES


def test_loads_rating_files_and_quarantines_invalid_lines(spark, tmp_path):
    # The invalid byte is synthetic test data.
    (tmp_path / "in" / "late").mkdir(parents=True)
    (tmp_path / "in" / "a.dat").write_bytes(
        b"1::2::3::4\r\n1::2::3::4\n\n1::\xff::3::4"
    )
    (tmp_path / "in" / "late" / "b.dat").write_bytes(b"5::6::0.5::NA\n")
    output_dir = str(tmp_path / "out")

    loaded = load_rating_files(spark, str(tmp_path / "in"), output_dir)

    assert tuples(loaded) == [(1, 2, 3.0, 4), (1, 2, 3.0, 4), (5, 6, 0.5, None)]
    quarantine = Output(spark, output_dir)["loaded_lines"]["quarantined_lines"]
    path = (tmp_path / "in" / "a.dat").as_uri().replace("///", "/")
    blank, invalid = tuples(
        quarantine.select("file_path", "block_start", "serial", "reason")
    )
    assert (blank, invalid) == (
        (path, 0, blank[2], "blank"),
        (path, 0, blank[2] + 1, "movie_id"),
    )


def test_catalogue_keeps_last_line_per_movie_across_files_and_splits(spark, tmp_path):
    raw_lines = [f"{n % 7}::Ox ({1000 + n})::Spy" for n in range(900)]
    (tmp_path / "a.dat").write_text("\n".join(raw_lines[:200]))
    (tmp_path / "b.dat").write_text("\n".join(raw_lines[200:]))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        lines_df = lines.read_movie_text(spark, str(tmp_path))
        assert [row[-1] for row in tuples(lines_df)] == raw_lines
        years = lines.catalogue_from_lines(lines_df).select("movie_id", "movie_year")
        assert dict(years.collect()) == {n % 7: 1000 + n for n in range(900)}
    assert load_movie_files(spark, str(tmp_path)).count() == 900
