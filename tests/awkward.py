"""Small test tables covering edge cases. All data, including the corrupt records, is synthetic.

The ratings are skewed: one movie, one user and one exact duplicate row each make up a large share.
"""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
HOT_USER, HOT_MOVIE = 7, 7
USERS = [-(2**63), -3, 2**63 - 1, *range(57)]
MOVIES = [-11, 2**63 - 1, *range(148)]
NEW_YEAR = datetime(2025, 1, 1)

_EDGE_CASE_TITLES = [
    *(
        None,
        "",
        "Ox",
        "1984",
        "Ox 1984",
        "Ox (1984) ",
        "Ox [1984]",
        "Ox (１９８４)",
        "Ox (19??)",
    ),
    *("Ox (2005🎞", "Ox (0000)", "Ox (9999)", "Ox (-984)", "Café (2001)", "Ox 1984\n"),
]
_EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    " Fable | Fable |",
    "fable",
    "Fable\t",
    "Féerie|Féerie",
    " ",
]
_EDGE_CASE_RATINGS = [None, NAN, INF, -1.0, 45.0, 0.0, 3.75, 5.000001]
_EDGE_CASE_TIMESTAMPS = [None, 0, -1, -86_400 * 7, 4_102_444_799, 4_102_444_800, 2**50]

BAD_RATING_LINES = {
    None: "blank",
    "": "blank",
    "   ": "blank",
    "\t": "field_count",
    "1,2,3,4": "field_count",
    "1::2::3": "field_count",
    "1::2::3::4::": "field_count",
    "userId::movieId::rating::timestamp": "user_id",
    '"1"::2::3::4': "user_id",
    "+1::2::3::4": "user_id",
    "\t1::2::3::4": "user_id",
    "1234567890123456789::2::3::4": "user_id",
    "1::::3::4": "movie_id",
    "1:::2::3::4": "movie_id",
    "1::2 2::3::4": "movie_id",
    "1::2::NaN::4": "rating",
    "1::2::3,5::4": "rating",
    "1::2::.5::4": "rating",
    "1::2::3.::4": "rating",
    "1::2::-1::4": "rating",
    "1::2::４::4": "rating",
    "1::2::5.5::oops": "rating_range",
    "1::2::10::4": "rating_range",
    f"1::2::{'9' * 400}::4": "rating_range",
    "1::2::3::yesterday": "ts",
    "1::2::3::na": "ts",
    "1::2::3::4\n": "ts",
    "1::2::3::4\r": "ts",
}
GOOD_RATING_LINES = {
    "1::10::4.5::800000001": (1, 10, 4.5, 800000001),
    " 1 :: 2 :: 5 :: 9 ": (1, 2, 5.0, 9),
    "001::02::005.000::NA": (1, 2, 5.0, None),
    "1::2::0::": (1, 2, 0.0, None),
    "999999999999999999::2::00.25::  ": (999999999999999999, 2, 0.25, None),
}
MOVIE_LINES = {
    '1::"Q" Film, The (1999)::Fable': (1, '"Q" Film, The (1999)', "Fable"),
    "2::Two::Half (2001)::C": (2, "Two", "Half (2001)::C"),
    "3::Short (1980)": (3, "Short (1980)", ""),
    " 04 ::: Colon\\ (1970) :::": (4, ": Colon\\ (1970) ", ":"),
    "5": (5, "", ""),
    "+6::Signed::": (None, "Signed", ""),
    "movieId::title::genres": (None, "title", "genres"),
    "": (None, "", ""),
    None: (None, "", ""),
}


def make_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members:
            archive.writestr(zipfile.ZipInfo(name), text, compression)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = [
        _make_rating_row(rng, rng.choice(USERS), _sample_skewed_movie_id(rng))
        for _ in range(600)
    ]
    ratings += [_make_rating_row(rng, rng.choice(USERS), HOT_MOVIE) for _ in range(400)]
    ratings += [(HOT_USER, movie, 3.0, 1_300_000_000) for movie in MOVIES[4:]]
    ratings += [
        _make_rating_row(rng, user, movie)
        for user in (HOT_USER, 8)
        for movie in MOVIES[4:]
    ]
    ratings += [(3, 4, 4.0, None)] * 500
    ratings += [_make_rating_row(rng, 100 + n, rng.choice(MOVIES)) for n in range(60)]
    # A separate connected component of the user-movie graph that forms a path.
    ratings += [
        (200 + n, 300 + n + offset, 1.0, 1_400_000_000)
        for n in range(9)
        for offset in (0, 1)
    ]
    rng.shuffle(ratings)

    probe = [
        _make_rating_row(rng, rng.randrange(-3, 62), rng.randrange(155))
        for _ in range(300)
    ]
    probe += [_make_rating_row(rng, HOT_USER, HOT_MOVIE) for _ in range(100)] + probe[
        :20
    ]
    events, requests = _make_events_and_requests(rng)
    rating_lines = [
        *BAD_RATING_LINES,
        *GOOD_RATING_LINES,
        *_make_rating_lines(rng, 400),
    ]
    movie_lines = [*MOVIE_LINES, *_make_movie_lines(rng, 40)]
    return {
        "ratings": ratings,
        "probe_ratings": probe,
        "movies": [
            (movie, *_make_movie_entry(rng))
            for movie in [*MOVIES[:140], *range(150, 158)]
        ],
        "rating_feed": events,
        "score_requests": requests,
        "movie_edits": _make_movie_edits(rng),
        "rating_lines": [
            (n, f"file-{min(n // 20, 3)}", text) for n, text in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
        "rating_archives": _make_archives(rng),
    }


def _sample_skewed_movie_id(rng: random.Random) -> int:
    return MOVIES[int(len(MOVIES) * rng.random() ** 3)]


def _make_rating_value(rng: random.Random, user: int, movie: int) -> float:
    rating = 2.8 + (user % 5 - 2) * 0.9 + (movie % 7 - 3) * 0.7 + rng.gauss(0, 0.8)
    rating = min(max(rating, 0.5), 5.0)
    return rating if rng.random() < 0.3 else round(rating * 2) / 2


def _make_rating_row(rng: random.Random, user: int, movie: int) -> tuple:
    rating = (
        rng.choice(_EDGE_CASE_RATINGS)
        if rng.random() < 0.05
        else _make_rating_value(rng, user, movie)
    )
    ts = rng.randrange(1_300_000_000, 1_450_000_000)
    return (
        user,
        movie,
        rating,
        rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else ts,
    )


def _make_movie_entry(rng: random.Random) -> tuple[str | None, str | None]:
    is_edge_case = rng.random() < 0.3
    title = (
        rng.choice(_EDGE_CASE_TITLES)
        if is_edge_case
        else f"Ox ({rng.randrange(1990, 2005)})"
    )
    genres = "|".join(
        rng.sample(["Fable", "Farce", "Road Trip", "Spy"], rng.randint(1, 3))
    )
    return title, rng.choice(_EDGE_CASE_GENRES) if rng.random() < 0.25 else genres


def _make_events_and_requests(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate events and requests on a coarse time grid, so ties and exact day gaps are common."""

    def sample_user_and_movie() -> tuple[int, int]:
        if rng.random() < 0.35:
            return HOT_USER, HOT_MOVIE
        return rng.choice([3, 8, 56, 57, 58]), rng.choice(
            [*range(12), 145, 151, 152, 999]
        )

    def sample_timestamp() -> datetime:
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 30_000_000]))
        return NEW_YEAR + timedelta(hours=12 * rng.randrange(16)) + jitter

    events = []
    for event_id in rng.sample(range(1000), 300):
        user, movie, rating, ts = _make_rating_row(rng, *sample_user_and_movie())
        ts = ts if rng.random() < 0.3 else 1_735_500_000 + 200_000 * rng.randrange(6)
        events.append((event_id, user, movie, rating, ts, sample_timestamp()))
    events.append((1000, 3, 4, 1.0, None, NEW_YEAR))
    requests = [(n, *sample_user_and_movie(), sample_timestamp()) for n in range(250)]
    requests += [
        (250 + n, None, rng.choice([None, 1, 151]), sample_timestamp())
        for n in range(80)
    ]
    requests.append((400, 3, None, NEW_YEAR))
    return events + rng.choices(events, k=60), requests + rng.choices(requests, k=40)


def _make_movie_edits(rng: random.Random) -> list[tuple]:
    operations = ["put", "put", "put", "remove", "remove", "PUT", "review", None]
    timestamps = [None, NEW_YEAR, NEW_YEAR + timedelta(days=1)]
    edits = [
        (
            n,
            rng.randrange(125, 165),
            rng.choice(operations),
            *_make_movie_entry(rng),
            rng.choice(timestamps),
        )
        for n in rng.sample(range(-50, 500), 90)
    ]
    return edits + edits[:15]


def _make_rating_lines(rng: random.Random, count: int) -> list[str]:
    pairs = [(rng.randrange(70), int(40 * rng.random() ** 2)) for _ in range(count)]
    return [
        f"{u}::{m}::{round(_make_rating_value(rng, u, m) * 2) / 2}::{rng.randrange(3)}"
        for u, m in pairs
    ]


def _make_movie_lines(rng: random.Random, count: int) -> list[str]:
    return [
        f"{rng.randrange(35)}::Ox ({rng.randrange(1990, 1996)})::Spy"
        for _ in range(count)
    ]


def _make_archives(rng: random.Random) -> list[tuple]:
    def make_archive(
        line_ending: str, folder: str = "", compression: int = zipfile.ZIP_DEFLATED
    ) -> bytes:
        ratings = line_ending.join(_make_rating_lines(rng, 120))
        movies = line_ending.join(_make_movie_lines(rng, 15))
        return make_zip(
            [(f"{folder}ratings.dat", ratings), (f"{folder}movies.dat", movies)],
            compression,
        )

    duplicate_archive = make_archive("\n", "export/")
    contents = [
        duplicate_archive,
        make_archive("\r\n"),
        make_archive("\r", "a/b/"),
        duplicate_archive,
        None,
        b"",
        b"no zip file",
        duplicate_archive[:-30],
        make_archive("\n", compression=zipfile.ZIP_STORED).replace(
            b"::Spy", b"::Spa", 1
        ),
        make_zip([]),
        make_zip([("ratings.dat", ""), ("movies.dat", "\n")]),
        make_zip(
            (name, "1::1::1::1")
            for name in ("old_ratings.dat", "Ratings.dat", "movies.dat/")
        ),
        make_zip(
            [
                (
                    "ratings.dat",
                    b"1::2::3::4\n\n1::\xff::3::4\r\r\n1::2::3::4\x0c5::6::1::1\n",
                )
            ]
        ),
        make_zip(
            [
                ("b/movies.dat", "0::Ox (1950)\n1::Ox (1951)"),
                ("a/movies.dat", "0::Ox (1952)"),
            ]
        ),
        None,
        b"no zip file",
    ]
    return [
        (archive_id, f"export-{archive_id}.zip", content)
        for archive_id, content in enumerate(contents, 1)
    ]
