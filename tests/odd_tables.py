"""Small input tables that cover edge cases.

All data is synthetic, and the malformed lines and documents are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
MAX_ID = 2**63 - 1

USER_IDS = [*range(50), -3, 2**31, 5_000_000_001, MAX_ID]
MOVIES = [*range(40), -3, 2**31, 5_000_000_007, MAX_ID]
HOT_MOVIE_ID = 7
RUN_TIMESTAMPS = [
    datetime(*day, 6, tzinfo=UTC) for day in [(2022, 1, 3), (2023, 7, 3), (2024, 1, 1)]
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECOMMENDATIONS_TYPE = pa.list_(
    pa.struct({"movieid": pa.int64(), "rating": pa.float32()})
)
_LINE_LOCATION_FIELDS = {
    "line_id": pa.int64(),
    "file_name": pa.string(),
    "line_no": pa.int64(),
}
_GENRES = [
    "Drama",
    "Comedy",
    "War",
    "Children's",
    "drama",
    " Drama",
    "",
    "Ａ",
    "🎞",
    "Comédie",
]


def _utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def _generate_rating_value(rng: random.Random, user: int, movie: int) -> float:
    """Return a random rating that is higher when the user and movie IDs have the same parity."""
    return (4.0 if user % 2 == movie % 2 else 1.5) + rng.choice([-1, -0.5, 0, 0.5, 1])


def _generate_ratings(rng: random.Random) -> list[tuple]:
    def make_rating(user: int, movie: int) -> tuple:
        rated_at = _utc(2020, 1, 1) + timedelta(hours=rng.randrange(5 * 365 * 24))
        loaded_at = rated_at + timedelta(hours=rng.choice([1, 20, 48, 49, 3000]))
        return (
            user,
            movie,
            _generate_rating_value(rng, user, movie),
            rated_at,
            loaded_at,
        )

    records = [
        make_rating(user, movie)
        for user in USER_IDS
        for movie in rng.sample(MOVIES, rng.choice([1, 4, 19, 24, 30, 36]))
    ]
    records += [
        make_rating(rng.choice(USER_IDS[:4]), HOT_MOVIE_ID)
        for _ in range(len(records) // 2)
    ]
    records += [make_rating(5, movie) for movie in MOVIES]
    disconnected_pairs = [(900, 800), (901, 800), (901, 801), (902, 902)]
    records += [make_rating(user, movie) for user, movie in disconnected_pairs]
    new_year = _utc(2024, 1, 1)
    microsecond = timedelta(microseconds=1)
    for rating in [None, NAN, NAN, INF, -INF, 0.0, -1.0, 3.75, 10.0]:
        records += [
            (1, 2, rating, new_year, new_year),
            (3, 4, rating, None, new_year - microsecond),
        ]
    records += [(903, 803, None, new_year, new_year), (904, 2, NAN, None, new_year)]
    boundaries = [
        RUN_TIMESTAMPS[1],
        RUN_TIMESTAMPS[1] + timedelta(days=180),
        new_year,
        _utc(1970, 1, 1),
        _utc(2030, 1, 1),
    ]
    for movie, boundary in enumerate(boundaries, start=700):
        records += [
            (8, movie, 4.0, boundary, new_year),
            (9, movie, 4.5, boundary - microsecond, new_year),
        ]
    reloaded = [(*row[:4], _utc(2024, 6, 1)) for row in rng.sample(records, 40)]
    return records + reloaded + rng.sample(records, 40)


def _generate_movies(rng: random.Random) -> list[tuple]:
    records = [
        (
            movie,
            f"Film {movie} ({1990 + movie % 5})",
            rng.choices(_GENRES, k=rng.randint(1, 4)),
        )
        for movie in MOVIES[9:] + [HOT_MOVIE_ID, 600, 601]
    ]
    return (
        records
        + records[:3]
        + [
            (2, None, None),
            (2, None, []),
            (3, "", [None, "Drama", None]),
            (3, "", [None, "Drama", None]),
            (4, "No year", ["(no genres listed)"]),
            (5, "Padded (1999)  ", ["War", "War"]),
            (6, "Range (1997-1999)", [None]),
            (8, "Broken line (1999)\n", ["War"]),
            (20, "Earlier entry (1950)", ["Western", "Drama"]),
            (21, "🎞 (٢٠٠١)", ["Drama"]),
            (21, "Ａ " + "long " * 2000 + "(2001)", ["Drama"]),
        ]
    )


def _generate_rating_lines(rng: random.Random, delimiter: str) -> list[str]:
    pairs = [(rng.randrange(70), rng.randrange(50)) for _ in range(240)]
    valid = [
        f"{user},{movie},{_generate_rating_value(rng, user, movie)},{rng.randrange(1_700_000_000, 1_750_000_000)}"
        for user, movie in pairs
    ]
    edge_cases = [
        "1,2,10.0,1704067200",
        "3,4,0.5,0\r",
        f"0007,{MAX_ID}, +3.5 , 1.72164E9 ",
        "1,1,.5,1735689599.9999996",
        "1,1,5.,-0.25",
        "1,1,-1e0,253402300799",
        "1,1,2,-62135596800",
        "",
        "  \r",
    ]
    malformed = [
        "1,2,3",
        "1,2,3,4,5",
        "x1,2,3,4",
        "1,-2,3,4",
        " 1,2,3,4",
        f"{MAX_ID + 1},2,3,4",
        "١,2,3,4",
        '"1",2,3,4',
        "1,2,NaN,4",
        "1,2,,4",
        "1,2,1e999,4",
        "1,2,3f,4",
        "1,2,3,",
        "1,2,3,253402300800",
        "1,2,3,2025-02-03",
        "\t",
        "userId,movieId,rating,timestamp",
    ]
    return [
        line.replace(",", delimiter)
        for line in edge_cases + valid + valid[:5] + malformed
    ]


def _generate_movie_lines(
    rng: random.Random, delimiter: str, extra_lines: list[str]
) -> list[str]:
    valid = [
        [str(movie), f"Café {movie} (2001)", "|".join(rng.choices(_GENRES[:6], k=2))]
        for movie in [*range(30, 60), 31, 45]
    ]
    edge_cases = [
        ["5", "Padded (1999)  ", "War|War\r"],
        ["x", "Junk", "War"],
        ["61", "", "War"],
    ]
    edge_cases += [
        ["62", "No genres", ""],
        ["63", "Bars", "||War|"],
        ["64", "Too few"],
        [""],
        [" "],
    ]
    return [delimiter.join(fields) for fields in valid + edge_cases] + extra_lines


_CSV_MOVIES = [
    '70,"Harbor, The (1994)",Drama|War',
    '71,"Say ""Hi"" (2001)","Comedy,Drama"',
    '"72",Plain "quotes" \\ stay,War',
    '73,"Unclosed,War',
    '74,"Closed" early,War',
    '75,"",War',
    "76,Unquoted, comma,War",
    '77,"' + 'long, ""very"" ' * 3000 + '",War',
    "78,Next\u0085line 🎞,War",
    "3,Replaces two,Drama",
]
_DAT_MOVIES = [
    "70::Part A::Part B (1999)::Action",
    '71::"Whole (1970)"::War',
    '72::"Partly" (1980)::Drama',
    '73::""::War',
    "74::Colon:::War",
    "75:::War",
    "76::Next\u0085line ÿ::Comédie",
]


def _split_into_files(lines: list[str], suffix: str) -> list[tuple]:
    """Split lines into five files, one with line number gaps. CSV files get unusual headers."""
    third = len(lines) // 3
    files = {
        f"z first.{suffix}": ["\ufeffheader", *lines[:third]],
        f"_é+50%*/x@1.{suffix}": ["", *lines[third : 2 * third]],
        "no suffix": [lines[0], *lines[2 * third :]],
        f"blank.{suffix}": ["header", ""],
    }
    numbered_lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(
            content if suffix == "csv" else content[1:], start=1
        )
    ]
    numbered_lines += [(f"gaps.{suffix}", 2, lines[1]), (f"gaps.{suffix}", 40, "junk")]
    return [(line_id, *row) for line_id, row in enumerate(numbered_lines, start=1)]


def _generate_documents(rng: random.Random) -> list[tuple]:
    documents = [
        (
            "movies",
            {
                "_id": str(n),
                "movieid": n % 25,
                "title": f"Café {n}",
                "genres": ["War", ""],
            },
        )
        for n in range(28)
    ]
    for _ in range(300):
        user = rng.choice(USER_IDS[-20:])
        movie = rng.randrange(30)
        rating = _generate_rating_value(rng, user, movie)
        rated_at = "2024-07-02T05:32:15Z"
        documents.append(
            (
                "ratings",
                {"rating": rating, "ts": rated_at, "userid": user, "movieid": movie},
            )
        )
    documents += [
        ("movies", {"movieid": 40, "title": None, "genres": "War|Drama"}),
        ("movies", {"movieid": "41", "title": 1999, "genres": [1, None, "War", ["x"]]}),
        ("movies", {"movieid": 42.0, "Title": "Case", "genres": [], "checked": True}),
        (
            "ratings",
            {
                "userid": 1,
                "movieid": 2,
                "rating": 5,
                "ts": "2024-08-20T01:52:42.25-03:00",
            },
        ),
        (
            "ratings",
            {"userid": 1, "movieid": 2, "rating": "4.5", "ts": "2024-08-20T01:52:42"},
        ),
        (
            "ratings",
            {
                "userid": 2**63,
                "rating": None,
                "ts": 1700000000,
                "client": {"userid": 9},
            },
        ),
        ("ratings", {}),
        ("other", {"userid": 3, "nothing": None}),
    ]
    texts = [(collection, json.dumps(document)) for collection, document in documents]
    texts += [
        ("ratings", text)
        for text in ['{"userid": 1, "rat', "[{}]", "7", "", '{"a": 1} x']
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def _generate_recommendations(rng: random.Random) -> list[tuple]:
    records = [
        (
            user,
            run_at,
            [
                (movie, rng.choice([0.25, 3.5, 5, 5.5]))
                for movie in rng.sample(MOVIES, 5)
            ],
        )
        for user in USER_IDS[10:]
        for run_at in rng.sample(RUN_TIMESTAMPS, rng.randint(1, 3))
    ]
    records += [
        (user, RUN_TIMESTAMPS[1], [(movie, 4) for movie in range(700, 705)])
        for user in (8, 9)
    ]
    records += [
        (
            1,
            RUN_TIMESTAMPS[0],
            [None, (None, 4), (2, None), (3, NAN), (2, 4), (999, 0.5)],
        ),
        (1, RUN_TIMESTAMPS[1], []),
        (1, RUN_TIMESTAMPS[2], None),
        (2, RUN_TIMESTAMPS[0], [(9, 4), (9, 4), None, (10, 3)]),
        (3, RUN_TIMESTAMPS[2], [None, (None, None)]),
        (4, _utc(2024, 7, 1), None),
    ]
    return records + records[-12:]


def _factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = {key: [rng.randint(-64, 128) / 128 for _ in range(10)] for key in ids}
    vectors |= {
        10: [0.0] * 10,
        11: [0.0] * 10,
        12: vectors[13],
        14: [x * 3 for x in vectors[13]],
    }
    vectors |= {
        15: [1.0] * 9,
        16: [1.0] * 11,
        17: [NAN] * 10,
        18: [None] + [1.0] * 9,
        19: [],
    }
    return list(vectors.items()) + [(555, [INF] + [0.0] * 9), (556, [0.5] * 10)]


def write_tables(output_dir: Path, empty: bool = False) -> str:
    rng = random.Random(1)
    text_line_fields = _LINE_LOCATION_FIELDS | {"line": pa.string()}
    vector_type = pa.list_(pa.float32())
    dat_movies = _split_into_files(_generate_movie_lines(rng, "::", _DAT_MOVIES), "dat")
    key_fields = {"userid": pa.int64(), "movieid": pa.int64()}
    tables = {
        "ratings": (
            key_fields
            | {
                "rating": pa.float64(),
                "ts": _TIMESTAMP_TYPE,
                "loaded_at": _TIMESTAMP_TYPE,
            },
            _generate_ratings(rng),
        ),
        "movies": (
            {
                "movieid": pa.int64(),
                "title": pa.string(),
                "genres": pa.list_(pa.string()),
            },
            _generate_movies(rng),
        ),
        "movie_csv_lines": (
            text_line_fields,
            _split_into_files(_generate_movie_lines(rng, ",", _CSV_MOVIES), "csv"),
        ),
        "movie_dat_lines": (
            _LINE_LOCATION_FIELDS | {"line": pa.binary()},
            [(*location, line.encode("latin-1")) for *location, line in dat_movies],
        ),
        "rating_csv_lines": (
            text_line_fields,
            _split_into_files(_generate_rating_lines(rng, ","), "csv"),
        ),
        "rating_dat_lines": (
            text_line_fields,
            _split_into_files(_generate_rating_lines(rng, "::"), "dat"),
        ),
        "store_docs": (
            {"doc_id": pa.int64(), "collection_name": pa.string(), "doc": pa.string()},
            _generate_documents(rng),
        ),
        "past_lists": (
            {
                "userid": pa.int64(),
                "run_at": _TIMESTAMP_TYPE,
                "recommendations": _RECOMMENDATIONS_TYPE,
            },
            _generate_recommendations(rng),
        ),
        "user_factors": (
            {"userid": pa.int64(), "features": vector_type},
            _factors(rng, USER_IDS[2:]),
        ),
        "movie_factors": (
            {"movieid": pa.int64(), "features": vector_type},
            _factors(rng, MOVIES[1:]),
        ),
    }
    for name, (columns, rows) in tables.items():
        records = [] if empty else [dict(zip(columns, row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
