"""Input tables of edge-case rows. All data is synthetic, and the malformed text is intentional."""

import json
from itertools import count

from tests.support import timestamp_at_minute

NAN, INFINITY = float("nan"), float("inf")


def game(
    appid: int | None,
    fetch_id: int,
    at: int = 0,
    date: str | None = "Mar 4, 2019",
    **fields,
) -> dict:
    """Build a details feed row. Defaults to a released game; ``fields`` override the defaults."""
    release_date = {"coming_soon": fields.pop("coming_soon", False), "date": date}
    for name in ("genres", "categories"):
        if fields.get(name):
            fields[name] = [
                {"description": entry} if isinstance(entry, str) else entry
                for entry in fields[name]
            ]
    fetch_metadata = {
        "fetch_id": fetch_id,
        "fetched_at": timestamp_at_minute(at),
        "appid": appid,
    }
    return (
        fetch_metadata
        | {"name": f"Game {appid}", "type": "game", "release_date": release_date}
        | fields
    )


def record(appid: int, fetch_id: int, at: int = 0, **fields) -> dict:
    """Build a row for the statistics or store feed."""
    return {
        "fetch_id": fetch_id,
        "fetched_at": timestamp_at_minute(at),
        "appid": appid,
    } | fields


def envelope(appid: int, success: object = True, **data) -> str:
    return json.dumps(
        {
            str(appid): {
                "success": success,
                "data": {"type": "game", "name": f"New {appid}"} | data,
            }
        }
    )


def responses(*entries: tuple) -> list[dict]:
    """Build rows for the responses table from ``(appid, feed, minute, status, body)`` tuples."""
    return [
        record(appid, fetch_id, minute, feed=feed, status=status, body=body)
        for fetch_id, (appid, feed, minute, status, body) in zip(count(9000), entries)
    ]


def listing(
    fetch_id: int, page: int, body: str | None, status: int | None = 200
) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetched_at": timestamp_at_minute(fetch_id),
        "page": page,
        "status": status,
        "body": body,
    }


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::2]


_DETAILS = [
    game(
        1,
        1,
        name='Quote " comma, back\\slash',
        price_overview={"initial": 1499.0},
        genres=["RPG", "RPG", "rpg"],
    ),
    game(1, 2, at=-5, name="outdated"),
    game(2, 3, name="same second, lower id", is_free=False),
    game(
        2,
        4,
        name="",
        is_free=True,
        price_overview={"initial": 999.0},
        genres=[None, {"description": None}],
    ),
    game(
        0,
        5,
        store_appid=3,
        required_age="17+",
        date=" 4 march, 2019 ",
        short_description="İİ Café\r\nGO go",
    ),
    game(
        None,
        6,
        store_appid=4,
        required_age="17.9",
        date="Feb 30, 2020",
        price_overview={"initial": NAN},
    ),
    game(None, 7),
    game(5, 8, type="Game"),
    game(6, 9, type="dlc"),
    game(7, 10, coming_soon=True, date="Coming soon"),
    game(
        8,
        11,
        release_date=None,
        name=None,
        achievements={"total": "2.5e3"},
        metacritic={"score": "tbd"},
    ),
    game(
        9,
        12,
        date="2019",
        price_overview={"initial": 10000.0},
        developers=[None, "", " x "],
        dlc=[None],
    ),
    game(
        10,
        13,
        date="1600",
        price_overview={"initial": 10001.0},
        categories=["Co-op", "Co op", "Co/op 2", "co.op"],
    ),
    game(
        11,
        14,
        supported_languages="English<strong>*</strong>,\xa0French , ,<br>*LANGUAGES with full audio support",
        detailed_description="<p\n>a&amp;b</p>\N{IDEOGRAPHIC SPACE}c <> 1 < 2 \U0001f3ae",
        short_description="the go",
        platforms={"windows": None, "mac": True},
        recommendations={"total": "-1"},
    ),
    game(12, 15, type=None),
]
_STATS = [
    record(
        1,
        101,
        positive="400",
        negative="100",
        owners="20,000 .. 50,000",
        tags="{'A': 3, \"B's\": 2, 'A': 5}",
    ),
    record(1, 102, at=-1, positive="1"),
    record(
        2, 103, positive="399", negative="101", owners="500", tags="[]", developer=""
    ),
    record(
        3,
        104,
        positive="499",
        negative="",
        owners=", .. 5",
        tags="{'x: y, z': '3', 'q\\'': 1.5}",
        price="499",
    ),
    record(
        4,
        105,
        positive="0",
        negative="0",
        tags="{'cut': 1",
        price=" .5 ",
        ccu="-1",
        developer=" NA ",
    ),
    record(
        8,
        106,
        positive="1,204",
        negative="-3",
        tags="{'a': None}",
        ccu="1e15",
        publisher='"\n"',
    ),
    record(
        9,
        107,
        positive="9e2",
        negative="NaN",
        owners="9 to 3 (2025)",
        tags=" { } ",
        userscore="1d",
    ),
    record(
        11,
        108,
        at=20,
        positive="1000.9",
        negative="1",
        owners="1234567890123456789 .. 5",
        publisher="a\rb",
    ),
    record(99, 109, positive="5"),
]
_PAGES = [
    record(
        1,
        201,
        description="one\xa0two\tthree\N{EM SPACE}\U0001f3ae",
        user_tags=["Occult", None, "Open World", ""],
    ),
    record(2, 202, description="", user_tags=[None]),
    record(
        2,
        203,
        at=-9,
        description="older and longer",
        user_tags=["Old"],
        n_screenshots=4,
    ),
    record(
        3,
        204,
        user_tags=["Open_World", "Open World", "Point & Click", "a`b ${x}"],
        n_screenshots=2,
    ),
    record(11, 205, user_tags=["Sci-fi", "Sci-Fi"]),
    record(7, 206, user_tags=["Only upcoming", "Sci-fi"]),
    record(98, 207),
]
_REVIEWS = [
    {
        "review_id": n,
        "appid": 1,
        "lang": "english",
        "created_at": timestamp_at_minute(n // 4),
        "review": "é" * (n % 7),
    }
    for n in range(45)
] + [
    {
        "review_id": 50,
        "appid": 2,
        "lang": "English",
        "created_at": timestamp_at_minute(0),
        "review": "other case",
    },
    {
        "review_id": 51,
        "appid": 2,
        "lang": "english",
        "created_at": timestamp_at_minute(0),
        "review": None,
    },
    {
        "review_id": 52,
        "appid": 3,
        "lang": None,
        "created_at": timestamp_at_minute(0),
        "review": "no language",
    },
    {
        "review_id": 53,
        "appid": 97,
        "lang": "english",
        "created_at": timestamp_at_minute(0),
        "review": ' "a",\n\\ ',
    },
]
_LISTINGS = [
    listing(
        1,
        1,
        '{"1": {"name": "second page"}, "20": {"name": "named later"}, "021": {}, "21": {"name": "again"}}',
    ),
    listing(
        2,
        0,
        '{"1": {"name": " One "}, "20": {"name": "\\u00a0"}, "22": {"name": null}, "23": {"name": 5}}',
    ),
    listing(
        3,
        0,
        '{"2": {"name": "Two"}, "2": {"name": "repeat"}, "x": {"name": "x"}, "24": [], "-1": {"name": "n"}}',
    ),
    listing(4, 2, '{"25": {"name": "cut'),
    listing(5, 2, '{"26": {"name": "glued"}}{"27": {"name": "glued"}}'),
    listing(6, 2, '{"28": {"name": "bad status"}}', status=500),
    listing(
        7,
        3,
        json.dumps(
            {
                str(appid): {"name": "n"}
                for appid in (3, 6, 9, 11, 30, 31, 32, 33, 34, 10**18)
            }
        ),
    ),
    listing(8, 4, None, status=None),
]
_RESPONSES = responses(
    (
        1,
        "details",
        10,
        200,
        envelope(
            1,
            price_overview={"initial": "999"},
            genres=[1, {"description": 2}, "x", None],
        ),
    ),
    (1, "details", 11, 500, envelope(1, name="good body, bad status")),
    (
        1,
        "stats",
        10,
        200,
        '{"positive": 10, "negative": null, "price": "5", "tags": {"a": 1, "a": 2, "\\u00e9": 3}}',
    ),
    (
        1,
        "reviews",
        10,
        200,
        json.dumps({"reviews": [{"review": str(n % 3)} for n in range(33)]}),
    ),
    (1, "store", 10, 200, None),
    (
        2,
        "details",
        10,
        200,
        envelope(2, release_date={"coming_soon": True, "date": 2030}, is_free="true"),
    ),
    (2, "stats", 10, 200, "{}"),
    (2, "stats", 5, 200, '{"positive": 1}'),
    (
        2,
        "reviews",
        10,
        200,
        json.dumps({"reviews": [{"review": "x"}] * 31 + [{"review": 1}]}),
    ),
    (2, "store", 10, 429, ""),
    (2, "store", 70, None, None),
    (3, "details", 9, 200, envelope(3)),
    (3, "details", 10, 200, envelope(3)[:-3]),
    (
        6,
        "details",
        10,
        200,
        envelope(
            6, price_overview=[], release_date=[], genres={"description": "x"}, name=7
        ),
    ),
    (6, "stats", 10, 200, '{"positive": 800, "negative": 1}'),
    (9, "details", 0, 200, envelope(9, name="same instant")),
    (11, "details", 30, 200, envelope(11, name="Game 11", is_free=None)),
    (11, "stats", 20, 200, '{"positive": 1}'),
    (22, "details", 10, 200, envelope(22, is_free=True, price_overview={"initial": 5})),
    (22, "Stats", 10, 200, '{"positive": 1}'),
    (22, "reviews", 10, 200, '{"reviews": {"review": "no list"}}'),
    (30, "details", 10, 200, envelope(30, success="true")),
    (31, "details", 10, 200, envelope(30)),
    (31, "stats", 10, 200, '{"positive": 1}'),
    (32, "details", 10, 200, envelope(32, type="dlc")),
    (33, "details", 10, 200, envelope(33) + " trailing"),
    (34, "details", 10, 404, "null"),
    (40, "details", 10, 200, envelope(40, price_overview={"initial": 1.5e3})),
)
_LINES = [
    None,
    " \xa0\t",
    "{oops",
    "[]",
    '{"appid": 1}{"appid": 2}',
    '{"appid": 1},{"appid": 2}',
    '{"appid": 1}]',
    '\N{EM SPACE}{"appid": 0, "store_appid": 7, "name": "x", "price_overview": [], "screenshots": [1, {}, null]} ',
    '{"appid": "5", "store_appid": 1.0}',
    '{"appid": true, "store_appid": 8, "is_free": 1, "price_overview": {"initial": 250}, "screenshots": "abc"}',
    '{"appid": 9, "type": ["game"], "genres": [{"id": 1}, "x", {"description": "RPG"}], "unknown": {"a": 1, "a": 2}}',
]
_SCENARIOS = [
    {},
    {
        "price_usd": 0.0,
        "release_month": 12,
        "play_mode": "Mixed",
        "primary_genre": "RPG",
        "tags": ["Sci-Fi", None],
    },
    {
        "price_usd": NAN,
        "release_month": 13,
        "play_mode": "Co-op",
        "secondary_genres": [None, "rpg", "Free To Play"],
    },
    {
        "price_usd": INFINITY,
        "release_month": 0,
        "play_mode": "mixed",
        "supports_mac": False,
        "n_achievements": 0,
    },
]
_SCORES = [
    *[
        ("tied", 0, "test", None, n, n // 2, p)
        for n, p in enumerate((0.2, 0.5, 0.5, 0.9))
    ],
    *[
        ("tied", 0, "validation", None, n, n % 2, p)
        for n, p in enumerate((0.0, 0.5, 0.65, 0.8, 1.0, 1.0))
    ],
    ("tied", 0, "validation", None, 0, 0, NAN),
    ("tied", 0, "validation", None, 9, None, 0.3),
    ("tied", 0, "validation", None, 10, 2, 0.3),
    ("tied", 0, "Test", None, 11, 1, 0.3),
    *[
        ("one label", 0, split, None, n, 0, 0.1 * n)
        for split in ("test", "validation")
        for n in range(4)
    ],
    *[
        ("tied", c, "cv", f, n, n % 2, (n * (f + 2)) % 5 / 5)
        for c in (0, 1)
        for f in (0, 1)
        for n in range(6)
    ],
    ("tied", 1, "cv", 2, 1, 1, 0.4),
    ("tied", 2, "cv", 0, 1, 1, 0.4),
    ("tied", 2, "cv", None, 2, 0, 0.4),
    ("tied", 2, "cv", 0, 3, 0, 1.5),
]

EDGE_CASE_TABLES = {
    "game_details": _with_duplicates(_DETAILS),
    "game_stats": _with_duplicates(_STATS),
    "store_pages": _with_duplicates(_PAGES),
    "user_reviews": _with_duplicates(_REVIEWS),
    "listing_pages": _with_duplicates(_LISTINGS),
    "responses": _with_duplicates(_RESPONSES),
    "detail_lines": [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(_LINES + _LINES[-1:])
    ],
    "scenarios": [
        {"scenario_id": n, "submitted_at": timestamp_at_minute(n)} | inputs
        for n, inputs in enumerate(_SCENARIOS)
    ],
    "score_log": _with_duplicates(
        [
            dict(
                zip(
                    (
                        "model",
                        "candidate",
                        "split",
                        "fold",
                        "appid",
                        "y_true",
                        "probability",
                    ),
                    score,
                    strict=True,
                )
            )
            | {
                "score_id": n,
                "scored_at": timestamp_at_minute(0),
                "params": f'{{"row": {n}}}',
            }
            for n, score in enumerate(_SCORES)
        ]
    ),
    "stop_words": [{"word": "the"}],
}
