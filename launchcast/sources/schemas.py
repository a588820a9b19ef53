"""Schemas for the input tables and the records in raw feed files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()
_TEXTS = ArrayType(StringType())


def _struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


FETCH_METADATA = _struct(fetch_id=_LONG, fetched_at=_TIME)

DETAILS_RECORD = _struct(
    appid=_LONG,
    store_appid=_LONG,
    name=_TEXT,
    type=_TEXT,
    is_free=_FLAG,
    price_overview=_struct(initial=_DOUBLE),
    required_age=_TEXT,
    supported_languages=_TEXT,
    platforms=_struct(windows=_FLAG, mac=_FLAG, linux=_FLAG),
    genres=ArrayType(_struct(description=_TEXT)),
    categories=ArrayType(_struct(description=_TEXT)),
    metacritic=_struct(score=_TEXT),
    achievements=_struct(total=_TEXT),
    recommendations=_struct(total=_TEXT),
    screenshots=_TEXTS,
    movies=_TEXTS,
    dlc=_TEXTS,
    release_date=_struct(coming_soon=_FLAG, date=_TEXT),
    developers=_TEXTS,
    publishers=_TEXTS,
    short_description=_TEXT,
    detailed_description=_TEXT,
)

# The store returns these details fields as either numbers or strings, so they stay strings until cleaning.
DETAILS_NUMERIC_STRING_FIELDS = ("required_age", "score", "total")

STATS_RECORD = _struct(
    appid=_LONG,
    developer=_TEXT,
    publisher=_TEXT,
    positive=_TEXT,
    negative=_TEXT,
    userscore=_TEXT,
    owners=_TEXT,
    average_forever=_TEXT,
    average_2weeks=_TEXT,
    median_forever=_TEXT,
    median_2weeks=_TEXT,
    price=_TEXT,
    initialprice=_TEXT,
    ccu=_TEXT,
    tags=_TEXT,
)

PAGE_RECORD = _struct(
    appid=_LONG, description=_TEXT, user_tags=_TEXTS, n_screenshots=_LONG
)
REVIEWS_RECORD = _struct(appid=_LONG, reviews=_TEXTS)
LISTED_GAME = _struct(appid=_LONG, name=_TEXT)

TABLES = {
    "game_details": _struct(FETCH_METADATA, DETAILS_RECORD),
    "game_stats": _struct(FETCH_METADATA, STATS_RECORD),
    "store_pages": _struct(FETCH_METADATA, PAGE_RECORD),
    "user_reviews": _struct(
        review_id=_LONG, appid=_LONG, lang=_TEXT, created_at=_TIME, review=_TEXT
    ),
    "listing_pages": _struct(FETCH_METADATA, page=_LONG, status=_INT, body=_TEXT),
    "responses": _struct(
        FETCH_METADATA, appid=_LONG, feed=_TEXT, status=_INT, body=_TEXT
    ),
    "detail_lines": _struct(line_no=_LONG, line=_TEXT),
    "scenarios": _struct(
        scenario_id=_LONG,
        submitted_at=_TIME,
        price_usd=_DOUBLE,
        n_supported_languages=_INT,
        n_achievements=_INT,
        release_month=_INT,
        supports_windows=_FLAG,
        supports_mac=_FLAG,
        supports_linux=_FLAG,
        primary_genre=_TEXT,
        secondary_genres=_TEXTS,
        play_mode=_TEXT,
        tags=_TEXTS,
    ),
    "score_log": _struct(
        score_id=_LONG,
        scored_at=_TIME,
        model=_TEXT,
        candidate=_INT,
        params=_TEXT,
        split=_TEXT,
        fold=_INT,
        appid=_LONG,
        y_true=_INT,
        probability=_DOUBLE,
    ),
    "stop_words": _struct(word=_TEXT),
}
