"""Parse a crawl's saved listing pages and HTTP responses into the game list and raw feed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    forall,
    from_json,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from launchcast.functions import arrays, numbers, text
from launchcast.functions.columns import evaluate_once
from launchcast.functions.json_values import (
    cast_variant_fields,
    elements,
    get_nested_field,
    members,
    scalar,
)
from launchcast.operators.cleaning import PRODUCT_TYPE, resolve_product_id
from launchcast.operators.records import (
    current_records,
    first_per_key,
    parse_valid_json_objects,
    filter_to_games,
    with_json_object,
)
from launchcast.operators.reviews import REVIEWS_PER_GAME
from launchcast.sources.schemas import (
    DETAILS_NUMERIC_STRING_FIELDS,
    DETAILS_RECORD,
    STATS_RECORD,
)

DETAILS, STATS, STORE, REVIEWS = FEEDS = ("details", "stats", "store", "reviews")
HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def fetch_succeeded() -> Column:
    """Check whether a fetch returned HTTP 200. A timeout (null status) counts as a failure."""
    return col("status").eqNullSafe(HTTP_OK)


def get_listed_games(pages: DataFrame) -> DataFrame:
    """Return ``appid``, ``name`` and ``page`` from each game's first listing, dropping it if that name is blank."""
    # Parsing as a map preserves key order and duplicate keys, which determine the first listing within a page.
    entries = posexplode(from_json("body", "map<string,variant>")).alias(
        "position", "key", "entry"
    )
    name = get_nested_field(col("entry"), "name")
    listings = (
        parse_valid_json_objects(
            pages.filter(fetch_succeeded()), "listing", col("body")
        )
        .select("page", "fetch_id", entries)
        .filter(
            col("key").rlike(r"\A[0-9]{1,18}\z") & members(col("entry")).isNotNull()
        )
        .withColumn("appid", col("key").try_cast("long"))
        .withColumn("name", when(name.isNull(), "").otherwise(scalar(name, "string")))
    )
    first_listings = first_per_key(
        listings, ["appid"], ["page", "fetch_id", "position"]
    )
    return first_listings.filter(
        col("name").isNull() | ~text.is_blank(col("name"))
    ).select("appid", "name", "page")


def get_successful_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Return the successful responses for a feed."""
    return responses.filter((col("feed") == feed) & fetch_succeeded()).select(
        "appid", "fetched_at", "fetch_id", "body"
    )


def get_latest_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Return each game's latest successful response for a feed, even if its body is invalid."""
    return current_records(get_successful_responses(responses, feed))


def get_latest_responses_for_games(
    games: DataFrame, responses: DataFrame, feed: str
) -> DataFrame:
    """Filter :func:`get_latest_responses` to ``games``, which must be unique by ``appid``."""
    return filter_to_games(get_latest_responses(responses, feed), games)


def with_game_payload(details_responses: DataFrame) -> DataFrame:
    """Add ``payload``: the data for the requested id if the envelope reports success and type ``game``, else null."""
    envelope = col("envelope")
    requested_id = col("appid")
    is_accepted = scalar(
        get_nested_field(envelope, requested_id, "success"), "boolean"
    ) & (
        scalar(get_nested_field(envelope, requested_id, "data", "type"), "string")
        == PRODUCT_TYPE
    )
    return (
        with_json_object(details_responses, "envelope", col("body"))
        .withColumn(
            "payload",
            when(is_accepted, get_nested_field(envelope, requested_id, "data")),
        )
        .drop("envelope", "body")
    )


def get_accepted_payloads(responses: DataFrame) -> DataFrame:
    """Return ``appid``, fetch metadata and ``payload`` for each game whose latest details response is accepted."""
    return with_game_payload(get_latest_responses(responses, DETAILS)).filter(
        col("payload").isNotNull()
    )


def build_details_records(payloads: DataFrame) -> DataFrame:
    """Convert payloads to the stored details feed schema, keyed by the requested id."""
    return payloads.select(
        "fetch_id", "fetched_at", "appid", *_payload_fields(DETAILS_RECORD.names[1:])
    )


def build_details_overview(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the name, price, release status and genres from each payload, followed by ``passthrough_cols``."""
    fields = _payload_fields(
        ["name", "is_free", "price_overview", "release_date", "genres"]
    )
    return payloads.select("appid", "fetched_at", *fields, *passthrough_cols).select(
        "appid",
        "fetched_at",
        "name",
        coalesce("is_free", lit(False)).alias("is_free"),
        numbers.list_price(col("is_free"), col("price_overview.initial")).alias(
            "price_usd"
        ),
        coalesce("release_date.coming_soon", lit(False)).alias("coming_soon"),
        col("release_date.date").alias("release_text"),
        arrays.extract_field(col("genres"), "description").alias("genres"),
        *passthrough_cols,
    )


def payloads_to_json_lines(payloads: DataFrame) -> DataFrame:
    """Serialise each payload, including unknown fields, as a JSON line with ``appid`` set to the requested id."""
    other_fields = map_filter(members(col("payload")), lambda name, _: name != "appid")
    appid_field = create_map(lit("appid"), col("appid").cast("variant"))
    return payloads.select(to_json(map_concat(appid_field, other_fields)).alias("line"))


def parse_detail_lines(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with an ``outcome`` and the parsed fields of a details record.

    The outcome is ``blank``, ``malformed``, ``no_id`` or ``kept``; fields are populated only for ``kept`` lines. A field
    of the wrong type becomes null without invalidating the record.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    record = col("record")
    appid = resolve_product_id(
        *(
            scalar(get_nested_field(record, name), "bigint")
            for name in ("appid", "store_appid")
        )
    )
    outcome = (
        when(col("line").isNull() | text.is_blank(col("line")), "blank")
        .when(record.isNull(), "malformed")
        .when(appid.isNull(), "no_id")
        .otherwise("kept")
    )
    return (
        with_json_object(lines, "record", text.trim_white_space(col("line")))
        .withColumns(
            {
                "outcome": outcome,
                "appid": appid,
                "payload": when(appid.isNotNull(), record),
            }
        )
        .select(
            *passthrough_cols,
            "outcome",
            "appid",
            *_payload_fields(DETAILS_RECORD.names[1:]),
        )
    )


def build_stats_records(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Convert the stats responses for ``games`` to the stored feed schema and add a tag count."""
    record = col("record")
    return (
        parse_valid_json_objects(
            get_latest_responses_for_games(games, responses, STATS),
            "record",
            col("body"),
        )
        .filter(size(members(record)) > 0)
        .select(
            "fetch_id",
            "fetched_at",
            "appid",
            *[
                get_nested_field(record, name).try_cast("string").alias(name)
                for name in STATS_RECORD.names[1:]
            ],
            arrays.size_or_zero(members(get_nested_field(record, "tags"))).alias(
                "n_tags"
            ),
        )
    )


def build_review_records(
    responses: DataFrame, games: DataFrame, limit: int = REVIEWS_PER_GAME
) -> DataFrame:
    """Return the first ``limit`` review texts per game, or ``[]`` for a failed fetch or a malformed response."""
    review_texts = transform(
        elements(get_nested_field(col("reply"), "reviews")),
        lambda entry: scalar(get_nested_field(entry, "review"), "string"),
    )
    valid_reviews = evaluate_once(
        review_texts,
        lambda texts: when(forall(texts, isnotnull), F.slice(texts, 1, limit)),
    )
    parsed = with_json_object(
        get_latest_responses(responses, REVIEWS), "reply", col("body")
    )
    return (
        games.select("appid")
        .join(parsed.select("appid", valid_reviews.alias("reviews")), "appid", "left")
        .withColumn("reviews", arrays.null_to_empty_array(col("reviews")))
    )


def count_failed_fetches(listing_pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Count failed fetches for the listing and each feed, omitting those with no failures."""
    fetches = listing_pages.select(
        lit("listing").alias("feed"), "fetch_id", "status"
    ).unionByName(
        responses.filter(col("feed").isin(*FEEDS)).select("feed", "fetch_id", "status")
    )
    return (
        fetches.filter(~fetch_succeeded())
        .groupBy("feed")
        .agg(count_distinct("fetch_id").alias("n_failed"))
    )


def get_pending_fetches(games: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the fetches a resumed crawl still needs for ``games``, with a summary of previous attempts.

    Details are fetched first. The other three feeds are required only once a game's details are accepted; a game with
    rejected details needs no further fetches.
    """
    last_attempt = F.max(struct("fetched_at", "fetch_id", "status"))
    attempts = (
        responses.select("appid", "feed", "fetch_id", "fetched_at", "status")
        .distinct()
        .groupBy("appid", "feed")
        .agg(
            count("*").alias("n_attempts"),
            bool_or(fetch_succeeded()).alias("answered"),
            last_attempt.alias("last"),
        )
    )
    accepted = get_accepted_payloads(responses).select(
        "appid", lit([STATS, STORE, REVIEWS]).alias("feeds")
    )
    required_fetches = games.join(accepted, "appid", "left").select(
        "appid", explode(coalesce("feeds", lit([DETAILS]))).alias("feed")
    )
    return (
        required_fetches.join(attempts, ["appid", "feed"], "left")
        .filter(~col("answered").eqNullSafe(True))
        .select(
            "appid",
            "feed",
            numbers.null_to_zero(col("n_attempts")).alias("n_attempts"),
            col("last.status").alias("last_status"),
            col("last.fetched_at").alias("last_fetched_at"),
        )
    )


def _payload_fields(names: list[str]) -> list[Column]:
    schema = StructType([DETAILS_RECORD[name] for name in names])
    return cast_variant_fields(col("payload"), schema, DETAILS_NUMERIC_STRING_FIELDS)
