"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import ast
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, length, lit, struct, unix_seconds

from launchcast.functions import arrays, dates, labels, numbers, text
from launchcast.functions.vote_maps import parse_vote_map
from tests.support import evaluate_column_function, timestamp_at_minute, settings


def assert_column_results(spark, function, cases, data_type="string"):
    values = [value for value, _ in cases]
    assert list(
        zip(
            values,
            evaluate_column_function(spark, function, values, data_type),
            strict=True,
        )
    ) == list(cases)


def test_parse_number_accepts_only_decimal_literals(spark):
    valid_cases = [
        (" 16 ", 16.0),
        ("17.9", 17.9),
        (".5", 0.5),
        ("5.", 5.0),
        ("+2.5E3", 2500.0),
        ("-1e-2", -0.01),
    ]
    invalid_inputs = [
        "17+",
        "1,204",
        "1d",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e15",
        "1e999",
        "1\n",
        "\t1",
        "１",
        ".",
        "",
        None,
    ]
    assert_column_results(
        spark,
        numbers.parse_number,
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_counts_are_truncated_toward_zero(spark):
    assert_column_results(
        spark,
        numbers.parse_count,
        [("17.9", 17), ("-17.9", -17), ("999999999999999", 10**15 - 1), ("17+", None)],
    )


def test_parse_range_requires_two_valid_integers(spark):
    null_range = (None, None, 0.0)
    cases = [
        ("2,000,000 .. 5,000,000", (2_000_000, 5_000_000, 3_500_000.0)),
        ("about 9 to\n2 (2025)", (9, 2, 5.5)),
        ("9" * 18 + "-" + "9" * 18, (10**18 - 1, 10**18 - 1, 1e18)),
        *[
            (value, null_range)
            for value in ("500", ", .. 5", "1" * 19 + " .. 5", "unknown", "", None)
        ],
    ]
    assert_column_results(
        spark, lambda value: struct(*numbers.parse_range(value)), cases
    )


def test_text_flags(spark):
    cases = [
        (" YES\t", 1),
        ("1", 1),
        ("True", 1),
        ("1.0", 0),
        ("yes please", 0),
        ("", 0),
        (None, 0),
    ]
    assert_column_results(spark, numbers.text_flag, cases)


def test_percent_rounds_exact_ties_to_even(spark):
    cases = [(1, 0.0), (3, 0.2), (5, 0.2), (7, 0.4), (23, 1.2), (2000, 100.0)]
    assert_column_results(
        spark,
        lambda numerator: numbers.percent(numerator, lit(2000), 1),
        cases,
        "bigint",
    )


def test_format_fixed_point(spark):
    cases = [
        (0.85, "0.850"),
        (0.0, "0.000"),
        (0.99951, "1.000"),
        (1e-9, "0.000"),
        (None, None),
    ]
    assert_column_results(
        spark, lambda value: numbers.format_fixed_point(value, 3), cases, "double"
    )


def test_strip_markup_replaces_tags_with_single_spaces(spark):
    cases = [
        ("<p>a&amp;b</p> c", "a&amp;b c"),
        ("a<b\n>  c ", "a c"),
        ("a <> b", "a <> b"),
        ("1 < 2 <i>x", "1 x"),
        ("x> a<b", "x> a<b"),
        (None, ""),
    ]
    assert_column_results(spark, text.strip_markup, cases)


def test_strip_markup_avoids_quadratic_time_on_unclosed_tags(spark):
    assert evaluate_column_function(
        spark, lambda value: length(text.strip_markup(value)), ["<" * 2_000_000]
    ) == [2_000_000]


def test_word_count_splits_on_any_whitespace(spark):
    rng = random.Random(1)
    alphabet = "aab  \t\n\v\f\r\x85\xa0\N{IDEOGRAPHIC SPACE}\xe9"
    inputs = [
        "".join(rng.choices(alphabet[:alphabet_size], k=12))
        for alphabet_size in [*range(4, 15)] * 30
    ]
    assert_column_results(
        spark,
        text.word_count,
        [(value, len(value.split())) for value in inputs]
        + [(None, 0), ("", 0), (" ", 0)],
    )


def test_language_list_strips_footnote(spark):
    languages_html = "English<strong>*</strong>, French, <br><strong>*</strong>Languages with full audio support"
    cases = [
        (languages_html, ["English", "French"]),
        ("a b , a b,,c", ["a b", "a b", "c"]),
        (" ", []),
        (None, []),
    ]
    assert_column_results(spark, text.language_list, cases)


def test_letter_words_uses_full_unicode_lowercase_mapping(spark):
    cases = [
        ("Café 2: Go!", ["caf", "go"]),
        ("SİMPLE a1b", ["si", "mple"]),
        ("o\N{KELVIN SIGN}", ["ok"]),
    ]
    assert_column_results(spark, text.letter_words, cases)


def test_slugs(spark):
    assert_column_results(
        spark,
        text.slug,
        [
            ("Sci-fi", "sci_fi"),
            ("Point & Click", "point_&_click"),
            ("2.5D, a/b", "25d_a_b"),
        ],
    )


def test_duplicate_names_get_first_unused_suffix(spark):
    cases = [
        (["a", "a_2", "a", "a_3", "a"], ["a", "a_2", "a_3", "a_3_2", "a_4"]),
        ([], []),
    ]
    assert_column_results(spark, arrays.make_unique, cases, "array<string>")


def test_null_arrays_are_treated_as_empty_with_ansi_mode_disabled(spark):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_column_results(
            spark, arrays.size_or_zero, [(None, 0), ([None], 1)], "array<string>"
        )
        assert_column_results(
            spark,
            arrays.mean_length,
            [(None, 0.0), ([], 0.0), (["\U0001f3ae", "ab"], 1.5)],
            "array<string>",
        )


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION"])
def test_parse_release_date(spark, policy):
    equivalent_dates = [
        "Mar 4, 2019",
        "4 Mar, 2019",
        "04 MARCH, 2019",
        " march 04, 2019 ",
        "2019-03-04",
    ]
    invalid_dates = [
        "Feb 30, 2020",
        "Sept 4, 2019",
        "Mar 4 2019",
        "2019-3-4",
        "Q3 2026",
        "1677",
        "2262",
        "20189",
        "",
        None,
    ]
    cases = [(value, date(2019, 3, 4)) for value in equivalent_dates] + [
        (value, None) for value in invalid_dates
    ]
    cases += [
        (value, None)
        for value in (
            "Mar 4, 2019 or later",
            "4 Mar, 20199",
            "Mar 2019-03-04",
            "Marc 2019",
        )
    ]
    cases += [
        ("May 2019", date(2019, 5, 1)),
        ("1678", date(1678, 1, 1)),
        ("29 Feb, 2020", date(2020, 2, 29)),
    ]
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_column_results(
            spark,
            dates.parse_release_date,
            [*cases, ("2019-13-01", None), ("0 Mar, 2019", None), ("2019\n", None)],
        )


def test_weeks_start_on_monday(spark):
    cases = [
        (date(2016, 2, 9), [2016, 2, 1, 1]),
        (date(2019, 3, 4), [2019, 3, 1, 0]),
        (None, [None] * 4),
    ]
    assert_column_results(
        spark,
        lambda date_col: array(*dates.calendar_parts(date_col).values()),
        cases,
        "date",
    )


def test_truncate_to_utc_hour_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        cases = [
            (timestamp_at_minute(119), timestamp_at_minute(60).timestamp()),
            (timestamp_at_minute(120), timestamp_at_minute(120).timestamp()),
        ]
        assert_column_results(
            spark,
            lambda timestamp_col: unix_seconds(
                dates.truncate_to_utc_hour(timestamp_col)
            ),
            cases,
            "timestamp",
        )


def test_success_requires_minimum_positive_ratio_and_review_count(spark):
    cases = [
        ([400, 100], 1),
        ([399, 101], 0),
        ([499, 0], 0),
        ([0, 0], None),
        ([1, -3], 0),
        ([81777, 8661], 1),
    ]
    assert_column_results(
        spark,
        lambda counts: labels.review_label_columns(counts[0], counts[1])[
            "is_successful"
        ],
        cases,
        "array<bigint>",
    )


def test_verdict_thresholds_are_inclusive(spark):
    assert_column_results(
        spark,
        labels.verdict,
        [(0.80, "greenlight"), (0.65, "review"), (0.6499, "reconsider")],
        "double",
    )


def test_parse_vote_map_returns_empty_map_for_invalid_input(spark):
    malformed_inputs = [
        "[]",
        "{bad",
        "{'a': 1",
        "{'a': 1,",
        "{'a': 1}{'b': 2}",
        "{'a': 1 'b': 2}",
        "{,}",
        "{}",
        "",
        None,
    ]
    wrong_type_inputs = [
        "{'a': 1, 'b': None}",
        "{'a': '1.5'}",
        "{'a': [1]}",
        "{'a': true}",
        "{a: 1}",
        "{1: 1}",
    ]
    assert_column_results(
        spark,
        parse_vote_map,
        [(value, {}) for value in malformed_inputs + wrong_type_inputs],
    )


def test_parse_vote_map_matches_literal_eval(spark):
    rng = random.Random(2)

    def generate_entry() -> str:
        key = "".join(
            rng.choices(
                "aab'\"\\,: {}\n\x01\xe9\N{EM SPACE}\N{VIDEO GAME}", k=rng.randint(0, 3)
            )
        )
        [value] = rng.choices(
            ["3", "12", "-2", "1.5", "-1.5", "2e2", "'3'", '"4"'],
            [9, 9, 1, 1, 1, 1, 1, 1],
        )
        return f"{rng.choice([repr, ascii])(key)}: {value}"

    def generate_dict_literal() -> str:
        return "{" + ", ".join(generate_entry() for _ in range(4)) + "}"

    literals = [generate_dict_literal() for _ in range(300)] + [
        "{'a': 1, 'b': 2, 'a': 3}",
        r" { '\101\t' :1 , } ",
    ]
    assert_column_results(
        spark,
        parse_vote_map,
        [
            (
                literal,
                {key: int(value) for key, value in ast.literal_eval(literal).items()},
            )
            for literal in literals
        ],
    )


def test_votes_are_truncated_exactly_and_null_on_int64_overflow(spark):
    boundary_cases = {
        str(n): n if -(2**63) <= n < 2**63 else None
        for n in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)
    }
    cases = (
        boundary_cases
        | {f"{literal}.9": n for literal, n in boundary_cases.items()}
        | {f"'{literal}'": n for literal, n in boundary_cases.items()}
    )
    cases |= {
        "9007199254740993.5": 2**53 + 1,
        "0." + "9" * 50: 0,
        "-.5": 0,
        "0.00125e3": 1,
        "1250E-2": 12,
        "5.": 5,
    }
    cases |= {
        "9.2e18": 92 * 10**17,
        "1e19": None,
        "1e" + "9" * 400: None,
        "1e-" + "9" * 400: 0,
        "0e99": 0,
    }
    assert_column_results(
        spark,
        parse_vote_map,
        [
            (f"{{'a': {literal}, 'b': 1}}", {"a": n, "b": 1})
            for literal, n in cases.items()
        ],
    )


def test_parse_vote_map_does_not_truncate_large_input(spark):
    literals = [
        "{" + ", ".join(f"'t{n % 30_000}': {n}{suffix}" for n in range(40_000)) + "}"
        for suffix in ("", ".5")
    ]
    for votes in evaluate_column_function(spark, parse_vote_map, literals):
        assert (len(votes), votes["t0"]) == (30_000, 30_000)
