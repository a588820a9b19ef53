"""Test conversation repair against exhaustive search. All chat turns are synthetic."""

import gc
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from launchcast.llm import conversations, viterbi
from launchcast.llm.conversations import repair_conversations, repair_report
from launchcast.llm.corpus import SCHEMAS
from launchcast.llm.turn_edits import EditCosts, TurnEditor
from launchcast.llm.viterbi import Transition, Trellis
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import row_multiset, random_text
from tests.llm.plain_repairs import backward_repair, exhaustive_repair, reference_report

EDITOR = TurnEditor(EditCosts())
ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}


def make_turns(pattern: str) -> list[tuple]:
    texts = [
        "" if code == "-" else f"Turn {n}{'.' * code.islower()}"
        for n, code in enumerate(pattern)
    ]
    return [
        (n, ROLES[code.lower()], text)
        for n, (code, text) in enumerate(zip(pattern, texts, strict=True))
    ]


def decode_pattern(pattern: str) -> tuple[int, str, list]:
    edits = EDITOR.edit(pattern)
    sources = dict(enumerate(make_turns(pattern))) | {None: (None, None, "")}
    messages = [
        (step["role"] or sources[step["source"]][1], sources[step["source"]][2])
        for step in edits["plan"]
    ]
    return edits["cost"], edits["audit"], messages


def random_rows(seed: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    texts = [None, "", " \t\x0b", "Yes.", "Why?\n", "Cut off ", "Odd. ", " ", "é!"]
    return [
        (
            conv_id,
            (
                rng.choice([n * 2, n * 2, n * 2 + 2, n, None])
                if rng.random() < 0.4
                else n * 2
            ),
            (
                rng.choice([*ROLES.values(), "admin", "User", "", None])
                if rng.random() < 0.3
                else ROLES["ua"[n % 2]]
            ),
            rng.choice(texts) if rng.random() < 0.4 else f"Turn {n}.",
        )
        for conv_id, length in enumerate(lengths)
        for n in range(length)
    ]


def reference_reports(rows: list[tuple]) -> Counter:
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append((turn, role or "", text or ""))
    return Counter(
        reference_report(*conversation) for conversation in turns_by_conv_id.items()
    )


def test_short_patterns_match_exhaustive_search():
    patterns = [
        *product("suaxUA-", repeat=3),
        *product("suaxSUAX-", repeat=2),
        *product("sua", repeat=4),
        *"suaX-",
        "",
    ]
    for pattern in map("".join, patterns):
        assert (
            decode_pattern(pattern)
            == exhaustive_repair(make_turns(pattern))
            == backward_repair(make_turns(pattern))
        ), pattern


@settings(deadline=None, max_examples=150)
@given(
    st.one_of(
        st.text("suaxSUAX-", max_size=40),
        st.text("ux", max_size=60),
        st.text("xX", max_size=60),
    )
)
def test_long_patterns_match_backward_repair(pattern):
    assert decode_pattern(pattern) == backward_repair(make_turns(pattern))


def test_breaks_ties_on_first_edit():
    assert EDITOR.edit("x" * 50_001)["audit"] == "D" + "R" * 50_000
    assert EDITOR.edit("x" * 50_000)["audit"] == "R" * 50_000


def test_trellis_emits_and_frees_steps_when_survivor_paths_merge():
    rng = random.Random(0)
    trellis = Trellis(0)
    n_emitted = 0
    for n_read in range(1, 5001):
        stage = [
            [Transition(target, rng.randrange(9), target) for target in range(3)]
            for _ in range(3)
        ]
        n_emitted += len(trellis.advance(stage))
        assert n_read - n_emitted < 30
    gc.collect()
    assert sum(type(obj) is viterbi._Node for obj in gc.get_objects()) < 90


@pytest.mark.usefixtures("both_join_paths")
def test_reports_match_reference_for_split_and_unsplit_conversations(
    spark, monkeypatch
):
    monkeypatch.setattr(conversations, "PART_BYTES", 7 * conversations.TURN_BYTES)
    rows = random_rows(0, [1, 2, 3, 4, 5, 6] * 20 + [7, 8, 15, 40, 300])
    rows += [(-1, *turn) for turn in make_turns("x" * 101)] + [
        (-2, 3, "user", "Again.")
    ] * 50
    rows += [(None, *turn) for turn in make_turns("sua-aUua-ua")] + [
        (-3, 0, "user", random_text(0, 100_000))
    ]
    conflicting_cols = [
        lit("x").alias(name)
        for name in ("key", "part", "turns", "pattern", "cost", "audit", "end", "copy")
    ]
    turns_df = (
        create_local_df(spark, rows, SCHEMAS["conversations"])
        .repartition(3)
        .select("*", *conflicting_cols)
    )

    repaired_df = repair_conversations(turns_df)
    assert row_multiset(repair_report(repaired_df)) == reference_reports(rows)
    assert repaired_df.filter("conv_id = -1").count() == 15


def test_returns_repaired_messages_and_supports_custom_costs(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Anyone?"),
        (1, 4, "assistant", "Yes"),
    ]
    turns_df = create_local_df(spark, rows, SCHEMAS["conversations"])
    [default], [custom] = (
        repair_conversations(turns_df, costs).collect()
        for costs in (EditCosts(), EditCosts(insert=9))
    )
    assert default.messages == [
        ("user", "Hi."),
        ("assistant", ""),
        ("user", "Anyone?"),
        ("assistant", "Yes"),
    ]
    assert (
        default.audit,
        default.cost,
        default.gaps,
        default.illegal,
        default.is_whole,
    ) == ("KIKK", 3, 2, 1, True)
    assert (custom.audit, custom.messages) == (
        "DKK",
        [("user", "Anyone?"), ("assistant", "Yes")],
    )


def test_report_includes_expected_conversations_without_turns(spark):
    repaired_df = repair_conversations(
        create_local_df(spark, [], SCHEMAS["conversations"])
    )
    assert repair_report(repaired_df).isEmpty()
    expected_ids_df = create_local_df(spark, [(5,), (5,), (None,)], "conv_id bigint")
    assert row_multiset(repair_report(repaired_df, expected_ids_df)) == Counter(
        [reference_report(5, []), reference_report(None, [])]
    )
