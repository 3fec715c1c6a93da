"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

import re
from collections import defaultdict
from dataclasses import astuple
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from subledger.llm.conversations import (
    EditCosts,
    repair_conversations,
    repair_report,
    repaired_turns,
)
from subledger.llm.conversations.edits import FINISHED, START, find_min_cost_scripts
from tests.llm.brute_force import repair_conversation
from tests.llm.builders import rows_of

# Insertions are cheap enough here to appear in optimal repairs.
LOW_INSERT_COSTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def make_conversations_df(spark, rows: list[tuple]):
    schema = "conv_id long, turn long, role string, text string, part string, entry string, conversation string"
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], schema)


def collect_reports(df) -> dict:
    return {row["conv_id"]: tuple(row.values())[1:] for row in rows_of(df)}


def enumerate_edit_scripts(rows: list[tuple], costs: EditCosts):
    """Yield (cost, opcodes) for each edit script that gives a valid role order with at most two consecutive inserts."""
    inserts = [
        ("I" * len(roles), costs.insert * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    step_options = [inserts]
    for role_code, defect in rows:
        penalty = costs.truncated * (defect == "truncated")
        keep_or_rerole = [
            ("K", penalty, role_code),
            *(("R", costs.rerole + penalty, role) for role in "ua"),
        ]
        step_options += [
            [("D", costs.delete, ""), *keep_or_rerole * (defect != "blank")],
            inserts,
        ]
    for script in product(*step_options):
        opcodes, edit_costs, role_codes = zip(*script)
        if re.fullmatch("(s?(ua)+)?", "".join(role_codes)):
            yield sum(edit_costs), "".join(opcodes)


@given(
    st.lists(
        st.tuples(
            st.sampled_from("suat"), st.sampled_from([None, "blank", "truncated"])
        ),
        max_size=2,
    ),
    st.builds(
        EditCosts,
        st.integers(0, 4),
        st.integers(0, 6),
        st.integers(1, 4),
        st.integers(0, 4),
    ),
)
def test_min_cost_script_matches_exhaustive_search(rows, costs):
    assert find_min_cost_scripts(rows, FINISHED, costs)[START] == min(
        enumerate_edit_scripts(rows, costs)
    )


def test_repair_report_matches_hand_computed_values(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?\n"),
        (1, 4, "user", "Hello!"),
    ]
    rows += [
        (2, 0, "user", "A."),
        (2, 1, "user", "B."),
        (2, 2, "assistant", "C."),
        (2, 2, "assistant", "C."),
    ]
    rows += [(3, None, "user", " "), (3, 0, "user", "So"), (3, 1, "assistant", "Yes.")]
    expected_ids_df = spark.createDataFrame([(3,), (4,), (4,)], "conv_id long")
    actual = collect_reports(
        repair_report(
            repair_conversations(make_conversations_df(spark, rows)), expected_ids_df
        )
    )
    assert actual == {
        1: (
            2,
            0,
            0,
            0,
            1,
            1,
            "KKR",
            sha256(b"system:Be brief.\nuser:Hi?\n\nassistant:Hello!").hexdigest(),
        ),
        2: (0, 0, 1, 0, 2, 4, "DKKD", sha256(b"user:B.\nassistant:C.").hexdigest()),
        3: (0, 1, 0, 1, 1, 6, "DDD", sha256().hexdigest()),
        4: (0, 0, 0, 0, 0, 0, "", sha256().hexdigest()),
    }


@pytest.mark.parametrize(
    ("costs", "part_rows"),
    [
        (EditCosts(), 1000),
        (EditCosts(), 7),
        (LOW_INSERT_COSTS, 1000),
        (LOW_INSERT_COSTS, 2),
    ],
)
def test_random_conversations_match_brute_force_with_and_without_splitting(
    spark, random, costs, part_rows
):
    def make_row(conv_id: int | None, size: int) -> tuple:
        turn = random.choice([None, *range(-2, size)])
        role = random.choice(
            ["user", "assistant"] * 5 + ["system", "tool", "User", "agent", "", None]
        )
        typical_texts = [f"{n}{'.!? x'[n % 5]} " for n in range(size + 20)]
        text = random.choice(
            [None, "", "\t\x0b", "\xa0", "é" * 100_000 + "?", *typical_texts]
        )
        return conv_id, turn, role, text

    sizes = {None: 9, -1: 300} | {
        conv_id: random.randint(1, 9) for conv_id in range(120)
    }
    rows = [
        make_row(conv_id, size) for conv_id, size in sizes.items() for _ in range(size)
    ]
    rows += [(-1, 5, "user", "Again.")] * 40
    rows_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: repair_conversation(conv_rows, *astuple(costs))
        for conv_id, conv_rows in rows_by_conv.items()
    }

    parts_df = repair_conversations(
        make_conversations_df(spark, rows), costs, part_rows
    )
    assert collect_reports(repair_report(parts_df)) == {
        conv_id: report for conv_id, (report, _) in expected.items()
    }
    repaired = defaultdict(list)
    for turn in rows_of(repaired_turns(parts_df), "part", "place"):
        repaired[turn["conv_id"]].append((turn["role"], turn["text"]))
    assert repaired == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    assert (
        parts_df.selectExpr("max(length(replace(audit, 'I')))").first()[0] <= part_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        repair_report(repair_conversations(make_conversations_df(spark, []))).collect()
        == []
    )
