"""Repair every conversation in a table, regardless of length.

Long conversations are split into parts that are processed in parallel. Each part computes its minimum-cost script for
every pair of states, the same search over these few candidates picks the boundary states, and each part then applies its
script. For a given pair of states no script is a prefix of another, so the result matches that of an unsplit search.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.conversations.edits import (
    FINISHED,
    START,
    STATES,
    EditCosts,
    TurnShape,
    apply_script,
    find_min_cost_scripts,
)
from subledger.llm.support.slices import map_sorted_groups
from subledger.llm.support.staging import (
    with_join_hint,
    staged,
    checkpoint_with_metrics,
)
from subledger.llm.support.text import WHITE_SPACE, sanitize_text

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
MAX_COUNT = 2**63 - 1

_SENTENCE_TERMINATORS = ".!?"
_LEGAL_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEY = ["conversation", "part"]
_SUMMARY_SCHEMA = (
    f"part long, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, audit string, "
    "turns array<struct<turn: long, role: string, text: string>>, outer_turns array<long>, outer_initials array<string>"
)


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 1000
) -> DataFrame:
    """Detect faults in each `conv_id` and apply the minimum-cost edits that make its roles match `(s?(ua)+)?`.

    Rows are ordered by `turn` (nulls first), then by `role` and `text`. Roles are identified by their first character.
    A row gets the first fault that applies: blank if it has only whitespace, duplicate if the same role and text appeared
    earlier, or truncated if it does not end in `.`, `!` or `?`. Blank and duplicate rows are deleted. Other rows are
    kept, deleted, or reassigned to the user or assistant role, and empty turns may be inserted. Ties between equal-cost
    scripts are broken in ASCII order.

    Returns one row per `conv_id` and `part` of up to `part_rows` input rows, with its repaired `turns`, its `audit` and
    its counts. Pass the result to `repaired_turns` or `repair_report`, whose results do not depend on `part_rows`.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Repeated rows count
    as duplicates. Extra columns are ignored, and empty input returns no rows.
    """
    if part_rows < 1:
        raise ValueError("part_rows must be at least 1")
    # Wrap the join key in a struct to make joins null-safe.
    conversation_key = F.struct("conv_id").alias("conversation")
    schema = f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, {_SUMMARY_SCHEMA}"
    turns_df = turns_df.select(
        conversation_key,
        F.col("turn").cast("long"),
        sanitize_text("role"),
        sanitize_text("text"),
    )
    long_conversations_df, n_bytes = checkpoint_with_metrics(
        turns_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > part_rows)
        .select("conversation"),
        "sum(64 + length(string(conversation)))",
    )
    repair = partial(_repair_part, costs)
    long_conversations_df = with_join_hint(long_conversations_df, n_bytes)
    unsplit_df = (
        turns_df.join(long_conversations_df, "conversation", "left_anti")
        if n_bytes
        else turns_df
    )
    whole_df = map_sorted_groups(
        unsplit_df, ["conversation"], _SORT_COLUMNS, repair, schema
    ).withColumn("is_whole", F.lit(True))
    if not n_bytes:
        return whole_df
    split_df = _split_into_parts(
        turns_df.join(long_conversations_df, "conversation", "left_semi"), part_rows
    )
    parts_df = map_sorted_groups(
        split_df.join(_resolve_boundary_states(split_df, costs), _PART_KEY),
        _PART_KEY,
        ["place"],
        repair,
        schema,
    )
    return whole_df.unionByName(parts_df.withColumn("is_whole", F.lit(False)))


def repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with `part` and `place` defining the order. Inserted rows have a null `turn`."""
    return (
        parts_df.select("conv_id", "part", F.posexplode("turns").alias("place", "row"))
        .select("*", "row.*")
        .drop("row")
    )


def count_gaps(turns: Iterable[int]) -> int:
    """Count the turn numbers missing from an ascending sequence."""
    return sum(max(later - earlier - 1, 0) for earlier, later in pairwise(turns))


def count_illegal_transitions(initials: Iterable[str]) -> int:
    """Count the adjacent role pairs that are not legal transitions."""
    return sum(pair not in _LEGAL_ROLE_TRANSITIONS for pair in pairwise(initials))


def _split_into_parts(turns_df: DataFrame, part_rows: int) -> DataFrame:
    """Add `place`, `part` and `is_repeat` columns. Range partitioning distributes even identical rows."""
    sort_columns = ["conversation", *_SORT_COLUMNS, "place"]
    numbered_df = staged(turns_df.withColumn("place", F.monotonically_increasing_id()))
    sorted_df = numbered_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    indexed_df = staged(sorted_df.withColumn("place", F.monotonically_increasing_id()))
    first_occurrences_df = indexed_df.groupBy(
        "conversation", "role", F.sha2("text", 256)
    ).agg(F.min("place").alias("place"))
    joined_df = indexed_df.join(
        first_occurrences_df.selectExpr("place", "true AS is_first"), "place", "left"
    )
    derived_columns = (
        "is_first IS NULL AS is_repeat",
        f"place div {part_rows} AS part",
    )
    return staged(joined_df.selectExpr("* EXCEPT (is_first)", *derived_columns))


def _resolve_boundary_states(split_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each part's start (`entry`) and end (`goal`) state in the whole conversation's minimum-cost script."""
    key_schema = f"conversation {split_df.schema['conversation'].dataType.simpleString()}, part long"
    candidate_type = "struct<entry: int, goal: int, cost: long, rank: int>"
    candidates_df = map_sorted_groups(
        split_df,
        _PART_KEY,
        ["place"],
        partial(_compute_candidate_scripts, costs),
        f"{key_schema}, offers array<{candidate_type}>",
    )
    return map_sorted_groups(
        candidates_df,
        ["conversation"],
        ["part"],
        _find_min_cost_path,
        f"{key_schema}, entry int, goal int",
    )


def _classify_turns(rows: list[dict]) -> list[TurnShape]:
    shapes, seen = [], set()
    for row in rows:
        if not (content := row["text"].rstrip(WHITE_SPACE)):
            fault = "blank"
        elif row.get("is_repeat") or (row["role"], row["text"]) in seen:
            fault = "duplicate"
        else:
            fault = None if content[-1] in _SENTENCE_TERMINATORS else "truncated"
        seen.add((row["role"], row["text"]))
        shapes.append((row["role"][:1], fault))
    return shapes


def _compute_candidate_scripts(
    costs: EditCosts, members: Iterator[dict]
) -> Iterator[dict]:
    """Compute a part's minimum-cost script for each pair of states, replacing each audit with its ASCII-order rank."""
    rows = list(members)
    shapes = _classify_turns(rows)
    scripts = sorted(
        (script.audit, entry, goal, script.cost)
        for goal in (*STATES, FINISHED)
        for entry, script in find_min_cost_scripts(shapes, goal, costs).items()
    )
    yield rows[0] | {
        "offers": [
            (entry, goal, cost, rank)
            for rank, (_, entry, goal, cost) in enumerate(scripts)
        ]
    }


def _find_min_cost_path(members: Iterator[dict]) -> Iterator[dict]:
    """Find the minimum-cost path across parts. Ranks are unique within a part, so one tie-breaking digit is enough."""
    parts = list(members)
    best_goals = []
    remaining_costs = {FINISHED: 0}
    for part in reversed(parts):
        base, weights = len(part["offers"]), {}
        for candidate in part["offers"]:
            if candidate["goal"] in remaining_costs:
                weight = (
                    candidate["cost"] + remaining_costs[candidate["goal"]]
                ) * base + candidate["rank"]
                weights[candidate["entry"]] = min(
                    weight, weights.get(candidate["entry"], weight)
                )
        remaining_costs = {entry: weight // base for entry, weight in weights.items()}
        best_goals.append(
            {
                entry: part["offers"][weight % base]["goal"]
                for entry, weight in weights.items()
            }
        )
    entry = START
    for part, goals in zip(parts, reversed(best_goals)):
        yield part | {"entry": entry, "goal": goals[entry]}
        entry = goals[entry]


def _repair_part(costs: EditCosts, members: Iterator[dict]) -> Iterator[dict]:
    rows = list(members)
    shapes = _classify_turns(rows)
    entry = rows[0].get("entry", START)
    script = find_min_cost_scripts(shapes, rows[0].get("goal", FINISHED), costs)[entry]
    initials = [initial for initial, _ in shapes]
    fault_counts = Counter(fault for _, fault in shapes)
    turns = [row["turn"] for row in rows if row["turn"] is not None]
    yield {
        **rows[0]["conversation"],
        **{fault: fault_counts[fault] for fault in FAULTS},
        **script._asdict(),
        "part": rows[0].get("part", 0),
        "gaps": min(count_gaps(turns), MAX_COUNT),
        "illegal": count_illegal_transitions(initials),
        "turns": list(apply_script(script.audit, entry, rows)),
        "outer_turns": turns[:1] + turns[-1:],
        "outer_initials": [initials[0], initials[-1]],
    }
