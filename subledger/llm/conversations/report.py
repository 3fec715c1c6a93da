"""Report each conversation's faults, the edits applied, and a hash of the repaired result."""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.conversations.repair import (
    COUNT_COLUMNS,
    MAX_COUNT,
    count_gaps,
    count_illegal_transitions,
)
from subledger.llm.support.slices import map_sorted_groups

_TRANSCRIPT_EXPR = (
    r"array_join(transform(turns, it -> it.role || ':' || it.text), '\n') AS transcript"
)


def repair_report(parts: DataFrame, expected_df: DataFrame | None = None) -> DataFrame:
    """Summarize the output of `repair_conversations` as one row per `conv_id`.

    Input metrics: `gaps` counts missing turn numbers between the minimum and maximum, capped at the maximum long value;
    `blank`, `duplicate` and `truncated` count rows with that fault; and `illegal` counts role transitions other than
    system to user, user to assistant, or assistant to user. Repair details: `cost`, `audit`, and `repaired_sha256`,
    the digest of the repaired turns formatted as `role:text` lines.

    Any `conv_id` in `expected_df` with no rows is also reported, with zero counts, no edits and the empty-string digest.
    """
    parts = parts.selectExpr("* EXCEPT (turns)", _TRANSCRIPT_EXPR)
    whole_df = parts.filter("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(transcript, 256) AS repaired_sha256"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in whole_df.dtypes)
    report_df = whole_df.union(
        map_sorted_groups(
            parts.filter("NOT is_whole"), ["conv_id"], ["part"], _merge_parts, schema
        )
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.selectExpr("conv_id AS expected_id").distinct()
    return report_df.join(
        expected_ids_df, F.expr("conv_id <=> expected_id"), "full"
    ).selectExpr(
        "coalesce(conv_id, expected_id) AS conv_id",
        *(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS),
        "coalesce(audit, '') AS audit",
        "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
    )


def _merge_parts(parts: Iterator[dict]) -> Iterator[dict]:
    """Merge a long conversation's parts into one report row, sequentially because the digest depends on order."""
    counts, audits, digest = Counter(), [], sha256()
    last_turn, last_initial, separator = [], [], b""
    for part in parts:
        counts.update({name: part[name] for name in COUNT_COLUMNS})
        counts["gaps"] += count_gaps(last_turn + part["outer_turns"][:1])
        counts["illegal"] += count_illegal_transitions(
            last_initial + part["outer_initials"][:1]
        )
        last_turn = part["outer_turns"][1:] or last_turn
        last_initial = part["outer_initials"][1:]
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"].encode())
            separator = b"\n"
    totals = {name: min(counts[name], MAX_COUNT) for name in COUNT_COLUMNS}
    yield {
        "conv_id": part["conv_id"],
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
