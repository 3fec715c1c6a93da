"""The fitted toxicity model and its scoring functions."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.support.arrays import (
    offsets_to_row_indices,
    find_run_offsets,
    to_lists,
)
from subledger.llm.support.slices import with_computed_columns
from subledger.llm.support.staging import splittable, staged
from subledger.llm.support.text import build_row_key, sanitize_text
from subledger.llm.toxicity.segments import LogOddsScorer, tokenize

# Start of the tail of the segment score distribution. Lower scores are common, and are neither fitted nor reported.
TAIL_THRESHOLD = 1.0


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null distribution of segment scores in clean text (Karlin and Altschul, PNAS 1990).

    A clean text of n tokens is expected to have `rate` * n * exp(-`decay` * x) segments that exceed `TAIL_THRESHOLD`
    by at least x, so its maximum segment score follows a Gumbel distribution. A passage is significant if its p-value
    is at most `significance`.
    """

    rate: float
    decay: float
    significance: float

    def surprise(self, segment: Column) -> Column:
        """Return -log(p), where p is the probability that clean text of this length has a segment scoring as high."""
        log_expected = F.log(self.rate * F.col("n_tokens")) - self.decay * (
            segment["score"] - TAIL_THRESHOLD
        )
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self) -> Column:
        """Return log1p of the total surprisal of significant `passages`, or of the maximum if none is significant."""
        surprisals = F.transform("passages", lambda segment: self.surprise(segment))
        significant = F.filter(
            surprisals, lambda surprisal: F.exp(-surprisal) <= self.significance
        )
        total = F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x)
        return F.log1p(F.greatest(total, F.array_max(surprisals)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the `lexicon` (token, toxic, clean), token scorer, null model and logistic calibration.

    The lexicon remains a DataFrame if it is too large to broadcast.
    """

    lexicon: pa.Table | DataFrame
    log_odds: LogOddsScorer
    chance: ExtremeValueModel
    intercept: float
    slope: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that `text` is toxic), `n_tokens` and the significant `passages`.

    Each passage has a `start` and an exclusive `end` in code points, its summed log-odds as `score`, and a `p_value`.
    A passage excludes any prefix or suffix that does not increase its score, so ties resolve to the shorter passage.

    Only the text is read, and rows are scored independently. Null or empty text gets the minimum possible score, and
    an empty input returns no rows.
    """

    def with_p_value(segment: Column) -> Column:
        return segment.withField("p_value", F.exp(-model.chance.surprise(segment)))

    passages = F.filter(
        F.transform("passages", with_p_value),
        lambda seg: seg["p_value"] <= model.chance.significance,
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * model.chance.evidence()))
    return with_segments(docs, model.lexicon, model.log_odds).withColumns(
        {"score": score, "passages": passages}
    )


def with_segments(
    docs: DataFrame,
    lexicon: pa.Table | DataFrame,
    log_odds: LogOddsScorer,
    **held_out_counts: Column,
) -> DataFrame:
    """Add `n_tokens` and `passages`, the maximal segments that score at least `TAIL_THRESHOLD`.

    For leave-one-out scoring, pass each training document's contribution to the lexicon as `toxic` and `clean`. It is
    subtracted from the lexicon counts before the document is scored.
    """
    schema = (
        "n_tokens long, passages array<struct<start: long, end: long, score: double>>"
    )
    inputs = {
        "text": sanitize_text(),
        "toxic": F.lit(0.0),
        "clean": F.lit(0.0),
        **held_out_counts,
    }
    if isinstance(lexicon, pa.Table):
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
        return with_computed_columns(
            docs, partial(_scan, broadcast_lexicon, log_odds), schema, **inputs
        )
    doc_entries = staged(_lookup_lexicon_entries(docs, lexicon))
    joined = docs.join(doc_entries, build_row_key("text") == doc_entries["doc"], "left")
    scanned = with_computed_columns(
        joined,
        partial(_scan, None, log_odds),
        schema,
        **inputs,
        entries=doc_entries["entries"],
    )
    return scanned.drop(doc_entries["doc"], doc_entries["entries"])


def _lookup_lexicon_entries(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the lexicon `entries` that match the tokens of each `doc`."""
    texts = docs.select(build_row_key("text").alias("doc"), "text")
    tokenized = with_computed_columns(
        texts, _tokenize_batch, "tokens array<string>", text=sanitize_text()
    )
    matched = tokenized.selectExpr(
        "doc", "explode(array_distinct(tokens)) AS token"
    ).join(splittable(lexicon), "token")
    return matched.groupBy("doc").agg(
        F.collect_set(F.struct(*lexicon.columns)).alias("entries")
    )


def _tokenize_batch(batch: pa.RecordBatch) -> dict:
    words, token_forms = tokenize(batch["text"])
    token_indices = words.ids[:, None] + len(words.vocabulary) * np.arange(
        len(token_forms)
    )
    return {
        "tokens": to_lists(
            pa.concat_arrays(token_forms).take(token_indices.ravel()),
            len(token_forms) * words.offsets,
        )
    }


def _scan(
    shared: Broadcast | None, log_odds: LogOddsScorer, batch: pa.RecordBatch
) -> dict:
    lexicon = (
        shared.value
        if shared
        else pa.RecordBatch.from_struct_array(batch["entries"].flatten())
    )
    words, token_forms = tokenize(batch["text"])
    row_indices, scores = offsets_to_row_indices(words.offsets), np.zeros(
        len(words.ids)
    )
    for tokens in token_forms:
        entry_indices = (
            pc.index_in(tokens, lexicon["token"]).fill_null(-1).to_numpy()[words.ids]
        )
        positions = np.flatnonzero((entry_indices >= 0) & (scores == 0))
        toxic, clean = (
            np.maximum(
                lexicon[label].to_numpy()[entry_indices[positions]]
                - batch[label].to_numpy()[row_indices[positions]],
                0,
            )
            for label in ("toxic", "clean")
        )
        scores[positions] = log_odds(toxic, clean)
    positions = np.flatnonzero(scores)
    row_indices, scores = row_indices[positions], scores[positions]
    passages = [[] for _ in range(len(batch))]
    for start, end in pairwise(find_run_offsets(row_indices)):
        if segments := [
            seg
            for seg in log_odds.passages(positions[start:end], scores[start:end])
            if seg[2] >= TAIL_THRESHOLD
        ]:
            row_index = row_indices[start]
            text_bytes = np.frombuffer(batch["text"][row_index].as_buffer(), np.uint8)
            spans = np.array(
                [
                    (words.edges[first, 0], words.edges[last, 1])
                    for first, last, _ in segments
                ]
            )
            spans -= words.origins[row_index]
            spans -= np.searchsorted(np.flatnonzero(text_bytes & 0xC0 == 0x80), spans)
            passages[row_index] = [
                (*span, score) for span, (_, _, score) in zip(spans.tolist(), segments)
            ]
    return {"n_tokens": np.diff(words.offsets), "passages": passages}
