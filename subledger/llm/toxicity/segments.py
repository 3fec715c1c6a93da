"""Token log-odds scoring and maximal-scoring segment detection."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subledger.llm.support.text import WHITE_SPACE, TokenizedTexts, split_words

# Non-ASCII quotation marks and other punctuation to trim from tokens.
_OTHER_PUNCTUATION = "«»‹›„“”‘’¡¿…–—"
_STEM_CHARS = 5

# Minimum G statistic for a token to be significant, corresponding to p = 0.001.
MIN_G_STATISTIC = 10.83


def tokenize(texts: pa.Array) -> tuple[TokenizedTexts, list[pa.Array]]:
    """Split texts on whitespace and punctuation, and return the words with two token forms per vocabulary entry.

    The first form is the lowercased word. The second is its stem, a fallback for words that are too rare to score.
    """
    words = split_words(texts, WHITE_SPACE + string.punctuation)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _OTHER_PUNCTUATION)
    return words, [
        normalized,
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARS), "*", ""
        ),
    ]


@dataclass(frozen=True)
class LogOddsScorer:
    """Scores a token by its document frequency in the toxic and clean classes.

    The Dirichlet prior adds `prior` pseudo-documents to every token, `toxic_share` of them toxic, so rare tokens
    shrink toward 0. A token scores 0 if its counts are not statistically significant, or if its two class rates differ
    by a factor below `min_ratio`, because such weak effects would accumulate over a long clean text. Every token also
    incurs a `gap_cost` penalty, which gives ordinary text a negative drift so that passages terminate.
    """

    toxic_share: float
    prior: float
    gap_cost: float
    min_ratio: float

    def __call__(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        rate_ratio = (toxic / self.toxic_share + self.prior) / (
            clean / (1 - self.toxic_share) + self.prior
        )
        classes = (
            (toxic + 1e-9, self.toxic_share),
            (clean + 1e-9, 1 - self.toxic_share),
        )
        g_statistic = 2 * sum(
            count * np.log(count / ((toxic + clean + 2e-9) * share))
            for count, share in classes
        )
        is_informative = (g_statistic >= MIN_G_STATISTIC) & (
            np.maximum(rate_ratio, 1 / rate_ratio) >= self.min_ratio
        )
        return np.where(is_informative, np.log(rate_ratio), 0.0)

    def passages(
        self, positions: np.ndarray, scores: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return a text's maximal segments, given the log-odds `scores` at token `positions` and 0 elsewhere."""
        sum_after = np.cumsum(scores) - self.gap_cost * (positions + 1)
        is_positive = scores > self.gap_cost
        sum_before = sum_after - scores + self.gap_cost
        return find_maximal_segments(
            zip(
                positions[is_positive].tolist(),
                sum_before[is_positive].tolist(),
                sum_after[is_positive].tolist(),
            )
        )


def find_maximal_segments(
    positive_tokens: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the first token, last token and score of every maximal-scoring segment, in linear time.

    `positive_tokens` holds the position of each token with a positive score, and the cumulative score before and after
    it. Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (ISMB 1999).
    """
    # Each entry holds the first and last token, the cumulative scores at both ends, and the index of the nearest
    # preceding segment that starts at a lower cumulative score.
    segments: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in positive_tokens:
        first, prev_index = last, len(segments) - 1
        while prev_index >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, back_pointer = segments[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del segments[prev_index:]
            prev_index = back_pointer
        segments.append((first, last, start_sum, end_sum, prev_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]
