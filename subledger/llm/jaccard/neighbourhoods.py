"""Build the initial regions of the Jaccard similarity join using prefix filtering.

Unrelated documents are all at distance 1 from any pivot, so they are partitioned by rare shingles instead of distance.
With shingles in a global order, rarest first, two sets with similarity t must overlap in their (1 - t) prefixes.
Each shingle maps to a seed, the smallest id of a document containing it, and a document joins the neighbourhood of
every seed in its prefix. Near-duplicates share a few seeds; a document whose prefix shingles are unique has none.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    to_binary,
    to_lists,
)
from subledger.llm.support.slices import map_groups, map_slices
from subledger.llm.support.staging import staged, checkpoint_with_metrics
from subledger.llm.support.text import hash_shingles

# Number of most frequent shingles ranked from a broadcast table to avoid a shuffle. The rest are counted by bucket.
COMMON_SHINGLES = 200_000
# Minimum document frequency within a batch for that batch to report a shingle as a common-shingle candidate.
_COMMON_SHINGLE_THRESHOLD = 3
# Target bucket size for counting shingles. Buckets also distinguish shingles with the same low 32 bits (the tail).
_SHINGLES_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 256


@dataclass(frozen=True)
class CorpusProfile:
    """Single-pass corpus statistics: shingle `sets` metadata (id, draw, fingerprint, size) and `common` shingles."""

    sets: DataFrame
    common: Broadcast
    shingle_words: int
    n_buckets: int


def profile_corpus(texts: DataFrame, shingle_words: int) -> CorpusProfile:
    """Fingerprint each text's shingle set and find shingles that would be hot keys. `draw` is passed through."""
    schema = "doc_id long, draw long, fingerprint binary, n_shingles long, common array<struct<shingle: long, n_docs: long>>"
    sets, total_shingles = checkpoint_with_metrics(
        map_slices(texts, partial(_profile_batch, shingle_words), schema),
        "sum(n_shingles)",
    )
    common = (
        sets.select("doc_id", F.inline("common"))
        .groupBy("shingle")
        .agg(F.sum("n_docs").alias("n_docs"), F.min("doc_id").alias("seed"))
        .orderBy(F.desc("n_docs"), "shingle")
        .limit(COMMON_SHINGLES)
    )
    return CorpusProfile(
        sets=sets.drop("common"),
        common=texts.sparkSession.sparkContext.broadcast(
            common.toArrow().to_pandas().set_index("shingle")
        ),
        shingle_words=shingle_words,
        n_buckets=max(_MIN_BUCKETS, (total_shingles or 0) // _SHINGLES_PER_BUCKET),
    )


def build_neighbourhoods(
    texts: DataFrame, classes: DataFrame, corpus: CorpusProfile, similarity: Fraction
) -> DataFrame:
    """Return the `shingles` and sorted `seeds` for each class of identical sets that has at least one seed."""
    postings = map_slices(
        texts,
        partial(_postings, corpus.shingle_words, corpus.common, corpus.n_buckets),
        "bucket long, tails array<int>, doc_ids array<long>",
    )
    shared_counts = staged(
        map_groups(
            postings,
            ["bucket"],
            _find_shared_postings,
            "node long, n_docs long, seed long",
        )
        .groupBy("node", "n_docs", "seed")
        .count()
        .groupBy("node")
        .agg(F.collect_list(F.array("n_docs", "seed", "count")).alias("shared"))
    )
    distinct_texts = (
        texts.withColumnRenamed("doc_id", "node").repartition("node").distinct()
    )
    return map_slices(
        distinct_texts.join(classes.join(shared_counts, "node", "left"), "node"),
        partial(_build_seeded_sets, corpus.shingle_words, corpus.common, similarity),
        "node long, copies long, size long, seeds array<long>, shingles binary",
    )


def _profile_batch(shingle_words: int, batch: pa.RecordBatch) -> dict:
    shingles, offsets = hash_shingles(batch["text"], shingle_words)
    sorted_shingles = np.sort(shingles)
    run_offsets = find_run_offsets(sorted_shingles)
    is_frequent = np.diff(run_offsets) >= _COMMON_SHINGLE_THRESHOLD
    counts = pd.Series(
        np.diff(run_offsets)[is_frequent],
        sorted_shingles[run_offsets[:-1][is_frequent]],
    )
    # Emit each common shingle once, on the first document that contains it.
    shingle_series = pd.Series(shingles)
    first_seen = shingle_series[shingle_series.isin(counts.index)].drop_duplicates()
    common_counts = pa.StructArray.from_arrays(
        [first_seen.to_numpy(), counts[first_seen].to_numpy()], ["shingle", "n_docs"]
    )
    # Empty sets are not duplicates of each other, so fingerprint them by document id.
    contents = zip(
        to_binary(shingles, offsets).to_pylist(), batch["doc_id"].to_pylist()
    )
    return {
        "doc_id": batch["doc_id"],
        "draw": batch["draw"],
        "fingerprint": [
            xxhash.xxh3_128_digest(content or f"empty {doc_id}".encode())
            for content, doc_id in contents
        ],
        "n_shingles": np.diff(offsets),
        "common": to_lists(common_counts, np.searchsorted(first_seen.index, offsets)),
    }


def _postings(
    shingle_words: int, common: Broadcast, n_buckets: int, batch: pa.RecordBatch
) -> dict:
    """Build one postings row per bucket. Shingles colliding on bucket and tail are merged, which only affects ordering."""
    shingles, offsets = hash_shingles(batch["text"], shingle_words)
    is_rare = common.value.index.get_indexer(shingles) < 0
    shingles = shingles[is_rare]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[is_rare]
    by_bucket = np.sort((shingles >> 32) % n_buckets << 32 | np.arange(len(shingles)))
    buckets = by_bucket >> 32
    order = by_bucket & 0xFFFFFFFF
    run_offsets = find_run_offsets(buckets)
    return {
        "bucket": buckets[run_offsets[:-1]],
        "tails": to_lists(shingles.astype(np.int32)[order], run_offsets),
        "doc_ids": to_lists(doc_ids[order], run_offsets),
    }


def _find_shared_postings(bucket: pa.RecordBatch) -> dict:
    """Return the document frequency and seed for each posting of a shingle that occurs in multiple documents."""
    tails = bucket["tails"].flatten().to_numpy().astype(np.int64)
    by_tail = np.sort(tails << 32 | np.arange(len(tails)))
    doc_ids = bucket["doc_ids"].flatten().to_numpy()[by_tail & 0xFFFFFFFF]
    doc_freqs = np.diff(find_run_offsets(by_tail >> 32))
    doc_ids = doc_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    seeds = np.minimum.reduceat(doc_ids, lengths_to_offsets(doc_freqs)[:-1])
    return {
        "node": doc_ids,
        "n_docs": np.repeat(doc_freqs, doc_freqs),
        "seed": np.repeat(seeds, doc_freqs),
    }


def _build_seeded_sets(
    shingle_words: int, common: Broadcast, similarity: Fraction, batch: pa.RecordBatch
) -> dict:
    shingles, offsets = hash_shingles(batch["text"], shingle_words)
    contents = to_binary(shingles, offsets)
    sizes = np.diff(offsets)
    common_indices = common.value.index.get_indexer(shingles)
    common_matches = common.value.iloc[common_indices[common_indices >= 0]].assign(
        row=offsets_to_row_indices(offsets)[common_indices >= 0]
    )
    common_groups = [[] for _ in sizes]
    for (row, _, seed), count in (
        common_matches.groupby(["row", "n_docs", "seed"], sort=True).size().items()
    ):
        common_groups[row].append((seed, count))

    seeds = []
    for row, record in enumerate(
        batch.select(["fingerprint", "shares_id", "shared"]).to_pylist()
    ):
        groups = [
            (seed, count) for _, seed, count in sorted(record["shared"] or ())
        ] + common_groups[row]
        if not record["shares_id"]:
            seeds.append(_select_prefix_seeds(groups, int(sizes[row]), similarity))
        elif xxhash.xxh3_128_digest(contents[row].as_py()) == record["fingerprint"]:
            # The counts combine several rows with the same id, so no seed can be pruned.
            seeds.append(sorted({seed for seed, _ in groups}))
        else:
            seeds.append([])
    seeded_rows = np.flatnonzero([len(row_seeds) for row_seeds in seeds])
    return {
        "node": batch["node"].take(seeded_rows),
        "copies": batch["copies"].take(seeded_rows),
        "size": sizes[seeded_rows],
        "seeds": [seeds[row] for row in seeded_rows],
        "shingles": contents.take(seeded_rows),
    }


def _select_prefix_seeds(
    groups: list[tuple[int, int]], size: int, similarity: Fraction
) -> list[int]:
    """Select group seeds, rarest first, while enough shingles remain to meet the similarity threshold."""
    seeds = set()
    remaining = sum(count for _, count in groups)
    for seed, count in groups:
        if remaining * similarity.denominator < size * similarity.numerator:
            break
        seeds.add(seed)
        remaining -= count
    return sorted(seeds)
