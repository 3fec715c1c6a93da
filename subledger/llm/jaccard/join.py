"""Near-duplicate document clustering by Jaccard similarity of word shingles."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.jaccard.neighbourhoods import build_neighbourhoods, profile_corpus
from subledger.llm.jaccard.regions import join_regions
from subledger.llm.support.links import label_components
from subledger.llm.support.staging import staged
from subledger.llm.support.text import sanitize_text


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    task_shingles: int = 500_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id`: `n_shingles`, `component_id` (the minimum id in its connected component), `n_links`
    (other documents linked directly) and `kept` (whether it has that minimum id). There are no false negatives or false
    positives, barring 64-bit shingle hash collisions. `task_shingles` sets the size of the regions joined by one task
    and does not affect the result.

    Identical shingle sets are deduplicated before the join. Each set is replicated to the neighbourhoods where it could
    have a match, and these are partitioned into Voronoi regions around pivots until they are small enough to compare.

    A text without words has no shingles and no links. Rows with a null id are dropped. Rows that share an id are
    treated as one document; if their texts differ, one is chosen deterministically. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text()).filter(
        "doc_id IS NOT NULL"
    )
    corpus = profile_corpus(texts.withColumn("draw", _text_tiebreaker()), shingle_words)
    members = staged(
        corpus.sets.groupBy("doc_id")
        .agg(
            F.min_by(F.struct("fingerprint", "n_shingles"), "draw").alias("chosen"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "chosen.*", "n_rows")
    )
    classes = staged(
        members.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            (F.min_by("n_rows", "doc_id") > 1).alias("shares_id"),
        )
    )
    links = join_regions(
        staged(build_neighbourhoods(texts, classes, corpus, min_similarity)),
        min_similarity,
        task_shingles,
    )
    components = label_components(
        members.join(classes, "fingerprint", "left"), links, "doc_id"
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum `doc_id` in each component found by `jaccard_join`.

    If several rows share that id, one with the text that was compared is chosen deterministically.
    """
    canonical_ids = jaccard_join(docs, **options).filter("kept").select("doc_id")
    sort_key = F.struct(_text_tiebreaker(), F.xxhash64(F.struct("*").cast("string")))
    return (
        docs.join(canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def _text_tiebreaker() -> Column:
    """Return a text hash for breaking ties between rows that share an id. The lowest hash is selected."""
    return F.xxhash64(sanitize_text())
