"""Test the positional index against a brute-force document scan. All benchmark items are synthetic."""

from hashlib import sha256

import pytest

from subledger.llm.decontamination import (
    PhraseRules,
    build_index,
    drop_contaminated,
    find_contamination,
    find_matches,
    read_index,
)
from subledger.llm.plans.queries import benchmark_contamination
from tests.llm.brute_force import (
    measure_contamination,
    build_ngram_index,
    plain_terms,
    find_minimal_phrase_spans,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows_of,
    read_sample_rows,
)


def benchmark(spark, items: list[tuple], id_type: str = "long"):
    schema = f"item_id {id_type}, text string, terms string, words string"
    return spark.createDataFrame([(*item, "x", "x") for item in items], schema)


def collect_contamination(df) -> list[tuple]:
    return [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows_of(df)]


def test_sample_corpus_matches_brute_force(spark, corpus):
    ngram_index = build_ngram_index(
        [tuple(row.values()) for row in read_sample_rows(corpus, "benchmark")], 10
    )
    expected = []
    for row in read_sample_rows(corpus, "documents"):
        n_words, n_hit, item_ids = measure_contamination(row["text"], ngram_index)
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (row["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0)
        )
    assert [
        tuple(row.values())[:6]
        for row in rows_of(benchmark_contamination(spark, corpus))
    ] == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    ("slop", "segment_bytes", "broadcast_bytes"),
    [(0, 1 << 20, 1 << 20), (1, 300, 0), (3, 900, 1 << 20)],
)
def test_finds_all_exact_and_near_matches_with_small_vocabulary(
    spark, random, slop, segment_bytes, broadcast_bytes
):
    def make_text(n_words: int) -> str:
        return " ".join(random.choices("abcde", [9, 5, 3, 2, 1], k=n_words))

    texts = [make_text(random.randrange(40)) for _ in range(60)]
    items = [(n, make_text(random.randint(1, 7))) for n in range(12)]
    expected = [
        (doc_id, item_id, " ".join(phrase), start, end, end - start == len(phrase))
        for phrase, item_ids in build_ngram_index(items, 4).items()
        for doc_id, words in enumerate(map(plain_terms, texts))
        for start, end in find_minimal_phrase_spans(words, phrase, slop)
        for item_id in item_ids
    ]
    index = build_index(documents(spark, texts), segment_bytes=segment_bytes)
    matches_df = find_matches(
        index, benchmark(spark, items), PhraseRules(4, slop, broadcast_bytes)
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


def test_handles_edge_case_documents_and_items(spark, random):
    passage = generate_text(random, 14)
    items = [
        ("p", passage),
        ("p", passage),
        ("p", "Né星"),
        (None, "ONE!"),
        ("w", "word " * 5000),
    ]
    items += [("e", None), ("f", "?!")]
    halves = [passage[: len(passage) // 2], passage[len(passage) // 2 :]]
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        passage.upper().replace(" ", "_\n"),
        *[f"x {passage} {passage}"] * 3,
    ]
    docs_df = documents(
        spark, texts, [*range(len(texts) - 3), 50, 50, None], number="x", doc="x"
    ).coalesce(1)
    result_df = find_contamination(
        build_index(docs_df), benchmark(spark, items, "string")
    )
    assert collect_contamination(result_df) == [
        measure_contamination(text, build_ngram_index(items, 10)) for text in texts
    ]


def test_persisted_index_is_reusable_across_benchmarks(spark, random, tmp_path):
    leaked, padded, clean = (generate_text(random, 10) for _ in range(3))
    texts = [
        f"so {leaked}.",
        padded.replace(" ", " um ", 2),
        padded.replace(" ", " um ", 3),
        clean,
    ]
    docs_df = documents(spark, texts, doc="mine")
    items_df = benchmark(spark, [(10, leaked), (9, leaked), (2, padded)])
    build_index(docs_df, f"{tmp_path}/index")
    index = read_index(spark, f"{tmp_path}/index")

    rows = rows_of(find_contamination(index, items_df))
    assert [
        (row["contaminated"], row["item_ids"], row["near_item_ids"]) for row in rows
    ] == [(True, [9, 10], []), (False, [], [2]), (False, [], []), (False, [], [])]
    assert (
        rows_of(drop_contaminated(docs_df, items_df, index=index))
        == rows_of(docs_df)[2:]
    )
    assert collect_contamination(find_contamination(index, benchmark(spark, []))) == [
        (n, 0, []) for n in (11, 12, 13, 10)
    ]


def test_digest_sorts_item_ids_lexicographically(spark, tmp_path):
    documents(spark, ["a b"]).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, [(9, "a"), (10, "b")]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert (
        benchmark_contamination(spark, str(tmp_path)).first().items_sha256
        == sha256(b"10,9").hexdigest()
    )
