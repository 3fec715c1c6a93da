"""Tests for quality rules against Python and SQL reference implementations and hand-computed per-host results."""

from subledger.llm.plans.queries import read_equivalent_sql, quality_verdicts
from subledger.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from tests.comparing import assert_same_table, connect_duckdb
from tests.llm.brute_force import evaluate_line_removal, text_statistics
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    rows_of,
)


def test_sample_corpus_matches_reference_sql(spark, corpus):
    connection = connect_duckdb(corpus)
    connection.sql(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
    assert_same_table(
        quality_verdicts(spark, corpus),
        connection.sql(read_equivalent_sql("quality_verdicts")),
    )


def test_statistics_match_reference_for_edge_case_and_random_texts(spark, random):
    alphabet = ["a", "b", "é", "#", "<", " ", " ", "\n", "\r", "\x0b", "\u00a0", "\x1c"]
    texts = EDGE_CASE_TEXTS + [
        "".join(random.choices(alphabet, k=random.randrange(400))) for _ in range(300)
    ]
    passage = generate_text(random, 15)
    texts += [
        generate_text(random, 49),
        generate_text(random, 50),
        *(f"{passage} {generate_text(random, n)} {passage}" for n in (29, 30)),
    ]
    rows = rows_of(
        evaluate_quality(documents(spark, texts, doc="x", kept="x", host="x"))
    )
    assert [tuple(row.values())[1:7] for row in rows] == list(
        map(text_statistics, texts)
    )
    assert [row["kept"] for row in rows[-4:]] == [False, True, False, True]


def test_removes_boilerplate_per_host_and_drops_boilerplate_heavy_documents(
    spark, random
):
    long_notice = generate_text(random, 60)
    bodies = [generate_text(random, 60) for _ in range(11)]
    null_host_texts = [
        f"Page {n}  OF 9\n{body}\n\npage 12 of 9\n{long_notice}"
        for n, body in enumerate(bodies[:6])
    ]
    null_host_texts[0] += f"\n{generate_text(random, 8)}"
    texts_at_threshold = [f"page 1 of 9\n{body}" for body in bodies[6:]]
    duplicates = [generate_text(random, 60)] * 20
    docs = documents(
        spark,
        null_host_texts + texts_at_threshold + duplicates,
        [*range(11), *[11] * 19, None],
        source=[None] * 6 + ["b"] * 25,
        removed_lines="mine",
    )
    verdicts = [
        (row["removed_lines"], row["n_removed_words"], row["kept"])
        for row in rows_of(evaluate_quality(docs))
    ]
    assert (
        verdicts
        == [([0, 3, 4], 68, True)] + [([0, 3, 4], 68, False)] * 5 + [([], 0, True)] * 25
    )

    filtered_rows = rows_of(filter_by_quality(docs))
    cleaned = f"{bodies[0]}\n\n{null_host_texts[0].splitlines()[-1]}"
    assert [row["text"] for row in filtered_rows] == [
        cleaned,
        *texts_at_threshold,
        *duplicates,
    ]
    assert {row["removed_lines"] for row in filtered_rows} == {"mine"}
    assert filter_by_quality(docs, QualityRules(max_line_share=1.0)).count() == 31


def test_removes_rare_boilerplate_and_keeps_near_duplicates_on_large_host(
    spark, corpus, random, tmp_path
):
    notice = generate_text(random, 70)
    original = "\n".join(generate_text(random, 30) for _ in range(6))
    texts_with_footer = [
        f"{generate_text(random, 60)}\nAll rights reserved." for _ in range(6)
    ]
    boilerplate_heavy_texts = [
        f"{notice}\n{generate_text(random, 40)}" for _ in range(6)
    ]
    near_duplicates = [
        f"{replace_random_words(random, original, 1)}\nShare this" for _ in range(9)
    ]
    texts_at_threshold = [f"{generate_text(random, 60)}\nShare this" for _ in range(4)]
    texts = (
        texts_with_footer
        + boilerplate_heavy_texts
        + near_duplicates
        + texts_at_threshold
    )
    texts += [generate_text(random, 60) for _ in range(4500 - len(texts))]
    sources = ["large"] * 1500 + [f"small{n % 30}" for n in range(3000)]
    documents(spark, texts, source=sources).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = quality_verdicts(spark, str(tmp_path))
    verdicts = [(row["n_removed_words"], row["kept"]) for row in rows_of(result)]
    assert verdicts == [(3, True)] * 6 + [(70, False)] * 6 + [(0, True)] * 4488

    connection = connect_duckdb(corpus)
    connection.sql(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    assert_same_table(result, connection.sql(read_equivalent_sql("quality_verdicts")))


def test_near_duplicate_verdicts_are_independent_of_host_size(spark, random):
    original = "\n".join(generate_text(random, 40) for _ in range(5))
    near_duplicates = [
        original,
        *(f"{original}\n{generate_text(random, 3)}" for _ in range(5)),
    ]
    near_duplicates += [replace_random_words(random, original, 4) for _ in range(4)]
    texts_with_footer = [
        f"{generate_text(random, 55)}\nAll rights reserved." for _ in range(6)
    ]
    unique_texts = texts_with_footer + [generate_text(random, 50) for _ in range(5000)]
    texts_by_host_size = {
        size: (near_duplicates + unique_texts)[:size] for size in (10, 599, 600, 5000)
    }
    texts, sources = zip(
        *(
            (text, str(size))
            for size, host_texts in texts_by_host_size.items()
            for text in host_texts
        )
    )
    rows = rows_of(evaluate_quality(documents(spark, texts, source=list(sources))))
    assert [(row["n_removed_words"], row["kept"]) for row in rows] == [
        (3 * (text in texts_with_footer), True) for text in texts
    ]


def test_verdicts_match_reference_using_ground_truth_article_ids(
    spark, corpus, random, tmp_path
):
    notices = [
        f"{generate_text(random, size)} {size}"
        for size in (2, 5, 9, 20, 30, 35, 40, 45)
    ]
    docs = []
    for article_id in range(90):
        lines = [
            generate_text(random, random.randint(12, 30)) for _ in range(3)
        ] + random.sample(notices, random.randrange(3))
        host, n_near_duplicates = random.choice("aaabc"), random.choice([0, 0, 0, 0, 8])
        if n_near_duplicates:
            lines.append(generate_text(random, 150))
        text = "\n".join(random.sample(lines, len(lines)))
        docs += [(host, article_id, text)] * random.randint(1, 2)
        docs += [
            (host, article_id, f"{text}\n{generate_text(random, 4)}")
            for _ in range(n_near_duplicates)
        ]
    hosts, _, texts = map(list, zip(*docs))
    documents(spark, texts, source=hosts).write.parquet(f"{tmp_path}/documents.parquet")

    result = quality_verdicts(spark, str(tmp_path))
    expected = evaluate_line_removal(docs)
    assert [
        (row["n_removed_words"], row["kept"]) for row in rows_of(result)
    ] == expected
    assert {(n_removed > 0, kept) for n_removed, kept in expected} >= {
        (True, False),
        (True, True),
        (False, True),
    }
    connection = connect_duckdb(corpus)
    connection.sql(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    assert_same_table(result, connection.sql(read_equivalent_sql("quality_verdicts")))
