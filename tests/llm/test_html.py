"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from subledger.llm.html import extract_main_text, site_style_trees
from subledger.llm.plans.queries import page_texts
from tests.llm.brute_force import denoise_with_style_tree
from tests.llm.builders import generate_text, rows_of, read_sample_rows

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain 1 < 2 &amp; &#x661F;&nbsp;\n text": "plain 1 < 2 & 星 text",
    "<head><title>t</title><style>p{}</style><p>un<b>bro</b>ken<br>line<p>next &amp;lt;": "unbroken line next &lt;",
    '<script>"</p><p>x"</script><!-- <p>no --><p title="a>b">yes</p><noscript>no</noscript><script>open': "yes",
    "<header>Site</header><nav>Menu</nav><main><h1>Head</h1><ul><li>a<li>b</ul></main><footer>c</footer>": "Head a b",
    "<article><header><h1>Head</h1></header><p>See <a href=x>this</a>.<span class=ad>Buy</span><aside>no</aside>"
    "<form><p>Join</form><section id=comments><article>First!</article></section></article><p>Other": "Head See this.",
    "<h1>Head</h1><div>teaser</div><article>Body</article>": "Head Body",
    '<form><div class="has-sidebar"><h1>Head</h1><p>Body<div class=sidebar>no</div></div></form>': "Head Body",
    "<div><a href=a>Home</a> | <a href=b>About</a></div><div class=cookie-notice>OK?</div><p>Body<p hidden>no": "Body",
    "<table><tr><td>a<td>b<tr><td>c</table></div></p>d": "a b c d",
    "&#" + "1" * 5000 + ";": "\ufffd",
    "&#" + "0" * 5000 + "65;&#0000000000;": "A\ufffd",
    '<main><article class="post tag-cookies"><h1>Head</h1><p>Body</article></main>': "Head Body",
    '<main><article class="notice">Body</article><article class=comment>A longer reply</article></main>': "Body",
    '<article><section id="related-work">a</section><section id="social-impact">b</section>'
    '<pre>c <span class="hljs-comment"># d</span></pre><div class="related-posts x">no</div></article>': "a b c # d",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "long " * 200_000 + "<a " * 50_000: " ".join(["long"] * 200_000),
}


def pages(spark, rows: list[tuple]):
    schema = "page_id long, url string, html string, text string, host string"
    return spark.createDataFrame([(*row, "x", "x") for row in rows], schema)


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page without semantic markup. Every third page has a banner that shifts its siblings."""
    banner = "<div>We are moving soon</div>" * (page_id % 3 == 0)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"{banner}<div><div>Welcome to our site</div><div>News, sport and weather</div></div>"
        f"<div>{body}<div class=x{page_id}>Tell a friend</div></div><div>Visitor {page_id} since 1999, thank you</div>"
    )


def test_extracts_article_text_from_sample_pages(spark, corpus):
    articles = [
        re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        for row in read_sample_rows(corpus, "pages")
    ]
    texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert [
        (row["text"], row["n_chars"]) for row in rows_of(page_texts(spark, corpus))
    ] == [(t, len(t)) for t in texts]


def test_single_page_hosts_use_markup_heuristics_only(spark):
    rows = [
        (n, f"http://h{n}.test/" if n % 2 else None, page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert [
        row["text"] for row in rows_of(extract_main_text(pages(spark, rows)))
    ] == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_style_tree_removes_per_host_boilerplate(spark, random, broadcast_bytes):
    articles = [
        [generate_text(random, 20) for _ in range(random.randint(2, 5))]
        + ["All share this."]
        for _ in range(20)
    ]
    articles += articles[:1] * 10
    rows = [
        (n, f"https://ann@News.test:80/{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows += [
        (50, "http://other.test", "<div>We are moving soon</div>"),
        *[(None, "copies.test/a", "<p>Same")] * 5,
    ]
    result = rows_of(
        extract_main_text(pages(spark, rows), broadcast_bytes=broadcast_bytes)
    )
    assert [row["text"] for row in result] == [
        *map(" ".join, articles),
        "We are moving soon",
        *["Same"] * 5,
    ]
    assert [row["n_pruned"] for row in result[:3]] == [5, 4, 4]


def test_prunes_varying_blocks_outside_main_branch_without_markup_hints(spark, random):
    page_blocks = [
        [
            generate_text(random, size)
            for size in (9, 5, 15, 5 if n == 0 else 200, 30, 40)
        ]
        for n in range(12)
    ]
    template = (
        "<div class=a>{}</div><div class=b><div class=c><h1>{}</h1></div><div class=d>{}</div>"
        "<div class=e><p>{}</div><div class=e><p>{}</div><div class=f><div><p>{}</div></div></div>"
    )
    result = extract_main_text(
        pages(
            spark,
            [
                (n, "//a.test", template.format(*blocks))
                for n, blocks in enumerate(page_blocks)
            ],
        )
    )
    assert [row["text"] for row in rows_of(result)] == [
        " ".join(blocks[1:5]) for blocks in page_blocks
    ]


def test_node_importance_matches_hand_computed_values(spark):
    rows = [
        (n, "http://a.test", f"<h2>Fixed</h2><h3>{'ab'[n % 2]}</h3><p>{'wxyz'[n]}</p>")
        for n in range(4)
    ]
    nodes = rows_of(site_style_trees(pages(spark, rows)), "importance")
    # The root has a single layout, so its importance is 0.9 times the mean of its children's.
    assert [node["importance"] for node in nodes] == pytest.approx([0, 0.45, 0.5, 1])
    assert [node["noise"] for node in nodes] == [True, False, False, False]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_style_tree_includes_rare_templates_of_large_host(
    spark, random, broadcast_bytes
):
    articles = [[generate_text(random, 30)] for _ in range(4000)]
    bodies = [f"<div class=a><p>{article[0]}</div>" for article in articles]
    for n in range(3):
        articles[n].append(generate_text(random, 30))
        bodies[n] += f"<div class=b><p>{articles[n][1]}</div>"
        bodies[n + 3] += "<h4>Welcome to the garden section</h4>"
    pages_df = pages(
        spark, [(n, f"//a.test/{n}", body) for n, body in enumerate(bodies)]
    )
    result = rows_of(extract_main_text(pages_df, broadcast_bytes=broadcast_bytes))
    assert [row["text"] for row in result] == list(map(" ".join, articles))


def test_importance_and_flags_propagate_through_deep_tree(spark):
    rows = [
        (n, "//a.test", "<div>" * 40 + word)
        for n, word in enumerate(["one", "two", "six"])
    ]
    nodes = rows_of(site_style_trees(pages(spark, rows)), "importance")
    assert [node["importance"] for node in nodes] == pytest.approx(
        [0.9**height for height in range(40, -1, -1)]
    )
    assert all(node["main"] and not node["noise"] for node in nodes)


def test_keeps_short_article_section_next_to_long_section(spark, random):
    page_blocks = [
        (generate_text(random, 300), generate_text(random, 20)) for _ in range(6)
    ]
    template = "<article><div class=body><p>{}</div><div class=conclusion><p>{}</div><div>Thank you</div></article>"
    result = extract_main_text(
        pages(
            spark,
            [
                (n, "//a.test", template.format(*blocks))
                for n, blocks in enumerate(page_blocks)
            ],
        )
    )
    assert [(row["text"], row["n_pruned"]) for row in rows_of(result)] == [
        (" ".join(blocks), 1) for blocks in page_blocks
    ]


def test_style_tree_pruning_matches_reference_implementation(spark, random):
    def make_layout(page_id: int) -> dict:
        header = {
            "c": "News and sport",
            "d": ["Good morning", "Good evening"][page_id % 2],
        }
        article = {"e": generate_text(random, 40), "f": "Print this"} | (
            {"g": generate_text(random, 40)} if page_id % 3 else {}
        )
        return {"a": header, "b": article} | (
            {"h": "Closed on Sundays"} if page_id % 4 else {}
        )

    def render_html(block: dict | str) -> str:
        return (
            block
            if isinstance(block, str)
            else "".join(
                f"<div class={name}>{render_html(block[name])}</div>" for name in block
            )
        )

    layouts = [make_layout(page_id) for page_id in range(16)]
    importances, texts = denoise_with_style_tree(layouts)
    pages_df = pages(
        spark,
        [
            (page_id, "//a.test", render_html(page))
            for page_id, page in enumerate(layouts)
        ],
    )
    assert [
        node["importance"] for node in rows_of(site_style_trees(pages_df), "importance")
    ] == pytest.approx(importances)
    assert [row["text"] for row in rows_of(extract_main_text(pages_df))] == texts
    assert texts[0] == layouts[0]["b"]["e"]
