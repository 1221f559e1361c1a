"""Tests for main text extraction on synthetic sites with known article text."""

import math
from collections import Counter, defaultdict

import pytest

from crawlweave.llm import main_text
from crawlweave.llm import rows as row_helpers
from crawlweave.llm.main_text import extract_main_text
from crawlweave.llm.page_outline import Outline
from crawlweave.llm.tasks import map_batches
from tests.llm.corpus import sort_rows, generate_text, table, collect_sorted_tuples
from tests.support import session_settings

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_article(seed: object) -> tuple[str, str]:
    """Return the markup and plain text of a generated article."""
    title, *paragraphs = (
        generate_text((seed, i), 5 + 20 * i)
        for i in range(3 + len(generate_text(seed, 1)) % 3)
    )
    return f"<h1>{title}</h1>" + "".join(
        f"<p>{text}" for text in paragraphs
    ), "\n".join([title, *paragraphs])


def make_non_semantic_page(content: str) -> str:
    """Build a page with no semantic markup and fixed boilerplate that is longer than any article."""
    top, inset, bottom = (
        generate_text(name, 200) for name in ("top", "inset", "bottom")
    )
    return f"<div>{top}</div><div>{content}<div class=k3>{inset}</div></div><div><p>{bottom}</div>"


def make_semantic_page(content: str, seed: object) -> str:
    """Build a page with semantic markup and boilerplate that varies with the seed."""
    boilerplate = [generate_text((seed, i, "around"), 60) for i in range(9)]
    return """<body class="has-sidebar"><div class="page-with-sidebar"><header>{}</header><nav>{}</nav>
        <div id="cookieNotice">{}</div><main><article>{content}<div class="ad-slot">{}</div>
        <form><p>{}<button>Send</button></form></article>
        <section id="comments"><article><p>{}</article></section></main>
        <div><a href="/a">{}</a></div><aside><article>{}</article></aside><footer>{}</footer></div>
    """.format(
        *boilerplate, content=content
    )


def assert_extracts(spark, cases: list[tuple]) -> None:
    actual = collect_sorted_tuples(
        extract_main_text(table(spark, [case[:3] for case in cases], PAGE_SCHEMA))
    )
    assert actual == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e&nbsp;f<p>g</p>h<hr>i",
            ["a bc d e f", "g", "h", "i"],
        ),
        (
            "<P>&amp;lt; &#233;&#x1F600; &copy &bogus; 1 < 2 &#" + "9" * 5000 + ";",
            ["&lt; é😀 © &bogus; 1 < 2 �"],
        ),
        (
            '<title>t</title><script>a="</p>"</SCRIPT><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "<p>a<button>b</button><svg/>c<span hidden>d</span></p><div style='display: none'><p>e</div>f",
            ["ac", "f"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></span>d<table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        ("<div>" * 5000 + "deep<p>cut off <a hre", ["deep", "cut off"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for _, text in Outline(markup, "site").blocks] == blocks


def test_entropy_removes_site_boilerplate_without_semantic_markup(spark, monkeypatch):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", 0)
    articles = [make_article(page_id % 28) for page_id in range(30)]
    cases = [
        (
            page_id,
            f"http{'s' * (page_id % 2)}://One.example/{page_id}",
            make_non_semantic_page(markup),
            text,
        )
        for page_id, (markup, text) in enumerate(articles)
    ]
    # Boilerplate is detected per host, so the same text counts as main content on another host.
    cases.append(
        (
            99,
            "https://two.example/",
            f"<div>{generate_text('top', 200)}</div>",
            generate_text("top", 200),
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_extracts(spark, cases)


def test_handles_varying_boilerplate_small_sites_and_edge_cases(spark):
    markup, text = make_article("shared")
    long_text = generate_text("long", 100_000)
    nested_markup = "<article><header><h1>Title</h1></header><section><p>One</section>"
    nested_markup += "<ul><li>Two</ul><table><td>3</table></article>"
    cases = [
        *(
            (
                page_id,
                f"//big.example/{page_id}",
                make_semantic_page(make_article(page_id)[0], page_id),
                make_article(page_id)[1],
            )
            for page_id in range(9)
        ),
        (20, "https://single.example/", make_semantic_page(markup, 20), text),
        (21, "https://copies.example/a", make_semantic_page(markup, 21), text),
        (22, "https://copies.example/b", make_semantic_page(markup, 22), text),
        (23, "https://twice.example/", make_semantic_page(markup, 23), text),
        (23, "https://twice.example/", make_semantic_page(markup, 23), text),
        (24, None, make_semantic_page(markup, 24), text),
        (25, "", nested_markup, "Title\nOne\nTwo\n3"),
        (26, "https://big.example/none", None, ""),
        (27, "https://big.example/empty", "", ""),
        (
            28,
            "https://big.example/bare",
            "<nav>Home</nav><div class=ad>Buy</div><footer>Imprint</footer>",
            "",
        ),
        (
            29,
            "https://form.example/",
            f"<form><div>{long_text}</div><div class=menu>Home</div></form>",
            long_text,
        ),
        (None, "no url", "plain text", "plain text"),
    ]
    assert_extracts(spark, cases)


# Layout name -> (template whose placeholders vary per page, indices of the placeholders that form the article).
LAYOUTS = {
    "small-title": (
        "<div class=story><h2>{0}</h2><div class=body><p>{2}<p>{3}</div></div>",
        "023",
    ),
    "lead": ("<div class=lead>{1}</div><div class=body><p>{2}<p>{3}</div>", "123"),
    "section": (
        "<article><h1>{0}</h1><p>{2}<section id=related-work><h2>{1}</h2><p>{3}</section></article>",
        "0213",
    ),
    "related": (
        "<article><h1>{0}</h1><p>{2}<div class=related><p><a href=/a>{1}</a></div></article>",
        "02",
    ),
    "link": (
        "<article><h1>{0}</h1><p>{2}<ul><li><a href=/source>{1}</a></ul></article>",
        "021",
    ),
    "plain-link": (
        "<div><h1>{0}</h1><p>{2}<ul><li><a href=/source>{1}</a></ul></div>",
        "021",
    ),
    "discussion": (
        "<main><article><h1>{0}</h1><p>{1}</article><div class=discussion><p>{2}<p>{3}</div></main>",
        "01",
    ),
    "bar": ("<main><header>{1}</header><h1>{0}</h1><p>{2}</main>", "02"),
    "notice": (
        "<article><h1>{0}</h1><p>{2}<p>Subscribe for more like this!<p>{3}</article>",
        "023",
    ),
    "title-above": (
        "<div><h1>{0}</h1></div><div>{1}</div><article><p>{2}</article>",
        "02",
    ),
    "nameless": ("<div>{1}</div><div><h1>{0}</h1><p>{2}</div><div>{1}</div>", "02"),
}


def _make_site_cases() -> list[tuple]:
    cases = []
    for name, (template, article_indices) in LAYOUTS.items():
        for page_number in range(20):
            parts = [
                generate_text((name, page_number, i), word_count)
                for i, word_count in enumerate((5, 12, 200, 150))
            ]
            markup = f"<div><a href=/>Home</a></div>{template.format(*parts)}<div>All rights reserved</div>"
            cases.append(
                (
                    len(cases),
                    f"//{name}.example/{page_number}",
                    markup,
                    "\n".join(parts[int(n)] for n in article_indices),
                )
            )
    return cases


def test_extracts_exact_article_text_from_common_layouts(spark):
    markup, text = make_article("copied")
    near_duplicates = [
        (-i, "//copies.example/", f"<article>{markup}<p>{i}", f"{text}\n{i}")
        for i in range(12)
    ]
    assert_extracts(spark, _make_site_cases() + near_duplicates)


def test_style_tree_entropies_match_reference_implementation(spark):
    def entropy(counts: Counter) -> float:
        return -sum(
            count / counts.total() * math.log(count / counts.total())
            for count in counts.values()
        )

    rows = [("site", make_non_semantic_page(make_article(i % 7)[0])) for i in range(12)]
    style_counts, page_counts, char_counts = (defaultdict(Counter) for _ in range(3))
    for outline in (Outline(markup, host) for host, markup in rows):
        for node, container in outline.containers.items():
            style_counts[node][tuple(container.children.items())] += 1
        for (node, text), count in Counter(outline.blocks).items():
            page_counts[node][text] += 1
            char_counts[node][text] += count * len(text)
    pages_df = spark.createDataFrame(rows, "host string, html string")
    nodes_df = map_batches(
        pages_df, main_text._extract_nodes, main_text._PAGE_NODES_SCHEMA
    )
    tree = {row.node: row for row in main_text._build_style_tree(nodes_df).collect()}
    assert tree.keys() == style_counts.keys()
    for node, row in tree.items():
        weighted_log_sum = sum(
            count * math.log(page_counts[node][text])
            for text, count in char_counts[node].items()
        )
        expected = (
            style_counts[node].total(),
            entropy(style_counts[node]),
            weighted_log_sum / max(char_counts[node].total(), 1),
        )
        assert (row.page_count, row.style_entropy, row.repetition) == pytest.approx(
            expected
        )


def test_empty_input(spark):
    assert_extracts(spark, [])
