"""Tests for main text extraction against known articles. All sites and comments are synthetic."""

import html
import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from covershift.llm import queries
from covershift.llm.articles import main_text
from covershift.llm.markup import Page
from covershift.llm.page_templates import (
    hash_class_orders,
    find_equivalence_classes,
    extract_main_text,
    tokenize_pages,
)
from tests.builders import as_dict, collect_tuples
from tests.llm.corpus import prose, with_conflicting_columns, random_words

SCHEMA = "page_id bigint, url string, html string"
# No semantic markup: separating the template from the article requires the site's other pages.
NON_SEMANTIC_PAGE = (
    "<div class=a><a href=/>{menu}</a> <a href=/x>Index</a></div><div class=b><p>{legal}</p></div>"
    "<div class=c><p>Filed by the desk</p><p>{0}</p><p>{1}</p><p>Thank you for reading</p></div>"
)
FULL_PAGE = """<!DOCTYPE html><title>Tab</title><style>p{}</style><script>a="</p><p>x"</script>
<header><h1>The Site</h1></header><nav><a href=/>Home</a></nav><div id=cookie-notice>We bake</div>
<main><article><header><h1>Fish &amp; chips</h1></header><!-- <p>no</p> -->
<p>One <b>bo</b>ld\n\t <a href="/a>b">link</a> &lt;p&gt; caf&#xE9; &amp;amp;<p>Two<br>Three
<div class="ad">Buy</div><ul><li>Four<li>Five</ul><form>Mail <button>Go</button></form>
<table><tr><td>Six<td>7 < 8</table><section class=comments><p>First!</p></section></article>
<aside>More to read</aside></main><footer>All rights</footer>"""

ARTICLE_TEMPLATE = "<h1>{0}</h1><p>{1}</p><p>{2}</p>"
# Body template -> expected text. Placeholders: headline, short paragraph, long paragraph.
LAYOUTS = {
    f'<article class="post comments-open">{ARTICLE_TEMPLATE}</article>': "{0} {1} {2}",
    f'<div class="content-sidebar-wrap">{ARTICLE_TEMPLATE}<div class=sidebar>{{1}}</div></div>': "{0} {1} {2}",
    f"<div class=sidebar-wrap><article>{ARTICLE_TEMPLATE}</article><aside>{{2}}</aside></div>": "{0} {1} {2}",
    f"<form><div>{ARTICLE_TEMPLATE}</div><button>Send</button></form>": "{0} {1} {2}",
    "<form><p>{1}</p><p>{2}</p></form>": "{1} {2}",
    "<article><p>{2}</p><section id=social-impact><h2>{0}</h2><p>{1}</section>": "{2} {0} {1}",
    "<div><p>{2}</p></div><div><p>{1}</p></div>": "{2} {1}",
    "<div><h1>{0}</h1><p>{1}</p></div><div class=ad>{1}</div><div><p>{2}</p></div>": "{0} {1} {2}",
    "<article><header><h2>{0}</h2><p>{1}</p></header><p>{2}</p></article>": "{0} {1} {2}",
    "<div class=a><h1>{0}</h1><p>{1}</p></div><div class=b><p>{2}</p></div>": "{0} {1} {2}",
    "<article><p>{2}<table><tr><td>{1}<td><a href=/x>{0}</a></table></article>": "{2} {1} {0}",
    '<article><p>{2}<pre><code>x <span class="hljs-comment"># {0}</span></code>': "{2} x # {0}",
    "<article><h1>{0}</h1><h2>Ingredients</h2><ul><li>salt<li>{1}</ul><h2>Method</h2><p>{2}</p>"
    "</article>": "{0} Ingredients salt {1} Method {2}",
    "<div><h1>{0}</h1><p>{1}</p></div><div id=comments><article><p>{2}</article></div>": "{0} {1}",
    "<div class=ad>{2}</div><article></article><div class=cookie-notice><p>{1}</p></div>": "",
}


def pages(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            FULL_PAGE,
            "Fish & chips One bold link <p> café &amp; Two Three Four Five Six 7 < 8",
        ),
        ("just  text", "just text"),
        ("<p>cut off <a href='", "cut off"),
        ("<p>open<script>never closed", "open"),
        ("</div></p><P>stray</DIV>ends", "stray ends"),
        ("<nav>only a menu</nav>", ""),
        (
            "<form>Search<div id=page-sidebar><main>wrapped</main>Links</div></form>",
            "wrapped",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(9),
)
def test_extracts_main_text_from_single_page(source, text):
    assert main_text(source) == text


def test_extraction_handles_malformed_html():
    rng = Random(0)
    fragments = re.findall(r"<[^<>]*>|[^<]+|<", FULL_PAGE) + [
        "<",
        ">",
        '"',
        "<!--",
        "&",
        "<svg>",
        "<b",
    ]
    for _ in range(3000):
        text = main_text("".join(rng.choices(fragments, k=25)))
        assert text == " ".join(text.split())


def test_equivalence_classes_must_be_ordered_and_nested():
    outer = {"vector": 1, "support": 9, "tokens": [1, 2]}
    inner = {"vector": 2, "support": 5, "tokens": [3, 4]}

    def get_valid_classes(*tokens: int) -> set[int]:
        return {
            vector
            for vector, order in hash_class_orders(tokens, [outer, inner]).items()
            if order
        }

    assert get_valid_classes(1, 3, 4, 99, 3, 4, 2) == {1, 2}
    assert (
        get_valid_classes(1, 3, 2, 4)
        == get_valid_classes(3, 1, 4, 2)
        == get_valid_classes(1, 3, 4, 4, 3, 2)
        == {1}
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_infers_host_template_from_pages(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("covershift.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)
    legal_text = prose(rng, 300)
    repeated_text = prose(rng, 12)
    articles = [
        (prose(rng, 40), repeated_text if n % 2 else prose(rng, 9)) for n in range(30)
    ]
    sources = [
        NON_SEMANTIC_PAGE.format(*paragraphs, menu=prose(rng, 3), legal=legal_text)
        for paragraphs in articles
    ]
    rows = [
        (n, f"https://Mute.example:80/{n}", source) for n, source in enumerate(sources)
    ]
    duplicate_html = (
        f"<nav>Home</nav><article><h1>Same</h1><p>{repeated_text}</p></article>"
    )
    rows += [
        (100 + n, "//copies.example/", f"{duplicate_html}<footer>{n}</footer>")
        for n in range(9)
    ]
    expected = {n: " ".join(article) for n, article in enumerate(articles)}
    expected |= {100 + n: f"Same {repeated_text}" for n in range(9)}
    assert as_dict(extract_main_text(pages(spark, rows)), "page_id", "text") == expected
    assert main_text(rows[0][2]) == legal_text


def test_extracts_full_article_across_layouts_and_host_sizes(spark):
    rng, rows, expected = Random(1), [], []
    for (layout_id, (body, text)), n_pages in product(
        enumerate(LAYOUTS.items()), (1, 2, 3, 4, 9)
    ):
        for _ in range(n_pages):
            content = prose(rng, 4), prose(rng, 12), prose(rng, 70)
            source = f"<nav><a href=/>Home</a></nav>{body.format(*content)}<footer>Rights</footer>"
            rows.append((len(rows), f"//{layout_id}-{n_pages}.example/", source))
            expected.append((*rows[-1][:2], text.format(*content)))
    assert collect_tuples(extract_main_text(pages(spark, rows))) == expected


def test_selects_first_container_on_tie():
    assert (
        main_text("<div class=a><p>first</div><aside>x</aside><td><p>later</td>")
        == "first"
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    rng, sources_by_host = Random(2), defaultdict(set)
    optional_blocks = [
        "<aside>Tip</aside>",
        "<div class=box><h3>Also</h3></div>",
        "<p>said twice</p>",
    ]
    for host in "abcabcaa" * 5:
        items = "<li>item" * rng.randrange(3) + "<div>{}</div>" * 12
        extras = "".join(block for block in optional_blocks if rng.random() < 0.6)
        sources_by_host[host].add(
            f"<ul>{items}</ul>{extras}".format(*random_words(rng, 12))
        )
    expected = set()
    for host, sources in sources_by_host.items():
        sequences, classes = [Page(source).tokens for source in sources], defaultdict(
            set
        )
        for token in set().union(*sequences):
            classes[tuple(sequence.count(token) for sequence in sequences)].add(token)
        for vector, tokens in classes.items():
            support = len(vector) - vector.count(0)
            if support >= max(2, 0.1 * len(sources)) and min(tokens) < 0:
                expected.add((host, support, frozenset(tokens)))
    rows = [
        (0, f"//{host}/", source)
        for host, sources in sources_by_host.items()
        for source in [*sources] * 2
    ]
    actual = find_equivalence_classes(tokenize_pages(pages(spark, rows)), 0.1).collect()
    assert {
        (row.host, row.support, frozenset(row.tokens)) for row in actual
    } == expected


def test_host_template_identifies_article_among_similar_slots(spark):
    rng = Random(3)
    articles = [prose(rng, 80 if n else 3) for n in range(12)]
    teasers = [[f"<div>{prose(rng, 9)}</div>" for _ in range(11)] for _ in articles]
    sources = [
        "".join([*t[:9], f"<div><p>{a}</div>", *t[9:]])
        for a, t in zip(articles, teasers)
    ]
    rows = [(n, "//mute.example/", source) for n, source in enumerate(sources)]
    assert collect_tuples(extract_main_text(pages(spark, rows)), "page_id", "text") == [
        *enumerate(articles)
    ]
    assert main_text(sources[0]) != articles[0]


def test_handles_edge_case_rows(spark):
    long_text = prose(Random(0), 200_000)
    rows = [
        (None, None, "<p>a"),
        (1, "no url", None),
        (2, "", ""),
        (2, "", ""),
        (3, "//h", long_text),
    ]
    assert collect_tuples(extract_main_text(pages(spark, rows))) == [
        (*row[:2], text) for row, text in zip(rows, ["a", "", "", "", long_text])
    ]


def test_extracted_text_matches_article_element_on_sample_pages(
    spark, medium_dir, sample_result
):
    expected = []
    for page_id, url, source in collect_tuples(
        queries.read_table(spark, medium_dir, "pages")
    ):
        article = source.partition("<article>")[2].partition("</article>")[0]
        stripped_text = re.sub(r"<[^>]*>", "", re.sub(r"</?(p|h1|br)>", " ", article))
        text = " ".join(html.unescape(stripped_text).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(sample_result(queries.page_texts)) == expected
