import html
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from ratelock.llm.html_extraction import _build_templates, extract_main_text
from ratelock.llm.html_page import Page
from ratelock.llm.html_template import Template, extract_article_text
from ratelock.llm.queries import html_extraction, table
from tests.llm.made_up import sorted_rows, pages, make_prose


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a synthetic page with non-semantic markup and a boilerplate notice longer than any article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments = (
        f"<div class=r><p>{make_prose(f'remark {page_id}', 90 if page_id == 0 else 4)}</p></div>"
        * (1 + page_id % 2)
    )
    return (
        f"<div class=a><a href=/>Home</a> <a href=/{page_id}>Page {page_id}</a></div>"
        f"<div class=b><p>{make_prose('notice', 900)}</p></div>"
        f"<div class=c><h1>Title {page_id}</h1><div class=d>{body}<div class=e>Tell a friend</div></div></div>"
        f"<div class=f>Buy item {page_id}</div><div class=g>{comments}</div><div class=h>All rights reserved</div>"
    )


def test_infers_host_template_from_its_pages(spark, either_join):
    articles = [
        ["Short."],
        *[
            [make_prose(f"{n} {p}", 40) for p in range(1 + n % 3)] + ["The end."]
            for n in range(1, 9)
        ],
    ]
    rows = [
        (n, f"https://News.test:8080/{n}", make_non_semantic_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    actual = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    assert actual == {
        n: "\n\n".join([f"Title {n}", *paragraphs])
        for n, paragraphs in enumerate(articles)
    }
    assert "Short." not in extract_article_text(Page(rows[0][2]), None)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("plain &amp; simple&#33;", ["plain & simple!"]),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};",
            ["A\N{REPLACEMENT CHARACTER}"],
            id="long references",
        ),
        (
            "<P>one\n  <B>tw</B>o<br>three<p>1 < 2 &lt;p&gt;",
            ["one two three", "1 < 2 <p>"],
        ),
        (
            "<script>a='</p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>kept</p><script>cut",
            ["kept"],
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>a</p><footer>f</footer></article>",
            ["T", "a"],
        ),
        (
            "<article><p>a<span class=ad>buy</span></p><aside>s</aside><form>f</form><p hidden>h<p>b</article>",
            ["a", "b"],
        ),
        (
            "<main><p>a</p><div id=readerComments><article><p>much longer text</p></article></div></main>",
            ["a"],
        ),
        (
            "<form><div class=with-sidebar><h1>T</h1><p>text</p><div class=sidebar>s</div></div></form>",
            ["T", "text"],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p><a href=x>f</a></article>",
            [*"abcdef"],
        ),
        (
            "<article><p>text</p><div><a href=1>one</a> <a href=2>two</a></div></article>",
            ["text"],
        ),
        ("<pre><code>x <span class=comment># why</span></code></pre>", ["x # why"]),
        (
            "<article><section id=related-work>a</section><section id=market-share>b</section></article>",
            ["a", "b"],
        ),
        (
            "<article><h2 id=social-history>a</h2><p>b<h2 id=cookies>c</h2><p>d</article>",
            [*"abcd"],
        ),
        ("<p>Price <span class=share-price>12.5</span> today", ["Price 12.5 today"]),
        (
            "<h1>T</h1><article class='post category-social-policy'><p>text</article>",
            ["T", "text"],
        ),
        (
            "<h1>T</h1><div class=modal-logic><p>text</div><div class=share-buttons>b</div>",
            ["T", "text"],
        ),
        (
            "<article><p>a<ul class=related-reading><li><a href=1>link</a></ul></article>",
            ["a"],
        ),
        (
            "<article><p>a<div class=comments-hosted><h3>Two</h3><p class=comment>a remark</div></article>",
            ["a"],
        ),
        (
            "<div><h1>T</h1><p>text</div><div class=comments-hosted><p>a far longer remark</div>",
            ["T", "text"],
        ),
        (
            "<h1>T</h1><section id=intro>a text</section><section id=related-work>b</section>",
            ["T", "a text", "b"],
        ),
        (
            "<main><p>a<section id=one><p>b<section id=two>the longest</section></section>",
            ["a", "b", "the longest"],
        ),
        (
            "<article><section id=public-comments>a</section><p class=shop-ad>b<p class=ad-300x250>c</article>",
            ["a"],
        ),
        ("<nav><p>only a menu</p></nav></div></b>", []),
    ],
)
def test_extracts_text_without_template(markup, blocks):
    assert extract_article_text(Page(markup), None) == "\n\n".join(blocks)


def test_out_of_order_or_interleaved_equivalence_classes_are_invalid():
    page = Page("")
    template = Template.of([[1, 2], [3, 4], [5, 6]], (), {})
    for tokens, expected in (
        ([1, 3, 4, 3, 4, 2, 6, 5], {1, 2, 3, 4}),
        ([1, 3, 2, 4, 5, 6], {1, 2, 5, 6}),
        ([1], set()),
    ):
        page.tokens = tokens
        assert template.valid_tokens(page) == expected


def test_handles_edge_case_pages(spark):
    duplicate_html = "<nav>menu</nav><article><h1>T</h1><p>one</p><p>two</p></article>"
    rows = [
        (n, f"http://mirror.test/{n}", duplicate_html, "T\n\none\n\ntwo")
        for n in (1, 2, 3, 3)
    ]
    rows += [(4, None, None, ""), (5, "", "", ""), (None, "no url at all", "<p>a", "a")]
    rows += [
        (6, None, "<div>" * 20_000 + "deep", "deep"),
        (7, None, "<p>x" * 50_000, "\n\n".join("x" * 50_000)),
    ]
    extracted_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert sorted_rows(extracted_df) == sorted_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    expected = []
    for page_id, url, markup in table(spark, folder, "pages").collect():
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<br?>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(html_extraction(spark, folder).collect()) == sorted(expected)


def make_main_section_page(page_id: int, body: str) -> tuple:
    """Build a (page_id, url, html) row for the synthetic site's main section."""
    return (
        page_id,
        f"https://news.test/{page_id}",
        f"<div class=x>Daily news</div><div class=y>{body}</div>",
    )


def test_small_section_of_large_host_gets_its_own_template(spark, either_join):
    articles = [
        ["Short."],
        *[[make_prose(f"{n} {p}", 40) for p in range(1 + n % 3)] for n in range(1, 9)],
    ]
    rows = [
        (n, f"https://news.test/{n}", make_non_semantic_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    rows += [
        make_main_section_page(n, f"<p>{make_prose(n)}</p>") for n in range(9, 400)
    ]
    actual = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    section_texts = {
        n: "\n\n".join([f"Title {n}", *paragraphs])
        for n, paragraphs in enumerate(articles)
    }
    assert actual == section_texts | {n: make_prose(n) for n in range(9, 400)}


def test_removes_section_specific_boilerplate_at_same_dom_path(spark):
    rows = [
        (
            n,
            "https://news.test",
            f"<div class=b><p>{make_prose(section, 900)}</p></div><div class={section}><p>{make_prose(n)}</div>",
        )
        for n, section in enumerate(["small"] * 3 + ["large"] * 60)
    ]
    rows = [
        (n, url, f"<div class={'u' if n < 3 else 'v'}></div>{markup}")
        for n, url, markup in rows
    ]
    actual = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    assert actual == {n: make_prose(n) for n in range(63)}


def test_preserves_article_text_inside_rare_markup(spark):
    texts = {n: [make_prose(n), make_prose(f"box {n}", 400)] for n in range(3)}
    texts |= {n: [make_prose("quote"), make_prose("copied")] for n in range(3, 6)} | {
        n: [make_prose(n)] for n in range(6, 80)
    }
    body_formats = ["<p>{}</p><div class=z><p>{}</p></div>"] * 3 + [
        "<blockquote>{}</blockquote><p>{}</p>"
    ] * 3
    texts[80] = [make_prose("first"), make_prose("second")]
    body_formats += ["<p>{}</p>"] * 74 + ["<p>{}</p><p>{}</p>"]
    rows = [
        make_main_section_page(n, body_formats[n].format(*blocks))
        for n, blocks in texts.items()
    ]
    actual = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    assert actual == {n: "\n\n".join(blocks) for n, blocks in texts.items()}


def test_preserves_headings_shared_by_all_articles_on_host(spark):
    recipe_html = (
        "<h2>Our kitchen</h2><article><h1>{}</h1><h2>{}</h2><ul><li>{}</ul><h2>{}</h2><p>{}</p>"
        "<h3>More recipes</h3><div class=more><a href=/>Soup</a></div></article>"
    )
    texts = {
        n: [f"Dish {n}", "Ingredients", make_prose(n, 5), "Method", make_prose(-n)]
        for n in range(1, 7)
    }
    rows = [
        (
            n,
            f"https://{'small' if n < 3 else 'large'}.test/{n}",
            recipe_html.format(*blocks),
        )
        for n, blocks in texts.items()
    ]
    actual = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    # Two pages are too few to infer a template, so the small host's last heading is not detected as boilerplate.
    assert actual == {
        n: "\n\n".join(blocks + ["More recipes"] * (n < 3))
        for n, blocks in texts.items()
    }


def test_equivalence_classes_match_explicit_occurrence_vectors(spark):
    rows = [
        (n, "", make_non_semantic_page(n, [make_prose(p, 5) for p in range(n % 4)]))
        for n in range(12)
    ]
    rows += [make_main_section_page(n, "<p>same</p>" * (n % 3)) for n in range(12, 20)]
    parsed_pages = [Page(markup) for *_, markup in rows]
    tokens_by_vector = defaultdict(set)
    for token in {token for page in parsed_pages for token in page.tokens}:
        tokens_by_vector[tuple(page.tokens.count(token) for page in parsed_pages)].add(
            token
        )
    text_tokens = {block.role for page in parsed_pages for block in page.blocks}
    expected = {
        frozenset(tokens)
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 3 and tokens - text_tokens
    }

    templates = _build_templates(
        pages(spark, rows).withColumn("host", lit("news.test")), min_pages=3
    ).collect()
    classes = [
        members for template in templates for members in json.loads(template.classes)
    ]
    assert {
        frozenset(member["token"] for member in members) for members in classes
    } == expected
