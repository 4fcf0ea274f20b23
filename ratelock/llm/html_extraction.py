"""Main text extraction for web pages, inferring each host's template from token equivalence classes.

Tokens that a template emits together occur equally often in every page of a host: they share an occurrence
vector (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). The vector has one entry
per page, so it is never built. It is fingerprinted by the sum of its entries' hashes, which is partially
aggregated before the shuffle like a count, so every page of even the largest host can be used.

A large host has an unbounded number of classes, so each page is joined only to its own. Every class contains
an element, so pages with the same set of element roles (the same layout) have the same classes.

`html_template` then nests the classes that are valid in a page and extracts the remaining slots.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from ratelock.llm.batches import map_texts
from ratelock.llm.documents import text_or_empty
from ratelock.llm.groups import Groups
from ratelock.llm.html_page import Page
from ratelock.llm.html_template import (
    Template,
    extract_article_text,
    count_non_link_chars,
)
from ratelock.sources.files import materialize

_TOTAL_COLUMNS = ("vector", "pages", "uses", "position", "chars")
_BY_LAYOUT = Groups(["host", "layout"], within=["page_id", "url"])
_BY_ELEMENT = Groups(["host", "token"], within=["layout"])


def _extract_host(url: Column) -> Column:
    return lower(
        regexp_extract(
            coalesce(url, lit("")), r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _layout(page: Page) -> int:
    """Return a hash of the page's distinct element roles."""
    return (
        xxh3_64_intdigest(
            repr(sorted({element.role for element in page.elements})).encode()
        )
        >> 1
    )


def _find_layouts(batch: pa.RecordBatch) -> dict:
    return {"layout": [_layout(Page(html)) for html in batch["html"].to_pylist()]}


def _count_tokens(batch: pa.RecordBatch) -> dict:
    """Aggregate statistics per host and token over the pages in a batch.

    `holder` is a text token's enclosing element. `layouts` lists an element's layouts with their salt bitmasks.
    """
    totals: dict[tuple, list[int]] = {}
    layouts: dict[tuple, Counter[int]] = defaultdict(Counter)
    for host, page_key, salt_mask, html in zip(
        *batch.select(["host", "page_key", "lanes", "html"]).to_pydict().values()
    ):
        page = Page(html)
        layout = _layout(page)
        for element in page.elements:
            layouts[host, element.role, None][layout] |= salt_mask
        parent_roles = {block.role: block.element.role for block in page.blocks}
        char_counts: Counter[int] = Counter()
        for block in page.blocks:
            char_counts.update(
                dict.fromkeys(
                    (block.role, block.element.role), count_non_link_chars(block)
                )
            )
        counts = Counter(page.tokens)
        entry_hashes = {
            count: xxh32_intdigest(f"{page_key} {count}".encode()) >> 2
            for count in set(counts.values())
        }
        for position, (token, count) in enumerate(counts.items()):
            total = totals.setdefault(
                (host, token, parent_roles.get(token)), [0] * len(_TOTAL_COLUMNS)
            )
            for i, value in enumerate(
                (entry_hashes[count], 1, count, position, char_counts.get(token, 0))
            ):
                total[i] += value
    column_names = ("host", "token", "holder", *_TOTAL_COLUMNS)
    columns = list(zip(*(key + tuple(total) for key, total in totals.items()))) or [
        ()
    ] * len(column_names)
    return dict(zip(column_names, columns)) | {
        "layouts": [list(layouts.get(key, {}).items()) for key in totals]
    }


def _build_equivalence_classes(counts_df: DataFrame, min_pages: int) -> DataFrame:
    """Return each host's equivalence classes with their `members` and a representative element as `token`."""
    class_keys = ["host", "vector", "pages", "uses"]
    element_token = when(col("holder").isNull(), col("token"))
    tokens_df = materialize(
        counts_df.groupBy("host", "token", "holder")
        .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
        .where(col("pages") >= min_pages)
        .withColumn(
            "element", F.max(element_token).over(Window.partitionBy(*class_keys))
        )
        # Text-only classes, such as the paragraphs of a duplicated article, are not part of a template.
        .where(col("element").isNotNull())
    )
    # An element's constant text can differ between layouts, so sum its length over the whole host.
    constant_chars_df = tokens_df.groupBy("host", col("holder").alias("token")).agg(
        F.sum("chars").alias("constant")
    )
    variable_chars = (col("chars") - coalesce("constant", lit(0))).alias(
        "variable_chars"
    )
    member = struct("position", "token", "holder", "pages", "uses", variable_chars)
    return (
        tokens_df.join(constant_chars_df, ["host", "token"], "left")
        .groupBy("host", "element")
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumnRenamed("element", "token")
    )


def _build_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return the equivalence classes per host and layout as JSON. Each row holds at most one page's tokens."""
    page_key = xxhash64("page_id", "url", "html").alias("page_key")
    keyed_df = pages.select(
        "host", page_key, _BY_LAYOUT.lane_bit().alias("lanes"), "html"
    )
    totals_ddl = ", ".join(f"{name} long" for name in _TOTAL_COLUMNS)
    schema = f"host string, token long, holder long, {totals_ddl}, layouts array<struct<layout: long, lanes: long>>"
    counts_df = materialize(map_texts(keyed_df, _count_tokens, schema, "html"))
    salt_mask = bit_or("lanes").alias("lanes")
    classes_json = to_json(
        sort_array(collect_list("members")), {"ignoreNullFields": "false"}
    ).alias("classes")
    elements_df = (
        counts_df.select("host", "token", inline("layouts"))
        .groupBy("host", "token", "layout")
        .agg(salt_mask)
    )
    classes_df = _BY_ELEMENT.summarize(elements_df).join(
        _build_equivalence_classes(counts_df, min_pages), ["host", "token"]
    )
    return (
        _BY_ELEMENT.join(
            elements_df.withColumnRenamed("lanes", "page_lanes"), classes_df
        )
        .groupBy("host", "layout")
        .agg(bit_or("page_lanes").alias("lanes"), classes_json)
    )


def _extract_text_batch(batch: pa.RecordBatch) -> dict:
    classes = batch["classes"].to_pylist()
    templates = {
        classes_json: Template.deduced(json.loads(classes_json))
        for classes_json in set(classes)
        if classes_json
    }
    return {
        "text": [
            extract_article_text(Page(html), templates.get(key))
            for html, key in zip(batch["html"].to_pylist(), classes)
        ]
    }


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 3,
) -> DataFrame:
    """Extract each page's article text without boilerplate. Returns `page_id`, `url` and `text` for every input row.

    Character references are decoded, whitespace inside a block is collapsed to one space, and blocks are separated by
    a blank line. A token belongs to a host's template if it occurs in at least `min_pages` of its pages, regardless of
    host size. Variable non-article content, such as adverts and comments, is detected by its position outside the main
    slot or by unambiguous markup. Template headings are kept where they introduce the article text. A page that does
    not match its host's template falls back to single-page extraction.

    Null or empty HTML gives an empty text. Pages whose URL has no host are treated as one host. If frames contain the
    same amount of prose, the first is chosen. Null ids and duplicate rows pass through, long and deeply nested
    pages are parsed in full, empty input gives empty output, and other columns are never read.
    """
    input_df = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).alias("url"),
        _extract_host(col(url_col)).alias("host"),
        make_valid_utf8(text_or_empty(html_col)).alias("html"),
    )
    with_layouts_df = map_texts(
        input_df,
        _find_layouts,
        "page_id long, url string, host string, html string, layout long",
        "html",
    )
    with_templates_df = _BY_LAYOUT.attach(
        with_layouts_df, _build_templates(input_df, min_pages), "left"
    )
    return map_texts(
        with_templates_df,
        _extract_text_batch,
        "page_id long, url string, text string",
        "html",
    )
