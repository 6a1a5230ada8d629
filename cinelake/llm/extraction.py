"""Extract the main text from web pages by removing site templates and boilerplate.

The first pass hashes the subtree of every block element and counts the pages per host that contain each hash.
The second pass removes the frequent subtrees. Ads, menus and user comments keep their structure while their text
varies between pages, so subtrees outside the article root are also counted by *outline*, a hash of the tags only.
Page counts are ineffective on hosts with very few pages, so elements marked up as boilerplate are removed as well.

A site section with its own layout can be an arbitrarily small fraction of its host, so section templates are detected
by absolute page count.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from cinelake.llm.batches import flat_map, per_row
from cinelake.llm.columns import digest, null_to_empty, pack_rows, unpack_rows, url_host
from cinelake.llm.markup import Block, Element, Page
from cinelake.operators.skew import lookup_join
from cinelake.sources.scratch import ScratchTable, materialize, materialize

# Sentinel added to every page's hashes, so the subtree aggregation also yields the total page count.
_ALL_PAGES_KEY = -1


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of its host's template. Pages with duplicate content count once.

    Attributes:
        min_pages, min_share: Minimum number and fraction of the host's pages that must contain the subtree.
        article_share: Minimum fraction inside an ``article`` element, where text is more likely to be real content.
        outline_share: Minimum fraction of pages with the subtree's outline outside the article root, if its text varies.
        enough_pages: Page count that is sufficient outside articles, regardless of the fraction of the host. An outline
            must then be outside the article root on ``outline_share`` of the pages that have it in the same position.
    """

    min_pages: int = 3
    min_share: float = 0.3
    article_share: float = 0.9
    outline_share: float = 0.6
    enough_pages: int = 100


def _find_article_root(page: Page) -> Element | None:
    """Return the headline's nearest ancestor that is an article or contains most of the page's non-link text."""
    text_lengths = Counter()
    for block in page.blocks:
        text_lengths[block.element] += max(len(block.text) - block.linked, 0)
    for element in reversed(page.elements):
        text_lengths[element.block] += text_lengths[element]
    root = next(
        (
            element.block
            for element in page.elements
            if element.tag == "h1" and not element.furniture
        ),
        None,
    )
    while (
        root
        and root.tag != "article"
        and 2 * text_lengths[root] <= text_lengths[page.elements[0]]
    ):
        root = root.block
    return root


def _hash_outlines(page: Page) -> dict[Element, int]:
    """Hash the block tags of each outermost subtree outside the article root. List length does not affect the hash.

    A page without a headline has no outlines, because its article root cannot be identified.
    """
    root = ancestor = _find_article_root(page)
    ancestors = set()
    while ancestor and (ancestor := ancestor.block):
        ancestors.add(ancestor)
    child_hashes, outlines = defaultdict(set), {}
    for element in reversed(page.elements if ancestors else ()):
        if element.subtree is not None and not (
            element.in_article or element is root or element in ancestors
        ):
            outline = (
                xxh3_64_intdigest(
                    "\1".join(
                        ["", element.tag, *sorted(child_hashes[element])]
                    ).encode()
                )
                >> 1
            )
            child_hashes[element.block].add(hex(outline))
            if element.block in ancestors:
                outlines[element] = outline
    return outlines


def _hash_layout_slots(page: Page) -> dict[Element, int]:
    """Hash the tag path and nested block tags of each subtree outside articles, regardless of the article root."""
    path_hashes = {None: 0}
    child_hashes = defaultdict(set)
    slots = {}
    for element in page.elements:
        path_hashes[element] = xxh3_64_intdigest(
            element.tag.encode(), path_hashes[element.block]
        )
    for element in reversed(page.elements):
        if element.subtree is not None and not element.in_article:
            slots[element] = (
                xxh3_64_intdigest(
                    "\1".join(sorted(child_hashes[element])).encode(),
                    path_hashes[element],
                )
                >> 1
            )
            child_hashes[element.block].add(hex(slots[element]))
    return slots


def _find_section_elements(page: Page, section_hashes: Collection[int]) -> set[Element]:
    """Return the elements outside articles that belong to a subtree or layout slot in ``section_hashes``."""
    slots = _hash_layout_slots(page)
    article_elements = {_find_article_root(page) or page.elements[0]}
    matched = {
        element for element in _hash_outlines(page) if slots[element] in section_hashes
    }
    for element in page.elements:
        if element.block in article_elements:
            article_elements.add(element)
        if not element.in_article and (
            element.block in matched or element.subtree in section_hashes
        ):
            matched.add(element)
    # An article with mostly repeated text and no headline of its own is a duplicate, not a template.
    has_headline = any(
        element.tag == "h1" and not element.furniture
        for element in article_elements - matched
    )
    blocks = [
        block
        for block in _select_content_blocks(page, page.blocks)
        if block.element in article_elements
    ]
    repeated_chars = sum(
        len(block.text) for block in blocks if block.element in matched
    )
    is_duplicate = not has_headline and 2 * repeated_chars > sum(
        len(block.text) for block in blocks
    )
    return matched - article_elements if is_duplicate else matched


def _select_content_blocks(page: Page, blocks: list[Block]) -> list[Block]:
    """Drop boilerplate, then return the article's blocks if there are any, or else those with low link density."""
    content = [block for block in blocks if block.element.furniture is None]
    if not content:
        # Some sites wrap the whole page in a form, or in an element whose class looks like boilerplate.
        main_elements = [
            element
            for element in page.elements
            if element.in_main or element.in_article
        ]
        wrapper = (
            main_elements[0].block.furniture
            if main_elements and main_elements[0].block
            else None
        )
        content = [block for block in blocks if block.element.furniture is wrapper]
    main_blocks = [block for block in content if block.element.in_main]
    article_blocks = [
        block for block in main_blocks or content if block.element.in_article
    ]
    return article_blocks or [
        block for block in main_blocks or content if 2 * block.linked <= len(block.text)
    ]


def _extract_page_text(
    html: str | None,
    shares: Mapping[int, float],
    section_hashes: Collection[int],
    rule: TemplateRule,
) -> tuple[str, int]:
    """Return a page's main text and the number of template blocks removed."""
    page = Page(html)
    removed = {
        element
        for element, outline in _hash_outlines(page).items()
        if shares.get(outline, 0) >= rule.outline_share
    }
    for element in page.elements:
        threshold = rule.article_share if element.in_article else rule.min_share
        if element.block in removed or shares.get(element.subtree, 0) >= threshold:
            removed.add(element)
    if section_hashes:
        removed |= _find_section_elements(page, section_hashes)
    retained = [block for block in page.blocks if block.element not in removed]
    # An article with mostly repeated text is a duplicate, not a template.
    article_blocks = [
        block
        for block in page.blocks
        if block.element.in_article and block.element.furniture is None
    ]
    repeated_chars = sum(
        len(block.text) for block in article_blocks if block.element in removed
    )
    if 2 * repeated_chars > sum(len(block.text) for block in article_blocks):
        retained = [
            block
            for block in page.blocks
            if block.element not in removed or block.element.in_article
        ]
    return "\n".join(
        block.text for block in _select_content_blocks(page, retained)
    ), len(page.blocks) - len(retained)


def _page_keys() -> dict[str, Column]:
    return {"site": xxhash64(url_host("url")), "page": digest(null_to_empty("html"))}


def _hash_pages(pages_df: DataFrame) -> DataFrame:
    """Compute each page's hashes (``subtree``) and flag the section template candidates (``suspect``).

    Section templates never affect a page whose text is entirely inside an article, so its ``page`` key is null.
    """

    def hash_batch(rows: Iterator[tuple]) -> Iterator[tuple]:
        for site, page_key, html in rows:
            page = Page(html)
            blocks, outlines, slots = (
                _select_content_blocks(page, page.blocks),
                _hash_outlines(page),
                _hash_layout_slots(page),
            )
            content_hash = (
                xxh3_64_intdigest("\n".join(block.text for block in blocks).encode())
                >> 1
            )
            candidates = {element.subtree for element in page.elements}.union(
                map(slots.get, outlines)
            ) - {None}
            hashes = [
                _ALL_PAGES_KEY,
                *candidates.union(outlines.values(), slots.values()),
            ]
            is_article = all(block.element.in_article for block in blocks)
            yield site, None if is_article else page_key, content_hash, hashes, [
                subtree in candidates for subtree in hashes
            ]

    key_columns = (column.alias(name) for name, column in _page_keys().items())
    schema = "site bigint, page binary, content bigint, subtree array<bigint>, suspect array<boolean>"
    return flat_map(
        pages_df.filter(url_host("url") != "").select(*key_columns, "html"),
        hash_batch,
        schema,
    )


def _count_pages_per_subtree(subtrees_df: DataFrame, rule: TemplateRule) -> DataFrame:
    """Count, per ``site`` and frequent ``subtree``, the ``pages`` containing it and those flagging it as ``suspect``."""
    return (
        subtrees_df.groupBy("site", "subtree", "content")
        .agg(F.max("suspect").alias("suspect"))
        .groupBy("site", "subtree")
        .agg(count("*").alias("pages"), count_if("suspect").alias("suspect"))
        .filter(col("pages") >= rule.min_pages)
    )


def _find_section_templates(
    subtrees_df: DataFrame, counts_df: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Collect the hashes that meet the page count threshold into ``section``, per ``site`` and ``page``.

    The number of such hashes per host is unbounded, so each page gets only the ones it contains.
    """
    threshold = greatest(lit(rule.enough_pages), rule.outline_share * col("pages"))
    candidates_df = subtrees_df.filter(col("suspect") & isnotnull("page")).select(
        "site", "page", "subtree"
    )
    matched_df = lookup_join(
        candidates_df,
        counts_df.filter(col("suspect") >= threshold),
        ["site", "subtree"],
        "left_semi",
    )
    return matched_df.groupBy("site", "page").agg(
        collect_set("subtree").alias("section")
    )


def _find_site_templates(counts_df: DataFrame, rule: TemplateRule) -> DataFrame:
    """Build a ``template`` per host hash (``site``) that maps each frequent hash to its fraction of the host's pages.

    ``min_share`` limits the size of a template to a few times the subtree count of an average page.
    """
    totals_df = counts_df.filter(col("subtree") == _ALL_PAGES_KEY).select(
        "site", col("pages").alias("site_pages")
    )
    return (
        lookup_join(
            counts_df.filter(col("subtree") != _ALL_PAGES_KEY), totals_df, ["site"]
        )
        .withColumn("share", col("pages") / col("site_pages"))
        .filter(col("share") >= rule.min_share)
        .groupBy("site")
        .agg(
            map_from_entries(collect_list(struct("subtree", "share"))).alias("template")
        )
    )


def extract_main_text(
    pages_df: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and the number of ``template_blocks`` removed to every row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null or empty HTML yields an empty string. No template applies to a page whose ``url`` is null or
    has no host. Duplicate rows are preserved but counted once. Existing columns with the same names are overwritten.
    """
    page_hashes = ScratchTable(_hash_pages(pages_df))
    subtrees_df = page_hashes.rows.select(
        "site", "page", "content", inline(arrays_zip("subtree", "suspect"))
    )
    page_counts = ScratchTable(_count_pages_per_subtree(subtrees_df, rule))
    site_templates_df = materialize(_find_site_templates(page_counts.rows, rule))
    section_templates_df = materialize(
        _find_section_templates(subtrees_df, page_counts.rows, rule)
    )
    page_hashes.discard()
    page_counts.discard()

    extract_udf = per_row(
        lambda html, template, section: _extract_page_text(
            html, dict(template or ()), set(section or ()), rule
        ),
        "struct<text: string, deleted: int>",
    )
    with_sections_df = lookup_join(
        pack_rows(pages_df, **_page_keys()),
        section_templates_df,
        ["site", "page"],
        "left",
    )
    joined_df = lookup_join(with_sections_df, site_templates_df, ["site"], "left")
    extracted_df = joined_df.withColumn(
        "main", extract_udf(col("row.html"), col("template"), col("section"))
    )
    return unpack_rows(
        extracted_df, text=col("main.text"), template_blocks=col("main.deleted")
    )
