"""Extract the main text of web pages by removing site templates and boilerplate.

Every subtree of every page is hashed, and the hashes are counted per host. Subtrees that recur on
many of a host's pages are treated as its template and removed. Elements marked up as menus, ads,
comments or similar boilerplate are also removed, since these often differ from page to page.
"""

from collections.abc import Container
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.addresses import extract_host
from tallywatch.llm.distribute import configure_text_workers, sanitize_text
from tallywatch.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADER,
    PROSE_TAGS,
    Outline,
    Subtree,
    digest,
)
from tallywatch.operators.skew import balanced_join
from tallywatch.storage.folders import Scratch, materialize

# Minimum fraction of a page's non-template text an element needs to qualify as the article.
_ARTICLE_SHARE = 0.6
# Tags used for page layout rather than text structure.
_CONTAINER_TAGS = ("div", "html", "td")
# Score multiplier for text in the same container as the headline.
_HEADLINE_BONUS = 3

_EXTRACTED_COLUMNS = ["text", "declared_language"]
_EXTRACTED_SCHEMA = ", ".join(f"{name} string" for name in _EXTRACTED_COLUMNS)


@dataclass(frozen=True)
class _TemplateThresholds:
    """Thresholds used by :func:`find_templates`."""

    min_pages: int = 3
    min_share: float = 0.05
    sitewide_share: float = 0.8
    many_pages: int = 20


def find_templates(
    pages: DataFrame,
    html_column: str = "html",
    url_column: str = "url",
    min_pages: int = _TemplateThresholds.min_pages,
    min_share: float = _TemplateThresholds.min_share,
    sitewide_share: float = _TemplateThresholds.sitewide_share,
    many_pages: int = _TemplateThresholds.many_pages,
) -> DataFrame:
    """Return one row per ``host`` and recurring ``subtree`` digest, with an ``is_sitewide`` flag.

    A subtree is recurring if it appears on at least ``min_pages`` of the host's pages and also
    reaches either the fraction ``min_share`` or the absolute count ``many_pages``. It is site-wide
    if it appears on at least ``2 * min_pages`` pages and ``sitewide_share`` of the host's pages.
    Duplicates of an article count as one page, and pages without a host are ignored.
    """
    thresholds = _TemplateThresholds(min_pages, min_share, sitewide_share, many_pages)
    with Scratch(pages.sparkSession, "subtrees") as scratch:
        page_hashes = _hash_pages(pages, html_column, url_column)
        return materialize(
            _find_recurring_subtrees(page_hashes, thresholds, scratch), "templates"
        )


def _hash_pages(pages: DataFrame, html_column: str, url_column: str) -> DataFrame:
    """Compute ``markup``, ``content`` and ``subtrees`` digests for each page with a ``host``."""
    configure_text_workers(pages.sparkSession)

    @F.pandas_udf("content bigint, subtrees array<bigint>")
    def hash_subtrees(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_compute_digests, map(Outline, htmls)), columns=["content", "subtrees"]
        )

    page_hashes = pages.select(
        *_page_key(html_column, url_column),
        hash_subtrees(sanitize_text(html_column)).alias("page"),
    )
    return page_hashes.dropna(subset="host").select("host", "markup", "page.*")


def _page_key(html_column: str, url_column: str) -> tuple[Column, Column]:
    html_hash = F.xxhash64(sanitize_text(html_column))
    return extract_host(F.col(url_column)).alias("host"), html_hash.alias("markup")


def _find_recurring_subtrees(
    page_hashes: DataFrame, thresholds: _TemplateThresholds, scratch: Scratch
) -> DataFrame:
    distinct_pages = scratch.keep(
        page_hashes.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees"))
    )
    host_page_counts = distinct_pages.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    repeated_subtrees = scratch.keep(
        distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= thresholds.min_pages)
    )
    share = F.col("pages") / F.col("host_pages")
    is_sitewide = (share >= thresholds.sitewide_share) & (
        F.col("pages") >= 2 * thresholds.min_pages
    )
    return (
        balanced_join(repeated_subtrees, host_page_counts, ["host"])
        .where(
            (share >= thresholds.min_share) | (F.col("pages") >= thresholds.many_pages)
        )
        .select("host", "subtree", is_sitewide.alias("is_sitewide"))
    )


def _match_page_templates(
    page_hashes: DataFrame, templates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Collect each page's ``recurring`` and ``sitewide`` subtrees by ``host`` and ``markup``."""
    page_hashes = scratch.keep(page_hashes.dropDuplicates(["host", "markup"]))
    subtrees = page_hashes.select(
        "host", "markup", F.explode("subtrees").alias("subtree")
    )
    page_templates = (
        balanced_join(subtrees, templates, ["host", "subtree"])
        .groupBy("host", "markup")
        .agg(
            F.collect_list("subtree").alias("recurring"),
            F.collect_list(F.when(F.col("is_sitewide"), F.col("subtree"))).alias(
                "sitewide"
            ),
        )
    )
    return materialize(page_templates, "templates")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    html_column: str = "html",
    url_column: str = "url",
    broadcast_rows: int = 4_000_000,
) -> DataFrame:
    """Add each page's main ``text`` and ``declared_language``, overwriting them if present.

    ``templates`` is the output of :func:`find_templates`, computed from ``pages`` by default. The
    text contains the article's blocks in document order, one per line, with HTML entities decoded
    and whitespace collapsed. Paragraphs shared between articles are kept unless they are site-wide.

    Up to ``broadcast_rows`` template subtrees (at most 16 bytes each) are broadcast to avoid
    shuffling the pages. Larger sets are joined to the compressed page outlines, with the same
    result. In that case, the HTML column is shuffled only if it is used downstream.

    Null, empty and text-free pages produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no length or depth limit. A page without a usable URL has no template
    and is cleaned using its markup alone. Duplicate rows each get the same result.
    """
    configure_text_workers(pages.sparkSession)
    keyed_pages = pages.select(
        F.struct("*").alias("page"),
        sanitize_text(html_column).alias("html"),
        *_page_key(html_column, url_column),
    )
    with Scratch(pages.sparkSession, "subtrees") as scratch:
        page_hashes = _hash_pages(pages, html_column, url_column)
        if templates is None:
            page_hashes = scratch.keep(page_hashes)
            templates = scratch.keep(
                _find_recurring_subtrees(page_hashes, _TemplateThresholds(), scratch)
            )
        if templates.count() <= broadcast_rows:
            extracted = _extract_by_lookup(keyed_pages, templates)
        else:
            extracted = _extract_by_join(
                keyed_pages, _match_page_templates(page_hashes, templates, scratch)
            )
    page = F.col("page")
    for name in _EXTRACTED_COLUMNS:
        page = page.withField(name, F.col("found")[name])
    return extracted.select(page.alias("page")).select("page.*")


def _extract_by_lookup(keyed_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract each ``page`` into ``found`` using a broadcast lookup of sorted template keys."""
    host_digest = F.xxhash64(F.col("host").cast("string"))
    key = host_digest.bitwiseXOR(F.col("subtree").cast("long"))
    template_keys = (
        templates.dropna(subset=["host", "subtree"])
        .select(key.alias("key"), "is_sitewide")
        .toArrow()
    )
    broadcast_keys = keyed_pages.sparkSession.sparkContext.broadcast(
        [
            np.sort(table["key"].to_numpy())
            for table in (
                template_keys,
                template_keys.filter(template_keys["is_sitewide"]),
            )
        ]
    )

    def extract_page(html: str, host_hash: int) -> tuple[str, str | None]:
        page = Outline(html)
        digests = np.array([subtree.digest for subtree in page.subtrees], np.int64)
        template_digests = (
            set(digests[_isin_sorted(digests ^ host_hash, keys)].tolist())
            for keys in broadcast_keys.value
        )
        return extract_page_text(page, *template_digests), page.language

    @F.pandas_udf(_EXTRACTED_SCHEMA)
    def extract_batch(htmls: pd.Series, host_hashes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(extract_page, htmls, host_hashes), columns=_EXTRACTED_COLUMNS
        )

    return keyed_pages.select("page", extract_batch("html", host_digest).alias("found"))


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return sorted_keys.searchsorted(keys, "right") > sorted_keys.searchsorted(keys)


def _extract_by_join(keyed_pages: DataFrame, page_templates: DataFrame) -> DataFrame:
    """Extract each ``page`` into ``found`` by joining its outline to its matching templates."""

    @F.pandas_udf("binary")
    def pack_outlines(htmls: pd.Series) -> pd.Series:
        return htmls.map(lambda html: Outline(html).pack())

    def extract_page(
        packed_outline: bytes, *digest_arrays: np.ndarray | None
    ) -> tuple[str, str | None]:
        page = Outline.unpack(packed_outline)
        template_digests = (
            () if digests is None else set(digests.tolist())
            for digests in digest_arrays
        )
        return extract_page_text(page, *template_digests), page.language

    @F.pandas_udf(_EXTRACTED_SCHEMA)
    def extract_batch(
        outlines: pd.Series, recurring: pd.Series, sitewide: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(extract_page, outlines, recurring, sitewide), columns=_EXTRACTED_COLUMNS
        )

    page_outlines = keyed_pages.select(
        "page", "host", "markup", pack_outlines("html").alias("outline")
    )
    return balanced_join(
        page_outlines, page_templates, ["host", "markup"], "left"
    ).select("page", extract_batch("outline", "recurring", "sitewide").alias("found"))


def extract_page_text(
    page: Outline, recurring: Container[int] = (), sitewide: Container[int] = ()
) -> str:
    """Return a page's text with boilerplate and the given template subtrees removed."""
    if not page.blocks:
        return ""
    content_mask = _build_content_mask(page)
    for subtree in page.subtrees:
        if subtree.digest in sitewide:
            _mask_subtree(content_mask, subtree)

    # A frequently reposted article also recurs, but must not be treated as a template.
    count_chars = _make_text_counter(page, content_mask)
    unique_mask = content_mask.copy()
    repost_start = len(page.blocks)
    shared_subtrees = []
    for subtree in reversed(page.subtrees):
        if subtree.digest in recurring and subtree.first < repost_start:
            if subtree.part == ARTICLE or _is_main_content(subtree, page, count_chars):
                repost_start = subtree.first
            else:
                _mask_subtree(unique_mask, subtree)
                shared_subtrees.append(subtree)

    count_unique_text = _make_text_counter(page, unique_mask)
    article, span = _find_article(
        page, count_unique_text if any(unique_mask) else count_chars
    )
    for subtree in shared_subtrees:
        parent_is_content = subtree.parent is article or count_unique_text(
            subtree.parent
        )
        if subtree is not article and not (
            subtree.tag in PROSE_TAGS and parent_is_content
        ):
            _mask_subtree(content_mask, subtree)
    link_prefix_sums = [0, *accumulate(page.linked)]
    for subtree in page.subtrees:
        is_smaller_than_article = subtree.end - subtree.first < len(span)
        is_menu = link_prefix_sums[subtree.end] - link_prefix_sums[
            subtree.first
        ] > 2 * count_chars(subtree)
        if (
            is_smaller_than_article
            and is_menu
            and subtree.tag in ("div", "ol", "ul")
            and not subtree.has_headline
        ):
            _mask_subtree(content_mask, subtree)
    return "\n".join(page.blocks[i] for i in span if content_mask[i])


def _compute_digests(page: Outline) -> tuple[int, list[int]]:
    """Return a content digest for deduplicating articles, and the distinct subtree digests."""
    content = [
        block
        for block, is_content in zip(page.blocks, _build_content_mask(page))
        if is_content
    ]
    return digest(content), sorted({subtree.digest for subtree in page.subtrees})


def _mask_subtree(content_mask: bytearray, subtree: Subtree) -> None:
    content_mask[subtree.first : subtree.end] = bytes(subtree.end - subtree.first)


def _make_text_counter(page: Outline, content_mask: bytearray):
    """Return a function that counts the non-link characters in a subtree's content blocks."""
    char_counts = (
        (len(block) - link_chars) * is_content
        for block, link_chars, is_content in zip(page.blocks, page.linked, content_mask)
    )
    prefix_sums = [0, *accumulate(char_counts)]
    return lambda subtree: prefix_sums[subtree.end] - prefix_sums[subtree.first]


def _is_main_content(subtree: Subtree, page: Outline, count_chars) -> bool:
    """Check whether a subtree has the headline, multiple blocks and most of the page's text."""
    has_article = subtree.has_headline and subtree.end - subtree.first > 1
    return has_article and 2 * count_chars(subtree) > count_chars(page.subtrees[-1])


def _build_content_mask(page: Outline) -> bytearray:
    """Return a mask selecting the blocks outside elements marked as boilerplate.

    A form or a container with a class like ``has-sidebar`` is kept if it wraps the whole article.
    """
    content_mask = bytearray([True]) * len(page.blocks)
    count_chars = _make_text_counter(page, content_mask)
    article_subtrees = set()
    for subtree in reversed(page.subtrees):
        if subtree.part == ARTICLE or subtree.parent in article_subtrees:
            article_subtrees.add(subtree)
        if subtree.part == FURNITURE or (
            subtree.part == HEADER and subtree not in article_subtrees
        ):
            is_wrapper_tag = subtree.tag in (
                "article",
                "div",
                "form",
                "main",
                "section",
            )
            if not (is_wrapper_tag and _is_main_content(subtree, page, count_chars)):
                _mask_subtree(content_mask, subtree)
    return content_mask


def _find_article(page: Outline, count_chars) -> tuple[Subtree, range]:
    """Return the element containing the article text and the range of blocks the article spans.

    Prefers the innermost element that is marked as an article and holds most of the text. Falls
    back to the headline's position if none is marked, and to text length if there is no headline.
    """
    headlines = [s for s in page.subtrees if s.tag == "h1" and count_chars(s)]
    marked_articles = [
        subtree
        for subtree in page.subtrees
        if subtree.part == ARTICLE and count_chars(subtree)
    ]
    if headlines and not marked_articles:
        return _find_body_after_headline(headlines[0], page, count_chars)
    candidates = marked_articles or [
        subtree for subtree in page.subtrees if subtree.tag in _CONTAINER_TAGS
    ]
    min_chars = _ARTICLE_SHARE * max(map(count_chars, candidates))
    candidates = [
        subtree for subtree in candidates if count_chars(subtree) >= min_chars
    ]
    article = next(
        (s for s in candidates if headlines and s.has_headline), candidates[0]
    )
    if not article.has_headline and any(
        map(count_chars, _find_similar_siblings(article, page))
    ):
        article = article.parent
    return article, range(article.first, article.end)


def _find_body_after_headline(
    headline: Subtree, page: Outline, count_chars
) -> tuple[Subtree, range]:
    """Return the container with the most direct text, and the blocks from the headline to its end.

    Comments and teasers each have their own container, so the article outscores them even when
    their combined text is longer.
    """
    nearest_container, scores = {}, {}
    for subtree in reversed(page.subtrees):
        nearest_container[subtree] = (
            subtree
            if subtree.tag in _CONTAINER_TAGS
            else nearest_container[subtree.parent]
        )
        if subtree.tag in _CONTAINER_TAGS:
            scores[subtree] = count_chars(subtree)
        if subtree.parent and (subtree.tag in _CONTAINER_TAGS or subtree is headline):
            scores[nearest_container[subtree.parent]] -= count_chars(subtree)
    scores[nearest_container[headline]] *= _HEADLINE_BONUS
    body = max(
        (container for container in scores if container.end > headline.first),
        key=scores.get,
    )
    if body.first <= headline.first:
        return body, range(body.first, body.end)
    sections = [body, *filter(scores.get, _find_similar_siblings(body, page))]
    return body, range(headline.first, max(section.end for section in sections))


def _find_similar_siblings(subtree: Subtree, page: Outline) -> list[Subtree]:
    signature = subtree.parent, subtree.tag, subtree.style_class
    matches = (
        s for s in page.subtrees if (s.parent, s.tag, s.style_class) == signature
    )
    return [other for other in matches if other is not subtree]
