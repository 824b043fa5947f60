"""Extract the main text of web pages by inferring a template for each host.

The method follows Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003).
Tokens are tags and text blocks, distinguished by their path. Tokens that occur equally often on
every page of a host form an equivalence class. A class is valid if its tokens are consistently
ordered and it nests with the other classes. Valid classes form the template and the rest are data
slots. The article is the part of the template whose slots hold the most text across the host.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lower,
    regexp_extract,
    some,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ratedbooks.llm.columns import wrap_in_struct, text_or_empty
from ratedbooks.llm.html_pages import BODY, Block, Element, Page
from ratedbooks.llm.words import chunk_batches
from ratedbooks.operators.joins import lookup_join
from ratedbooks.sources.scratch import materialize, materialize_result

# Broadcast templates up to this many tokens across all hosts; above it, pages are shuffled.
BROADCAST_TOKENS = 1_000_000

# Fraction of pages that must agree for a property to hold host-wide; there are always outliers.
MIN_CONSISTENT_SHARE = 0.9

# Slots below this fraction of the article's novelty hold recurring content, such as rotating ads.
STALE_SHARE = 0.25

# Score multiplier for a container in a landmark, applied again if it contains a headline.
PROMINENCE = 3

_OCCURRENCE = pa.struct(
    {
        "token": pa.int64(),
        "is_first": pa.bool_(),
        "slot": pa.int64(),
        "size": pa.int32(),
    }
)
_ORDER = pa.struct(
    {
        "host": pa.int64(),
        "class": pa.int64(),
        "order": pa.list_(pa.int64()),
        "pages": pa.int64(),
    }
)


class TokenStats(NamedTuple):
    """Statistics for a template token: whether it ``repeats`` on a page, and its slot metrics.

    ``weight`` is the length of a container's distinct non-link text per occurrence, and
    ``novelty`` is the ratio of distinct to total non-link text.
    """

    repeats: bool
    weight: float
    novelty: float


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from ``html``.

    The main text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles,
    markup and reader comments. Character references are decoded, whitespace within a block is
    collapsed, and blocks are separated by a blank line. Null or empty HTML yields ``''``, and
    truncated HTML yields the text parsed so far. Pages with a null ``url`` or no host template fall
    back to single-page heuristics. Duplicate rows get the same text.
    """
    templates = infer_templates(pages) if templates is None else templates

    def extract_batch(sources: pa.Array, template_entries: pa.Array) -> pa.Array:
        texts = [
            extract_article_text(Page(source.as_py()), _as_template(entries.as_py()))
            for source, entries in zip(sources, template_entries)
        ]
        return pa.array(texts, pa.string())

    rows = wrap_in_struct(
        pages.drop("text"), host=_host_hash(), source=_html_or_empty()
    )
    joined = lookup_join(
        rows,
        _group_by_host(templates, ["token", *TokenStats._fields]),
        ["host"],
        "left",
    )
    return joined.select(
        "row.*", arrow_udf(extract_batch, "string")("source", "entries").alias("text")
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Infer a template per ``host``: each ``token`` of a valid class and its :class:`TokenStats`.

    A class must appear on at least ``min_pages`` pages and ``min_share`` of its host's pages, which
    limits a template to a few times the page size. Unless it appears on nearly all pages, it must
    also contain a tag, since recurring text without its own markup is shared article content. All
    pages are used, and no host is collected into a single task.
    """

    def build_templates() -> DataFrame:
        page_tokens = materialize(_extract_token_occurrences(pages))
        classes = materialize(_find_frequent_classes(page_tokens, min_pages, min_share))
        valid = classes.join(
            _filter_valid_classes(page_tokens, classes), ["host", "class"], "left_semi"
        )
        return valid.select("host", "token", *TokenStats._fields)

    return materialize_result(pages.sparkSession, build_templates)


def _host_hash() -> Column:
    """Return a hash of the lowercased host in ``url``, or null if there is no host."""
    hostname = regexp_extract(
        col("url").cast("string"), r"^(?:[^/]*//)?(?:[^/@]*@)?([^/?#:]*)", 1
    )
    return when(hostname != "", xxhash64(lower(hostname)))


def _html_or_empty() -> Column:
    return text_or_empty("html")


def _group_by_host(tokens: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect each host's ``entries`` into one row, with a broadcast hint if the total is small."""
    hosts = tokens.groupBy("host").agg(collect_list(struct(*columns)).alias("entries"))
    return broadcast(hosts) if tokens.count() <= BROADCAST_TOKENS else hosts


def _as_template(entries: list[dict] | None) -> dict[int, TokenStats]:
    return {entry.pop("token"): TokenStats(**entry) for entry in entries or ()}


def _extract_token_occurrences(pages: DataFrame) -> DataFrame:
    """Return token ``occurrences`` per page, with ``size`` and container ``slot`` for text tokens."""

    def iter_occurrences(page: Page) -> Iterator[tuple]:
        text_tokens = {
            block.token: (block.element.container.role, _count_non_link_chars(block))
            for block in page.blocks
        }
        seen = set()
        for token in page.tokens:
            yield token, token not in seen, *text_tokens.get(token, (None, None))
            seen.add(token)

    def tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            occurrences = [
                list(iter_occurrences(Page(source)))
                for source in batch["text"].to_pylist()
            ]
            column = pa.array(occurrences, pa.list_(_OCCURRENCE))
            yield batch.drop_columns("text").append_column("occurrences", column)

    rows = pages.select(
        _host_hash().alias("host"),
        F.hash(_html_or_empty()).alias("page"),
        _html_or_empty().alias("text"),
    )
    return rows.where(col("host").isNotNull() & (col("text") != "")).mapInArrow(
        tokenize_pages,
        "host long, page int, "
        "occurrences array<struct<token: long, is_first: boolean, slot: long, size: int>>",
    )


def _find_frequent_classes(
    page_tokens: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the tokens of large, frequent classes with their ``class`` and :class:`TokenStats`.

    Each occurrence vector is fingerprinted by its dot product with random page weights, which can
    be summed across partitions. This groups tokens by vector without materializing the vectors.
    """
    occurrences = page_tokens.select("host", "page", inline("occurrences"))
    tokens = materialize(
        occurrences.groupBy("host", "token").agg(
            count_if("is_first").alias("pages"),
            count("*").alias("uses"),
            F.sum("page").alias("vector"),
            F.max("slot").alias("slot"),
            F.max("size").alias("size"),
        )
    )
    slot_sizes = tokens.groupBy("host", col("slot").alias("token")).agg(
        F.sum("size").alias("distinct"), F.sum(col("size") * col("uses")).alias("total")
    )
    candidates = tokens.where(col("pages") >= min_pages)
    page_counts = candidates.where(col("token") == BODY).select(
        "host", col("pages").alias("of_host")
    )
    frequent = lookup_join(candidates, page_counts, ["host"]).where(
        col("pages") >= min_share * col("of_host")
    )

    class_window = Window.partitionBy("host", "pages", "uses", "vector")
    is_host_wide = col("pages") >= MIN_CONSISTENT_SHARE * col("of_host")
    classes = frequent.join(slot_sizes, ["host", "token"], "left").select(
        "host",
        "token",
        F.min("token").over(class_window).alias("class"),
        (some(isnull("slot")).over(class_window) | is_host_wide).alias("is_layout"),
        (col("uses") > col("pages")).alias("repeats"),
        (zeroifnull("distinct") / col("uses")).alias("weight"),
        zeroifnull(try_divide("distinct", "total")).alias("novelty"),
    )
    return classes.where("is_layout")


def _filter_valid_classes(page_tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep classes that are consistently ordered and properly nested on nearly all their pages."""

    def count_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple] = Counter()
            for host, tokens, entries in zip(
                batch["host"], batch["tokens"], batch["entries"]
            ):
                class_by_token = {
                    entry["token"]: entry["class"] for entry in entries.as_py()
                }
                orders = get_class_orders(tokens.as_py(), class_by_token)
                counts.update(
                    (host.as_py(), *class_order) for class_order in orders.items()
                )
            rows = [(*key, n_pages) for key, n_pages in counts.items()]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ORDER))

    sequences = page_tokens.select("host", col("occurrences.token").alias("tokens"))
    pages = lookup_join(
        sequences, _group_by_host(classes, ["token", "class"]), ["host"]
    )
    partial_counts = pages.mapInArrow(
        count_orders, "host long, class long, order array<long>, pages long"
    )
    order_counts = partial_counts.groupBy("host", "class", "order").agg(
        F.sum("pages").alias("pages")
    )
    top_order_count = F.max(when(col("order").isNotNull(), col("pages")))
    is_valid = top_order_count >= MIN_CONSISTENT_SHARE * F.sum("pages")
    return (
        order_counts.groupBy("host", "class")
        .agg(is_valid.alias("is_valid"))
        .where("is_valid")
    )


def get_class_orders(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> dict[int, tuple[int, ...] | None]:
    """Return each class's token order on a page, or None for classes that are invalid on it.

    A valid class always repeats in the same order and nests properly: if occurrences of two classes
    overlap, one must lie between consecutive tokens of the other, or the smaller class is invalid.
    """
    sequences = defaultdict(list)
    for token in tokens:
        if token in class_by_token:
            sequences[class_by_token[token]].append(token)
    orders: dict[int, tuple[int, ...] | None] = {}
    for class_id, sequence in sequences.items():
        order = tuple(dict.fromkeys(sequence))
        orders[class_id] = (
            order if order * (len(sequence) // len(order)) == tuple(sequence) else None
        )

    while violation := _find_nesting_violation(tokens, class_by_token, orders):
        orders[
            min(violation, key=lambda class_id: (len(orders[class_id]), class_id))
        ] = None
    return orders


def _find_nesting_violation(
    tokens: Sequence[int],
    class_by_token: Mapping[int, int],
    orders: Mapping[int, tuple | None],
) -> tuple[int, int] | None:
    """Return the first (outer, inner) class pair where the outer resumes before the inner ends."""
    open_classes: list[int] = []
    for token in tokens:
        class_id = class_by_token.get(token)
        if not (order := orders.get(class_id)):
            continue
        if token == order[0]:
            open_classes.append(class_id)
        elif open_classes[-1] != class_id:
            return class_id, open_classes[-1]
        if token == order[-1]:
            open_classes.pop()
    return None


def extract_article_text(page: Page, template: Mapping[int, TokenStats]) -> str:
    """Extract the text from the data slots of the page's article."""
    boilerplate = _with_descendants(
        page, lambda element: _is_boilerplate(element, page.elements[0])
    )
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if not blocks:
        return ""
    main_container = _find_main_container(blocks, template)
    main_stats = template.get(
        main_container.role, TokenStats(repeats=False, weight=0, novelty=0)
    )

    def is_slot(block: Block) -> bool:
        stats = template.get(block.element.container.role, main_stats)
        is_stale = (
            _count_non_link_chars(block) > 0
            and stats.novelty < STALE_SHARE * main_stats.novelty
        )
        return block.token not in template and not is_stale

    article = _select_article_blocks(page, blocks, main_container, template)
    slots = [block for block in article if is_slot(block)]
    # If static text outweighs the slots, the host's pages are duplicates of one article.
    static_chars = sum(map(_count_non_link_chars, article)) - sum(
        map(_count_non_link_chars, slots)
    )
    is_duplicate = not slots or static_chars > max(
        sum(map(_count_non_link_chars, slots)), main_stats.weight
    )
    return "\n\n".join(block.text for block in (article if is_duplicate else slots))


def _count_non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _with_descendants(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    selected: set[Element] = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _is_boilerplate(element: Element, body: Element) -> bool:
    """Detect link lists and marked elements, excluding article headers and page wrappers."""
    if not element.is_marked:
        may_be_menu = element.tag not in ("body", "p") and not element.has_headline
        return (
            may_be_menu
            and element.links >= 3
            and element.link_chars >= 0.8 * element.chars
        )
    if not element.has_headline or element.tag in ("aside", "footer", "nav"):
        return True
    is_article_header = (
        element.landmark or not element.links and element.parent is not body
    )
    has_most_text = (
        2 * (element.chars - element.link_chars) > body.chars - body.link_chars
    )
    return not (is_article_header or has_most_text and element.tag != "header")


def _find_main_container(
    blocks: Sequence[Block], template: Mapping[int, TokenStats]
) -> Element:
    """Return the top container, scored by template weight or, if absent, by text on this page."""
    sizes: Counter[Element] = Counter()
    for block in blocks:
        sizes[block.element.container] += _count_non_link_chars(block)

    def score_container(container: Element) -> tuple[float, int]:
        stats = template.get(container.role)
        boost = PROMINENCE ** (bool(container.landmark) + container.has_headline)
        return boost * (stats.weight if stats else sizes[container]), sizes[container]

    return max(sizes, key=score_container)


def _select_article_blocks(
    page: Page,
    blocks: Sequence[Block],
    main_container: Element,
    template: Mapping[int, TokenStats],
) -> Sequence[Block]:
    """Return the article blocks around ``main_container``, starting at any preceding headline."""
    role_counts = Counter(element.role for element in page.elements)
    article = main_container.landmark or main_container
    while article.tag != "article" and (
        template[article.role].repeats
        if article.role in template
        else role_counts[article.role] > 1
    ):
        article = article.parent

    def is_article_element(element: Element) -> bool:
        are_sections = element.tag == article.tag == "section"
        return element is article or are_sections and element.parent is article.parent

    article_elements = _with_descendants(page, is_article_element)
    indices = [
        index for index, block in enumerate(blocks) if block.element in article_elements
    ]
    headline_indices = [
        index
        for index, block in enumerate(blocks[: indices[0]])
        if block.element.tag == "h1"
        and block.token not in template
        and not article.has_headline
    ]
    return blocks[max(headline_indices, default=indices[0]) : indices[-1] + 1]
