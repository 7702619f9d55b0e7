"""Main text extraction from web pages using per-host wrapper induction.

All pages of a host are aligned into one wrapper (see :mod:`funnelscope.llm.wrappers`), which records
where the pages differ and by how much text. Each page is then aligned with its host's wrapper, and
its text is taken from the blocks in the slots of the main region.

A host that is too heterogeneous for one wrapper gets several. Pages with the same *layout* (the same
element paths, ignoring boilerplate) are merged into, and extracted with, the same wrapper. A host's
wrappers share their constants, so template detection does not depend on how the host is split.

Inference shuffles only page skeletons. Full pages are shuffled only when the wrappers are too large
to broadcast. Both shuffles salt large hosts to spread them across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from funnelscope.llm.frames import pack_row, store, materialize_result, unpack_row
from funnelscope.llm.html_pages import parse_page
from funnelscope.llm.wrappers import (
    ARTICLE,
    BOX,
    CONSTANTS_SCHEMA,
    FURNITURE,
    GROUP,
    LISTING,
    MAIN,
    PARAGRAPH,
    TEXT,
    TITLE,
    Term,
    page_to_wrapper,
    collapse_repeats,
    dump_wrapper,
    generalise,
    load_wrapper,
    get_path_hashes,
    iter_content_texts,
    strip_boilerplate,
)
from funnelscope.operators.skew import SALT_COLUMN, HotKeys, salted_join, semi_join

# A host whose wrapper would exceed this size gets several, each at most this much larger than its
# largest layout. The limit only affects which wrapper a page is counted in; no page is dropped.
MAX_WRAPPER_TERMS = 2_000

MAX_BROADCAST_BYTES = 32 << 20

# Minimum number of pages a constant must appear on to count as template text: for headlines, box
# text and paragraphs. Paragraphs need more because a few articles may quote the same source.
_SITE_NAME_PAGES = 2
_BOX_PAGES = 3
_PARAGRAPH_PAGES = 10

# Minimum words in a sentence, excluding numbers. Counters and dates have fewer.
_SENTENCE_WORDS = 6

_ROWS_PER_BATCH = 256


def extract_host(url: str = "url") -> Column:
    """Return the lowercase host, or an empty string if the URL is null or has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def _build_skeleton(html: str | None) -> Term:
    return collapse_repeats(page_to_wrapper(strip_boilerplate(parse_page(html)[0])))


def _serialize_skeletons(pages: pa.Array) -> pa.Array:
    return pa.array(
        (dump_wrapper(_build_skeleton(html.as_py())) for html in pages), pa.string()
    )


def _page_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        (get_path_hashes(_build_skeleton(html.as_py())) for html in pages),
        pa.list_(pa.int64()),
    )


def _wrapper_paths(wrappers: pa.Array) -> pa.Array:
    paths = (
        get_path_hashes(load_wrapper(serialized.as_py())) for serialized in wrappers
    )
    return pa.array(paths, pa.list_(pa.int64()))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _merge_groups(
    batches: Iterator[pa.RecordBatch], limit: int | None
) -> Iterator[pa.RecordBatch]:
    """Merge the wrappers of each group, one group at a time. Input must be sorted by group."""

    def merge_group(rows: Iterable[dict]) -> str | None:
        wrapper = None
        for row in rows:
            if row["wrapper"] is None:
                return None
            incoming = load_wrapper(row["wrapper"])
            wrapper = generalise(wrapper, incoming) if wrapper else incoming
            if limit is not None and wrapper.size() > limit:
                return None
        return dump_wrapper(wrapper)

    schema = pa.schema({"group": pa.string(), "wrapper": pa.string()})
    groups = groupby(_rows(batches), itemgetter("group"))
    results = ({"group": group, "wrapper": merge_group(rows)} for group, rows in groups)
    while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _merge_skeletons(
    skeletons: DataFrame, key: Column, limit: int | None = None
) -> DataFrame:
    """Merge skeletons by key into ``key, wrapper``. The wrapper is null if it exceeds ``limit``."""

    def merge(wrappers: DataFrame, group: Column) -> DataFrame:
        partitioned = wrappers.select(group.alias("group"), "wrapper").repartition(
            "group"
        )
        ordered = partitioned.sortWithinPartitions("group", xxhash64("wrapper"))
        merge_partition = partial(_merge_groups, limit=limit)
        merged = ordered.mapInArrow(merge_partition, "group string, wrapper string")
        return merged.select(substring_index("group", "/", 1).alias("key"), "wrapper")

    keyed = skeletons.select(key.alias("key"), "wrapper")
    salted = HotKeys.of(keyed, ["key"]).deal(keyed, ["wrapper"])
    return merge(merge(salted, concat_ws("/", "key", SALT_COLUMN)), col("key"))


def _pool_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted layouts per host and salt, starting a new wrapper at the size limit."""

    def iter_pools(rows: Iterable[dict]) -> Iterator[tuple[Term, list[int]]]:
        wrapper, layouts, max_size = None, [], 0
        for row in rows:
            term = load_wrapper(row["wrapper"])
            merged = generalise(wrapper, term) if wrapper else term
            max_size = max(max_size, term.size())
            if merged.size() > max_size + MAX_WRAPPER_TERMS:
                yield wrapper, layouts
                merged, layouts, max_size = term, [], term.size()
            wrapper = merged
            layouts.append(row["layout"])
        yield wrapper, layouts

    results = (
        {
            "host": host,
            "wrapper": dump_wrapper(wrapper),
            "layouts": layouts,
            "pages": wrapper.count,
        }
        for (host, _), rows in groupby(_rows(batches), itemgetter("host", SALT_COLUMN))
        for wrapper, layouts in iter_pools(rows)
    )
    while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _build_layout_wrappers(skeletons: DataFrame) -> DataFrame:
    """Return ``host, layout, wrapper, shared``, where ``shared`` lists paths on multiple pages."""
    paths = arrow_udf(_wrapper_paths, "array<long>")("wrapper")
    with_layout = skeletons.withColumn("paths", paths).withColumn(
        "layout", xxhash64("paths")
    )
    with_layout = store(with_layout, "layouts")
    page_paths = with_layout.select("host", "layout", explode("paths").alias("path"))
    path_counts = page_paths.groupBy("host", "path").agg(
        count("*").alias("pages"), F.min("layout").alias("layout")
    )
    singletons = path_counts.where(col("pages") == 1).groupBy("host", "layout")
    merged = _merge_skeletons(with_layout, concat_ws(":", "host", "layout")).select(
        substring_index("key", ":", 1).alias("host"),
        substring_index("key", ":", -1).cast("long").alias("layout"),
        "wrapper",
    )
    joined = merged.join(
        singletons.agg(collect_list("path").alias("lone")), ["host", "layout"], "left"
    )
    shared_paths = array_except(paths, coalesce("lone", array()))
    return joined.select("host", "layout", "wrapper", shared_paths.alias("shared"))


def _with_host_constants(pools: DataFrame) -> DataFrame:
    """Replace each wrapper's constants with the host-wide constants for its paths."""
    with_pool_id = pools.withColumn("pool", get("layouts", 0))
    parsed_constants = from_json(substring_index("wrapper", "\n", -1), CONSTANTS_SCHEMA)
    entries = store(
        with_pool_id.select("host", "pool", inline(parsed_constants)), "constants"
    )
    keys = ["host", "path"]
    total_pages = F.sum("pages").alias("pages")
    by_text = (
        entries.withColumn("text", explode("texts"))
        .groupBy(*keys, "text")
        .agg(total_pages)
    )
    by_path = entries.groupBy(*keys).agg(total_pages)
    constant_texts = salted_join(
        by_text, by_path, [*keys, "pages"], ["text"], "left_semi"
    )
    texts = constant_texts.groupBy(*keys).agg(
        sort_array(collect_list("text")).alias("texts")
    )

    host_constants = by_path.join(texts, keys, "left")
    entry = struct("path", "pages", coalesce("texts", array()).alias("texts"))
    by_pool = salted_join(
        entries.select(*keys, "pool"), host_constants, keys, ["pool"]
    ).groupBy("host", "pool")
    pool_constants = by_pool.agg(
        to_json(sort_array(collect_list(entry))).alias("constants")
    )
    lines = (substring_index("wrapper", "\n", 1), coalesce("constants", lit("[]")))
    joined = with_pool_id.join(pool_constants, ["host", "pool"], "left")
    return joined.withColumn("wrapper", concat_ws("\n", *lines))


def _build_multi_layout_wrappers(skeletons: DataFrame) -> DataFrame:
    """Build wrappers for heterogeneous hosts, pooling similar layouts so rare ones get more data."""
    layouts = store(_build_layout_wrappers(skeletons), "layout-wrappers")
    # Layouts that differ only in single-page paths share a salt bucket, unless they need several.
    clustered = HotKeys.of(layouts, ["host", "shared"]).deal(layouts, ["layout"])
    clustered = clustered.withColumnRenamed(SALT_COLUMN, "kin_slice")
    salted = HotKeys.of(layouts, ["host"]).deal(clustered, ["shared", "kin_slice"])
    partitioned = salted.repartition("host", SALT_COLUMN)
    ordered = partitioned.sortWithinPartitions("host", SALT_COLUMN, "shared", "layout")
    schema = "host string, wrapper string, layouts array<long>, pages long"
    pools = store(ordered.mapInArrow(_pool_layouts, schema), "pooled-wrappers")

    rank = struct("pages", get("layouts", 0).alias("first"))
    top_ranks = pools.groupBy("host").agg(F.max(rank).alias("top"))
    ranked = _with_host_constants(pools).join(top_ranks, "host")
    non_default_layouts = when(rank != col("top"), col("layouts"))
    return ranked.select("host", "wrapper", non_default_layouts.alias("layouts"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer each host's JSON wrappers as ``host, wrapper, layouts``. Duplicate pages count once.

    Every page is counted in exactly one wrapper. ``layouts`` lists the layouts a wrapper applies to.
    It is null for the host's default wrapper, which has the most pages and covers all other layouts,
    including unseen ones.

    Pages are aligned in an order that depends only on their content, so results are deterministic.
    """

    def build() -> DataFrame:
        skeleton = arrow_udf(_serialize_skeletons, "string")("html")
        skeletons = pages.select(
            extract_host().alias("host"), skeleton.alias("wrapper")
        ).distinct()
        skeletons = store(skeletons, "skeletons")
        merged = _merge_skeletons(
            skeletons, col("host"), MAX_WRAPPER_TERMS
        ).withColumnRenamed("key", "host")
        merged = store(merged, "host-wrappers")
        wrappers = merged.where(isnotnull("wrapper")).withColumn(
            "layouts", _any_layout()
        )
        oversized = merged.where(isnull("wrapper")).select("host")
        if oversized.isEmpty():
            return wrappers
        return wrappers.unionByName(
            _build_multi_layout_wrappers(semi_join(skeletons, oversized, ["wrapper"]))
        )

    return materialize_result(pages.sparkSession, "wrappers", build)


def _any_layout() -> Column:
    return lit(None).cast("array<long>")


class _Block(NamedTuple):
    """A text block. ``pages`` is its page count if it is a wrapper constant, and 1 otherwise."""

    text: str
    is_link: bool
    pages: int

    @property
    def is_own_sentence(self) -> bool:
        if self.is_link or self.pages > 1:
            return False
        words = (word for word in self.text.split() if word[0].isalpha())
        return len(list(islice(words, _SENTENCE_WORDS))) == _SENTENCE_WORDS


class _PageNode(NamedTuple):
    """A term populated by the page, weighted by its average amount of variable non-link text."""

    term: Term
    weight: float
    parts: list[_PageNode]

    def find(self, kind: str) -> list[_PageNode]:
        """Return the outermost nodes of the given kind."""
        if self.term.kind == kind:
            return [self]
        return [node for child in self.parts for node in child.find(kind)]

    def headlines(self) -> list[int]:
        slots = (slot for title in self.find(TITLE) for slot in title.find(TEXT))
        return [block_id for slot in slots for block_id in slot.term.blocks]

    def is_story(self) -> bool:
        """Return whether the node has a headline and averages more than two paragraphs."""
        n_paragraphs = sum(node.term.count for node in self.find(PARAGRAPH))
        return bool(self.find(TITLE)) and n_paragraphs > 2 * self.term.count


def _filled(term: Term, blocks: dict[int, _Block]) -> _PageNode | None:
    if term.kind == TEXT:
        if not (slot_blocks := [blocks[block_id] for block_id in term.blocks]):
            return None
        variable_ratio = sum(len(b.text) / b.pages for b in slot_blocks) / sum(
            len(b.text) for b in slot_blocks
        )
        return _PageNode(term, variable_ratio * term.plain / term.count, [])
    nodes: list[_PageNode] = []
    for child in term.body:
        if child.kind != FURNITURE and (node := _filled(child, blocks)):
            repeats = (
                p._replace(weight=p.weight * p.term.count / child.count)
                for p in node.parts
            )
            nodes += repeats if child.kind == GROUP else [node]
    return _PageNode(term, sum(node.weight for node in nodes), nodes) if nodes else None


def _find_main_region(page: _PageNode) -> _PageNode:
    """Return the marked-up article, or else the innermost container with most of the variable text."""
    articles = [
        a for a in page.find(ARTICLE) if a.find(TITLE) or 4 * a.weight >= page.weight
    ]
    if articles:
        return max(
            articles, key=lambda article: (bool(article.find(TITLE)), article.weight)
        )
    region = page
    while child := _find_dominant_container(region):
        region = child
    return region


def _find_dominant_container(region: _PageNode) -> _PageNode | None:
    """Return the child container with the main content, or None if it is in the region itself.

    A container needs two thirds of the weight, or one third if it is marked as main content or has
    the headline. A complete story needs only an eighth, since reader comments can far outweigh it.
    """
    stories = [child for child in region.parts if child.is_story()]
    if len(stories) == 1 and stories[0].term.tag != "section":
        if 8 * stories[0].weight >= region.weight:
            return stories[0]

    candidate = max(
        region.parts, key=lambda child: child.weight * (1 + (child.term.kind == MAIN))
    )
    siblings = [child.term for child in region.parts if child is not candidate]
    kind = candidate.term.kind
    sibling_kinds = {term.kind for term in siblings}
    is_subsection = candidate.term.tag == "section" and any(
        term.tag == "section" for term in siblings
    )
    if kind not in (BOX, MAIN, LISTING) or TITLE in sibling_kinds or is_subsection:
        return None
    if candidate.find(TITLE) or (kind == MAIN and MAIN not in sibling_kinds):
        return candidate if 3 * candidate.weight >= region.weight else None
    spans_siblings = PARAGRAPH in sibling_kinds or any(
        term.key == candidate.term.key for term in siblings
    )
    is_dominant = (
        kind != LISTING
        and not spans_siblings
        and 3 * candidate.weight >= 2 * region.weight
    )
    return candidate if is_dominant else None


def _iter_content_blocks(
    node: _PageNode, blocks: dict[int, _Block], in_article: bool
) -> Iterator[int]:
    """Yield a region's block ids, skipping standalone links, template text and nested articles."""
    parent = node.term
    is_prose = parent.kind == TITLE or (in_article and parent.kind == PARAGRAPH)
    # Headings and table cells count as article content even if they appear on every page.
    template_threshold = _PARAGRAPH_PAGES if parent.tag == "p" else inf
    if parent.kind in (BOX, MAIN):
        template_threshold = _BOX_PAGES
    for child in node.parts:
        for block_id in child.term.blocks:
            if blocks[block_id].pages < template_threshold and (
                is_prose or not blocks[block_id].is_link
            ):
                yield block_id
        if child.term.kind != ARTICLE or not in_article:
            yield from _iter_content_blocks(child, blocks, in_article)


def _select_main_blocks(
    page_term: Term, texts: list[str], wrapper: Term | None
) -> set[int]:
    """Return the main block ids; empty if the wrapper was built only from crawls of this article."""
    constants = (wrapper and wrapper.constants) or {}
    blocks = {}
    for path, term in iter_content_texts(page_term):
        (block_id,), (n_pages, path_constants) = term.blocks, constants.get(
            path, (1, ())
        )
        is_link = term.linked > term.plain
        blocks[block_id] = _Block(
            texts[block_id], is_link, n_pages if term.constant in path_constants else 1
        )
    page = _filled(generalise(wrapper, page_term) if wrapper else page_term, blocks)
    if page is None:
        return set()

    region = _find_main_region(page)
    headlines = page.headlines()
    unique_headlines = [
        block_id for block_id in headlines if blocks[block_id].pages < _SITE_NAME_PAGES
    ]
    is_article = region.term.kind == ARTICLE
    if wrapper and not unique_headlines:
        has_unique_text = any(block.is_own_sentence for block in blocks.values())
        if not has_unique_text or (is_article and _is_mostly_template(region, blocks)):
            return set()
    selected_ids = set(_iter_content_blocks(region, blocks, is_article))
    return selected_ids if region.headlines() else selected_ids.union(unique_headlines)


def _is_mostly_template(region: _PageNode, blocks: dict[int, _Block]) -> bool:
    region_blocks = [
        blocks[block_id] for slot in region.find(TEXT) for block_id in slot.term.blocks
    ]
    return (
        sum(len(block.text) * (1 if block.pages > 1 else -1) for block in region_blocks)
        > 0
    )


def extract_page_text(html: str | None, wrapper: Term | None = None) -> str:
    """Extract the main text of one page.

    Falls back to the page's own structure if there is no wrapper built from other articles.
    """
    root, texts = parse_page(html)
    block_ids = (
        wrapper and _select_main_blocks(root, texts, wrapper)
    ) or _select_main_blocks(root, texts, None)
    return "\n\n".join(texts[block_id] for block_id in sorted(block_ids))


def _extract_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    load_cached = lru_cache(maxsize=256)(
        lambda serialized: serialized and load_wrapper(serialized)
    )
    for pages, wrappers in batches:
        texts = (
            extract_page_text(page.as_py(), load_cached(w.as_py()))
            for page, w in zip(pages, wrappers)
        )
        yield pa.array(texts, pa.string())


def _look_up(pages: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left join a lookup table with unique keys: broadcast if it is small, salted otherwise."""
    size_bytes = (
        table.agg(F.sum(octet_length(concat_ws("", *table.columns)))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return pages.join(broadcast(table), list(keys), "left")
    return salted_join(pages, table, keys, ["row.url", "row.html"], "left")


def _with_wrapper(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add each page's ``wrapper``. Layouts are computed only for hosts with multiple wrappers."""
    with_pool_id = wrappers.withColumn("pool", coalesce(get("layouts", 0), lit(0)))
    layout_to_pool = with_pool_id.select(
        "host", "pool", explode("layouts").alias("layout")
    )
    if layout_to_pool.isEmpty():
        return _look_up(pages, wrappers.select("host", "wrapper"), "host")
    multi_wrapper_hosts = layout_to_pool.select(
        "host", lit(True).alias("is_varied")
    ).distinct()
    paths = arrow_udf(_page_paths, "array<long>")(
        when(col("is_varied"), col("row.html"))
    )
    with_layout = _look_up(pages, multi_wrapper_hosts, "host").withColumn(
        "layout", xxhash64(paths)
    )
    routed_pages = _look_up(with_layout, layout_to_pool, "host", "layout").fillna(
        0, "pool"
    )
    return _look_up(
        routed_pages, with_pool_id.select("host", "pool", "wrapper"), "host", "pool"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are excluded. Null or empty HTML yields an empty string, and long pages are never truncated.
    Pages whose URL has no host are treated as a single host. Each input row produces one output
    row, including duplicates.

    Links, hidden elements and boilerplate are detected at any depth. Only the structure used for
    alignment is flattened: generic containers from depth 50, and other elements from depth 80.

    Args:
        wrappers: A previous result of :func:`infer_wrappers`; inferred from ``pages`` by default.
            Pages from unknown hosts are extracted using only their own structure.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages)
    else:
        layouts = col("layouts") if "layouts" in wrappers.columns else _any_layout()
        wrappers = store(
            wrappers.select("host", "wrapper", layouts.alias("layouts")), "wrappers"
        )
    joined = _with_wrapper(pack_row(pages, host=extract_host()), wrappers)
    text = arrow_udf(_extract_batches, "string")("row.html", "wrapper")
    return unpack_row(joined.withColumn("text", text), "text")
