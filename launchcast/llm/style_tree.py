"""Extract the main text of web pages using a site style tree (based on Yi, Liu and Li, 2003).

All pages of a host are merged into one tree, where elements with the same path share a node. Template content repeats
the same text and layout on every page, while article content varies in both. Entropy across pages measures each.

The tree is a DataFrame with one row per node, built by aggregation, so no single task has to hold an entire host.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchcast.functions.columns import alias_columns
from launchcast.llm.batches import iter_chunks
from launchcast.llm.branches import BOILERPLATE_FACTOR, main_text_nodes
from launchcast.llm.corpus import fits_broadcast, store
from launchcast.llm.page_blocks import parse_page
from launchcast.llm.skew import salted_join
from launchcast.operators.records import first_per_key
from launchcast.sources.storage import materialize

HOST_PATTERN = r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Smoothing term added to the page count when normalizing entropy, so two similar pages are not treated as a template.
PRIOR_PAGES = 3
ATTENUATION = 0.9
MAX_LINK_DENSITY = 0.6

_PARSED_PAGE_SCHEMA = """page_id bigint, url string, site bigint,
    blocks array<struct<
        node: bigint, parent: bigint, place: int, in_furniture: boolean, is_new: boolean, style: bigint,
        link_chars: int, text: string
    >>,
    outline array<struct<node: bigint, parent: int, look: string, kind: string, is_furniture: boolean>>"""


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.75,
    min_branch_weight: float = 0.5,
    trust_markup: bool = True,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text``, one block per line, with unimportant branches removed.

    Every block is added to the tree. A node is treated as template unless its importance exceeds ``min_importance``
    times that of the site's main node (the node with the most importance-weighted text). The weights of the remaining
    nodes determine which :mod:`~launchcast.llm.branches` are kept in full: a sibling of the article branch needs
    ``min_branch_weight`` times the article's weight.

    Comments and rotating ads vary as much as articles do, and a single-page site has no pages to compare against. To
    handle these cases, ``trust_markup`` heavily down-weights branches that the markup declares as boilerplate.

    Null or empty ``html`` yields empty text, and pages are never truncated. A page whose ``url`` has no host is treated
    as its own site. Each input row produces one output row, so empty input gives empty output. Duplicate pages count
    once in the tree. Ties in branch weight go to the first branch. Other columns are dropped.
    """
    parsed = store(
        parse_pages(pages, trust_markup).withColumn("layout", xxhash64("outline")),
        "blocks",
    )
    important_nodes = _select_important_nodes(
        materialize(node_importances(parsed)), min_importance
    )

    @arrow_udf("array<boolean>")
    def build_keep_mask(outlines: pa.Array) -> pa.Array:
        return pa.array(
            (main_text_nodes(nodes.as_py(), min_branch_weight) for nodes in outlines),
            pa.list_(pa.bool_()),
        )

    # Pages with the same outline keep the same nodes, so compute one mask per layout. A site has only a few layouts.
    layouts = (
        parsed.select("layout", "outline")
        .distinct()
        .select("layout", posexplode("outline"))
    )
    weighted = salted_join(
        materialize(layouts.select("layout", "pos", "col.*")),
        important_nodes,
        "node",
        "layout",
        True,
    )
    outline = sort_array(
        collect_list(struct("pos", "parent", "look", "kind", "is_furniture", "weight"))
    )
    keep_masks = materialize(
        weighted.groupBy("layout").agg(build_keep_mask(outline).alias("kept"))
    )

    blocks = parsed.select("page_id", "url", "layout", "blocks.place", "blocks.text")
    if fits_broadcast(keep_masks, 2 * size("kept")):
        joined = blocks.join(broadcast(keep_masks), "layout")
    else:
        joined = salted_join(blocks, keep_masks, "layout", spread_by="page_id")
    main_blocks = F.filter(
        "text", lambda _, block_idx: col("kept")[col("place")[block_idx]]
    )
    return joined.select("page_id", "url", array_join(main_blocks, "\n").alias("text"))


def node_importances(parsed: DataFrame) -> DataFrame:
    """Score each node that contains text, returning the ``n_chars`` of its distinct texts and three metrics in [0, 1].

    ``content`` is one minus the mean entropy of each text's distribution across pages. ``presentation`` increases with
    the entropy of the parent's layout styles. ``importance`` is the content score, boosted by presentation by up to
    half of the remaining distance to 1. The node's ``weight`` is its importance times its characters per page, or 0 if
    its text is mostly links.
    """

    def digest_block(block: Column) -> Column:
        text_fields = {
            "n_chars": length(block["text"]),
            "text": xxhash64(block["text"]),
        }
        attributes = {
            name: block[name]
            for name in ("node", "parent", "in_furniture", "style", "link_chars")
        }
        return struct(*alias_columns(attributes | text_fields))

    new_blocks = F.filter("blocks", lambda block: block["is_new"])
    digests = parsed.select("site", transform(new_blocks, digest_block).alias("blocks"))
    unique_pages = first_per_key(
        digests.withColumn("page", xxhash64("blocks")), ["page"], ["site"]
    )

    blocks = unique_pages.select("site", inline("blocks"))
    n = col("count")
    parents = (
        blocks.where(isnotnull("style"))
        .groupBy("parent", "style")
        .count()
        .groupBy("parent")
        .agg(
            F.sum(n).alias("n_pages"),
            (log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)).alias("style_entropy"),
        )
    )
    sums = {
        "n_chars": F.sum("n_chars"),
        "link_chars": F.sum("link_chars"),
        "shown_chars": F.sum(n * col("n_chars")),
    }
    nodes = (
        blocks.groupBy(
            "site", "node", "parent", "in_furniture", "text", "n_chars", "link_chars"
        )
        .count()
        .groupBy("site", "node", "parent")
        .agg(
            avg(log(n)).alias("text_entropy"),
            bool_and("in_furniture").alias("in_furniture"),
            *alias_columns(sums)
        )
    )
    content = 1 - col("text_entropy") / log(col("n_pages") + PRIOR_PAGES)
    presentation = 1 - F.pow(ATTENUATION, expm1("style_entropy"))
    importance = content + (1 - content) * presentation / 2
    is_prose = col("link_chars") <= MAX_LINK_DENSITY * col("n_chars")
    weight = when(is_prose, importance * col("shown_chars") / col("n_pages")).otherwise(
        0.0
    )
    metrics = {
        "content": content,
        "presentation": presentation,
        "importance": importance,
        "weight": weight,
    }
    return nodes.join(parents, "parent").select(
        "site", "node", "in_furniture", "n_chars", *alias_columns(metrics)
    )


def _select_important_nodes(tree: DataFrame, min_importance: float) -> DataFrame:
    factor = when(col("in_furniture"), BOILERPLATE_FACTOR).otherwise(1)
    main_node = F.max(
        struct(
            col("weight") > 0, factor * col("importance") * col("n_chars"), "importance"
        )
    )
    sites = tree.groupBy("site").agg(
        main_node["importance"].alias("main_importance"), count("*").alias("count")
    )
    sites = materialize(sites)
    joined = salted_join(tree, sites, "site", "node", counts=sites)
    return joined.where(
        col("importance") > min_importance * col("main_importance")
    ).select("node", "weight")


def parse_pages(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Parse each page's HTML and return its ``page_id``, ``url``, ``site``, ``blocks`` and ``outline``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PARSED_PAGE_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            sources = zip(
                chunk["html"].to_pylist(), chunk["site"].to_pylist(), strict=True
            )
            blocks, outlines = zip(
                *(parse_page(html, site, trust_markup) for html, site in sources),
                strict=True
            )
            yield pa.record_batch(
                [*chunk.drop_columns("html").columns, blocks, outlines],
                schema=arrow_schema,
            )

    host = lower(regexp_extract("url", HOST_PATTERN, 1))
    html = coalesce("html", lit(""))
    site = shiftrightunsigned(xxhash64(when(host != "", host).otherwise(html)), 1)
    inputs = pages.select(
        col("page_id").cast("bigint"),
        "url",
        *alias_columns({"site": site, "html": html})
    )
    return inputs.mapInArrow(parse_batches, _PARSED_PAGE_SCHEMA)
