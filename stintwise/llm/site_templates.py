"""Main text extraction from web pages by detecting and removing site templates.

Each page is parsed once into blocks, each tagged with the hash of its innermost element subtree. Spark counts the
hashes per host, and those that appear on many of a host's pages form its template. If a subtree recurs, so do all its
descendants, so removing blocks by innermost subtree removes each recurring subtree entirely. Markup heuristics are
then applied to the remaining blocks to catch non-recurring boilerplate, such as reader comments or the menu of a
two-page site.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stintwise.llm.batches import map_slices, utf8_values
from stintwise.llm.html_blocks import extract_blocks
from stintwise.llm.scratch import save_durable, scratch_tables
from stintwise.operators.joins import MAX_BROADCAST_ROWS

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_BLOCK_TYPE = pa.struct(
    {
        "subtree": pa.int64(),
        "in_article": pa.bool_(),
        "is_furniture": pa.bool_(),
        "text": pa.string(),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of its host's template. Pages with identical subtrees count once.

    Attributes:
        min_pages: Minimum number of pages that must contain the subtree.
        min_share: Minimum fraction of the host's pages that must contain the subtree.
        min_share_in_article: Minimum fraction for blocks inside article markup, where authors also repeat content.
        min_share_beside_article: Minimum fraction for the other blocks of a page with article markup, where sites
            rotate many menus and ads.
    """

    min_pages: int = 5
    min_share: float = 0.1
    min_share_in_article: float = 0.9
    min_share_beside_article: float = 0.005


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule(), by_markup: bool = True
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and removed block counts for each (page_id, url, html) row.

    `n_template_blocks` counts blocks removed as recurring. With `by_markup`, `n_furniture_blocks` counts the remaining
    blocks removed as boilerplate based on markup. Character references are decoded, whitespace within a block is
    collapsed, and blocks are separated by a blank line. Template removal never drops a marked-up article entirely,
    however many pages contain it.

    Null, empty and template-only pages yield empty text. Malformed HTML is parsed on a best-effort basis, with no
    length or depth limit. Pages with a null URL or no host have no template. Each input row yields one output row,
    including duplicates and rows with null ids. Other columns are ignored. Empty input yields an empty result.
    """
    url = F.col("url").cast("string")
    host = F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), url, host, F.col("html").cast("string")
    )
    pages = pages.toDF("page_id", "url", "host", "html")
    parsed_df = save_durable(
        map_slices(pages, _parse_pages, from_arrow_schema(_PARSED_SCHEMA), "html")
    )

    def is_template(block: Column) -> Column:
        threshold = F.when(block["in_article"], rule.min_share_in_article)
        threshold = threshold.when(
            F.col("marks_article"), rule.min_share_beside_article
        ).otherwise(rule.min_share)
        return (F.try_element_at("shares", block["subtree"]) >= threshold).eqNullSafe(
            True
        )

    def is_content(block: Column) -> Column:
        return ~(block["is_furniture"] & by_markup)

    joined_df = parsed_df.join(_detect_templates(parsed_df, rule), "host", "left")
    joined_df = joined_df.withColumn(
        "marks_article", F.array_contains("blocks.in_article", True)
    )
    joined_df = joined_df.withColumn(
        "own", F.filter("blocks", lambda block: ~is_template(block))
    )
    joined_df = joined_df.withColumn("content", F.filter("own", is_content))
    article_blocks = F.filter(
        "blocks", lambda block: block["in_article"] & is_content(block)
    )
    output_blocks = F.when(F.size("content") > 0, F.col("content")).otherwise(
        article_blocks
    )
    return joined_df.select(
        "page_id",
        "url",
        F.array_join(output_blocks["text"], "\n\n").alias("text"),
        (F.size("blocks") - F.size("own")).cast("long").alias("n_template_blocks"),
        (F.size("own") - F.size("content")).cast("long").alias("n_furniture_blocks"),
    )


def _parse_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    blocks = [
        extract_blocks(html.decode(errors="replace"))
        for html in utf8_values(pages["html"])
    ]
    return pages.drop_columns("html").append_column(
        "blocks", pa.array(blocks, pa.list_(_BLOCK_TYPE))
    )


def _detect_templates(parsed_df: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each host's `shares`, a map from recurring subtree hash to the fraction of pages containing it.

    The map size is bounded by the average number of subtrees per page divided by the lowest share threshold.
    Counts are partially aggregated before the shuffle. A result with few hashes is broadcast; a larger one uses a
    regular join, where Spark splits skewed hosts across tasks.
    """
    subtrees = F.array_distinct("blocks.subtree").alias("subtrees")
    with scratch_tables(parsed_df.sparkSession) as scratch:
        layouts_df = scratch.save(
            parsed_df.where("host IS NOT NULL").select("host", subtrees).distinct()
        )
        hosts_df = scratch.save(
            layouts_df.groupBy("host").agg(F.count("*").alias("host_pages"))
        )
        counts_df = (
            layouts_df.select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .count()
        )
        recurring_df = scratch.save(
            counts_df.where(F.col("count") >= rule.min_pages)
        ).join(hosts_df, "host")
        share = (F.col("count") / F.col("host_pages")).alias("share")
        min_threshold = min(
            rule.min_share, rule.min_share_in_article, rule.min_share_beside_article
        )
        shares = F.map_from_entries(F.collect_list(F.struct("subtree", share))).alias(
            "shares"
        )
        templates_df = save_durable(
            recurring_df.where(share >= min_threshold).groupBy("host").agg(shares)
        )
    num_hashes = templates_df.agg(F.sum(F.size("shares"))).first()[0] or 0
    return (
        F.broadcast(templates_df) if num_hashes <= MAX_BROADCAST_ROWS else templates_df
    )
