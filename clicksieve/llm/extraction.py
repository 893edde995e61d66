"""Main-text extraction using per-host templates learned by voting across pages.

Scoring a single page is unreliable, for example when a short article has a long comment thread. Each page therefore
only votes for the generalized path of its highest-scoring container. Votes are aggregated per host, and a second pass
extracts text using the top-ranked paths. The same aggregation detects boilerplate that a template embeds in articles.
Votes are aggregated map-side, and the join back to the pages is broadcast or salted, so large hosts cause no skew.
"""

from collections.abc import Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.page_layout import Box, Page, hash_text
from clicksieve.llm.rows import join_groups, pack_rows, unpack_rows
from clicksieve.llm.text import apply_in_slices, limit_arrow_batch_size, text_or_empty
from clicksieve.sources.scratch import materialize

# To qualify, a path needs at least this many votes, from at least this fraction of the pages that contain it.
MIN_VOTES = 2
MIN_VOTE_SHARE = 1 / 3
# A text is boilerplate if it appears in at least this many articles and in a majority of its host's articles.
MIN_FIXED_PAGES = 3
# Per-host limit on paths and, separately, boilerplate texts. Pages of other templates use their own best container.
MAX_TEMPLATE_PATHS = 8

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_VOTES_SCHEMA = (
    "article bigint, ballots array<struct<mark bigint, is_text boolean, chosen string>>"
)
_VOTE_TYPE = pa.struct(
    {"mark": pa.int64(), "is_text": pa.bool_(), "chosen": pa.string()}
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, without user info or port, or an empty string if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _sanitize_markup(name: str) -> Column:
    return F.make_valid_utf8(text_or_empty(name))


def _select_best_container(containers: Sequence[Box]) -> Box:
    """Return the highest-scoring container, breaking ties in favor of the later or inner one."""
    return max(reversed(containers), key=attrgetter("score"))


def _compute_page_votes(markup: str) -> tuple[int, list[tuple]]:
    """Return a hash of the best container's text, and a vote record for each path with text and each inset."""
    page = Page(markup)
    best = _select_best_container(page.containers)
    paths = {box.path for box in page.containers if box.score}
    votes = [
        (path, False, best.selector() if path == best.path else None) for path in paths
    ]
    return hash_text(page.text(best)), votes + [
        (text_hash, True, None) for text_hash in map(page.text_mark, page.insets(best))
    ]


def learn_templates(pages: DataFrame) -> DataFrame:
    """Return the top ``paths``, readable ``selectors`` and boilerplate ``fixed_texts`` per ``host`` with a consensus.

    Votes are deduplicated by article hash, so neither duplicate pages nor a long disclaimer can dominate a host. Paths
    are ordered by their vote share among the pages that contain them, which distinguishes a host's templates.
    """

    def compute_votes(html_batch: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"article": pa.int64(), "ballots": pa.list_(_VOTE_TYPE)}
        )
        return pa.array(map(_compute_page_votes, html_batch.to_pylist()), result_type)

    limit_arrow_batch_size(pages)
    html_df = pages.select(extract_host(F.col("url")).alias("host"), "html").filter(
        "host != ''"
    )
    page_votes_df = html_df.select(
        "host",
        apply_in_slices(compute_votes, _VOTES_SCHEMA, _sanitize_markup("html")).alias(
            "vote"
        ),
    )
    votes_df = page_votes_df.select(
        "host", "vote.article", F.inline("vote.ballots")
    ).distinct()
    counts_df = votes_df.groupBy("host", "is_text", "mark").agg(
        F.count("*").alias("pages"),
        F.count("chosen").alias("votes"),
        F.max("chosen").alias("selector"),
    )
    has_min_votes = F.col("votes") >= F.greatest(
        F.lit(MIN_VOTES), MIN_VOTE_SHARE * F.col("pages")
    )
    eligible_df = counts_df.filter(
        F.when(F.col("is_text"), F.col("pages") >= MIN_FIXED_PAGES).otherwise(
            has_min_votes
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("host", "is_text").orderBy(
            F.desc("votes"), F.desc("pages"), "mark"
        )
    )
    entry = F.struct(
        -F.col("votes") / (F.col("pages") + 1), "mark", "is_text", "selector", "pages"
    )
    top_by_host = (
        eligible_df.withColumn("place", rank)
        .filter(F.col("place") <= MAX_TEMPLATE_PATHS)
        .groupBy("host")
    )
    hosts_df = top_by_host.agg(
        F.sort_array(F.collect_list(entry)).alias("winners"),
        F.sum("votes").alias("voters"),
    )
    return hosts_df.selectExpr(
        "host",
        "filter(winners, winner -> NOT winner.is_text).mark AS paths",
        "filter(winners, winner -> NOT winner.is_text).selector AS selectors",
        "filter(winners, winner -> winner.is_text AND 2 * winner.pages > voters).mark AS fixed_texts",
    )


def _extract_article(
    markup: str, paths: Sequence[int] | None, fixed_texts: Sequence[int] | None
) -> tuple[str, str, bool]:
    page = Page(markup)
    matches_per_path = (
        [box for box in page.containers if box.path == path] for path in paths or ()
    )
    candidates = sorted(
        map(_select_best_container, filter(None, matches_per_path)),
        key=lambda box: not box.letters,
    )
    container = candidates[0] if candidates else _select_best_container(page.containers)
    boilerplate = (
        {box for box in page.leaves(container) if page.text_mark(box) in fixed_texts}
        if fixed_texts
        else ()
    )
    texts = (page.text(box, boilerplate) for box in page.with_headline(container))
    return "\n".join(filter(None, texts)), container.selector(), bool(candidates)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text`` and its container's ``selector`` to rows of ``page_id``, ``url`` and ``html``.

    ``by_consensus`` is true if a template path matched; otherwise the page falls back to its own container scores.
    ``templates`` are learned from the input pages unless supplied from an earlier crawl.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks and
    ``<br>``-separated lines are joined with newlines. Menus, page headers, footers, sidebars, notices, ads, forms,
    comments and hidden elements are removed; text is never truncated. Null or empty html yields empty text, and a page
    whose URL is null or has no host is processed on its own. Repeated rows get the same result. Output columns
    overwrite input columns of the same name. Empty input returns no rows.
    """

    def extract_batch(*columns: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"text": pa.string(), "selector": pa.string(), "by_consensus": pa.bool_()}
        )
        return pa.array(
            map(_extract_article, *(column.to_pylist() for column in columns)),
            result_type,
        )

    limit_arrow_batch_size(pages)
    templates = learn_templates(pages) if templates is None else templates
    packed_df = pack_rows(pages, host=F.xxhash64(extract_host(F.col("url"))))
    sizes_df = packed_df.groupBy("host").agg(F.count("*").alias("group_size"))
    hosts_df = sizes_df.join(
        templates.select(F.xxhash64("host").alias("host"), "paths", "fixed_texts"),
        "host",
        "left",
    )
    packed_df = join_groups(
        packed_df,
        materialize(hosts_df),
        "host",
        F.col("row.page_id"),
        width=MAX_TEMPLATE_PATHS // 2,
    )
    input_cols = _sanitize_markup("row.html"), F.col("paths"), F.col("fixed_texts")
    extracted = apply_in_slices(
        extract_batch, "text string, selector string, by_consensus boolean", *input_cols
    )
    packed_df = packed_df.select("row", extracted.alias("found")).select(
        "row", "found.*"
    )
    return unpack_rows(packed_df, "text", "selector", "by_consensus")
