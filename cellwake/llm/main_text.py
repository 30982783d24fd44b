"""Extract articles from web pages using a suffix array over each host's pages.

A host's template is the content shared by many of its pages. The token streams of the host's
distinct pages are concatenated and indexed by a suffix array, whose intervals give the long
substrings that recur across pages. Text covered by these substrings is boilerplate, and the
remaining unique run is the article (see :mod:`cellwake.llm.kernels.article`).

Large hosts are split into shards, but counts stay exact (Savasere, Omiecinski and Navathe 1995): a
substring found in a given fraction of all pages reaches that fraction in at least one shard. The
first pass generates candidates from each shard's suffix array, the second counts them across all
shards, and the third extracts the texts. All passes reuse one shuffle of the pages, and the result
does not depend on the sharding.

A host may have many templates, none of which covers a large fraction of its pages. To handle this,
every *passage* (the text between two tags) is also counted, per host and within each path section
and layout. These counts are plain aggregations, so no task receives all pages of a host or passage.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cellwake.llm import frames
from cellwake.llm.kernels import passages
from cellwake.llm.kernels.article import MAJORITY_THRESHOLD, Article
from cellwake.llm.kernels.page_tree import Page
from cellwake.llm.kernels.token_stream import TokenStream
from cellwake.sources.workspace import ScratchSpace, materialize

SHARD_BYTES = 1 << 20
# In a shard with very few pages, every substring would be frequent enough to become a candidate.
MIN_SHARD_PAGES = 16
# Parsing costs far more than reading, so the task count scales with the total page size.
TASK_BYTES = 8 << 20
MAX_TASKS = 100_000

_ROW_BYTES = 100
_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SECTION_PATTERN = _HOST_PATTERN + r"[^/?#]*(?:/([^/?#]+)/[^?#])?"
# A layout is a page's language plus its set of container classes, ignoring numeric ids.
_LAYOUT_PATTERN = (
    r"(?i)<(?:html(?=\s)[^<>]*?\slang|(?:div|section|main|article|aside|td)(?=\s)[^<>]*?\sclass)"
    r"""\s*=\s*["']?([^"'<>\d]*+(?:\d(?!\d))?)"""
)
_GROUP_SQL = """explode(array(xxhash64(1, host, section), xxhash64(2, host, layout),
                          xxhash64(3, host, section, layout))) AS group"""
_SHARD_KEYS = ("task", "host", "shard")
# Short passages are flagged by clearing the lowest bit of their key.
_OUTLINES_SCHEMA = "host string, section int, layout int, digest long, row long, size long, passages array<long>"
_CANDIDATES_SCHEMA = "host string, window long"
_COUNTS_SCHEMA = "host string, window long, n_having long"
_TEXTS_SCHEMA = (
    "page_id long, url string, text string, n_blocks long, n_template_blocks long"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a substring of at least ``min_tokens`` tokens as host template.

    In general it must occur in ``common_share`` of the host's distinct pages, and in at least two.
    Within an article's own paragraphs it must reach ``pervasive_share`` and ``pervasive_pages``.

    For a passage on at least ``pervasive_pages`` pages, the share thresholds also apply within a
    path section, a layout, or both. Outside the article's own paragraphs, a passage of at least
    ``min_tokens`` tokens is template once it is on ``recurrent_pages`` pages, regardless of host
    size.
    """

    min_tokens: int = 6
    common_share: float = 0.3
    pervasive_share: float = 0.8
    pervasive_pages: int = 5
    recurrent_pages: int = 10


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the article from the full ``html`` of each row of ``pages(page_id, url, html)``.

    Returns one row per input row: ``page_id``, ``url``, ``text``, ``n_blocks`` (the page's text
    blocks) and ``n_template_blocks`` (those mostly repeated across the host). In ``text``,
    character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with ``\\n``.

    Null or empty html and pages without an article produce empty text. Pages with identical html
    count once, and pages whose url is null or has no host are treated as one host. A single-page
    host has no repeats, so extraction relies on its markup alone.

    Pages are never truncated, and ties between equally large runs of text go to the first.
    Duplicate rows get identical results. Other columns are ignored, and empty input returns no
    rows.
    """
    pages_df = _with_page_metadata(pages)
    processor = _ShardProcessor(thresholds)
    with ScratchSpace() as scratch:
        outlines = scratch.table(
            frames.map_chunks(pages_df, processor.outline, _OUTLINES_SCHEMA, "html")
        )
        distinct_pages = scratch.table(_deduplicate_pages(outlines))
        plan = _ShardingPlan(distinct_pages)
        shards = materialize(plan.place(outlines).select("host", "shard").distinct())
        recurring_df = materialize(
            _find_recurring_passages(
                distinct_pages, plan.place(outlines), thresholds, scratch
            )
        )
    hosts = plan.hosts
    n_tasks = _compute_task_count(plan.hosts)
    by_shard = _group_by_shard(plan.place(pages_df).drop("digest", "row"), n_tasks)

    def cogroup_with_pages(df: DataFrame):
        return by_shard.cogroup(_group_by_shard(df, n_tasks))

    candidates = by_shard.applyInArrow(
        lambda rows: processor.propose(rows), _CANDIDATES_SCHEMA
    )
    shard_counts = cogroup_with_pages(
        candidates.distinct().join(shards, "host")
    ).applyInArrow(lambda rows, windows: processor.count(rows, windows), _COUNTS_SCHEMA)
    totals = shard_counts.groupBy("host", "window").agg(
        F.sum("n_having").alias("n_having")
    )
    page_count = F.col("n_having")
    share = F.col("n_having") / F.col("n_pages")
    is_pervasive = (page_count >= thresholds.pervasive_pages) & (
        share >= thresholds.pervasive_share
    )
    template = (
        totals.join(hosts, "host")
        .where((page_count >= 2) & (share >= thresholds.common_share))
        .select("host", "window", is_pervasive.alias("is_pervasive"))
    )
    repeats = template.join(shards, "host").unionByName(
        recurring_df, allowMissingColumns=True
    )
    return cogroup_with_pages(repeats).applyInArrow(
        lambda rows, repeats: processor.extract(rows, repeats), _TEXTS_SCHEMA
    )


def _find_recurring_passages(
    distinct_pages: DataFrame,
    sharded_pages: DataFrame,
    thresholds: TemplateThresholds,
    scratch: ScratchSpace,
) -> DataFrame:
    """Classify a host's recurring passages for each shard, section and layout containing them."""

    def count_frequent(df: DataFrame, count_col: str) -> DataFrame:
        counts = df.groupBy(*df.columns).agg(F.count("*").alias(count_col))
        return scratch.table(
            counts.where(F.col(count_col) >= thresholds.pervasive_pages)
        )

    group_keys = ["host", "section", "layout"]
    frequent_passages = count_frequent(
        distinct_pages.selectExpr("explode(passages) AS passage"), "n_having"
    )
    # Only distinct pages contribute to the counts, but every page needs the classification.
    combined_df = distinct_pages.selectExpr(
        *group_keys, "passages", "1 AS n", "NULL AS shard"
    ).union(sharded_pages.selectExpr(*group_keys, "passages", "0", "shard"))
    recurring_df = scratch.table(
        combined_df.selectExpr(
            *group_keys, "shard", "n", "explode(passages) AS passage"
        )
        .join(frequent_passages, "passage")
        .groupBy(*group_keys, "shard", "passage", "n_having")
        .agg(F.sum("n").alias("n"))
    )
    group_counts = recurring_df.where("n > 0").selectExpr(_GROUP_SQL, "passage", "n")
    shares = (
        group_counts.join(
            count_frequent(distinct_pages.selectExpr(_GROUP_SQL), "group_size"), "group"
        )
        .groupBy("group", "passage")
        .agg(F.sum("n").alias("n"), F.expr("sum(n) / min(group_size) AS share"))
        .where(
            f"n >= {thresholds.pervasive_pages} AND share >= {thresholds.common_share}D"
        )
    )
    is_recurrent = f"passage & 1 = 1 AND n_having >= {thresholds.recurrent_pages}"
    return (
        recurring_df.where("n = 0")
        .selectExpr("*", _GROUP_SQL)
        .join(scratch.table(shares.drop("n")), ["group", "passage"], "left")
        .groupBy(*group_keys, "shard", "passage", "n_having")
        .agg(F.expr("coalesce(max(share), 0) AS share"))
        .selectExpr(
            *(*group_keys, "shard", "passage | 1 AS passage", "n_having"),
            f"{is_recurrent} OR share > 0 AS is_common",
            f"share >= {thresholds.pervasive_share}D AS is_pervasive",
        )
    )


def _compute_task_count(hosts: DataFrame) -> int:
    total_bytes = hosts.agg(F.sum("size")).first()[0] or 0
    shuffle_partitions = int(
        hosts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, min(total_bytes // TASK_BYTES, MAX_TASKS))


def _group_by_shard(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group by shard, assigning a host's shards to tasks round-robin to avoid hash collisions."""
    task = F.expr(f"int(pmod(hash(host) + shard, {n_tasks}))")
    return (
        df.withColumn("task", task)
        .repartitionById(n_tasks, "task")
        .groupBy(*_SHARD_KEYS)
    )


def _with_page_metadata(pages: DataFrame) -> DataFrame:
    classes = F.regexp_extract_all("html", F.lit(_LAYOUT_PATTERN))
    columns = (
        F.col("page_id").cast("long"),
        frames.sanitize_utf8("url"),
        frames.sanitize_utf8("html"),
    )
    return (
        pages.select(*columns)
        .fillna({"html": ""})
        .withColumns(
            {
                "host": F.lower(
                    F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)
                ),
                "section": F.hash(F.regexp_extract("url", _SECTION_PATTERN, 2)),
                "layout": F.hash(F.sort_array(F.array_distinct(classes))),
                "digest": F.xxhash64("html"),
                "row": F.xxhash64("page_id", "url"),
            }
        )
    )


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Collapse a host's identical pages into one outline with count ``n`` and total ``size``."""
    return outlines.groupBy("host", "digest", "layout", "passages").agg(
        F.sum("size").alias("size"),
        F.expr("min(row) AS first_row"),
        F.expr("count(*) AS n"),
        F.expr("min_by(section, row) AS section"),
    )


class _ShardingPlan:
    """Assigns pages to shards. ``hosts`` holds each host's distinct ``n_pages`` and total ``size``.

    Identical pages go to the same shard, where they count once. If they would overflow it, all but
    the first are salted across overflow shards, which have negative ids and are not counted.
    """

    def __init__(self, distinct_pages: DataFrame) -> None:
        skewed_pages = distinct_pages.where(
            f"n > 1 AND size > {SHARD_BYTES}"
        ).selectExpr(
            "host", "digest", "first_row", f"ceil(size / {SHARD_BYTES}) AS n_spare"
        )
        shards_by_size = f"ceil(sum(least(size, {SHARD_BYTES})) / {SHARD_BYTES})"
        hosts = distinct_pages.groupBy("host").agg(
            F.expr("count(*) AS n_pages"),
            F.expr("sum(size) AS size"),
            F.expr(
                f"least({shards_by_size}, count(*) DIV {MIN_SHARD_PAGES}) AS n_shards"
            ),
        )
        self._floods = materialize(skewed_pages)
        self.hosts = materialize(hosts)
        self._split = materialize(
            self.hosts.where("n_shards > 1").select("host", "n_shards")
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add each page's ``shard`` and an ``is_split`` flag for hosts with multiple shards."""
        overflow_shard = (
            "-1 - shiftrightunsigned(xxhash64(digest, pmod(row, n_spare)), 2)"
        )
        return (
            df.join(self._split, "host", "left")
            .join(self._floods, ["host", "digest"], "left")
            .selectExpr(
                *df.columns,
                f"if(row != first_row, {overflow_shard}, pmod(digest, coalesce(n_shards, 1))) AS shard",
                "n_shards IS NOT NULL AS is_split",
            )
        )


@dataclass(frozen=True)
class _ShardProcessor:
    """Implements the per-shard logic of each pass."""

    repetition: TemplateThresholds

    def _stream(self, rows: pa.Table) -> TokenStream:
        non_overflow_html = rows["html"].filter(pc.greater_equal(rows["shard"], 0))
        return TokenStream(pc.unique(non_overflow_html), self.repetition.min_tokens)

    def outline(self, chunk: pa.RecordBatch) -> frames.Columns:
        """Summarise each page's html as its size and distinct passage keys, across any shards."""
        min_words = self.repetition.min_tokens - 1
        passage_keys = []
        markups = chunk["html"].cast(pa.large_binary()).to_pylist()
        for matches in map(passages.find, markups, chunk["host"].to_pylist()):
            matches = dict(matches).items()
            passage_keys.append(
                [
                    key - (not passages.has_min_words(match[1], min_words))
                    for key, match in matches
                ]
            )
        size = pc.add(pc.binary_length(chunk["html"]), _ROW_BYTES)
        return {
            **dict(zip(chunk.column_names, chunk.columns)),
            "size": size,
            "passages": passage_keys,
        }

    def propose(self, rows: pa.Table) -> pa.Table:
        """Return the candidate windows that are frequent in this shard."""
        stream = self._stream(rows)
        min_pages = self.repetition.common_share * (len(stream.bounds) - 1) - 1e-9
        windows = stream.repeated_windows(
            min_pages if rows["is_split"][0].as_py() else max(min_pages, 2)
        )
        return pa.table(
            {"host": pa.repeat(rows["host"][0], len(windows)), "window": windows}
        )

    def count(self, rows: pa.Table, candidates: pa.Table) -> pa.Table:
        """Count the distinct pages in this shard that contain each candidate window."""
        page_counts = self._stream(rows).pages_having(
            candidates["window"].combine_chunks()
        )
        counts = candidates.select(["host", "window"]).append_column(
            "n_having", [page_counts]
        )
        return counts.filter(page_counts > 0)

    def extract(self, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        """Extract the article from each page in this shard."""
        template = repeats.filter(pc.is_valid(repeats["window"]))
        stats_by_group = {}
        passage_cols = [
            "section",
            "layout",
            "passage",
            "n_having",
            "is_common",
            "is_pervasive",
        ]
        passage_cols = (
            repeats.select(passage_cols)
            .filter(pc.is_valid(repeats["passage"]))
            .to_pydict()
        )
        for section, layout, passage, *stats in zip(*passage_cols.values()):
            stats_by_group.setdefault((section, layout), {})[passage] = stats
        groups = list(zip(rows["section"].to_pylist(), rows["layout"].to_pylist()))
        stream = TokenStream(rows["html"].combine_chunks(), self.repetition.min_tokens)
        starts, window_indices = stream.locate(template["window"].combine_chunks())
        is_pervasive = template["is_pervasive"].to_numpy()[window_indices]
        covered = [
            stream.covered_bytes(starts),
            stream.covered_bytes(starts[is_pervasive]),
        ]
        host = rows["host"][0].as_py()
        texts = []
        n_blocks = []
        n_template_blocks = []
        for page_index, markup in enumerate(rows["html"]):
            markup = markup.as_buffer().to_pybytes()
            page = Page(markup)
            token_slice = slice(
                stream.bounds[page_index], stream.bounds[page_index + 1] + 1
            )
            offsets = stream.cuts[token_slice] - stream.page_starts[page_index]
            spans = np.array(
                [(block.start, block.end) for block in page.blocks]
            ).reshape(-1, 2)
            common, pervasive = (
                passages.compute_coverage_from_cumulative(
                    spans, offsets, cumulative[token_slice]
                ).tolist()
                for cumulative in covered
            )
            if passage_stats := stats_by_group.get(groups[page_index]):
                matches = passages.find(markup, host)
                matches = [
                    (match.span(), *passage_stats[key])
                    for key, match in matches
                    if key in passage_stats
                ]
                common, pervasive = _add_passage_coverage(
                    page, spans, common, pervasive, matches
                )
            article = Article(page, common, pervasive)
            texts.append("\n".join(block.text for block in article.blocks()))
            n_blocks.append(len(page.blocks))
            n_template_blocks.append(
                sum(share >= MAJORITY_THRESHOLD for share in common)
            )
        output_cols = {
            "text": texts,
            "n_blocks": n_blocks,
            "n_template_blocks": n_template_blocks,
        }
        return pa.table({"page_id": rows["page_id"], "url": rows["url"], **output_cols})


def _add_passage_coverage(
    page: Page,
    spans: np.ndarray,
    common: list[float],
    pervasive: list[float],
    matches: list[tuple],
) -> tuple[list[float], list[float]]:
    """Raise each block's template coverage to its passage coverage where that is higher.

    Each of ``matches`` is a ``(span, page_count, is_common, is_pervasive)`` tuple.

    An article republished on many pages recurs about as often as its headline but is not template,
    so a passage counts only if it occurs on at least twice as many pages as the headline.
    """
    ends = [span[1] for span, *_ in matches]
    headline_counts = []
    for block, share in zip(page.blocks, common):
        if block.element.tag in (b"h1", b"h2") and share < MAJORITY_THRESHOLD:
            block_matches = matches[
                bisect_right(ends, block.start) : bisect_right(ends, block.end)
            ]
            headline_counts.append(
                min((page_count for _, page_count, *_ in block_matches), default=0)
            )
    min_pages = 2 * min(headline_counts, default=0)
    common_spans = [
        span
        for span, page_count, is_common, _ in matches
        if is_common and page_count >= min_pages
    ]
    pervasive_spans = [
        span
        for span, page_count, _, is_pervasive in matches
        if is_pervasive and page_count >= min_pages
    ]
    return (
        np.maximum(common, passages.compute_coverage(spans, common_spans)).tolist(),
        np.maximum(
            pervasive, passages.compute_coverage(spans, pervasive_spans)
        ).tolist(),
    )
