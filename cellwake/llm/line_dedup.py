"""Deduplicate repeated runs of lines using a suffix array over line ids.

Each document is represented as a sequence of line ids (128-bit hashes). A line that occurs once
cannot be part of a repeat, so only contiguous spans of repeated lines are indexed. For each line,
the suffix array gives the longest run starting there that also starts at an earlier line; runs not
contained in a longer one are the maximal repeats. Texts are read twice and shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.llm import frames, prefix_doubling
from cellwake.sources.workspace import ScratchSpace, materialize

NON_WHITESPACE_PATTERN = r"\S"
ALPHANUMERIC_PATTERN = r"[\pL\pN]"


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_copies: int = 3,
    content: str = NON_WHITESPACE_PATTERN,
) -> DataFrame:
    """Remove every run of lines that duplicates an earlier run, returning one row per input row.

    Lines are split on ``\\n`` and compared exactly. *Earlier* means a lower ``doc_id`` (nulls last)
    or an earlier start in the same document, so the first occurrence of every line is kept. A run
    is removed if it has at least ``min_lines`` lines, and either at least ``min_chars`` characters
    (excluding newlines) or a frequent line: a non-blank line that occurs at least ``min_copies``
    times in the corpus. The length threshold therefore only protects blank lines and rare short
    phrases that match by chance. A line is blank if it has no match for the ``content`` regex; use
    ``ALPHANUMERIC_PATTERN`` to protect brace-only lines in source code.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_lines_removed`` and ``runs``: each
    maximal removed run's ``first_line`` (0-based) and ``n_lines``, and the ``source_doc_id`` and
    ``source_line`` of an earlier occurrence. A null text stays null and has no lines, an empty text
    has one line, and a fully duplicated text becomes empty. Rows with the same id and text are
    treated as one document.

    Lines and runs may have any length. Different texts with the same id are ordered by their hash.
    Other columns are ignored, and empty input returns no rows.
    """
    df = frames.select_texts(docs)
    result_df = _with_dedup_result(
        df, "outcome", min_chars, min_lines, min_copies, content
    )
    return result_df.select("doc_id", "outcome.*")


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_copies: int = 3,
    content: str = NON_WHITESPACE_PATTERN,
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`deduplicate_lines`.

    ``n_chars`` is updated if present. A document is dropped if the removals leave only whitespace.
    """
    result_col = frames.make_unique_column_name(docs, "outcome")
    text = F.col(result_col)["text"]
    is_changed = F.col(result_col)["n_lines_removed"] > 0
    df = _with_dedup_result(docs, result_col, min_chars, min_lines, min_copies, content)
    df = df.where(~is_changed | text.rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("n_chars"))
        )
    return df.withColumn("text", text).drop(result_col)


def find_maximal_repeats(
    docs: DataFrame, min_copies: int = 3, content: str = NON_WHITESPACE_PATTERN
) -> DataFrame:
    """Return the maximal repeated ``runs`` of each ``document`` that repeats an earlier line.

    Runs of any length are included. ``has_frequent_line`` is true if the run contains a non-blank
    line that occurs at least ``min_copies`` times.
    """
    with ScratchSpace() as scratch:
        lines = scratch.table(_find_repeated_line_spans(docs, content, scratch))
        symbols = lines.select("position", "symbol", "start", "stop")
        suffixes = prefix_doubling.build_suffix_array(symbols, scratch)
        line_counts = lines.where("NOT is_blank").groupBy("symbol").count()
        frequent_lines = scratch.table(line_counts.where(F.col("count") >= min_copies))
        matches = prefix_doubling.find_longest_earlier_matches(suffixes, scratch).join(
            lines.join(frequent_lines, "symbol", "left"), "position"
        )
        end = F.col("position") + F.col("shared")
        previous_end = F.lag(end, 1, -1).over(
            Window.partitionBy("document").orderBy("position")
        )
        reverse_window = Window.partitionBy("document").orderBy(F.desc("position"))
        next_frequent = F.min(F.expr("if(count IS NULL, NULL, position)")).over(
            reverse_window
        )
        maximal_runs = matches.withColumns(
            {
                "is_maximal": end > previous_end,
                "has_frequent_line": F.coalesce(next_frequent, end) < end,
            }
        ).where("is_maximal")
        sources = lines.selectExpr(
            "position AS source", "doc_id AS source_doc_id", "line AS source_line"
        )
        run = F.expr(
            "struct(line AS first_line, int(shared) AS n_lines, source_doc_id, source_line, "
            "has_frequent_line)"
        )
        by_document = maximal_runs.join(sources, "source").groupBy("document")
        return materialize(
            by_document.agg(F.sort_array(F.collect_list(run)).alias("runs"))
        )


def _find_repeated_line_spans(
    docs: DataFrame, content: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the repeated lines, numbered in corpus order, with their contiguous span's bounds."""
    keyed_df = frames.select_texts(docs).withColumn("document", frames.document_key())
    exploded_df = keyed_df.select(
        "doc_id", "document", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    line_columns = {
        "symbol": F.unhex(F.md5("text")),
        "is_blank": ~F.col("text").rlike(content),
    }
    lines = scratch.table(exploded_df.withColumns(line_columns).drop("text"))
    repeated_symbols = scratch.table(
        lines.groupBy("symbol").count().where("count > 1").select("symbol")
    )
    numbered_df = (
        lines.join(repeated_symbols, "symbol", "left_semi")
        .repartitionByRange("document")
        .distinct()
        .sortWithinPartitions("document", "line")
        .withColumn("position", F.monotonically_increasing_id())
    )
    span_window = Window.partitionBy("document", F.col("position") - F.col("line"))
    return numbered_df.withColumns(
        {
            "start": F.min("position").over(span_window),
            "stop": F.max("position").over(span_window) + 1,
        }
    )


def _with_dedup_result(
    docs: DataFrame,
    result_col: str,
    min_chars: int,
    min_lines: int,
    min_copies: int,
    content: str,
) -> DataFrame:
    """Add a struct column ``result_col`` with the remaining text, line counts and removed runs."""
    key_col, lines_col, runs_col = (
        frames.make_unique_column_name(docs, n) for n in ("document", "lines", "runs")
    )
    repeats = find_maximal_repeats(docs, min_copies, content).toDF(key_col, runs_col)

    def should_remove(run: Column) -> Column:
        run_text = F.array_join(
            F.slice(lines_col, run["first_line"] + 1, run["n_lines"]), ""
        )
        is_frequent_or_long = run["has_frequent_line"] | (
            F.length(run_text) >= min_chars
        )
        return (run["n_lines"] >= min_lines) & is_frequent_or_long

    removed_runs = F.filter(F.coalesce(runs_col, F.array()), should_remove)
    run_indices_sql = (
        "run -> sequence(run.first_line, run.first_line + run.n_lines - 1)"
    )
    removed_sql = f"flatten(transform({runs_col}, {run_indices_sql}))"
    retained_sql = f"array_except(sequence(0, size({lines_col}) - 1), {removed_sql})"
    text_sql = (
        f"array_join(transform({retained_sql}, line -> {lines_col}[line]), '\\n')"
    )
    result = F.struct(
        F.expr(f"if(size({runs_col}) = 0, text, {text_sql})").alias("text"),
        F.expr(f"bigint(coalesce(array_size({lines_col}), 0))").alias("n_lines"),
        F.expr(f"bigint(size(array_distinct({removed_sql})))").alias("n_lines_removed"),
        F.col(runs_col).alias("runs"),
    )
    return (
        docs.withColumn(key_col, frames.document_key())
        .join(repeats, key_col, "left")
        .withColumn(lines_col, F.split("text", "\n"))
        .withColumn(
            runs_col,
            F.transform(removed_runs, lambda run: run.dropFields("has_frequent_line")),
        )
        # The generator blocks predicate pushdown, which would re-split the text for every line.
        .withColumn(result_col, F.explode_outer(F.array(result)))
        .drop(key_col, lines_col, runs_col)
    )
