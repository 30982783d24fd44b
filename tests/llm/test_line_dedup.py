"""Tests for the distributed suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from cellwake.llm import line_dedup, prefix_doubling
from cellwake.sources.workspace import ScratchSpace
from tests.llm import corpus


def brute_force_line_dedup(rows, min_chars, min_lines, min_copies):
    """Return each document's deduplicated text, line counts and maximal deleted runs."""
    seen_suffixes, results = [], {}
    line_counts = Counter(
        line for _, text in set(rows) for line in (text or "").split("\n")
    )
    frequent_lines = {
        line for line, n in line_counts.items() if line.strip() and n >= min_copies
    }
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, runs, max_end = [] if text is None else text.split("\n"), [], 0
        for start in range(len(lines)):
            size = max(
                (
                    len(commonprefix([lines[start:], suffix]))
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            n_chars = len("".join(lines[start : start + size]))
            is_eligible = n_chars >= min_chars or frequent_lines.intersection(
                lines[start : start + size]
            )
            if start + size > max_end and size >= min_lines and is_eligible:
                runs.append((start, size))
            max_end = max(max_end, start + size)
            seen_suffixes.append(lines[start:])
        deleted = {start + offset for start, size in runs for offset in range(size)}
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        results[doc_id] = (doc_id, deduped_text, len(lines), len(deleted), runs)
    return results


def test_ranks_sort_suffixes_lexicographically(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 8))) for _ in range(30)]
    rows = [
        (10 * text_index + offset, symbol, 10 * text_index, 10 * text_index + len(text))
        for text_index, text in enumerate(texts)
        for offset, symbol in enumerate(text)
    ]
    symbols_df = corpus.table(
        spark, rows, "position long, symbol string, start long, stop long"
    )
    with ScratchSpace() as scratch:
        sorted_rows = (
            prefix_doubling.build_suffix_array(symbols_df, scratch)
            .orderBy("ranks")
            .collect()
        )
    actual = [texts[row.position // 10][row.position % 10 :] for row in sorted_rows]
    assert actual == sorted(
        text[offset:] for text in texts for offset in range(len(text))
    )


@pytest.mark.parametrize("min_copies", [3, 10_000])
def test_maximal_runs_and_deletions_match_brute_force(spark, min_copies):
    rng = random.Random(5)
    line_pool = ["", "}", "ab", "ab", "abc", "a long line é漢", "another long line"]
    bodies = [rng.choices(line_pool, k=rng.randint(1, 24)) for _ in range(25)]
    bodies += [
        body[rng.randrange(len(body)) :] + rng.choice(bodies)[:7] for body in bodies
    ]
    bodies += [
        bodies[0],
        ["q"] * 21,
        ["q"] * 29,
        [*bodies[1][:5], "only here", *bodies[1][5:]],
    ]
    rows = corpus.with_edge_case_rows(map("\n".join, bodies))
    actual = line_dedup.deduplicate_lines(
        corpus.documents(spark, rows).repartition(5), 12, 2, min_copies
    ).collect()
    expected = brute_force_line_dedup(
        rows, min_chars=12, min_lines=2, min_copies=min_copies
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        row.doc_id: (*row[:4], [run[:2] for run in row.runs]) for row in actual
    } == expected
    lines_by_id = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    for row in actual:
        for start, size, source_id, source_start in row.runs:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                lines_by_id[source_id][source_start:][:size]
                == lines_by_id[row.doc_id][start:][:size]
            )
    assert max(run.n_lines for row in actual for run in row.runs) == 28


def test_keeps_only_first_occurrence_of_frequent_line(spark):
    notice = (
        "This made-up notice is long enough to count as a repeated run all by itself."
    )
    rows = [(i, f"{notice}\nown line {i}\nThanks") for i in range(300)]
    rows += [(300, notice), (301, None), (302, ""), (303, rows[7][1])]
    docs = corpus.documents(spark, reversed(rows))
    deduped_df = line_dedup.remove_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {i: f"own line {i}" for i in range(300)} | {
        0: rows[0][1],
        301: None,
        302: "",
    }
    actual = deduped_df.collect()
    assert {row.doc_id: row.text for row in actual} == expected
    assert all(
        row.n_chars == len(row.text) and row.runs == "extra"
        for row in actual
        if row.text
    )


def test_removes_frequent_short_lines_but_keeps_blank_and_rare_lines(spark):
    rows = [(i, f"a{i}\nRead more\nb{i}\n\nc{i}\n \nd{i}") for i in range(3)]
    rows += [(3, "Yes\ne"), (4, "f\nYes"), (4, "f\nYes")]
    rows += [(5, "g\nor\nRead more"), (6, "or\nRead more\nh")]
    actual = line_dedup.deduplicate_lines(corpus.documents(spark, rows)).collect()
    assert {row.doc_id: (row.text, list(map(tuple, row.runs))) for row in actual} == {
        0: (rows[0][1], []),
        1: ("a1\nb1\n\nc1\n \nd1", [(1, 1, 0, 1)]),
        2: ("a2\nb2\n\nc2\n \nd2", [(1, 1, 0, 1)]),
        3: ("Yes\ne", []),
        4: ("f\nYes", []),
        5: ("g\nor", [(2, 1, 0, 1)]),
        6: ("h", [(0, 2, 5, 1)]),
    }


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.deduplicate_lines(corpus.documents(spark, [])).collect() == []


def test_content_pattern_preserves_non_alphanumeric_lines(spark):
    source_code = "\n".join(
        f"int f{n}() {{\n  // generated\n  return {n};\n}}" for n in range(3)
    )
    docs = corpus.documents(spark, [(1, source_code)])
    (row,) = line_dedup.deduplicate_lines(
        docs, content=line_dedup.ALPHANUMERIC_PATTERN
    ).collect()
    assert (row.text.count("}"), row.text.count("generated")) == (3, 1)
