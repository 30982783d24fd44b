"""Tests for main text extraction on synthetic sites with known article text."""

import html
import random
import re
from collections import Counter

import pytest

from cellwake.llm import main_text, queries
from cellwake.llm.kernels.article import Article
from cellwake.llm.kernels.page_tree import Page
from tests.llm import corpus

PAGES_SCHEMA = "page_id long, url string, html string"
# Layouts from semantic markup to none. {fixed} is host-wide boilerplate; {own} varies by page.
LAYOUTS = {
    "semantic": """<header><h1>{fixed[0]}</h1></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{first}<aside>{own[0]}</aside>{rest}
        <footer>{own[1]}</footer></article>
        <section id="comments"><article><p>{own[2]}</p></article></section></main>""",
    "named": """<form><div class="page has-sidebar"><div class="topNav">{links}</div>
        <div id="story"><h1>{title}</h1>{first}<div class="ad-slot">{own[0]}</div>{rest}</div>
        <div class="comment">{own[1]}</div><div class="sidebar">{fixed[0]}</div></div></form>""",
    "soup": """<div class="a1">{links}</div><div class="a2"><p>{fixed[0]}</p><p>{fixed[1]}</p></div>
        <div class="a3"><h1>{title}</h1><div class="a4">{first}<div class="a5">Advertisement</div>
        {rest}<p>{fixed[2]}</p></div></div><div class="a6"><div class="a7"><p>{own[0]}</p></div>
        <div class="a7"><p>{own[1]}</p></div></div>""",
    "split": """<div class="b1">{fixed[0]}</div><h2>{title}</h2><div class="b2">{first}</div>
        <div class="b3">{own[0]}</div><div class="b2">{rest}</div><div>{fixed[1]}</div>""",
    "talkative": """<div>{links}</div><div><h1>{title}</h1>{first}{rest}<div><h3>What readers think
        about it</h3><div>{own[0]} {own[1]} {own[2]}</div><div>{own[2]} {own[1]} {own[0]}</div>
        <div>{own[1]} {own[0]} {own[2]}</div></div></div>""",
    "leaves": """<div class="c1">{fixed[0]}</div><div class="c2"><h1>{title}</h1>{first}{rest}</div>
        <div class="c3">{own[0]}</div>""",
    "table": """<table><tr><td>{links}<br>{fixed[0]}<br>{fixed[1]}<td><h2>{title}</h2>{first}{rest}
        <td>{own[0]}<tr><td>{fixed[2]}</table>""",
}


def site(host, layout, n_pages, rng):
    """Yield (url, html, article text) per page. Every third article quotes the same passage."""
    boilerplate = [corpus.generate_text(rng, 150) for _ in range(3)]
    quote = corpus.generate_text(rng, 60)
    links = "".join(
        f'<a href="/{word}">{word}</a> '
        for word in corpus.generate_text(rng, 8).split()
    )
    for page_index in range(n_pages):
        title, *paragraphs = [
            corpus.generate_text(rng, size) for size in (6, 40, 30, 3)
        ]
        paragraphs += [quote] * (page_index % 3 == 0)
        tag = "div" if host == "leaves" else "p"
        first, *rest = (f"<{tag}>{paragraph}</{tag}>" for paragraph in paragraphs)
        page_noise = [corpus.generate_text(rng, 20) for _ in range(3)]
        body = layout.format(
            fixed=boilerplate,
            own=page_noise,
            links=links,
            title=title,
            first=first,
            rest="".join(rest),
        )
        yield f"https://{host}.example/{page_index}", f"<html><body>{body}", "\n".join(
            [title, *paragraphs]
        )


def extract_single_page_text(markup):
    page = Page(markup.encode())
    no_repetition = [0.0] * len(page.blocks)
    return "\n".join(
        block.text for block in Article(page, no_repetition, no_repetition).blocks()
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain 1 < 2 text", "plain 1 < 2 text"),
        ("<P>a &amp;lt; b&nbsp;\n c &#x1F996;&#233;&copy<p>d", "a &lt; b c 🦖é©\nd"),
        (
            "<p>un<b>bro</b>ken<br>next<p> <p><a href=x>link</a> here",
            "unbroken\nnext\nlink here",
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p> --><p a=">">x',
            "x",
        ),
        (
            "<p>a<span hidden>h</span><button>b</button><svg/> b<p style='display: none'>c",
            "a b",
        ),
        (
            "<article><ul><li>one<li>two</ul><div><a href=x>more</a></div></article>",
            "one\ntwo",
        ),
        (
            "<div>a <b class=ad>b</b> <pre><i class=comment># c</i></pre></div>",
            "a b\n# c",
        ),
        ("<p>cut <a href='never closed", "cut"),
        ("</div></p><p>stray</b></span> ends", "stray ends"),
        ("<nav>only a menu</nav><form><p>and a form</form>", ""),
        pytest.param(
            "<div>" * 50_000 + "deep" + "<" * 50_000, "deep" + "<" * 50_000, id="deep"
        ),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="huge reference"),
    ],
)
def test_parses_html_like_a_browser(markup, expected):
    assert extract_single_page_text(markup) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>T</h1><div class=intro><p>{0}</div><div class=body><p>{1}<p>{2}<p>{3}<p>{4}</div>",
        """<div class=top><h1>T</h1><p>{0}</div><div class=ad>Buy</div><div class=more><p>{1}</div>
        <div class=wrap><div class=body><p>{2}<p>{3}<p>{4}</div></div>""",
        """<h1>T</h1><div><p>{0}<p>{1}</div><div><p>{2}<p>{3}</div><aside>Buy</aside>
        <div><p>{4}</div>""",
    ],
    ids=["intro", "interrupted", "classless"],
)
def test_extracts_lead_paragraph_and_full_body(layout):
    rng = random.Random(18)
    texts = [corpus.generate_text(rng, size) for size in (200, 10, 20_000, 30, 30)]
    texts[0] = texts[0][:499] + "."
    markup = f"<div class=post>{layout.format(*texts)}</div><div class=other><p>Elsewhere</div>"
    assert extract_single_page_text(markup).split("\n") == ["T", *texts]


# {0} is the title and {1} to {4} are the article body; {own} is per-page non-article text.
MISLEADING_LAYOUTS = [
    "<article class='post comments-open'><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}</article>",
    "<div class='post comments-open'><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}</div>"
    "<div class=comments><p>{own}</div>",
    "<h1>{0}</h1><p>{1}<div class=content-sidebar-wrap><p>{2}<p>{3}<p>{4}</div>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<section id=related-work><p>{3}</section>"
    "<section id=binary-search><p>{4}</section></article>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<div id=binary-search><h2>{3}</h2><p>{4}</div></article>",
    "<h1>{0}</h1><div class=lead>{1}</div><div class=body><p>{2}<p>{3}</div>"
    "<div class=conclusion>{4}</div>",
    "<div class=body><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><div class=ad>{own}</div>"
    "<div class=conclusion><p>{4}</div>",
    "<article><header><h1>{0}</h1><p>{1}</header><p>{2}</p><span class=ad>{own}</span>"
    "<p><a class=related-link>{3}</a><pre><span class=hljs-comment>{4}</span></pre></article>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<h3>Kommentare</h3>"
    "<div class=kommentare><p>{own}</div></article>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<div class=kasten><h3>Lesen Sie auch</h3><p>{own}</div>"
    "<p>{3}<p>{4}</article>",
    "<h2>{0}</h2><div class=by>Posted by the editors in the news</div><div class=text><p>{1}<p>{2}"
    "<h4>Advertisement</h4><div class=ad>{own}</div><p>{3}<p>{4}</div>",
    "<div class='widget Blog'><h3>{0}</h3><div class=post-body>{1}<br>{2}<br>{3}<br>{4}</div>"
    "<div class=post-footer>{own}</div></div><div class=comments>{own}</div>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<h2>Kommentare</h2>"
    "<section class=k><p>{own}</section><section class=k><p>{own}</section></article>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<div class=related-work><p>{3}<p>{4}</div>"
    "<div class=related-teasers><p>{own:.200} <a href=/more>more</a></div></article>",
    "<main><h1>{0}</h1><p class=search-intro>{1}<p>{2}"
    "<blockquote class=social-quote><p>{3}</blockquote><p>{4}</main>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<section id=search><h2>{3}</h2><p>{4}</section></article>",
    "<article><h1>{0}</h1><div class=p>{1}</div><div class=p>{2}</div><div class=quote>{3}</div>"
    "<div class=p>{4}</div></article>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<h3>Kommentare</h3><ul><li>{own}</ul></article>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<h3>Comments:</h3><p>{own}</article>",
]


def test_repetition_overrides_misleading_class_names_and_container_boundaries(spark):
    rng, rows = random.Random(20), []
    header, footer = (f"<div>{corpus.generate_text(rng, 40)}</div>" for _ in range(2))
    recipe_prefix = (
        "<article><h1>{0}</h1><p>{1}<section><h2>Take</h2><p>{2}</section><section>"
    )
    for host_index, layout in enumerate(
        [*MISLEADING_LAYOUTS, recipe_prefix + "<h2>{3}</h2><p>{4}</section></article>"]
    ):
        for page_index in range(30):
            texts = [corpus.generate_text(rng, size) for size in (6, 35, 400, 5, 150)]
            markup = (
                header
                + layout.format(
                    *texts, own=corpus.generate_text(rng, 30 * page_index + 5)
                )
                + footer
            )
            texts[2:2] = ["Take"] * layout.startswith(recipe_prefix)
            rows.append(
                (
                    len(rows),
                    f"//host{host_index}.example/{page_index}",
                    markup,
                    "\n".join(texts),
                )
            )
    result_df = main_text.extract_main_text(
        corpus.table(spark, rows, f"{PAGES_SCHEMA}, text string")
    )
    mismatched_hosts = (
        row.url.split("/")[2]
        for row in result_df.collect()
        if row.text != rows[row.page_id][3]
    )
    assert Counter(mismatched_hosts) == {}


def test_first_candidate_wins_when_weights_tie():
    assert (
        extract_single_page_text(
            "<article><p>one two</article><article><p>two one</article>"
        )
        == "one two"
    )


@pytest.mark.parametrize("shard_bytes", [1 << 22, 4000])
def test_template_block_counts_match_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(main_text, "SHARD_BYTES", shard_bytes)
    rng = random.Random(21)
    # Each notice ends with its page number, so only the suffix array can detect the repetition.
    notice_probs = {
        corpus.generate_text(rng, 30): rng.uniform(0.15, 0.45) for _ in range(25)
    }
    pages = [
        [text for text, prob in notice_probs.items() if rng.random() < prob]
        for _ in range(100)
    ]
    page_counts = Counter(text for page in pages for text in page)
    rows = [
        (
            n,
            f"//one.example/page-{n}/index.html",
            "".join(f"<p>{text} {n}</p>" for text in page),
        )
        for n, page in enumerate(pages)
    ]
    result_df = main_text.extract_main_text(corpus.table(spark, rows, PAGES_SCHEMA))
    assert "Window" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    expected = {
        n: sum(page_counts[text] >= 30 for text in page) for n, page in enumerate(pages)
    }
    assert {
        row.page_id: row.n_template_blocks for row in result_df.collect()
    } == expected


def test_article_element_is_not_merged_with_longer_sibling():
    first, second = (
        corpus.generate_text(random.Random(size), size) for size in (100, 1000)
    )
    assert (
        extract_single_page_text(
            f"<article><h1>T</h1><p>{first}</article><article><p>{second}"
        )
        == f"T\n{first}"
    )


def test_single_page_extraction_fails_without_semantic_markup():
    ((_, markup, expected),) = site("soup", LAYOUTS["soup"], 1, random.Random(16))
    assert extract_single_page_text(markup) != expected


@pytest.mark.parametrize("shard_bytes", [1 << 22, 30_000])
def test_extracts_articles_regardless_of_shard_size(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(main_text, "SHARD_BYTES", shard_bytes)
    rng = random.Random(16)
    pages = [
        page for name, layout in LAYOUTS.items() for page in site(name, layout, 70, rng)
    ]
    pages += [pages[150]] * 200
    pages += site("small", LAYOUTS["table"], 2, rng)
    pages += site("single", LAYOUTS["semantic"], 1, rng)
    ((url, markup, text),) = site("mirror", LAYOUTS["semantic"], 1, rng)
    pages += [(url, f"{markup}<!-- visit {visit} -->", text) for visit in range(9)]
    long_text = corpus.EDGE_CASE_TEXTS[-1]
    pages += [(None, "<p>no url", "no url"), ("not a url", None, ""), ("", "", "")]
    pages += [("HTTP://Long.example:80", f"<p>{long_text}", long_text)]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    rows += [rows[0], (None, None, None, "")]
    pages_df = corpus.with_clashing_columns(
        corpus.table(spark, rows, f"{PAGES_SCHEMA}, text string")
    )
    actual = main_text.extract_main_text(pages_df).collect()
    assert len(actual) == len(rows)
    assert {row[:3] for row in actual} == {
        (page_id, url, text) for page_id, url, _, text in rows
    }
    for row in (row for row in actual if "soup" in (row.url or "")):
        has_quote = int(row.url.rpartition("/")[2]) % 3 == 0
        assert row.n_template_blocks == 5 + has_quote


@pytest.mark.parametrize("shard_bytes", [1 << 22, 30_000])
def test_handles_multiple_templates_per_host(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(main_text, "SHARD_BYTES", shard_bytes)
    rng, soup_layout, pages = random.Random(19), LAYOUTS["soup"], []
    for name in "vwxyz":
        for prefix, layout in (
            (f"sections.example/{name}/", soup_layout),
            (
                f"layouts.example/{name}",
                soup_layout.replace('class="a', f'class="{name}'),
            ),
            (f"alike.example/{name}", soup_layout.replace("<p>{fixed[2]}</p>", "")),
        ):
            site_pages = list(site(name, layout, 14, rng))
            pages += [
                (f"https://{prefix}{i}", *page[1:]) for i, page in enumerate(site_pages)
            ]
    # An article duplicated across many pages is not template text, even in its own URL section.
    site_pages = list(site("copies", soup_layout, 60, rng))
    _, markup, text = site_pages.pop()
    pages += site_pages
    pages += [
        (f"https://copies.example/a/{i}", f"{markup}<!-- {i} -->", text)
        for i in range(12)
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = main_text.extract_main_text(
        corpus.table(spark, rows, f"{PAGES_SCHEMA}, text string")
    )
    text_by_id = {row.page_id: row.text for row in result_df.collect()}
    assert sum(text_by_id[page_id] != text for page_id, _, _, text in rows) == 0


def test_shuffles_pages_once_into_partitions_balanced_by_size(spark, monkeypatch):
    monkeypatch.setattr(main_text, "SHARD_BYTES", 100_000)
    monkeypatch.setattr(main_text, "TASK_BYTES", 200_000)
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id",
        "'https://one.example/' AS url",
        "rpad('<p>' || id, 900, ' text') AS html",
    )
    result_df = main_text.extract_main_text(pages_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = Counter(row.task for row in result_df.collect())
    assert len(partition_sizes) == 20
    assert max(partition_sizes.values()) < 1.3 * 4000 / 20
    final_plan = (
        result_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert final_plan.count("Range (0, 4000") == 1
    assert "hashpartitioning(task" not in final_plan


def test_empty_input_returns_no_rows(spark):
    assert (
        main_text.extract_main_text(corpus.table(spark, [], PAGES_SCHEMA)).collect()
        == []
    )


def test_extracts_article_element_text_from_sample_pages(spark, tables):
    expected = []
    for page_id, url, markup in queries.read(spark, tables, "pages").collect():
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        row[:4] for row in queries.page_articles(spark, tables).collect()
    ) == sorted(expected)
