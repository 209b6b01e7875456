"""Tests for main text extraction on synthetic web pages."""

import random

import numpy as np
import pytest

from shiftline.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from tests.llm.corpus import generate_prose

FIRST, SECOND, ASIDE = (
    " ".join(generate_prose(n_words, n_words).split()) for n_words in (70, 50, 20)
)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>Yes.</p>"
ARTICLE = f"Title\n{FIRST}\nPart two\n{SECOND}\nYes."
MENU = "<ul>" + "<li><a href='/'>Somewhere else</a>" * 8 + "</ul>"
COMMENTS = f"<div><b>Ann</b> <a href='#'>reply</a><p>{ASIDE}</p></div>" * 9
STORY = f"<h1>Title</h1>{BODY}"
ANONYMOUS_COMMENTS = f"<div><p>{FIRST}</p></div>" * 8
DATED_COMMENTS = (
    f"<article><div>Bo <time>today</time></div><p>{FIRST} {SECOND}</p></article>" * 4
)
TEASERS = f"<article><h3><a href='/x'>Next</a></h3><p>{FIRST}</p></article>" * 3

LAYOUTS = {
    "semantic": f"""<title>Site</title><style>p {{}}</style><script>x = "</p>";</script>
        <header><h1>Site</h1></header><nav>{MENU}</nav><div class="ad">{ASIDE}</div>
        <article><header><h1>Title</h1></header>{BODY}<footer>Filed here</footer></article>
        <aside><p>{FIRST * 3}</p></aside><footer>{ASIDE}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{ASIDE}</p></div>
        <div class="post"><div class="post-header"><h1>Title</h1></div>
        <div class="text">{BODY}</div>
        </div><div id="comments">{COMMENTS}</div><div class="site-footer">{ASIDE}</div>""",
    "unnamed": f"""<div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div>{COMMENTS}</div>
        <div>{MENU}</div><div>All rights reserved.</div>""",
    "look-alikes": f"""<div><p>{ASIDE}</p><p>{ASIDE}</p></div><div><h1>Title</h1>{BODY}</div>
        <div>{f"<p>{ASIDE}</p>" * 12}</div>""",
    "only divs": f"""<div class=a>{ASIDE}</div>{MENU}<div class=b><h1>Title</h1>
        <div class=c>{FIRST}</div><div class=d>Part two</div><div class=e>{SECOND}</div>
        <div class=f>Yes.</div><div class=g>{COMMENTS}</div></div>""",
    "columns": f"""{MENU}<div><h1>Title</h1><div class=part><p>{FIRST}</p><h2>Part two</h2></div>
        <div class=part><p>{SECOND}</p><p>Yes.</p></div></div>""",
    "flat": f"<div>{ASIDE}</div>{MENU}<h1>Title</h1>{BODY}{MENU}<div>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>{MENU}<td>Imprint</table>",
    "wrapped": f"<form><div class='sidebar-left'>{MENU}<main><h1>Title</h1>{BODY}</main></div>",
    "interrupted": f"""<article><h1>Title</h1><section><p>{FIRST}</section>
        <div class="advert">{ASIDE}</div><form><p>{ASIDE}</p><button>Go</button></form>{MENU}
        <p hidden>{ASIDE}</p><section><h2>Part two</h2><p>{SECOND}<p>Yes.</section>
        <section class="comments"><article>{COMMENTS}</article></section></article>""",
    "nested thread": f"<article>{STORY}<section><h2>Your say</h2>{DATED_COMMENTS}</section></article>",
    "heavy thread": f"<div>{STORY}</div><div>{DATED_COMMENTS}</div>",
    "unsigned thread": f"<div>{STORY}</div><div>{ANONYMOUS_COMMENTS}</div>",
    "labelled thread": f"<article>{STORY}<h3>Reader comments (8)</h3>{ANONYMOUS_COMMENTS}</article>",
    "teasers": f"<div>{TEASERS}</div><div>{STORY}</div>",
    "labelled advert": f"<article><h1>Title</h1><div><i>Advertisement</i></div>{BODY}</article>",
    "headed links": f"<article>{STORY}<div><h3>Read on</h3>{MENU}</div></article>",
    "outweighed wrapper": f"<div class=sidebar-right>{STORY}</div><div id=comments>{ANONYMOUS_COMMENTS}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_and_removes_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "html",
    [
        f"<div class=content-sidebar-wrap><div>{BODY}</div><div class=sidebar>{ASIDE}</div></div>",
        f"<form>{MENU}<div>{BODY}</div></form><div>Imprint</div>",
        f"<article class='post comments-open'>{BODY}</article>",
        f"<div>{BODY}</div><div id=disqus_thread>{ANONYMOUS_COMMENTS}</div>",
        f"<div>{BODY}</div><div><h3>Kommentare</h3>{ANONYMOUS_COMMENTS}</div>",
        f"<div>{BODY}</div><div>{DATED_COMMENTS}</div>",
    ],
    ids=range(6),
)
def test_extracts_article_without_headline(html):
    assert main_text(html) == ARTICLE.removeprefix("Title\n")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<h2 id=social-life>Social life</h2><p>a", "Social life\na"),
        (
            "<h2>Comments</h2><p>They start with a hash.",
            "Comments\nThey start with a hash.",
        ),
        ("<pre>x <span class=comment># y</span></pre>", "x # y"),
        ("<div><p>See <a href=x>x</a><p>a</div>" * 2 + "<p>b", "See x\na\nSee x\na\nb"),
        ("<h2>The end</h2>", "The end"),
    ],
    ids=range(5),
)
def test_preserves_article_content_resembling_boilerplate(html, text):
    assert main_text(f"<article>{STORY}{html}</article>") == f"{ARTICLE}\n{text}"


ADVERT = f"<div class=advert><p>{ASIDE}</p></div>"
SPLIT_LAYOUTS = {
    "intro and body": "<main>{h}<div class=intro>{a}</div><div class=body>{b}</div></main>",
    "headline in intro": "<div><div class=intro>{h}{a}</div><div class=body>{b}</div></div>",
    "advert between": "<div>{h}<div class=one>{a}</div>{ad}<div class=two>{b}</div></div>",
    "on the page": "<body>{h}<div>{a}</div>{ad}<div>{b}</div></body>",
    "headed box on the page": "<body><div>{h}{a}</div>{ad}<div>{b}</div></body>",
    "no headline": "<div class=one>{a}</div>{ad}<div class=two>{b}</div>",
    "uneven depth": "<div>{h}<section>{a}</section><div><div class=x>{b}</div>{ad}</div></div>",
    "loose lead": "<div>{h}{a}<div class=more>{b}</div></div>",
    "loose ending": "<div>{h}<div class=lead>{a}</div>{b}</div>",
    "lead before main": "<div>{h}{a}</div><main>{b}</main>",
    "two articles": "<main>{h}<article>{a}</article>{ad}<article>{b}</article></main>",
}


@pytest.mark.parametrize("n_first", [3, 11, 20])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_containers(layout, n_first):
    texts = [" ".join(generate_prose(60, seed).split()) for seed in range(23)]
    blocks = [f"<p>{text}</p>" for text in texts]
    first = "".join(blocks[:n_first])
    second = "".join(blocks[n_first:])
    article_html = SPLIT_LAYOUTS[layout].format(
        h="<h1>Title</h1>", a=first, b=second, ad=ADVERT
    )
    expected = ["Title", *texts] if "<h1>" in article_html else texts
    assert main_text(article_html).splitlines() == expected
    page = f"{MENU}{article_html}<div>{COMMENTS}</div>{MENU}<div>All rights reserved.</div>"
    assert main_text(page).splitlines() == expected


def test_removes_comment_thread_between_article_sections():
    last_section = f"<div class=end><p>{FIRST}</p><p>{SECOND}</p></div>"
    page = f"<main><div>{STORY}</div><div>{COMMENTS}</div>{last_section}</main>"
    assert main_text(page) == f"{ARTICLE}\n{FIRST}\n{SECOND}"


def test_preserves_content_before_second_headline():
    assert main_text(f"<div>{STORY * 3}</div>") == "\n".join([ARTICLE] * 3)


def test_ignores_boilerplate_when_article_is_short_or_missing():
    form = f"<form>{f'<p>{ASIDE}</p>' * 5}</form>"
    assert main_text(f"<article><p>Brief.</p></article>{form}") == "Brief."
    assert (
        main_text(f"<div id=header><h1>Site</h1>{MENU}</div><footer>{ASIDE}</footer>")
        == ""
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{ASIDE}</footer>", ""),
        ("just text", "just text"),
        (
            "<p> a &amp;amp;\n\t&#233;&nbsp;<b>bo</b>ld <!-- no --> 1 < 2",
            "a &amp; é bold 1 < 2",
        ),
        ("<article>a<br>b<br> <br>c<p><b>d<br><p><a href=x>e</a>", "a b\nc\nd\ne"),
        (
            "<p>a <span class=ad>x <span>y</span> z</span>b<![odd[ c ]]></p></div></p>",
            "a b",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


def test_fuzzed_markup_never_raises():
    rng = random.Random(0)
    fragments = "<".join(LAYOUTS.values()).split("<")
    for _ in range(500):
        text = main_text("<".join(rng.choices(fragments, k=40))[: rng.randrange(3000)])
        assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = smooth(np.array([0, 0, 1, 0, 0, 6, 6, 1, 6, 6, 0, 0.0]))
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_preserves_all_rows_and_does_not_truncate_long_pages(spark):
    rows = [(1, f"<article>{BODY * 2000}", "old"), (2, None, "old"), (2, None, "old")]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    texts = [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]
    assert texts == ["\n".join([ARTICLE.removeprefix("Title\n")] * 2000), "", ""]
