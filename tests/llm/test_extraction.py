import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipelake.llm import queries
from swipelake.llm.extraction import (
    max_sum_span,
    extract_main_text,
    learn_weights,
    learn_weights_from_markup,
)
from swipelake.llm.markup import WORD, Page
from tests.llm import corpora
from tests.llm.corpora import random_text

FIRST = random_text(1, 60)
SECOND = random_text(2, 45)
ASIDE = random_text(3, 30)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE = f"{FIRST}\n{SECOND}"
LINKS = "<ul>" + '<li><a href="/x">Another page</a></li>' * 8 + "</ul>"
TITLE = random_text(4, 7)
HEADING = f"<h1>{TITLE}</h1>"
TITLED = f"{TITLE}\n{ARTICLE}"
REPLIES = f"<div><p>{ASIDE}</p></div>" * 5
ADVERT = f"<div class=ad>{ASIDE}</div>"
INTERRUPTED = f"<h1>Hi</h1>{ADVERT}{BODY}{ADVERT}<p>Bye.</p>"
BRIEF = f"Hi\n{ARTICLE}\nBye."

# Synthetic pages as (html, expected main text).
PAGES = [
    (None, ""),
    ("", ""),
    (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
    ("just   text &amp; no tags: 1 < 2", "just text & no tags: 1 < 2"),
    (
        f"<header>{ASIDE}</header><main>{BODY}</main><aside><p>{ASIDE}</p></aside>",
        ARTICLE,
    ),
    (
        f"<div><div>{LINKS}</div><div>{BODY}</div><div><div>Small print</div></div></div>",
        ARTICLE,
    ),
    (
        f'<div id="cookie-bar">{ASIDE}</div><div>{BODY}</div><ol class=comments><li>{ASIDE}',
        ARTICLE,
    ),
    (f"<article>{BODY}</article><div><p>{ASIDE}</p><p>{ASIDE}</p></div>", ARTICLE),
    (
        f'<article><p>{FIRST}<div class="ad"><p>{ASIDE}</div><p>{SECOND}</article>',
        ARTICLE,
    ),
    (f'<body class="sidebar"><form><main>{BODY}</main><input></form>', ARTICLE),
    (f'<div class="page has-sidebar">{BODY}<p hidden>{ASIDE}</p></div>', ARTICLE),
    (
        f'<SCRIPT>a="<p>x</p>"</SCRIPT><!-- <p>x --><P title="a>b">{FIRST}<BR>{SECOND}',
        ARTICLE,
    ),
    (
        f"<article><header><h1>{ASIDE}</h1></header>{BODY}</article>",
        f"{ASIDE}\n{ARTICLE}",
    ),
    (
        f"{BODY}<p> caf&eacute;\n&#x1F600; <b>bo</b>ld &lt;p&gt;",
        f"{ARTICLE}\ncafé 😀 bold <p>",
    ),
    (f"&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
    (f"<div>{ASIDE}</div><div>{HEADING}{BODY}</div><div>{REPLIES}</div>", TITLED),
    (f"<div class=a>{HEADING}{BODY}</div><div class=b><p>{ASIDE}<p>{ASIDE}", TITLED),
    (f"<div class=a><h1>A site</h1>{ASIDE}</div><div class=b>{HEADING}{BODY}", TITLED),
    (
        f"<table><tr><td>{ASIDE}<td>{HEADING}{BODY}</td></tr><tr><td>{ASIDE}</table>",
        TITLED,
    ),
    (
        f"<section>{HEADING}{BODY}</section><section>{BODY}</section>",
        f"{TITLED}\n{ARTICLE}",
    ),
    (
        f"<div><div class=a>{HEADING}{FIRST}</div><div class=b>{BODY}</div></div><div>{REPLIES}",
        f"{TITLE}\n{FIRST}\n{ARTICLE}",
    ),
    (f"<article>{INTERRUPTED}</article>", BRIEF),
    (
        f"<body><div>A site</div>{INTERRUPTED}<div><div>Small print</div></div></body>",
        BRIEF,
    ),
    (
        f"<main><h1>Hi</h1><div><div>{BODY}</div></div><table><tr><td>Bye.</table></main>",
        BRIEF,
    ),
    (
        f"<div><h1>Hi</h1><div>{BODY}<hr>Bye.</div><div class=b><div>Filed here</div></div>",
        BRIEF,
    ),
    (
        f"<article>{BODY}<section><article><p>{ASIDE}</article></section></article>",
        ARTICLE,
    ),
    (f"<article>{HEADING}<article>{BODY}</article></article>", TITLED),
    ("<article>" + f"<article>{BODY}</article>" * 3, "\n".join([ARTICLE] * 3)),
    (f"{BODY}<script>never closed", ARTICLE),
    (BODY * 3_000, "\n".join([ARTICLE] * 3_000)),
]


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_main_text_across_layouts(spark, sample_dir, trained):
    sample = queries.read_table(spark, sample_dir, "pages")
    weights = learn_weights_from_markup(sample if trained else sample.limit(0))
    assert bool(weights) == trained
    pages = spark.createDataFrame(PAGES * 2, "html string, wanted string")
    rows = extract_main_text(corpora.with_conflicting_columns(pages), weights).collect()
    assert [row.text for row in rows] == [row.wanted for row in rows]
    assert len(rows) == 2 * len(PAGES) and corpora.preserves_conflicting_columns(rows)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def parse_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (unescape(block).split() for block in re.split("<[^>]*>", inner_html))
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = queries.read_table(spark, sample_dir, "pages").collect()
    texts = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in texts} == {
        p.page_id: parse_article(p.html) for p in pages
    }
    assert all(row.n_chars == len(row.text) for row in texts)


def test_learned_weights_handle_layout_misclassified_by_priors(spark):
    def make_page(seed):
        lines = [random_text(100 * seed + line, 4) for line in range(12)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            f"<h6>Posted today</h6><hr>{body}<hr><h6>Filed under news</h6>",
            "\n".join(lines),
        )

    labelled = spark.createDataFrame(
        [*map(make_page, range(40)), (None, None)], ["html", "text"]
    )
    held_out = spark.createDataFrame(
        [*map(make_page, range(40, 50))], ["html", "wanted"]
    )
    weights = learn_weights(labelled)
    assert weights[WORD] > 0 > weights["div"] > weights["hr"]
    assert extract_main_text(held_out, {}).where("text = wanted").count() == 0
    assert extract_main_text(held_out, weights).where("text = wanted").count() == 10


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_span_matches_brute_force(scores):
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[max_sum_span(scores)]) == max(sums)


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<div>", "</p>", "<style>", "&#"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_parses_deeply_nested_headings_quickly():
    start_time = time.process_time()
    Page("<div><h1>A title</h1>" * 20_000)
    assert time.process_time() - start_time < 5
