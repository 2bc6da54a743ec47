"""Test article extraction on synthetic HTML pages."""

import html
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probelake.llm.html_extraction import extract_main_text, main_text, page_texts
from tests.comparing import to_multiset
from tests.llm.corpus import generate_text, read_rows

ONE, TWO, THREE, CHATTER = (
    " ".join(generate_text(seed, 60).split()) for seed in range(4)
)
ARTICLE = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "".join(
    f"<li><a href=/{n}>Another story, number {n}, of many</a>" for n in range(12)
)
COMMENTS = f"<div class=comment><p>{CHATTER}</p><p>{CHATTER}</p></div>" * 20

LAYOUTS = {
    "semantic": f"<header><p>{CHATTER}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{CHATTER}</aside></main><footer>{CHATTER}</footer>",
    "named boxes": f"<div id=cookieNotice><p>{CHATTER}</div><div class='page has-sidebar'>"
    f"<div class=post-body>{ARTICLE}</div><div class=sidebar><p>{CHATTER}</div></div>",
    "nameless boxes": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE}</div>"
    "<div>All rights reserved</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<br>{THREE}"
    "<tr><td>Imprint</table>",
    "long discussion": f"<div>{ARTICLE}</div>"
    f"<section id=comments><h2>Comments</h2>{COMMENTS}</section>",
    "nameless discussion": f"<div>{ARTICLE}</div>"
    f"<div>{COMMENTS.replace('=comment', '=c7')[:2000]}</div>",
    "headed discussion": f"<div>{ARTICLE}<div><h3>9 Comments</h3>{f'<p>{CHATTER}' * 9}</div></div>",
    "nameless notice": f"<div><p>We use cookies, sadly.</div><div>{ARTICLE}</div><p>Made in 2024.",
    "split by an advert": f"<div><p>{ONE}<p>{TWO}</div><div class=ad>{CHATTER}</div>"
    f"<div><p>{THREE}</div>",
    "wrapped paragraphs": "".join(
        f"<div><div><p>{text}</div></div>" for text in (ONE, TWO, THREE)
    ),
    "clutter inside": f"<article><p>{ONE}<div class=share>Share this</div><p>{TWO}<ul>{LINKS}</ul>"
    f"<form><p>Sign up, now<input></form><p hidden>Unseen<p>{THREE}"
    "<script>a='</p>'</script></article>",
    "all in a form": f"<form><div class=menu>{LINKS}</div><div>{ARTICLE}</div></form>",
    "no containers": f"<title>Site</title><style>p {{}}</style><!-- <p>old -->{ARTICLE}",
    "deeply nested": "<div>" * 20_000 + ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"{ONE}\n{TWO}\n{THREE}"


def random_page(rng: random.Random) -> tuple[str, list[str]]:
    """Return a random page with no semantic class names, and its article's text blocks."""

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            generate_text(rng.random(), rng.randint(min_words, max_words)).split()
        )

    def make_div(content: str) -> str:
        return f"<div class='{has_classes * f'x{rng.randrange(999)}'}'>{content}</div>"

    has_classes = rng.random() < 0.5
    title, *paragraphs = random_text(3, 8), *(
        random_text(8, 120) for _ in range(rng.randint(3, 12))
    )
    wrap = rng.choice(
        ["<p>{}", "<div>{}</div>", "{}<br><br>", "<section><p>{}</section>"]
    ).format
    comments = (
        make_div(f"<b>{random_text(1, 2)}</b><p>{random_text(5, 50)}")
        for _ in range(rng.randrange(8))
    )
    divs = [
        make_div(f"<h2>{random_text(1, 2)}</h2>{random_text(3, 9)}"),
        make_div(f"<ul>{LINKS}</ul>"),
        make_div(f"<p>{random_text(10, 25)} <a href=/>OK</a>"),
        make_div(f"<h1>{title}</h1>" + "".join(map(wrap, paragraphs))),
        make_div(
            f"<h3>{random_text(1, 2)}</h3><p>{random_text(10, 30)}<ul>{LINKS}</ul>"
        ),
        make_div("".join(comments)),
        make_div(random_text(5, 15)),
    ]
    return "<body>" + rng.choice([make_div, str])("".join(divs)), [title, *paragraphs]


def test_structure_only_extraction_has_high_precision_and_recall():
    rng, word_counts = random.Random(1), Counter()
    for page, article in (random_page(rng) for _ in range(200)):
        actual = set(main_text(page).split("\n"))
        expected = set(article)
        for category, blocks in {
            "wanted": expected,
            "lost": expected - actual,
            "stray": actual - expected,
        }.items():
            word_counts[category] += sum(len(block.split()) for block in blocks)
    assert (
        max(word_counts["lost"], word_counts["stray"]) < 0.01 * word_counts["wanted"]
    ), word_counts


def test_preserves_block_order_and_strips_inline_markup():
    page = f"""<header><h1>Site</h1></header><article><header><h1> A &amp; B&#x21; </h1></header>
        <p>{ONE}<h2>Sub</h2><p>un<b>broken</b>,\n\t<a href=x>linked</a> &lt;p&gt; &amp;amp;
        <ul><li>one<li>two</ul><blockquote><p>Said.</p></blockquote></article>"""
    expected = [
        "A & B!",
        ONE,
        "Sub",
        "unbroken, linked <p> &amp;",
        "one",
        "two",
        "Said.",
    ]
    assert main_text(page).split("\n") == expected


def test_scoring_rewards_commas_and_penalizes_links():
    plain_text = "word " * 40
    comma_text = "wor, " * 40
    make_page = "<div><div><p>{}</div>a</div><div><div><p>{}</div>b</div>".format
    assert main_text(make_page(plain_text, comma_text)) == comma_text.strip()
    assert (
        main_text(make_page(plain_text, f"<a href=x>{comma_text}</a>."))
        == plain_text.strip()
    )


FRAGMENTS = "< > </ <p> </p> <div </div> <a> <li> <td> <nav> <!-- --> <![x <? &# &#x & ; ' \" = x"


@given(
    st.lists(st.sampled_from([*FRAGMENTS.split(), " ", "\n", "9" * 5000, " class=ad>"]))
)
@settings(max_examples=300, deadline=None, database=None)
def test_handles_malformed_markup(fragments):
    lines = main_text("".join(fragments)).split("\n")
    assert lines == [""] or all(
        line and line == " ".join(line.split()) for line in lines
    )


@pytest.mark.parametrize(
    "unclosed",
    [
        pytest.param("<p><button>" + "<div>" * 50_000, id="boxes in a button"),
        pytest.param(
            "<td><table>" + "<b>" * 30_000 + "<td></td>" * 30_000, id="cells in bold"
        ),
    ],
)
def test_parses_many_unclosed_tags_in_linear_time(unclosed):
    start_time = time.process_time()
    assert main_text(ARTICLE + unclosed) == f"{ONE}\n{TWO}\n{THREE}"
    # Scanning all open elements for each tag would take about a minute.
    assert time.process_time() - start_time < 15


def test_preserves_rows_for_edge_case_pages(spark):
    long_page = f"<p>{ONE}" * 5000
    expected = {
        None: "",
        "": "",
        LINKS: "",
        "bare": "bare",
        long_page: "\n".join([ONE] * 5000),
    }
    rows = [(None, page, "clash") for page in expected] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, text string"
    ).coalesce(1)
    assert to_multiset(
        extract_main_text(pages_df).select("html", "text")
    ) == to_multiset([*expected.items()] * 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, typical_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_rows(typical_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_multiset(page_texts(spark, typical_dir)) == to_multiset(expected)
