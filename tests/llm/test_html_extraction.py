"""Tests for main text extraction against known articles. Sites, adverts and comments are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from ratedbooks.llm import html_extraction
from ratedbooks.llm.html_extraction import (
    get_class_orders,
    extract_main_text,
    extract_article_text,
)
from ratedbooks.llm.html_pages import Page
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import as_multiset, make_frame

MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 4 + "</ul>"
NOTICE = "Our kind readers keep this site alive, so please think of sending us a coin or two."

# In the last three layouts, no tag or class name distinguishes the article from boilerplate.
LAYOUTS = {
    "semantic": "<header>Site{menu}</header><main><article><h1>{title}</h1>{body}<p>{notice}</p>"
    "<div class='ad-slot'>{advert}</div><section id=comments>{comments}</section></article></main>"
    "<aside>{teaser}</aside><form><label>Mail</label></form><footer>{notice}</footer>",
    "nameless": "<div class=a>{menu}</div><div class=b>{notice}</div><div class=c><h1>{title}</h1>"
    "<div class=g>{advert}</div>{body}<div class=d>{notice}</div></div>"
    "<div class=e>{comments}</div><div class=f><p>{teaser}</p></div>",
    "split": "<div class=w><div class=a>{menu}</div><h1>{title}</h1><div class=c>{body}</div>"
    "<div class=e>{comments}</div></div><div>{notice}</div>",
    "table": "<table><tr><td class=l>{menu}{advert}<td class=m><h2>{title}</h2>{body}"
    "<td class=r>{teaser}</table>{notice}",
}


def make_site_pages(host: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Return each page's URL, HTML and article text. Some articles are shorter than their comments."""
    rng = Random(host)
    adverts = [random_text(rng, 12) for _ in range(2)]
    repeated_line = random_text(rng, 9)
    pages = []
    for page_id in range(num_pages):
        title = random_text(rng, 5)
        paragraphs = [
            random_text(rng, 60 if page_id % 5 else 2) for _ in range(rng.randint(1, 5))
        ]
        paragraphs += [repeated_line] * (page_id % 3 == 0)
        comments = (
            f"<div class=k><p>{random_text(rng, 25)}</p></div>"
            for _ in range(page_id % 4)
        )
        markup = LAYOUTS[host].format(
            menu=MENU,
            notice=NOTICE,
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            advert=rng.choice(adverts),
            teaser=random_text(rng, 20),
            comments="".join(comments),
        )
        pages.append(
            (
                f"https://{host}.example/{page_id}",
                markup,
                "\n\n".join([title, *paragraphs]),
            )
        )
    return pages


def assert_extracted(spark, pages: list[tuple]) -> None:
    pages_df = make_frame(
        spark,
        "url string, html string, text string",
        [(*page[:2], "old") for page in pages],
    )
    actual = extract_main_text(with_clashing_columns(pages_df.repartition(3)))
    assert as_multiset(actual.select("url", "text")) == as_multiset(
        (url, text) for url, _, text in pages
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 10_000])
def test_templates_separate_articles_from_boilerplate(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(html_extraction, "BROADCAST_TOKENS", broadcast_tokens)
    assert_extracted(
        spark, [page for host in LAYOUTS for page in make_site_pages(host, 40)]
    )


@pytest.mark.parametrize(
    ("outer", "tag"), [("main", "section"), ("main", "div"), ("div", "section")]
)
def test_extracts_full_article_across_containers_with_different_ids(spark, outer, tag):
    rng, pages = Random(0), []
    for page_id in range(12):
        title, word_counts = random_text(rng, 5), {
            "intro": 20,
            "history": 90,
            "usage": 30,
        }
        sections = {
            name: random_text(rng, num_words) for name, num_words in word_counts.items()
        }
        body = "".join(
            f"<{tag} id={name}><p>{text}</{tag}>" for name, text in sections.items()
        )
        markup = (
            f"{MENU}<{outer}><h1>{title}</h1>{body}<p>{NOTICE}</p>"
            f"<section id=comments>{random_text(rng, 25)}</section></{outer}><p>{random_text(rng, 9)}"
        )
        text = "\n\n".join([title, *sections.values()])
        pages.append((f"https://parts.example/{page_id}", markup, text))
    assert_extracted(spark, pages)


def test_template_detection_tolerates_outlier_pages(spark):
    *regular_pages, (url, markup, text), (other_url, other_markup, other_text) = (
        make_site_pages("semantic", 40)
    )
    footer = f"<footer>{NOTICE}</footer>"
    reordered = url, footer + markup.replace(footer, ""), text
    without_notice = other_url, other_markup.replace(f"<p>{NOTICE}</p>", ""), other_text
    assert_extracted(spark, [*regular_pages, reordered, without_notice])


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    site_pages = make_site_pages("nameless", 20)
    lines = [random_text(Random(n), 30) for n in range(6)]
    near_duplicates = [[*lines, f"Seen {n} times"] for n in range(8)]
    mirror_pages = [
        ("http://mirror.example/", "<p>".join(paragraphs), "\n\n".join(paragraphs))
        for paragraphs in near_duplicates
    ]
    exact_duplicates = [
        ("http://same.example/", "<p>The only article", "The only article")
    ] * 6
    assert_extracted(
        spark, [*site_pages, *[site_pages[1]] * 30, *mirror_pages, *exact_duplicates]
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(Random(0), 100_000)
    assert_extracted(spark, [])
    assert_extracted(
        spark,
        [
            (None, None, ""),
            ("", "", ""),
            ("http://a.example", None, ""),
            (None, "<p>No address", "No address"),
            ("::not a url::", "plain text", "plain text"),
            ("http://a.example", "<nav>Only a menu</nav>", ""),
            ("http://a.example", f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
            ("http://b.example", "<div>" * 5000 + long_text, long_text),
        ],
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&#33; &#x263A;&nosuch;", ["a &lt; b! ☺&nosuch;"]),
        (
            "<P> un<B>bro</B>ken \n\t line<br>next <p> <p>1 < 2 > 0",
            ["unbroken line next", "1 < 2 > 0"],
        ),
        (
            "<title>T</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>x -->y",
            ["y"],
        ),
        ("<p title='a>b'>one<br> <br>two<hr>three<a href='", ["one", "two", "three"]),
        (
            "<div class='page no-ads'><h2 class=section-header>T</h2>a<p class=myAd>x",
            ["T", "a"],
        ),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>d</div></p>", ["a", "b", "c", "d"]),
        (
            "<p>a<svg><text>x</text></svg><span hidden>y</span>b<button>z</p><p>c",
            ["ab", "c"],
        ),
        (
            "<article><header><h1>T</h1></header><table><tr><td>a<td>b</table></article>x",
            ["T", "a", "b"],
        ),
        (
            "<form><div class='with-sidebar'><h1>T</h1><p>Long text<nav>n</nav></div></form>",
            ["T", "Long text"],
        ),
        (
            "<header><h1>Site name</h1></header><div><h2 id=search>T</h2><p><a>b</a></div>",
            ["T", "b"],
        ),
        (
            "<div><div class=p>one</div><div class=p>second</div></div><div role=banner>x",
            ["one", "second"],
        ),
    ],
)
def test_extracts_single_page_without_template(markup, blocks):
    assert extract_article_text(Page(markup), {}) == "\n\n".join(blocks)


def test_token_classes_must_be_consistently_ordered_and_nested():
    class_by_token = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20}
    assert get_class_orders([1, 4, 9, 5, 4, 5, 2, 3], class_by_token) == {
        10: (1, 2, 3),
        20: (4, 5),
    }
    assert get_class_orders([1, 4, 5, 5, 4, 2, 3], class_by_token) == {
        10: (1, 2, 3),
        20: None,
    }
    assert get_class_orders([1, 4, 2, 5, 3], class_by_token) == {
        10: (1, 2, 3),
        20: None,
    }
