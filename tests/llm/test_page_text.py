"""Page text where only the text-to-tag ratios tell the article from the rest. The pages are made up."""

import numpy as np
import pytest

from timeledger.llm import html_text

PARAGRAPHS = [f"Paragraph {i} tells its part of the story in a good many plain words, as articles do." for i in range(6)]
SOURCES = "".join(f"<li><a href='/{i}'>Source {i}</a></li>" for i in range(6))
ARTICLE = f"<h1>Title</h1>{''.join(f'<p>{p}</p>' for p in PARAGRAPHS)}<ul>{SOURCES}</ul>"
TEXT = "\n".join(["Title", *PARAGRAPHS, *(f"Source {i}" for i in range(6))])
#: No tag or name says what the parts are.
UNNAMED = f"<body><div>{'<a href=/>Menu</a> <a href=/>More</a><br>' * 9}</div><div>{ARTICLE}</div><div><p>Buy <b>now</b></p></div></body>"


def test_ratios_find_an_article_without_a_name(monkeypatch):
    assert html_text.main_text(UNNAMED) == TEXT
    monkeypatch.setattr(html_text, "smoothed", lambda ratios: ratios[::-1] * np.arange(len(ratios)) ** 9)
    assert html_text.main_text(UNNAMED) != TEXT
    monkeypatch.setattr(html_text, "smoothed", lambda ratios: ratios * 0)
    assert html_text.main_text(UNNAMED) == ""


@pytest.mark.parametrize("wrapper", ["<article>{}</article>", "<main><div>{}</div></main>", "<div>{}</div>", "{}"])
def test_nothing_in_an_article_is_lost_for_its_links_or_names(wrapper):
    inner = ARTICLE + '<div class="share-price"><p>12 euros</p></div><section id="social-history"><p>Since 1900</p></section>'
    page = f"<body><nav>Menu</nav>{wrapper.format(inner)}<footer>(c)</footer></body>"
    assert html_text.main_text(page) == f"{TEXT}\n12 euros\nSince 1900"


def test_several_articles_stay_in_order():
    page = "".join(f"<article><h2>Post {i}</h2><p>{p}</p></article>" for i, p in enumerate(PARAGRAPHS))
    comments = '<article class="comment"><p>Well said, and so true.</p></article>' * 3
    assert html_text.main_text(page + comments) == "\n".join(f"Post {i}\n{p}" for i, p in enumerate(PARAGRAPHS))


def test_null_pages_other_columns_and_empty_tables(spark):
    rows = [(1, "u", None, "x", 5), (2, None, "", None, None), (None, "v", "<p>Hi &amp;\n there", "y", 1), (2, None, "<p>Hi &amp;\n there", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = [tuple(r) for r in html_text.extract_text(pages).collect()]
    assert sorted(found, key=str) == sorted([(1, "u", "", 0), (2, None, "", 0), (None, "v", "Hi & there", 10), (2, None, "Hi & there", 10)], key=str)
    assert html_text.extract_text(pages.limit(0)).collect() == []
