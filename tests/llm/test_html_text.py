"""Main text in unusual wrappers, neighbours that decide, and odd rows in Spark. All pages are made up."""

from __future__ import annotations

import pytest

from floorline.llm import html_text

PROSE = "The boat left the harbour in the morning and it was not seen again for the rest of the week, so they went to look for it."
OTHER = PROSE.replace("boat", "ship")
LOGIN = '<form action="/login"><label>Name</label><p>Log in to read more of the news from the harbour and to write to us.</p><button>Go</button></form>'


@pytest.mark.parametrize("wrapper", ["form method=post", 'div style="display: none"', "div hidden", 'div aria-hidden="true"', "fieldset", 'div role="form"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_articles_in_forms_and_revealed_wrappers_are_kept(wrapper, inner):
    page = f"<body><nav><a href=/>Home</a></nav><{wrapper}><{inner}><h1>Title</h1><p>{PROSE}</p><p>Short.</p></{inner}></{wrapper.split()[0]}>{LOGIN}</body>"
    assert html_text.main_text(page) == f"Title\n\n{PROSE}\n\nShort."


@pytest.mark.parametrize("part", [LOGIN, f"<div hidden><p>{OTHER}</p></div>", f"<form><p>{OTHER}</p><input name=mail></form>"])
def test_real_forms_and_hidden_parts_are_dropped(part):
    assert html_text.main_text(f"<article><h1>Title</h1><p>{PROSE}</p>{part}<p>{PROSE}</p></article>") == f"Title\n\n{PROSE}\n\n{PROSE}"
    assert html_text.main_text(f"<div><p>{PROSE}</p><p>{PROSE}</p></div>{part}") == f"{PROSE}\n\n{PROSE}"


def test_neighbours_decide_short_blocks_of_an_article():
    links = "<ul><li><a href=1>One story</a></li><li><a href=2>Another story</a></li></ul>"
    page = f"<article><p>{PROSE}</p><p>Photo: the harbour</p><p>{PROSE}</p>{links}<p>More stories</p>{links}</article><p>Outside</p>"
    assert html_text.main_text(page) == f"{PROSE}\n\nPhoto: the harbour\n\n{PROSE}"


def test_odd_pages_in_spark(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", f"<p>{PROSE}</p>", "x"), (3, "u", f"<p>{PROSE}</p>", "x"), (None, "u", "a &amp; b", "x"), (4, "u", "<div>" * 20_000 + PROSE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, html_text.extract_text(pages).collect()), key=repr)
    assert got == sorted([(1, "u", ""), (2, None, ""), (3, "u", PROSE), (3, "u", PROSE), (None, "u", "a & b"), (4, "u", PROSE)], key=repr)
    assert html_text.extract_text(pages.limit(0)).collect() == []
