"""Articles of pages made up for the test, with and without marked articles."""

from __future__ import annotations

import random

import pytest

from trafficlens.llm.page_text import extract_text

SCHEMA = "page_id int, url string, html string, text string"
WORDS = "river town bridge market winter garden letter window silver quiet morning harbour".split()


def story(seed: int, n: int = 3) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(12, 30))).capitalize() + "." for _ in range(n)]


def extracted(spark, pages: list[str | None], host: str = "a.example") -> list[str]:
    rows = [(i, f"http://{host}/{i}", html, "x") for i, html in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    return [text for _, text in sorted((r.row.page_id, r.text) for r in found)]


SHAPES = {
    "no end of the head": "<html><head><title>x</title><body><article>{}</article>",
    "all in one form": "<body><form action='/'><nav><a href=/>Home</a></nav>{}<input name=q></form>",
    "names on the outside": '<div class="page search"><article>{}</article></div>',
    "names around plain text": '<div class="page search">{}</div>',
    "comments": '<article>{}<div class="comment-section">Nice read</div><div id="comments-wrapper"><p>Me too</div></article>',
    "alert": '<article>{}<div role="alert">We use cookies</div></article>',
}


@pytest.mark.parametrize("shape", SHAPES)
def test_each_page_gives_its_article(spark, shape):
    for count in (1, 6):
        stories = [story(i) for i in range(count)]
        pages = [SHAPES[shape].format("".join(f"<p>{p}</p>" for p in s)) for s in stories]
        assert extracted(spark, pages) == ["\n".join(s) for s in stories]


def test_template_goes_and_copies_stay(spark):
    top, bottom = "Daily news from our town", "Printed on recycled paper since long ago"
    stories = [story(i) for i in (1, 2, 3, 4, 4, 4, 4, 4)]
    pages = [
        f"<div><b>{top}</b></div><div>{''.join(f'<p>{p}' for p in s)}</div>"
        f"<div><a href=/>Front page</a></div><div>Page {i}</div><i>{bottom}</i>"
        for i, s in enumerate(stories)
    ]
    got = extracted(spark, pages)
    assert got == ["\n".join([*s, f"Page {i}"]) for i, s in enumerate(stories)]


def test_texts_that_change_places_are_content(spark):
    shared = story(90, 3)
    pages = []
    for i in range(6):
        mixed = [shared[(i + k) % 3] for k in range(3)]
        pages.append("".join(f"<p>{p}</p>" for p in [story(i, 1)[0] * 3, *mixed]) + "<div>End of the page</div>")
    for text in extracted(spark, pages):
        assert all(p in text for p in shared) and "End of" not in text


def test_odd_pages(spark):
    assert extracted(spark, [None, "", "<p>", "plain text", "<div>" * 20_000 + "deep"]) == ["", "", "", "plain text", "deep"]
    assert extracted(spark, []) == []
