"""Which parts of a page stand beside its main text."""

from __future__ import annotations

import pytest

from trafficlens.llm.page_blocks import page_blocks


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar"><article>{}</article>',
        '<body class="sidebar"><p>{}',
        '<div id="page" class="no-sidebar"><article>{}</article></div>',
        '<article class="post comments-open">{}</article>',
        '<main id="search">{}</main>',
    ],
)
def test_names_of_the_page_keep_its_text(page):
    assert [(b.text, b.aside) for b in page_blocks(page.format("Story"))] == [("Story", False)]


@pytest.mark.parametrize("name", ["ad", "box ad-3", "site_footer", "Comments"])
def test_parts_beside_the_text_are_marked(name):
    assert [b.aside for b in page_blocks(f'<p>Story</p><div class="{name}">other</div>')] == [False, True]
