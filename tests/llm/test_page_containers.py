"""Main text of made-up pages whose containers have misleading names or share the article among them."""

import pytest

from leadledger.llm import pages

PARTS = [f"Paragraph {k} of the article tells at some length what happened by the river on the night of the storm." for k in range(9)]
BODY = "".join(f"<p>{part}</p>" for part in PARTS)
MENU = '<div class="sidebar">' + '<a href="/x">Another story to read</a> ' * 20 + "</div>"


def text_of(body):
    blocks = pages.blocks_of(f"<html><body>{body}</body></html>")
    return pages.text_below(blocks, pages.best(pages.container_scores(blocks))).split("\n")


@pytest.mark.parametrize("name", ["content has-sidebar", "elementor-widget-container", "long-form"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_do_not_take_out_the_article(name, tag):
    assert text_of(f'{MENU}<{tag}><div class="{name}">{BODY}</div></{tag}><div class="share">Tell a friend</div>') == PARTS


def test_widgets_of_a_paragraph_each():
    widgets = "".join(f'<div class="elementor-widget w{k}"><p>{part}</p></div>' for k, part in enumerate(PARTS))
    assert text_of(f"{MENU}<article>{widgets}</article>") == PARTS


def test_headline_and_sections_beside_the_longest_part():
    long, last = "".join(f"<p>{part}</p>" for part in PARTS[:8]), PARTS[8]
    page = f'{MENU}<div class="story"><h1>Storm</h1><div class="text">{long}</div><div class="end"><p>{last}</p></div></div><div class="legal">(c) A. Name</div>'
    assert text_of(page)[:10] == ["Storm", *PARTS]


def test_comments_stay_out():
    assert text_of(f'<main><div class="text">{BODY}</div><div id="comments">{BODY * 3}</div></main>') == PARTS
