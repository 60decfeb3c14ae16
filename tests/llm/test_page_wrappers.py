"""Pages whose layout elements are named after what else they hold."""

import pytest

from storelens.llm import html_text

TEXT = "<h1>Title</h1><p>A first paragraph of the article, with some words.</p><p>A second one, which is as long as the first.</p>"
ASIDE = "<div class=sidebar><p>Other news</p></div>"


@pytest.mark.parametrize("page", [
    f'<div class="content-sidebar-wrap"><main>{TEXT}</main>{ASIDE}</div>',
    f'<div class="layout has-sidebar"><article>{TEXT}</article>{ASIDE}</div>',
    f'<div class="post with-comments">{TEXT}<div id=comments><p>Nice post</p></div></div>',
    f'<form id=page><div>{TEXT}</div>{ASIDE}</form>',
    f'<main><div class="related-layout">{TEXT}</div></main>',
])
def test_wrappers_keep_the_article(page):
    expected = html_text.main_text(f"<body><article>{TEXT}</article></body>")
    assert expected and html_text.main_text(f"<html><body>{page}<footer>Imprint</footer></body></html>") == expected


def test_comments_beside_an_article_stay_out():
    comments = "<article class=comment><p>" + "A long comment. " * 30 + "</p></article>"
    assert "comment" not in html_text.main_text(f"<body><article>{TEXT}</article><div id=comments>{comments}</div></body>")


@pytest.mark.parametrize("part,kept", [
    ('<p class="share-price">Shares rose by a tenth.</p>', True),
    ('<p class="notice-period">It ends in May.</p>', True),
    ('<section id="related-work"><h2>Earlier studies</h2><p>Two earlier studies looked at the same lake, with other methods and a smaller boat.</p></section>', True),
    ('<div class="share-buttons"><a href=x>Post it</a> <a href=y>Mail it</a></div>', False),
    ('<div class="related-posts"><h3>More</h3><ul><li><a href=x>Another long story about lakes and the boats on them</a><li><a href=y>And one more</a></ul></div>', False),
    ('<div class="cookie-notice">We use cookies.</div>', False),
    ('<div class="comments-area"><p>A reader writes at length about the lake, the boat and all that was left out above.</p></div>', False),
    ('<p class="notice">This site is moving.</p>', False),
])
def test_names_within_the_article(part, kept):
    expected = html_text.main_text(f"<body><article>{TEXT}</article></body>")
    found = html_text.main_text(f"<body><article>{TEXT}{part}</article></body>")
    assert found.startswith(expected) and (found != expected) == kept
