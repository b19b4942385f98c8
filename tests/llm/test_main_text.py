"""Main text of pages in layouts that the model wasn't trained on, and of broken pages."""

import re
import time

import pytest

from cartwheel.llm import main_text

ARTICLE = "<article><h1>A title</h1><p>The first paragraph says something at length.</p>{}<p>And so does this.</p></article>{}"


@pytest.fixture(scope="module")
def model():
    return main_text.train()


@pytest.mark.parametrize("name", [
    "class='notice'", "id='cookie-banner'", "class='advertisement'", "id='disqus_thread'", "class='alert'",
    "class='reader-comments'", "class=sponsoredBox", "id=newsletterSignup",
])
def test_parts_beside_and_within_the_article_are_left_out(model, name):
    part = f"<div {name}>Words that are no part of it.</div>"
    wanted = "A title\n\nThe first paragraph says something at length.\n\nAnd so does this."
    assert model.extract(ARTICLE.format("", part)) == wanted
    assert model.extract(ARTICLE.format(part, "")) == wanted
    assert model.extract(part + ARTICLE.format("", "")) == wanted


def share_right(model, pages):
    right = blocks = 0
    for html in pages:
        page = main_text.parse(re.sub(r"(?<=>)\s*(\d+)", lambda m: "words " * int(m[1]), html))
        labels = main_text._labels(page)
        page.attributes = [re.sub(r'main="[01]"', "", names) for names in page.attributes]
        content = model.content(page) >= 0.5
        right += sum(content[element] == labels[element] for element, _ in page.texts)
        blocks += len(page.texts)
    return right / blocks


@pytest.mark.parametrize("broken", [
    "<div>{0}</div>{0}</section>{0}", "<p {0}", '<p x="a>b" {0}', "<li><ul><h1>{0}<li></li>{0}", "<!a{0}", '<p x="{0}',
    "<!--{0}", "<script>{0}", "<h1>{0}</ul>{0}",
])
def test_broken_pages_take_time_in_proportion(broken):
    """Repeats each piece of made-up broken markup; quadratic work would take minutes."""
    pieces = broken.split("{0}")
    start = time.perf_counter()
    main_text.parse("".join(piece * 100_000 for piece in pieces))
    assert time.perf_counter() - start < 20


def test_text_after_broken_tags_is_kept(model):
    assert model.extract('<p class="a>One two three four.</p><p>Five <b>six</b> seven.</p>').endswith("Five six seven.")
    assert model.extract("<p>It's one < two, isn't it</p>") == "It's one < two, isn't it"
    assert model.extract("<p class=it's>Don't stop</p>") == "Don't stop"


def test_empty_and_odd_tables(spark, model):
    pages = spark.createDataFrame([(1, "u", "<p>one", "x", 5)], "page_id long, url string, html string, text string, n int")
    assert [tuple(r) for r in main_text.extract_main_text(pages, model).collect()] == [(1, "u", "one")]
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0
