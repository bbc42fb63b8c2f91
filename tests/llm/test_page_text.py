"""Cutting odd but ordinary pages into blocks; the pages are made up."""

import time

import pytest

from meterlens.llm.page_text import blocks


@pytest.mark.parametrize("page", [
    "<html><head><title>no</title><meta charset=utf-8><body><p>One<p>Two</body>",
    "<head><script>if (a < b) document.write('<div>no</div>')</script></head><p>One</p><svg/><p>Two</p>",
    "<p don't>One</p><p class='it' title=\"a > b\">Two</p>",
    "<p>One</p><svg><title>no</title></svg><math />Two",
    "<p>One</p><p data-x=>Two<a href='no",
])
def test_no_text_is_lost(page):
    assert [text for _, text, _ in blocks(page)] == ["One", "Two"]


def test_unclosed_markup_takes_linear_time():
    begin = time.monotonic()
    for piece in ("<a ", "<!", "<svg ", "<a b='", "<p a=\"", "<", "<!--", "</", "<a b=", "<script>"):
        blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begin < 30
