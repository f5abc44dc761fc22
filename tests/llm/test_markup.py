"""Tests for HTML parsing. All markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.markup import HtmlScanner, parse_html
from tests.llm.brute_force import parse_page

WELL_FORMED_FRAGMENTS = (
    *(
        "word",
        " ",
        "\n",
        "é",
        "1 < 2",
        "&amp;",
        "&eacute;",
        "&#x1F600;",
        "<p>",
        "</P>",
        "<br/>",
    ),
    *("<td>", "<b>", "<!doctype html>", "<!-- <script> -->", "<title>A &lt; b</title>"),
    '<img alt="use <script> tags">',
    '<a title="<!--" HREF=/x/>',
    "<a alt=' href=no>' href = 'a&amp;b' src=\"c\">",
    '<script src="a.js"/>',
    "<script src=/a/>var t = '</p><!--';</SCRIPT >",
    "<style>a > b {}</style>",
    "<template><p>no<template></template>no</template>",
    "<noscript>no</noscript>",
    "<scripture>",
)
MALFORMED_FRAGMENTS = (
    "<",
    "&",
    "&am",
    "<a b='",
    '"',
    "<!--",
    "-->",
    "<![CDATA[",
    "]]>",
    "<textarea>",
)


def parse_in_chunks(markup, chunk_size, scanner):
    parts = [
        scanner.feed(markup[pos : pos + chunk_size], False)
        for pos in range(0, len(markup), chunk_size)
    ]
    parts.append(scanner.feed("", True))
    return "".join(part.text for part in parts), sum((part.links for part in parts), ())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(WELL_FORMED_FRAGMENTS)).map("".join))
def test_parse_html_matches_standard_parser(markup):
    assert parse_html(markup)[:4] == (*parse_page(markup), None)


@pytest.mark.parametrize("piece", WELL_FORMED_FRAGMENTS)
def test_text_after_well_formed_markup_is_preserved(piece):
    assert parse_html(f"before{piece}<p>after").text.endswith("\nafter")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(WELL_FORMED_FRAGMENTS + MALFORMED_FRAGMENTS)).map("".join),
    st.integers(1, 90),
)
def test_parsing_is_independent_of_chunk_boundaries(markup, chunk_size):
    expected = parse_html(markup)
    assert parse_in_chunks(markup, chunk_size, HtmlScanner()) == (
        expected.text,
        expected.links,
    )


def test_parses_literal_sections_malformed_entities_and_query_parameters():
    markup = (
        "<![CDATA[a<b>&lt;]]><textarea><i>&lt;</textarea><!-->&am<b>p;&#" + "9" * 5000
    )
    assert parse_html(markup).text == "a<b>&lt; <i>< &amp;\N{REPLACEMENT CHARACTER}"
    assert parse_html("<a href='?a&copy=1&amp;b'>").links == (("a", "?a&copy=1&b"),)


@pytest.mark.parametrize("value", ['"%s>"', "'%s>\"'", "%s"])
def test_oversized_tag_is_not_fully_buffered_and_text_is_preserved(value):
    markup = f"a<p src={value % ('x' * 1000)}>b"
    assert parse_in_chunks(markup, 70, HtmlScanner(max_tag_chars=100)) == ("a\nb", ())


def test_unicode_whitespace_collapses_to_single_space():
    for space in filter(str.isspace, map(chr, range(0x110000))):
        assert (
            parse_html(f"{space}a{space}b{space}<p>{space}<p>c {space}d").text
            == "a b\nc d"
        )


@pytest.mark.parametrize(
    "markup", ["<", "<a ", "<a b='", "<!--", "<script", "<title>", "<a = "]
)
def test_unclosed_markup_takes_linear_time_and_is_reported(markup):
    start_time = time.process_time()
    page = parse_html("start" + markup * 200_000)
    assert page.text.startswith("start") and (page.problem is None) == (markup == "<")
    assert time.process_time() - start_time < 5
