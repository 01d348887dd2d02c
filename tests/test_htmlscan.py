"""The per-page HTML scan on small hand-made pages."""

import time

import pytest

from pressroom.functions.htmlscan import scan, unescape_attribute


def spans(page):
    _, cands, _ = scan(page)
    return [(r, page[s - 1 : s - 1 + n]) for r, _, s, n in cands]


def test_title_decoded_untrimmed_first_only():
    assert scan("<title> a &amp; b </title><title>x</title>")[0] == " a & b "
    assert scan("<TITLE>q &quot;x&quot;</TITLE>")[0] == 'q "x"'
    assert scan("<title>cut &am</title>")[0] == "cut &am"


def test_title_missing_or_empty_is_none():
    assert scan("<html><body>x</body></html>")[0] is None
    assert scan("<title></title>")[0] is None


def test_title_inside_script_is_not_a_title():
    assert scan('<script>var t="<title>no</title>";</script><title>yes</title>')[0] == "yes"


def test_rules_class_contains_and_id_equals():
    page = '<div class="discontent">a</div><div id="Content">b</div><div id="content">c</div>'
    found = spans(page)
    assert (1, '<div class="discontent">a</div>') in found
    assert (6, '<div id="content">c</div>') in found
    assert all(text != '<div id="Content">b</div>' for _, text in found)


def test_tag_rule_is_case_insensitive_and_nested_matches_all_count():
    page = "<ARTICLE>a<article>b</article>c</ARTICLE>"
    assert spans(page) == [(9, page), (9, "<article>b</article>")]


def test_unclosed_paragraphs_and_bold_close_with_their_container():
    page = '<div id="content"><p><b>x<p>y</div><p>z'
    assert spans(page) == [(6, '<div id="content"><p><b>x<p>y</div>')]


def test_script_holding_end_tags_does_not_close_elements():
    page = '<article><script>var s="</article>";</script>x</article>tail'
    assert spans(page) == [(9, '<article><script>var s="</article>";</script>x</article>')]


def test_unclosed_element_runs_to_end_of_input():
    page = "<body><article>a<p>b</body></html>"
    assert spans(page) == [(9, "<article>a<p>b</body></html>")]


def test_stray_end_tag_is_ignored():
    page = '<div class="content">a</span>b</div>'
    assert spans(page) == [(1, page)]


def test_element_closed_by_ancestor_end_tag():
    page = '<div id="content"><section class="article-body">x</div>'
    assert spans(page) == [(4, '<section class="article-body">x'), (6, page)]


def test_void_and_self_closing():
    page = '<div id="content"><br/><img src=x><hr>t</div>'
    assert spans(page) == [(6, page)]


def test_story_links_exact_row_class_and_direct_child():
    page = (
        "<table>"
        '<tr class="athing"><td><a href="http://a.example/?x=1&amp;y=2">A</a></td>'
        '<td><span><a href="http://span.example/">S</a></span></td>'
        '<td class="title"><a href="item?id=1">rel</a></td></tr>'
        '<tr class="athing submission"><td><a href="http://no.example/">N</a></td></tr>'
        '<tr class="Athing"><td><a href="http://no2.example/">N</a></td></tr>'
        '<tr class="athing"><td><a name="x">no href</a><a href="https://b.example/#c">B</a></td></tr>'
        "</table>"
    )
    assert scan(page, want_content=False, link_row_class="athing")[2] == [
        "http://a.example/?x=1&y=2",
        "item?id=1",
        "https://b.example/#c",
    ]


def test_attribute_references_follow_html5_attribute_rules():
    assert unescape_attribute("?a=1&amp;b=2") == "?a=1&b=2"
    assert unescape_attribute("?a=1&copy=2") == "?a=1&copy=2"
    assert unescape_attribute("x&#38;y") == "x&y"


def test_quotes_inside_unquoted_values_and_names():
    page = "<div id=content title=it's>x</div>"
    assert spans(page) == [(6, page)]
    page = """<div id=content b"c='>'>x</div>"""
    assert spans(page) == [(6, page)]


def test_short_and_badly_closed_comments():
    for comment in ("<!-->", "<!--->", "<!-- <div> --!>"):
        assert spans(comment + '<div id="content">x</div>') == [(6, '<div id="content">x</div>')]


def test_a_tag_cut_by_the_end_of_the_page_is_none():
    assert spans('<div id="article">x<div id="content>y</div>') == [(8, '<div id="article">x<div id="content>y</div>')]


# Deliberately broken pages of a megabyte, made up for the test.
BROKEN = ['<a b="' + "<x " * 300_000, "<div>" * 200_000, "<p><button>" + "<div>" * 200_000, "<b c=' " * 150_000,
          "<li><div>" * 110_000, "<!-- " * 200_000, "</a " * 250_000]


@pytest.mark.parametrize("page", BROKEN, ids=range(len(BROKEN)))
def test_broken_pages_take_time_in_proportion_to_their_length(page):
    started = time.process_time()
    scan(page)
    assert time.process_time() - started < 10
