"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import random

import pytest

from tests.builders import collect_row_counts
from tests.llm.corpus import counted, make_pages_df, prose
from varve.llm.extraction import extract_main_text
from varve.llm.page_slots import Template, extract_article_blocks
from varve.llm.page_tree import parse_page
from varve.sources import scratch

NOTICE = "We may change these terms at any time, and nothing here is advice. " * 20


def _make_line(seed, num_words):
    return " ".join(prose(seed, num_words).split())


def _render_semantic_page(number, body):
    return (
        f'<!DOCTYPE html><html><head><title>Page {number}</title><script>a="</p>"</script></head>'
        f"<body><header><h1>The site</h1></header><nav>{_make_line(number, 5)}</nav>"
        f'<div class="ad-top">{_make_line(-number, 90)}</div><article>{body}'
        f'<section id="comments"><p>{_make_line(number + 1, 400)}</p></section></article>'
        f"<aside>{_make_line(number + 2, 50)}</aside><footer>&copy; {number}</footer>"
    )


def _render_div_page(number, body):
    comments = "".join(
        f'<div class="q"><div class="r">Reader {n}</div><p>{_make_line(number + n, 25)}</p></div>'
        for n in range(number % 4 * 6)
    )
    banner = f'<div class="o"><p>{NOTICE}</p></div>' * (number % 2)
    return (
        f'<body>{banner}<div class="w"><div class="x"><p>{NOTICE}</p><p>Day {number}</p></div>'
        f'<div class="y">{body}<p>Tell a friend about this story</p></div>'
        f'<div class="z">{comments}</div></div><div class="v">{_make_line(-number, 12)}</div></body>'
    )


def _render_table_page(number, body):
    menu = "".join(
        f'<a href="/{n}">{_make_line(number + n, 9)}</a><br>' for n in range(30)
    )
    return f"<TABLE><TR><TD>{menu}<TD>{body}<TD>{NOTICE}<TR><TD>Printed on day {number}</TABLE>"


def _render_classless_page(number, body):
    comments = "".join(
        f"<div><b>Reader {n}</b><p>{_make_line(n, 9)}</p></div>" for n in range(2, 9)
    )
    banners = f"<div>{_make_line(number, 40)}</div>" * (number % 3)
    return (
        f"{banners}<div><p>Filed by our staff</p>{body}<div>{comments}</div></div>"
        f"<div><h4>More</h4><p>{_make_line(-number, 70)}</p></div>"
    ).replace("Reader", f"Reader {number}")


def _render_split_article_page(number, body):
    split_at = body.rfind("<p>", 0, len(body) // 2 + 100)
    return (
        f'<div class="c1 post-{number + 10}"><div class="c2">{body[:split_at]}</div>'
        f'<div class="c3"><h5>From our partners</h5>{_make_line(number, 20)}</div>'
        f'<div class="c2">{body[split_at:]}</div></div><div class="c4">{_make_line(-number, 30)}</div>'
    )


def _make_site_rows(host, render, articles):
    """Yield a (page ID, URL, HTML, expected text) row for each article."""
    for number, lines in enumerate(articles):
        html = render(number, "".join(f"<p>{line}</p>" for line in lines))
        yield number, f"https://{host}/{number}", html, "\n".join(lines)


def _make_articles(seed, count):
    rng = random.Random(seed)
    return [
        [_make_line(rng.random(), 60) for _ in range(rng.randint(1, 6))]
        for _ in range(count)
    ]


def _assert_extracted(spark, rows):
    extracted_df = extract_main_text(make_pages_df(spark, [row[:3] for row in rows]))
    assert collect_row_counts(extracted_df) == counted(
        (page_id, url, text) for page_id, url, _, text in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
def test_removes_template_boilerplate_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    articles = [*_make_articles(0, 30), ["Short."], []]
    renderers = (
        _render_semantic_page,
        _render_div_page,
        _render_table_page,
        _render_classless_page,
        _render_split_article_page,
    )
    sites = (
        _make_site_rows(f"site-{n}.example", render, articles)
        for n, render in enumerate(renderers)
    )
    _assert_extracted(spark, [row for site in sites for row in site])


def test_unmarked_boilerplate_remains_without_learned_template():
    (_, _, html, _), *_ = _make_site_rows(
        "b.example", _render_div_page, _make_articles(0, 1)
    )
    blocks = extract_article_blocks(parse_page(html), Template())
    assert {"Tell a friend about this story", NOTICE.strip()} & {
        block.text for block in blocks
    }


def test_supports_multiple_templates_per_host(spark):
    old_articles = _make_articles(1, 12)
    new_articles = _make_articles(2, 12)
    rows = [
        *_make_site_rows("d.example", _render_table_page, old_articles),
        *_make_site_rows("d.example", _render_div_page, new_articles),
    ]
    _assert_extracted(spark, rows)


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
def test_learns_template_for_rare_layout_on_large_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    common = _make_articles(7, 388)
    rare = _make_articles(8, 8)
    rows = [
        *_make_site_rows("h.example", _render_semantic_page, common),
        *_make_site_rows("h.example", _render_div_page, rare),
    ]
    for number in range(4):
        line = _make_line(number, 200)
        html_with_quote = _render_semantic_page(
            number, f"<p>{line}</p><blockquote>Few quote this.</blockquote>"
        )
        rows.append(
            (
                500 + number,
                "https://h.example/",
                html_with_quote,
                f"{line}\nFew quote this.",
            )
        )
    _assert_extracted(spark, rows)


def test_shared_article_text_is_not_treated_as_boilerplate(spark):
    (duplicate_article,), unique_articles = _make_articles(3, 1), _make_articles(4, 20)
    articles_by_host = {
        "copies.example": [duplicate_article] * 8,
        "near-copies.example": [[*duplicate_article, f"Update {n}"] for n in range(8)],
        "some-copies.example": [*unique_articles, *[duplicate_article] * 10],
        "common-line.example": [
            [*lines, "Often said."] for lines in unique_articles[:15]
        ]
        + unique_articles[15:],
    }
    rows = [
        row
        for host, articles in articles_by_host.items()
        for row in _make_site_rows(host, _render_semantic_page, articles)
    ]
    html_with_quote = _render_semantic_page(
        0, "<p>It was said:</p><blockquote>Only copies quote.</blockquote>"
    )
    rows += [
        (
            99,
            "https://some-copies.example/",
            html_with_quote,
            "It was said:\nOnly copies quote.",
        )
    ] * 6
    _assert_extracted(spark, rows)


def test_inconsistently_ordered_tokens_are_not_treated_as_boilerplate(spark):
    shared_lines = ["First refrain", "Second refrain"]
    articles = [
        [*shared_lines[:: (-1) ** n], *lines]
        for n, lines in enumerate(_make_articles(5, 8))
    ]
    _assert_extracted(
        spark, list(_make_site_rows("e.example", _render_semantic_page, articles))
    )


def test_edge_cases_return_one_row_per_input_row(spark):
    long_article = _make_articles(6, 1)[0] * 2_000
    rows = [
        (None, None, None, ""),
        (1, "not a url", "", ""),
        *[(1, "//f.example", "plain text", "plain text")] * 5,
        (2, None, "<div>" * 20_000 + "deep", "deep"),
        *_make_site_rows("g.example", _render_semantic_page, [long_article]),
    ]
    _assert_extracted(spark, rows)
    _assert_extracted(spark, [])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a \n\t b&nbsp;</p><p></p><p>c<b>d</b> <i>e", "a b\ncd e"),
        (
            "<p>&amp;lt; &#233; &#xE9; &eacute &unknown; 1 < 2 &am",
            "&lt; é é é &unknown; 1 < 2 &am",
        ),
        (f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;", "�A"),
        ("<p><b>a<br><p>b</p></b></div><p title='x>y'>c</p><p cla", "a\nb\nc"),
        ("<p>a<!-- <p>b --></p><STYLE>p{}</Style><script>if (a<b) '<p>c'", "a"),
        ("<nav>a</nav><footer>b</footer><form>c<button>d</button></form>", ""),
        ("<form><nav>a</nav><main><p>b</p><form>c</form></main></form>", "b"),
        ("<form><nav>a</nav><div><h1>b</h1><p>c</p></div></form>", "b\nc"),
        (
            '<div class="has-sidebar"><p>a</p><p hidden>b</p><p class="cookieNotice">c</div>',
            "a",
        ),
        (
            '<div class="sidebar-left"><aside><article>a</article></aside><article>b',
            "b",
        ),
        ('<div class="c-3ad9"><p>a</p><div class="ad2">b</div></div>', "a"),
        (
            '<article><p>a</p><ul><li><a href="/">b</a></ul><ul><li>c<li>d</ul></article>',
            "a\nc\nd",
        ),
        ('<article><p><a href="/">a</a></p><svg/><p>b</p></article>', "a\nb"),
        (
            f"<h1>Title</h1><div><p>{NOTICE}</p></div><div>Day 1</div>",
            f"Title\n{NOTICE.strip()}",
        ),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_from_single_page(html, text):
    assert (
        "\n".join(
            block.text for block in extract_article_blocks(parse_page(html), Template())
        )
        == text
    )
