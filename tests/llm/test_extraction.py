"""Test main text extraction by composite text density. All pages are synthetic."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import extraction
from rollbook.llm.dom import parse
from rollbook.llm.extraction import (
    Densities,
    compute_composite_density,
    extract_main_text,
    with_main_text,
)
from tests.llm.support import PROSE, make_df, collect_sorted, sample

BLOCKS = ["A railway to the sea", PROSE, "So it was.", PROSE[::-1].strip()]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
STORY = HEADLINE + "".join(PARAGRAPHS)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
COOKIE_NOTICE = (
    "This site stores small files on your device, and by reading on you agree to that."
)
COMMENT = (
    f'<div><a href="/u">reader</a><p>{PROSE[:150]}</p><a href="#r">Reply</a></div>'
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1></header><nav>{LINKS}</nav><main><article>{STORY}
        </article><section id="comments">{COMMENT * 30}</section></main>
        <aside><p>{PROSE * 5}</p></aside><footer>{COOKIE_NOTICE}</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div id="cookie-bar">{COOKIE_NOTICE}</div>
        <div class="text">{STORY}<div class="adSlot">{COOKIE_NOTICE}</div></div>
        <div class="sidebar"><p>{PROSE * 5}</p></div></div>""",
    "nameless boxes": f"""<div>{LINKS}</div><div>{COOKIE_NOTICE}</div><div><div>{STORY}<div>{LINKS}</div>
        </div><div>{COMMENT * 6}</div></div><div>{COOKIE_NOTICE} <a href="/t">Terms</a></div>""",
    "many nameless comments": f"<div>{LINKS}</div><div>{STORY}</div><div>{COMMENT * 80}</div>",
    "a box for each paragraph": f"""<div>{LINKS}</div><div>{HEADLINE}
        {"".join(f"<div>{block}</div>" for block in BLOCKS[1:])}</div><div>{COOKIE_NOTICE}</div>""",
    "wrapper named after its sidebar": f"""<nav>{LINKS}</nav><div class="content-sidebar-wrap">
        <div>{STORY.replace("h1", "h2")}</div><div class="sidebar">{COOKIE_NOTICE}</div></div>""",
    "teaser beside it": f"<div><article><p>{COOKIE_NOTICE}</article></div><div>{STORY}</div>",
    "comments under a heading": f"""<header><h1>The Daily</h1></header><div>
        <header>{HEADLINE}</header>{"".join(PARAGRAPHS)}<div><h3>2 Comments</h3>{COMMENT * 2}""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{COOKIE_NOTICE}<tr><td>{LINKS}</table>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{COOKIE_NOTICE}</div>",
    "split by an advert": f"""<div>{LINKS}</div><div>{HEADLINE}<div class="part">{PARAGRAPHS[0]}
        {PARAGRAPHS[1]}</div><div><a href="/buy">Buy now</a></div>
        <div class="part">{PARAGRAPHS[2]}</div></div>""",
    "continued in a second article": f"""<nav>{LINKS}</nav><article>{HEADLINE}{PARAGRAPHS[0]}
        </article><div><a href="/buy">Buy now</a></div><article>{"".join(PARAGRAPHS[1:])}</article>
        <article><p>{COOKIE_NOTICE}</article>""",
    "continued beside the article": f"""<nav>{LINKS}</nav><article>{HEADLINE}{PARAGRAPHS[0]}
        </article><div>{"".join(PARAGRAPHS[1:])}</div><div>{COMMENT * 6}</div>""",
    "continued within the main box": f"""<nav>{LINKS}</nav><main><div>{HEADLINE}{PARAGRAPHS[0]}
        </div><div>{"".join(PARAGRAPHS[1:])}</div></main><div>{COOKIE_NOTICE}</div>""",
    "article named after its comments": f"""<article class="post comments-open">{STORY}</article>
        <section class="comments">{COMMENT * 30}</section>""",
    "within a form": f"<form><div>{LINKS}</div><div>{STORY}<button>Send</button></div></form>",
    "headline in a header": f"""<article><header>{HEADLINE}</header>{"".join(PARAGRAPHS)}
        <form><label>Your mail</label><p>{COOKIE_NOTICE}</form><footer>{COOKIE_NOTICE}</footer></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&nbsp;&#x63; &lt;p&gt; &amp;lt;</p>", "a & b c <p> &lt;"),
        ("<P>  one\n\t<B>tw</B><i>o</i> <p>three", "one two\nthree"),
        (
            '<p title="a > b">x<script>if (a < b) w("</p>")</script>y<!-- <p>z --></p>',
            "xy",
        ),
        ("<title>t</title><style>p {}</style><p>3 < 4", "3 < 4"),
        ("<p hidden>no<p>yes<p style='display: none'>no", "yes"),
        (
            '<p>See <a href="/x">this page</a> for more of it.</p>',
            "See this page for more of it.",
        ),
        (
            "<div>a<svg><path/><text>icon</text></svg> b<select><option>c</select></div>",
            "a b",
        ),
        ('<p>cut off <a href="', "cut off"),
        ("no markup at all", "no markup at all"),
        (
            f"<nav>{LINKS}</nav><div class=ad>{COOKIE_NOTICE}</div><article></article>",
            "",
        ),
    ],
)
def test_converts_markup_to_plain_text_blocks(markup, text):
    assert extract_main_text(markup) == text


def test_keeps_article_text_around_long_list():
    page = f"<div>{LINKS}</div><div><h2>Steps</h2><ol>{f'<li>{PROSE}' * 4}</ol><p>Done.</div>"
    assert extract_main_text(page).split("\n") == ["Steps", *[PROSE] * 4, "Done."]


def test_headline_distinguishes_short_article_from_unlabelled_notices():
    page = f"<div>{COOKIE_NOTICE}</div><div>{HEADLINE}<p>{PROSE[:99]}</div><div>{COOKIE_NOTICE}</div>"
    assert extract_main_text(page).split("\n") == [BLOCKS[0], PROSE[:99].strip()]


@pytest.mark.parametrize(
    "name", ["side-effects", "share-price", "social-policy", "adHoc"]
)
def test_partial_class_name_match_does_not_drop_block(name):
    page = f'<article>{STORY}<div class="{name}"><p>It <span class="{name}">rose</span>.</div>'
    assert extract_main_text(page).split("\n") == [*BLOCKS, "It rose."]


def test_sentence_with_links_is_not_treated_as_navigation():
    links = [f'<a href="/{n}">the long report number {n}</a>' for n in range(3)]
    page = f"<article>{STORY}<div><p>See {', '.join(links)}.</div><p>{' | '.join(links)}</article>"
    sentence = "See " + ", ".join(f"the long report number {n}" for n in range(3)) + "."
    assert extract_main_text(page).split("\n") == [*BLOCKS, sentence]


@pytest.mark.parametrize(
    "layout",
    [
        '<main>{article}</main><div class="widget">{prose}</div>',
        '{article}<div class="widget">{prose}</div>',
        "<main>{article}</main><div>{prose}</div>",
        "<main>{article}<div>{prose}</div></main>",
        "{article}<section><h2>What readers say</h2><div>{prose}</div></section>",
        '<main>{article}<article class="post"><h2>Read next</h2>{prose}</article></main>',
        "{article}<div><p>Well said!<p>I doubt that.<p>Thanks a lot.<p>Me too.<p>Any news?</div>",
    ],
)
def test_excludes_content_adjacent_to_short_article(layout):
    article = f'<article class="post">{HEADLINE}<p>{COOKIE_NOTICE}</p></article>'
    page = layout.format(article=article, prose=f"<p>{PROSE}</p>" * 3)
    assert extract_main_text(page).split("\n") == [BLOCKS[0], COOKIE_NOTICE]


def test_extracts_all_sections_under_one_headline():
    sections = (
        f'<div class="part"><h2>{n}</h2>{f"<p>{PROSE}" * n}</div>' for n in (1, 6, 2)
    )
    expected = [
        BLOCKS[0],
        *(block for n in (1, 6, 2) for block in (str(n), *[PROSE] * n)),
    ]
    assert (
        extract_main_text(f"{LINKS}<div>{HEADLINE}{''.join(sections)}</div>").split(
            "\n"
        )
        == expected
    )


def reference_density(node, weights, page_link_ratio):
    def count_chars(node):
        if not node.text:
            child_counts = list(map(count_chars, node.children))
            return sum(content for content, _ in child_counts), sum(
                noise for _, noise in child_counts
            )
        noise = node.chars if node.is_furniture else node.link_chars
        return (node.chars - noise) * weights[node.number], noise

    content, noise = count_chars(node)
    if not content:
        return 0
    chars, tags = content + noise, max(node.tags, 1)
    base = math.log(chars / content * noise + page_link_ratio * chars + math.e)
    ratio = (chars + 1) / (noise + 1) * (tags + 1) / (node.link_tags + 1)
    return chars / tags * math.log(ratio) / math.log(base)


def test_densities_and_selected_subtree_match_recursive_reference():
    for markup in [
        *LAYOUTS.values(),
        *(page.html for page in sample("pages").collect()),
    ]:
        page = Densities(nodes := parse(markup))
        weights = extraction.compute_character_weights(nodes)
        density = {
            node: reference_density(node, weights, page.link_share) for node in nodes
        }
        densest = max(
            nodes, key=lambda node, lookup=density: sum(map(lookup.get, node.children))
        )

        assert page.density == pytest.approx(density) and page.densest is densest
        container = next(page.article_parts())
        assert (
            container.holds(densest)
            or 2 * density[container] >= page.density_sum[densest]
        )


def test_prefers_much_denser_subtree_over_landmark_element():
    page = f"<main><p>Skip to content</main><div>{f'<p>{PROSE}' * 9}</div>"
    assert extract_main_text(page).split("\n") == [PROSE] * 9


def test_density_decreases_with_tags_and_links():
    baseline = compute_composite_density(300, 0, 1, 0, 0.2)
    assert (
        baseline
        > compute_composite_density(300, 0, 6, 0, 0.2)
        > compute_composite_density(300, 200, 6, 5, 0.2)
    )
    assert compute_composite_density(300, 300, 6, 6, 0.2) == 0


def test_selects_first_article_on_tie():
    assert (
        extract_main_text("<article><p>first</article><article><p>later</article>")
        == "first"
    )


def test_long_deeply_nested_and_malformed_pages_are_not_truncated():
    assert extract_main_text("<p>word</p>" * 20_000).count("word") == 20_000
    assert extract_main_text("<div>" * 20_000 + PROSE) == PROSE
    assert (
        extract_main_text(
            "<span>" * 20_000 + "</b>" * 20_000 + PROSE + "<a x='" * 20_001
        )
        == PROSE
    )


@given(
    st.lists(
        st.sampled_from([*"<>/ap\"'=& ", "td", "div", "svg", "form", "href", "!--"])
    )
)
def test_arbitrary_markup_yields_trimmed_lines(parts):
    text = extract_main_text("".join(parts))
    assert (
        all(line and line == " ".join(line.split()) for line in text.split("\n"))
        or not text
    )


def test_extracts_exact_article_text_from_sample_pages():
    for page in with_main_text(sample("pages")).collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks))


def test_handles_null_empty_and_duplicate_pages_with_column_collisions():
    pages = make_df(
        page_id=[0, 1, 2, 2], html=[None, "", "<p>é😀", "<p>é😀"], text=[7] * 4
    )
    rows = collect_sorted(with_main_text(pages), "page_id")
    assert [(row.text, row.n_chars) for row in rows] == [
        ("", 0),
        ("", 0),
        ("é😀", 2),
        ("é😀", 2),
    ]
