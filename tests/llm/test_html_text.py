import html
import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import html_text, jobs
from foldsmith.llm.html_text import (
    density_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from foldsmith.sources.tables import create_local_frame
from tests.llm.corpora import collect_by_id, random_words, add_conflicting_columns

# All pages in this module are synthetic test data.
BLOCKS = [
    "The headline",
    " ".join(random_words(1, 70)),
    "Short.",
    " ".join(random_words(2, 90)),
    "The end.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article><p>{' '.join(random_words(n, 200))}</p></article>" for n in range(10, 14)
)
REPLIES_HTML = "".join(
    f"<div><p>{' '.join(random_words(n, 60))}</p></div>" for n in range(20, 24)
)
MALFORMED_HTML = "<p> </p> <div> </div> <li> <td> <a> </a> <main> <h1> </html> <nav> <br/> <![ < &# <!-- x"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header>
        <h1>{BLOCKS[0]}</h1></header>{PARAGRAPHS}<footer>Filed under news</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><aside>More</aside><footer>Imprint""",
    "unnamed divisions": f"""<div><div>{MENU_HTML}</div><div>We use biscuits.</div></div>
        <div class=a>{ARTICLE_HTML}</div><div class=b><h3>Elsewhere</h3>{MENU_HTML}</div><div>(c) Nobody""",
    "unnamed chatter": f"<div class=a>{ARTICLE_HTML}</div><div class=b>{REPLIES_HTML}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>(c) <a href=/>Nobody</a></table>",
    "division per paragraph": f"<div>{MENU_HTML}</div><div id=x><h1>{BLOCKS[0]}</h1>"
    + PARAGRAPHS.replace("p>", "div>")
    + "</div><div class=z>(c) Nobody</div>",
    "headline outside": f"<div>{MENU_HTML}</div><h1>{BLOCKS[0]}</h1><div class=k>{PARAGRAPHS}</div>Bye",
    "misleading wrappers": f"<form><div class=sidebar-layout><article>{ARTICLE_HTML}</article></form>",
    "furniture inside": f"""<article class="tag-social">{ARTICLE_HTML}<div class="adSlot">Buy now</div>
        <span hidden>Secret</span><form><p>Sign up</form>{MENU_HTML}<script>x="</p>"</script>""",
    "named wrapper": f"{MENU_HTML}<div class=content-sidebar-wrap>{ARTICLE_HTML}</div><div>(c) Nobody",
    "page-wide form": f"<form><div>{MENU_HTML}</div><div class=a>{ARTICLE_HTML}</div></form><div>(c) Nobody",
    "named sections": f"""<article><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}<section id=binary-search>
        <p>{BLOCKS[2]}</section><div class=related-work><p>{BLOCKS[3]}<p>{BLOCKS[4]}</article>""",
    "lead beside a longer body": f"""{MENU_HTML}<div><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</p>
        <div class=k><p>{BLOCKS[2]}<p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div>{MENU_HTML}""",
    "comments inside": f"<article>{ARTICLE_HTML}<div class=user-comments>{REPLIES_HTML}</div></article>",
}
NOTICE_HTML = f"<div class=n><p>{' '.join(random_words(3, 200))}</p></div>"
TEASERS_HTML = "".join(f"<p>{'<img>' * 15}Teaser {n}</p>" for n in range(120))
NO_HEADLINE_HTML = f"<div class=a>{PARAGRAPHS}</div>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == BLOCKS


def test_keeps_inline_spans_and_linked_items_inside_article():
    quote = 'The <span class="share-price">42 dollars</span> <i class=ad>rose</i>.'
    table = "<table><tr><td><a href=/a>Alpha</a><td>1<tr><td><a href=/b>Beta</a><td>2</table>"
    page = f"""<article><p>{BLOCKS[1]}<p>{quote}</p>{MENU_HTML}<p>{BLOCKS[3]}<p>{BLOCKS[1]}</p>
        <span class=ad>Buy now</span>{table}<ul><li><a href=/>The source</a></ul></article>"""
    sections = [f"Section {n}" for n in range(8)]
    assert main_text(page).split("\n") == [
        *(BLOCKS[1], "The 42 dollars rose.", *sections, BLOCKS[3], BLOCKS[1]),
        *("Alpha", "1", "Beta", "2", "The source"),
    ]


def test_keeps_short_lead_paragraph_next_to_long_body():
    page = f"{MENU_HTML}<div><h1>Head</h1><p>A lead.<div class=k>{PARAGRAPHS * 5}</div></div>{MENU_HTML}"
    assert main_text(page).split("\n") == ["Head", "A lead.", *BLOCKS[1:] * 5]


@pytest.mark.parametrize(
    "page, step, switched_off",
    [
        (
            MENU_HTML + NOTICE_HTML + MENU_HTML + NO_HEADLINE_HTML * 2,
            "gaussian_smooth",
            lambda values, _: values,
        ),
        (
            f"<div class=t>{TEASERS_HTML}</div>{MENU_HTML}{NO_HEADLINE_HTML * 2}",
            "density_threshold",
            lambda _: 0,
        ),
    ],
    ids=["smoothing", "clustering"],
)
def test_disabling_smoothing_or_clustering_changes_output(
    monkeypatch, page, step, switched_off
):
    page = page.replace("</div><div class=a>", "").replace("<p>Short.</p>", "")
    expected = "\n".join([BLOCKS[1], *BLOCKS[3:]] * 2)
    assert main_text(page, smoothing=1.5) == expected
    monkeypatch.setattr(html_text, step, switched_off)
    assert main_text(page, smoothing=1.5) != expected


def reference_main_region(divs):
    """Return the lines of the div with at least 70% of the dense text, or all lines if there is none.

    Each div is a list of (text, tag count) pairs.
    """
    lines = [
        (div_index, *line)
        for div_index, div_lines in enumerate(divs)
        for line in div_lines
    ]
    ratios = [math.log1p(len(text) / tag_count) for _, text, tag_count in lines]
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-2, 3)}
    smoothed = [
        sum(
            w * ratios[min(max(i + offset, 0), len(lines) - 1)]
            for offset, w in kernel.items()
        )
        for i in range(len(lines))
    ]

    def clustering_cost(threshold):
        high = [value for value in smoothed if value >= threshold]
        return len(high) * np.var(high) + sum(
            value**2 for value in smoothed if value < threshold
        )

    dense_indices = np.flatnonzero(
        np.array(smoothed) >= min(smoothed, key=clustering_cost)
    )
    dense_chars = [
        sum(len(lines[i][1]) for i in dense_indices if lines[i][0] == n)
        for n in range(4)
    ]
    selected = (
        [dense_chars.index(max(dense_chars))]
        if max(dense_chars) >= 0.7 * sum(dense_chars)
        else range(4)
    )
    return [text for div_index, text, _ in lines if div_index in selected]


def test_random_pages_match_reference_implementation():
    rng, full_page_count = random.Random(0), 0
    for _ in range(200):
        page, divs = "", [[] for _ in range(4)]
        for div_index, lines in enumerate(divs):
            page = f"{page}<div class=d{div_index}>"
            max_words = rng.choice([1, 3, 60])
            for _ in range(rng.randint(2, 7)):
                text = " ".join(random_words(rng.random(), rng.randint(1, max_words)))
                page += "<p>" + "<img>" * rng.randrange(6)
                lines.append((text, re.search("(<[^<>]*>)*$", page)[0].count("<")))
                page += f"{text}</p>"
            page += "</div>"
        expected = reference_main_region(divs)
        assert main_text(page).split("\n") == expected
        full_page_count += len(expected) == sum(map(len, divs))
    assert 40 < full_page_count < 160


def test_handles_character_references_whitespace_and_unclosed_tags():
    page = "<p>Fish &amp;\n\t chi<b>ps</b> &#8364;5 &lt;b&gt;<!-- x --><p><b> two <br><p>three"
    assert main_text(page) == "Fish & chips €5 <b>\ntwo\nthree"
    assert main_text("no markup") == "no markup"
    assert main_text(f"<![odd]><p>a&#{'9' * 5000};b") == "a\ufffdb"
    assert main_text(MENU_HTML) == ""


def test_smoothing_preserves_constants_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(3, 2.0), 1.5) == pytest.approx([2, 2, 2])
    assert 1 < density_threshold(np.array([0, 1, 0.5, 9, 10, 11])) < 9
    assert density_threshold(np.zeros(4)) == 0


@settings(deadline=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML.split())))
def test_malformed_html_yields_trimmed_nonempty_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    large_page = "<div>" * 5000 + "<p>some words</p>" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "<p>b"),
        (4, large_page),
    ]
    pages = add_conflicting_columns(
        create_local_frame(spark, rows, "page_id bigint, html string"), "text", "source"
    )
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "source", "text"]
    expected = ["", "", "a", "a", "b", "\n".join(["some words"] * 50_000)]
    assert sorted(row.text for row in result.collect()) == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_exact_article_text_from_every_page(spark, data_dir):
    rows = collect_by_id(jobs.page_texts(spark, data_dir), "page_id")
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    assert len(rows) == len(pages)
    for page in pages:
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<br>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert tuple(rows[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
