"""Tests for main text extraction. All pages, including their notices and reader comments, are synthetic."""

import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulcast.llm import plans
from haulcast.llm.html_tree import CONTAINER_TAGS, parse_page
from haulcast.llm.main_text import PageDensities, extract_main_text, main_text
from haulcast.session import create_small_dataframe
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
TITLE, *PARAGRAPHS = (
    generate_text(0, 5),
    generate_text(1, 60),
    generate_text(2, 4),
    generate_text(3, 80),
    generate_text(4, 50),
)
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
HTML_PARAGRAPHS = [f"<p>{text}</p>" for text in PARAGRAPHS]
HTML_FRAGMENTS = {
    "title": f"<h1>{TITLE}</h1>",
    "linked_title": f"<h1><a href=/story>{TITLE}</a></h1>",
    "lower_title": f"<h2>{TITLE}</h2>",
    "text": "".join(HTML_PARAGRAPHS),
    "start": "".join(HTML_PARAGRAPHS[:3]),
    "end": HTML_PARAGRAPHS[3],
    "lead": HTML_PARAGRAPHS[0],
    "subheading": f"<h2>{PARAGRAPHS[1]}</h2>",
    "rest": "".join(HTML_PARAGRAPHS[2:]),
    "lines": "<br><br>".join(PARAGRAPHS),
    "links": "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 3)}</a>' for i in range(8))
    + "</ul>",
    "notice": f"<p>{generate_text(5, 12)}</p>",
    "talk": "".join(
        f"<div><b>reader</b><p>{generate_text(i, 150)}</p></div>" for i in range(10, 15)
    ),
}


def article_of(page):
    """Extract the expected article text. Assumes one ``<article>`` element and escaped text, as in the sample pages."""
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_job_extracts_complete_articles(spark, larger_sample):
    pages = collect_sorted_rows(plans.read_table(spark, larger_sample, "pages"))
    expected = [
        (page_id, url, article_of(page), len(article_of(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(plans.page_main_texts(spark, larger_sample)) == expected


def test_text_density_finds_articles_without_semantic_markup(spark, larger_sample):
    pages = [
        page
        for (page,) in collect_sorted_rows(
            plans.read_table(spark, larger_sample, "pages"), "html"
        )
    ]
    non_semantic_pages = [
        re.sub(r'<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", page)
        for page in pages
    ]
    actual, expected = (
        {(i, line) for i, text in enumerate(texts) for line in text.split("\n")}
        for texts in (map(main_text, non_semantic_pages), map(article_of, pages))
    )
    overlap, actual, expected = (
        sum(len(line) for _, line in lines)
        for lines in (actual & expected, actual, expected)
    )
    assert overlap > 0.98 * actual and overlap > 0.99 * expected


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{links}</div><div>{notice}</div><div>{title}{text}</div>"
        "<div><h3>More</h3>{links}</div><div>{notice}</div>",
        "<table><tr><td>{links}<td>{title}{lines}<tr><td>{notice}</table>",
        "<div>{links}</div><div>{title}<div>{text}</div></div>",
        "<div>{title}<div class=part>{start}</div><div>{links}</div><div class=part>{end}</div></div>{links}",
        "<div>{title}{start}<div>{links}</div>{end}</div>",
        "{links}{title}{text}",
        "<header><h1>Site</h1></header>"
        "<article><header>{title}</header><section>{start}</section><aside>{notice}</aside>"
        "<section>{end}</section><form>{notice}</form><footer>{notice}</footer></article><div>{talk}</div>",
        "<div id=cookieNotice>{notice}</div><div class='post has-comments'>{title}{text}</div>"
        "<div id=comments>{talk}</div>",
        "<form><div class=page-sidebar-layout><div>{title}{text}</div><div class=sidebar>{notice}</div></div></form>",
        "<main><header>{title}</header>{start}<p hidden>x</p><p style='display: none'>x</p>"
        "<div class='ad-slot'>x</div>{end}</main>{notice}",
        "{links}<div>{title}{lead}{links}{subheading}<div>{rest}</div></div>{notice}",
        "<div>{title}<div class=part>{lead}</div>{subheading}<div class=part>{rest}</div></div>{links}",
        "{links}{title}<article><div>{start}</div>{end}</article>{notice}",
        "{links}<article><div>{title}</div><div><div>{start}</div></div><div>{end}</div></article>{notice}",
        "{links}<article class='post comments-open'>{title}{text}</article><div id=comments>{talk}</div>",
        "{links}<div>{title}{text}<h3>5 Comments</h3>{talk}</div><div>{notice}</div>",
        "{links}<article>{title}{text}<section><h2>Comments (1)</h2><ol><li>{notice}</ol></section></article>",
        "<article>{title}{start}<ins class=adsbygoogle>x</ins><div aria-label=Advertisement>x</div>{end}"
        "<div itemprop=comment>{notice}</div></article>",
        "<h1><a href=/>Site</a></h1>{links}<div>{linked_title}<div>{text}</div></div><div>{notice}</div>",
        "<div><h1>Site</h1>{links}</div><div>{lower_title}{text}</div><div>{notice}</div>",
        "{links}<div>{notice}</div><app-story>{title}{text}</app-story><div>{notice}</div>",
        "{links}<div class=content-sidebar-wrap><div>{lower_title}{text}</div><div class=sidebar>{notice}</div></div>",
        "<form>{links}<div>{lower_title}{text}</div><div id=comments><h2>Comments</h2>{talk}</div></form>",
    ],
)
def test_extracts_article_across_layouts(layout):
    assert (
        main_text(
            f"<html><head><title>Site</title></head><body>{layout.format(**HTML_FRAGMENTS)}"
        )
        == ARTICLE
    )


def test_sample_articles_are_subtrees_with_max_density_sum(spark, larger_sample):
    for (source,) in collect_sorted_rows(
        plans.read_table(spark, larger_sample, "pages"), "html"
    ):
        page = PageDensities(parse_page(source))
        containers = [
            element for element in page.elements if element.tag in CONTAINER_TAGS
        ]
        assert page.article_parts(0.3) == [
            max(containers, key=lambda element: page.density_sum[element.number])
        ]


def test_density_threshold_applies_within_article():
    low_density_div = (
        "<div>" + "".join(f"<span><i>{n}</i></span>" for n in range(9)) + "</div>"
    )
    page = "{links}<article><div>{title}{start}</div>{beside}</article>"
    assert main_text(
        page.format(**HTML_FRAGMENTS, beside=low_density_div)
    ) == "\n".join([TITLE, *PARAGRAPHS[:3]])
    assert (
        main_text(
            page.format(**HTML_FRAGMENTS, beside=f"<div>{HTML_PARAGRAPHS[3]}</div>")
        )
        == ARTICLE
    )


def test_preserves_code_comments_and_article_section_titled_comments():
    page = "<article>{title}{start}<h2>Comments</h2>{end}<pre><span class=comment># why</span></pre></article>"
    assert main_text(page.format(**HTML_FRAGMENTS)) == "\n".join(
        [TITLE, *PARAGRAPHS[:3], "Comments", PARAGRAPHS[3], "# why"]
    )


def test_densities_match_recursive_reference():
    def count_subtree(node, in_link=False):
        if isinstance(node, str):
            return len(node.strip()), -1, len(node.strip()) * in_link, 0
        in_link = in_link or node.tag == "a"
        chars, tags, link_chars, links = map(
            sum,
            zip(
                (0, 0, 0, 0),
                *(count_subtree(child, in_link) for child in node.children),
            ),
        )
        return chars, tags + len(node.children), link_chars, links + (node.tag == "a")

    def compute_density(node):
        chars, tags, link_chars, links = count_subtree(node)
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + body_counts[2] / body_counts[0] * chars
            + math.e
        )
        ratios = chars / max(link_chars, 1) * max(tags, 1) / max(links, 1)
        return (
            chars / max(tags, 1) * math.log(ratios, base) if chars > link_chars else 0
        )

    elements = parse_page(
        "<div>{links}</div><div>Lead{title}{text}<p>See <a href=x>this</a></div>".format(
            **HTML_FRAGMENTS
        )
    )
    page = PageDensities(elements)
    body_counts = count_subtree(elements[0])
    assert page.density == pytest.approx(
        [compute_density(element) for element in elements]
    )
    expected_sums = [
        0 if element.tag == "a" else sum(map(compute_density, element.children))
        for element in elements
    ]
    assert page.density_sum == pytest.approx(expected_sums)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;lt; &#233;&#x1F600;&nbsp;\n b<b>o</b>ld", "a&lt; é😀 bold"),
        ("<p>a <a href=x>link</a><br>c<p> <p>d", "a link\nc\nd"),
        ('<script>"</p><p>"</script><style>p{}</style><!-- <p>no -->yes', "yes"),
        ("<noscript>no</noscript><svg><text>no</svg>yes", "yes"),
        (
            "<ul><li>one<li>two</ul><table><tr><td>1<td>2</table></div></p>1 < 2",
            "one\ntwo\n1\n2\n1 < 2",
        ),
        ("<![if x]><![?]><p>kept &#" + "9" * 5000 + ";<a href='cut", "kept \ufffd"),
        ("<nav>Home</nav><footer>All rights reserved</footer>", ""),
        ("x", "x"),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(page, text):
    assert main_text(page) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> </a> <td> <h1> <main> <article> <! <![ < & x".split()
        )
    )
)
def test_any_markup_yields_non_empty_whitespace_normalised_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>word ", "<p><b>word ", "</i><span>word ", "<li>word "]
)
def test_very_deep_and_long_pages_take_linear_time(unit):
    start_time = time.process_time()
    assert main_text("<article>" + unit * 30_000).split() == ["word"] * 30_000
    assert time.process_time() - start_time < 30


def test_handles_edge_case_rows_without_shuffle(spark):
    rows = [(None, None, None), (1, "u", ""), (2, "u", "<p>Text"), (2, "u", "<p>Text")]
    result_df = extract_main_text(
        with_clashing_columns(
            create_small_dataframe(spark, rows, PAGE_SCHEMA)
        ).withColumn("text", F.lit(1))
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "page_id", "text"),
        [(None, ""), (1, ""), (2, "Text"), (2, "Text")],
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert (
        collect_sorted_rows(
            extract_main_text(create_small_dataframe(spark, [], PAGE_SCHEMA))
        )
        == []
    )
