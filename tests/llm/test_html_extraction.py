"""All pages in this module are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import random

import pytest

from reelrank.llm.html_extraction import extract_articles
from reelrank.llm.tables import SCHEMAS
from reelrank.runtime import create_literal_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan

LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}, and more</a>' for n in range(30))
    + "</ul>"
)
BOILERPLATE_TEMPLATES = [
    "<nav>{links}</nav>",
    "<div>{links}</div>",
    "<header><p>{text}</p></header>",
    "<footer>&copy; {text}</footer>",
    "<aside><article><p>{text}</p></article></aside>",
    '<div id="rightSidebar"><p>{text}</p><p>{text}</p></div>',
    "<div class='cookie-notice'>{text}<button>Agree</button></div>",
    "<div class=ad>{text}</div>",
    '<div role="complementary">{text}</div>',
    "<form><label>{text}</label><select><option>one</select><textarea><p>{text}</textarea></form>",
    '<script>document.write("<p>{text}</p></div>")</script><style>p > a {{ color: red }}</style>',
    "<!-- <p>{text}</p> -->",
    '<div style="display: none"><p>{text}</p></div><template><p>{text}</p></template>',
    '<section id="comments">'
    + '<article class="post"><p>{text}</p><p>{text}</p></article>' * 20
    + "</section>",
]
PAGE_LAYOUTS = [
    "<header><h1>The site</h1></header>{before}<article>{headline}{first}{within}{rest}</article>{after}",
    "{before}<main><article><header>{headline}<p>By us</p></header><div>{first}</div>{rest}</article>{after}</main>",
    "{before}<article>{headline}<section>{first}</section>{within}<section>{rest}</section></article>{after}",
    "<div>{before}<div><div>{headline}{first}{rest}</div></div>{after}</div>",
    '{before}<div>{headline}<div class="part">{first}</div>{within}<div class="part">{rest}</div></div>{after}',
    '<div class="page has-sidebar">{before}<div class="entry-content">{headline}{first}{rest}</div>{after}</div>',
    '<form id="page">{before}<main>{headline}{first}{within}{rest}</main>{after}</form>',
    "<table><tr><td class=left>{before}<td>{headline}{first}{rest}<tr><td>{after}</table>",
]


def extract_texts(spark, pages: list[str | None]) -> list[str]:
    pages_df = create_literal_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        SCHEMAS["pages"],
    )
    return [row.text for row in sorted(extract_articles(pages_df).collect())]


def test_extracts_full_article_regardless_of_layout_and_boilerplate(spark):
    rng, pages, articles = random.Random(1), [], []

    def generate_paragraph() -> str:
        return (
            prose(rng.getrandbits(30), rng.choice([1, 4, 30, 150]))
            .replace("\n", " & ")
            .replace(". ", ", ")
        )

    def generate_boilerplate() -> str:
        return "".join(
            template.format(links=LINK_LIST_HTML, text=generate_paragraph())
            for template in rng.sample(BOILERPLATE_TEMPLATES, 4)
        )

    for layout in PAGE_LAYOUTS * 40:
        headline, *paragraphs = [
            prose(rng.getrandbits(30), 6),
            *(generate_paragraph() for _ in range(rng.randint(2, 9))),
        ]
        first, *rest = [
            rng.choice(["<p>{}</p>", "<P>\n<b>{} <br>"]).format(html.escape(text))
            for text in paragraphs
        ]
        boilerplate = {
            position: generate_boilerplate()
            for position in ("before", "within", "after")
        }
        body = layout.format(
            headline=f"<h1>{headline}</h1>",
            first=first,
            rest="".join(rest),
            **boilerplate,
        )
        pages.append(
            f"<!DOCTYPE html><html><head><title>{headline}</title></head><body>{body}"
        )
        articles.append("\n".join([headline, *paragraphs]))
    assert extract_texts(spark, pages) == articles


CASES = {
    None: "",
    "": "",
    " \n<p> </p>": "",
    "just  text": "just text",
    "\ufeff<p>caf&eacute;&nbsp;&#x1F600; &amp;lt; R&D &#0; &#xD800;</p>": "café 😀 &lt; R&D \ufffd \ufffd",
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;</p>": "\ufffd A",
    "<p>1 < 2 <a title='a > b' href=x>and</a> un<i>broken</i> words, here</p><p": "1 < 2 and unbroken words, here",
    "<div>one<br>line<br> <br/>and another<p>a third</p>a fourth</div>": "one line\nand another\na third\na fourth",
    "<div><b><p>late</b> end</p></span><ul><li>one<li>two<ul><li>2a</ul></ul></div>": "late end\none\ntwo\n2a",
    "<p>a <span class=ad>buy!</span>word<svg><text>no</text></svg><svg/>s</p>": "a words",
    '<article><h2 id="social">Social</h2><pre>x = 1\n<i class="comment"># one</i></pre>': "Social\nx = 1 # one",
    f'<article><p>Prose, at last.</p>{LINK_LIST_HTML}<p><a href="x">A link</a></p></article>': "Prose, at last.\nA link",
    f"<nav>Home</nav><div class=ad>Buy, buy, buy</div><article></article>{LINK_LIST_HTML}<footer>Bye</footer>": "",
    "<p>cut off<script>alert('<p>never": "cut off",
    "<p>cut off<!-- <p>never": "cut off",
    "<article>first, of two</article><article>other, of two</article>": "first, of two",
}


def test_handles_html_entities_whitespace_and_malformed_markup(spark):
    assert dict(zip(CASES, extract_texts(spark, list(CASES)))) == CASES


def test_falls_back_to_comma_count_length_and_link_density_without_markup_hints(spark):
    def make_page(first: str, second: str) -> str:
        return f"<div class=a><p>{first}</p></div><div class=b><p>{second}</p></div>"

    plain = "word " * 19 + "end"
    with_commas = "word, " * 4 + "word " * 14 + "end"
    longer = "word " * 50 + "end"
    pages = [
        make_page(plain, with_commas),
        make_page(plain, longer),
        make_page(f'<a href="x">{with_commas}</a> {with_commas}', with_commas),
    ]
    assert extract_texts(spark, pages) == [with_commas, longer, with_commas]


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<li><ul>", "</i>", "<a b='", '<x y="z" ']
)
def test_deeply_nested_or_malformed_pages_take_linear_time(spark, piece):
    assert extract_texts(spark, [f"<p>kept</p>{piece * 100_000}"]) == ["kept"]


def test_very_long_article_is_not_truncated(spark):
    paragraphs = prose(1, 400_000).split("\n")
    assert extract_texts(spark, ["<div><p>" + "<p>".join(paragraphs)]) == [
        "\n".join(paragraphs)
    ]


def test_rows_and_other_columns_pass_through_without_a_shuffle(spark):
    rows = [(None, None, "<p>a"), (1, "u", "<p>b"), (1, "u", "<p>b")]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMAS["pages"])
    ).selectExpr("*", "7 as text")
    articles_df = extract_articles(pages_df)
    assert articles_df.columns == pages_df.drop(
        "html"
    ).columns and "Exchange" not in get_physical_plan(articles_df)
    assert_rows_equal(
        articles_df.select("page_id", "url", "text"),
        [(None, None, "a"), (1, "u", "b"), (1, "u", "b")],
    )
    assert extract_texts(spark, []) == []
