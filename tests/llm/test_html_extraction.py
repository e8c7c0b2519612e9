"""Main text from made-up pages, with and without telling markup."""

import re
from html import unescape

import pytest

from panelrisk.llm import queries
from panelrisk.llm.html_extraction import extract_main_text, extract_page_text
from panelrisk.runtime import create_small_dataframe
from tests.llm.corpora import POLISH_TEXT, RUSSIAN_TEXT, prose, read_table_rows

ONE, TWO, ASIDE = (prose(60, seed) for seed in (1, 2, 3))
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
BOILERPLATE_HTML = [
    f"<header><h1>Site</h1><p>{ASIDE}</p></header>",
    f"<nav>{LINKS}</nav>",
    f"<aside><article><p>{ASIDE}</p></article></aside>",
    f"<div id=cookieNotice>{ASIDE}</div>",
    f"<div class='box ad-slot'><div>{ASIDE}</div></div>",
    f"<form><label>{ASIDE}</label><input><button>Send</button></form>",
    f"<section class=comments><article><p>{ASIDE}</p></article></section>",
    f"<div style='display: none'>{ASIDE}</div><p hidden>{ASIDE}</p>",
    f"<script>let p = '</p>{ASIDE}'</script><style>p {{}}</style><!-- <p>{ASIDE} -->",
    f"<footer>{ASIDE}</footer>",
]
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
STORY_BLOCKS = ["Title", ONE, TWO]
# Page templates; each has a {} placeholder for STORY.
LAYOUTS = {
    "a form around the page": "<form id=all><nav>Home</nav><article>{}</article></form>",
    "a form around a bare page": f"<form><div>{LINKS}</div><div>{{}}</div></form>",
    "a wrapper named after its sidebar": (
        f"<div class=content-sidebar-wrap><article>{{}}</article><div class=sidebar>{ASIDE}</div>"
        "</div>"
    ),
    "frames within frames": (
        f"<form><div class='layout sidebar-left'><div class=post>{{}}</div><aside>{ASIDE}</aside>"
        "</div></form>"
    ),
    "a sponsored article": "<article class=sponsored>{}</article>",
    "a menu that is never closed": f"<nav>{LINKS}<article>{{}}</article>",
    "a header that is never closed": f"<body><div id=header>{LINKS}<div id=post>{{}}</div></body>",
    "comments known only by their heading": (
        f"<article>{{}}<section><h2>3 Comments</h2><div><p>{ASIDE}</p></div></section></article>"
    ),
    "comments longer than the article, in a page that is cut off": (
        f"<div>{{}}</div><div class=post-comments>{f'<article>{ASIDE}</article>' * 5}"
    ),
    "a long form beside the article": (
        f"<article>{{}}</article><form><h1>Sign up</h1>{f'<p>{ASIDE}</p>' * 5}</form>"
    ),
    "teasers for other articles": (
        f"<article>{{}}</article><article><h3><a href=/b>Next</a></h3><p>{ASIDE[:90]}</article>"
    ),
    "comments that follow their heading as siblings": (
        f"<article>{{}}<h2>3 Comments</h2><p>{ASIDE}</p><h4>Ann</h4><p>{ASIDE}</p></article>"
    ),
    "the same without telling markup": f"<div>{{}}<h2>3 Comments</h2><p>{ASIDE}</p></div>",
    "the content of a box": f"<div class=post>{{}}</div><div class=widget-content><p>{ASIDE}</div>",
    "the same by an unnamed article": f"<div>{{}}</div><div class=widget-content><p>{ASIDE}</div>",
    "links under a name that only hints": (
        f"<article>{{}}<section id=related-posts><h2>More</h2>{LINKS}</section></article>"
    ),
    "a page that lies wholly under such a name": "<div class=site-content>{}</div>",
    "a nameless advert before the article": f"<div>{LINKS}</div><div>Buy it</div><div>{{}}</div>",
}
PAGES = {
    **{name: (layout.format(STORY), STORY_BLOCKS) for name, layout in LAYOUTS.items()},
    **{
        f"a section about {name}": (
            f"<article>{STORY}<section id={name}><h2>Part</h2><p>Brief.</p></section></article>",
            [*STORY_BLOCKS, "Part", "Brief."],
        )
        for name in ("side-effects", "related-work", "navigation")
    },
    "a name takes no word out of a sentence": (
        "<article><p>Take <a class=related>two tablets</a> daily</p></article>",
        ["Take two tablets daily"],
    ),
    "a lead in the article's header": (
        f"<article><header><h1>Title</h1><p>{ONE}</p><p>By me</p></header><p>{TWO}</p></article>",
        STORY_BLOCKS,
    ),
    **{
        f"{language} prose": (
            f"<div>{LINKS}</div><div>{text}</div><div>{text}</div>",
            [text] * 2,
        )
        for language, text in {"Russian": RUSSIAN_TEXT, "Polish": POLISH_TEXT}.items()
    },
    "a subheading that only speaks of comments": (
        f"<article><p>{ONE}</p><h2>Comments</h2><p>{TWO}</p></article>",
        [ONE, "Comments", TWO],
    ),
    "an article goes on after its comments": (
        f"<article><p>{ONE}</p><div><h2>Comments (1)</h2><p>{ASIDE}</p></div><p>{TWO}</article>",
        [ONE, TWO],
    ),
    "an article's own title may be a link": (
        f"<article><h2><a href=/self>Title</a></h2><p>{ONE}</p></article>",
        ["Title", ONE],
    ),
    "furniture around and within an article": (
        "{0}<article><h1>Title</h1><p>{1}<p>Yes.{3}<p>No.<p>{2}</article>{0}".format(
            "".join(BOILERPLATE_HTML),
            ONE,
            TWO,
            "".join(BOILERPLATE_HTML[1:]),  # <header> in an article is content
        ),
        ["Title", ONE, "Yes.", "No.", TWO],
    ),
    "no telling markup": (
        f"<div>{LINKS}<div>Log in</div></div><div><h2>Title</h2><p>{ONE}</p><p>Yes.</p>"
        f"<p>{TWO}</p><p>The end.</p></div><div><p>More</p>{LINKS}<p>&copy; 2020</p></div>",
        ["Title", ONE, "Yes.", TWO, "The end."],
    ),
    "an article known only by its name": (
        f"<div class=main-header><h1>Site</h1></div><div class=box>{ASIDE[:90]}</div>"
        "<div class=post><div class=post-header><h1>Title</h1>Today</div><p>A | B</p></div>",
        ["Title", "A | B"],
    ),
    "keywords have no stop words": (
        f"<div>{'cheap watches ' * 30}</div><p>{ONE}</p>",
        [ONE],
    ),
    "an article need not be prose": (
        f"<p>{ASIDE}</p><article><p>{'a1 | ' * 50}z</p><p><a href=/>Hi.</a></p></article>",
        [f"{'a1 | ' * 50}z", "Hi."],
    ),
    "a list of links in an article": (
        f"<body class=has-sidebar><article><header><h1>Title</h1>By me</header><p>{ONE}<p>Bye."
        f"<h3>See also</h3>{LINKS}</article>",
        ["Title", ONE, "Bye."],
    ),
    "a teaser is not the article": (
        f"<div><p>{ONE}</p></div><div><article>Read more soon</article></div>",
        [ONE],
    ),
    "references, spaces and breaks": (
        "<main><p> R&amp;D\n\t&lt;b&gt; caf&eacute;&#33; <b>bo</b><a href=x>ld</a><br>next"
        "<br> <br>new<span hidden>Buy</span></main>",
        ["R&D <b> café! bold next", "new"],
    ),
    "broken markup": (
        f"</div></p><![junk]><article><p><b>{ONE}<br><p>1 < 2 &am<p>{TWO}",
        [ONE, "1 < 2 &am", TWO],
    ),
    "a tag that never ends": (f"<p>{ONE}</p>" + '<a b="' * 100_000, [ONE]),
    "a comment that never ends": (f"<p>{ONE}</p>" + "<!--" * 100_000, [ONE]),
    "a reference at the very end": ("<article class=comments-open>R &amp", ["R &"]),
    "overlong references": (f"<main>&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    "only furniture": ("<title>Title</title>" + "".join(BOILERPLATE_HTML), []),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    html, expected_blocks = PAGES[name]
    assert extract_page_text(html) == "\n\n".join(expected_blocks)


def extract_article_with_regex(html: str) -> str:
    """Extract the article text, assuming a single `article` element of headings and paragraphs."""
    parts = re.split(
        "</?(?:p|h[1-6])>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    blocks = (
        unescape(re.sub("<[^>]*>", "", part.replace("<br>", " "))).split()
        for part in parts
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def test_sample_pages_match_reference_and_most_match_without_semantic_tags(
    spark, medium_book
):
    actual = dict(
        queries.html_extraction(spark, medium_book).select("page_id", "text").collect()
    )
    pages = {
        page_id: html for page_id, _, html in read_table_rows(medium_book, "pages")
    }
    assert actual == {
        page_id: extract_article_with_regex(html) for page_id, html in pages.items()
    }

    def strip_semantic_markup(html: str) -> str:
        return re.sub(
            r"<(/?)(?:article|nav|footer|aside|header|div)\b[^>]*>", r"<\1div>", html
        )

    n_exact = sum(
        extract_page_text(strip_semantic_markup(html)) == actual[page_id]
        for page_id, html in pages.items()
    )
    assert n_exact > 0.75 * len(pages)


def test_returns_text_for_every_edge_case_page(spark):
    nested_html = "<div>" * 20_000 + f"<p>{ONE}" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ONE),
        (3, "u", nested_html),
        (3, "u", nested_html),
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    actual = extract_main_text(pages.selectExpr("*", "'extra' AS text")).collect()
    expected_texts = ["", "", ONE, *["\n\n".join([ONE] * 5000)] * 2]
    assert actual == [(*row[:2], text) for row, text in zip(rows, expected_texts)]
