"""Tests for main text extraction, using hand-written synthetic HTML pages."""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantscope.llm import extraction, queries
from grantscope.llm.extraction import extract_main_text
from tests.llm.corpus import create_df, prose, add_conflicting_columns
from tests.llm.layouts import MARKUP_STYLES, RandomPage
from tests.support import rows, get_sample_dir

FIRST_PARAGRAPH = (
    "The river rose overnight, and by dawn the lower town, with its mills, was cut off."
)
SECOND_PARAGRAPH = "Crews, working in shifts, cleared the bridge; traffic, they said, resumes on Monday."
COMMENT_TEXT = (
    "Well, well, I said so, long ago, and nobody, not one soul, would listen to me. "
    * 3
)
BODY_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>Next</h2><ul><li>Sand<li>Boats</ul>"
    f"<blockquote><p>Stay dry</blockquote><p>{SECOND_PARAGRAPH}</p><p>End"
)
ARTICLE_TEXT = "\n".join(
    [
        "Flood",
        FIRST_PARAGRAPH,
        "Next",
        "Sand",
        "Boats",
        "Stay dry",
        SECOND_PARAGRAPH,
        "End",
    ]
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News, views and more</a></ul>"
TWO = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOTH = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
PAGES = {
    "a rubric as a class": (
        f'<article class="post tag-social-media"><h2>Flood</h2>{TWO}</article>',
        f"Flood\n{BOTH}",
    ),
    "a rubric after a menu link": (
        f'<a href=/>Home</a><article class="post category-social"><h2>Flood</h2>{TWO}</article>',
        f"Flood\n{BOTH}",
    ),
    "a layout as a class": (
        f'<h1>Flood</h1><div class="content has-sidebar">{TWO}</div><div class=sidebar>{COMMENT_TEXT}',
        f"Flood\n{BOTH}",
    ),
    "an article under a misleading name": (
        f"{MENU_HTML}<div class=promo><h2>Flood</h2>{TWO * 20}</div>",
        "\n".join(["Flood", *[BOTH] * 20]),
    ),
    "sections with telling anchors": (
        f"""<article><h1>Flood</h1>{TWO}<section id=related-work><h2>Related work</h2>{TWO}
        </section><section id=discussion><h2>Discussion</h2><p>{FIRST_PARAGRAPH}</section>
        <section id=related><h2>Related</h2>{MENU_HTML}</section></article>""",
        f"Flood\n{BOTH}\nRelated work\n{BOTH}\nDiscussion\n{FIRST_PARAGRAPH}",
    ),
    "a section with a telling anchor in a box": (
        f"<div><h1>Flood</h1>{TWO}<section id=cookies><h2>Cookies</h2><p>End.</section></div>",
        f"Flood\n{BOTH}\nCookies\nEnd.",
    ),
    "named words and a named line": (
        f"""<article><p>It closed at <span class="share-price">$41</span> on Monday.</p>
        <p><span class=ad>Buy, now!</span></p>{TWO}</article>""",
        f"It closed at $41 on Monday.\n{BOTH}",
    ),
    "links between paragraphs": (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{MENU_HTML}<p>{SECOND_PARAGRAPH}</p></article>",
        f"Flood\n{FIRST_PARAGRAPH}\nHome\nNews, views and more\n{SECOND_PARAGRAPH}",
    ),
    **{
        f"unnamed comments {name}": (
            f"<article><h1>Flood</h1>{TWO}{comments}</article>",
            f"Flood\n{BOTH}",
        )
        for name, comments in {
            "under their number": "<h3>3 comments</h3>" + f"<p>{COMMENT_TEXT}</p>" * 3,
            "in a box": f"<div><h2>Comments (2)</h2><ol><li>{COMMENT_TEXT}<li>{COMMENT_TEXT}</ol></div>",
            "that repeat": "<h3>Comments</h3>" + f"<div><p>{COMMENT_TEXT}</div>" * 3,
            "under a label": f"<p>2 comments</p><div>{f'<div>{COMMENT_TEXT}</div>' * 2}</div>",
            "under any heading": f"<div><h3>Echo</h3>{f'<div>Ann<p>{COMMENT_TEXT}</div>' * 2}</div>",
            "with bylines": f"<div><b>Ann</b><p>{COMMENT_TEXT}</div>" * 3,
        }.items()
    },
    "a count above the text": (
        f"<article><h1>Flood</h1><h4>3 comments</h4>{TWO}</article>",
        f"Flood\n3 comments\n{BOTH}",
    ),
    "a chapter on comments": (
        f"<article><h1>Flood</h1>{TWO}<h2>Comments</h2>{TWO}</article>",
        f"Flood\n{BOTH}\nComments\n{BOTH}",
    ),
    "numbered steps": (
        f"<article>{TWO}<div><b>Step 1</b><p>{FIRST_PARAGRAPH}</div><div><b>Step 2</b><p>{SECOND_PARAGRAPH}</article>",
        f"{BOTH}\nStep 1\n{FIRST_PARAGRAPH}\nStep 2\n{SECOND_PARAGRAPH}",
    ),
    "a page that is all widgets": (
        f"""<div class=comments-enabled><h2>Flood</h2><div class=widget><div class=widget-text>{TWO}
        </div></div><div class="widget ad">Buy, now!</div></div>""",
        f"Flood\n{BOTH}",
    ),
    "an interview": (
        f"<article><h1>Flood</h1>{TWO}{f'<div><b>Ann</b><p>{FIRST_PARAGRAPH}</div>' * 2}{TWO}</article>",
        f"Flood\n{BOTH}\nAnn\n{FIRST_PARAGRAPH}\nAnn\n{FIRST_PARAGRAPH}\n{BOTH}",
    ),
    "semantic": (
        f"""<title>Flood</title><style>p {{ }}</style><body class="has-sidebar">
        <header><h1>The Daily</h1>{MENU_HTML}</header><nav>{MENU_HTML}</nav><script>x = "<p>no</p>"</script>
        <main><article>{BODY_HTML}<aside>Read, too, this.</aside><div class="adSlot">Buy, now!</div>
        <section id="comments"><article><p>{COMMENT_TEXT}</article></section></article>
        <form><p>Sign up, today, free.</p><input><button>Go</button></form></main>
        <div>We use cookies, as you know.</div><footer>&copy; Us, forever.</footer>""",
        ARTICLE_TEXT,
    ),
    "named regions": (
        f"""<div class="header">The Daily, since 1900.</div><div class="layout with-sidebar">
        <div class="post">{BODY_HTML}</div><div class="sidebar"><h3>About</h3><p>{COMMENT_TEXT}</div>
        <div class="comment-list"><h3>Replies</h3><div><p>{COMMENT_TEXT}</div></div></div>""",
        ARTICLE_TEXT,
    ),
    "meaningless names": (
        f"""<div class="qa">{MENU_HTML}</div><div class="qb"><div class="qc">{BODY_HTML}</div>
        <div class="qd"><h3>More</h3><p><a href=/a>{FIRST_PARAGRAPH}</a><p><a href=/b>{SECOND_PARAGRAPH}</a></div></div>
        <div class="qe"><p>All ours, since 1900.</div>""",
        ARTICLE_TEXT,
    ),
    "no names, and comments longer than the article": (
        f"""<div><div>{MENU_HTML}</div><div>{BODY_HTML}<ol><li><a href=/a>{SECOND_PARAGRAPH}</a></ol></div>
        <div><div><p>{COMMENT_TEXT}</div><div><p>{FIRST_PARAGRAPH}</div></div><div><p>All ours.</div></div>""",
        ARTICLE_TEXT,
    ),
    "a box for each paragraph": (
        f"""<div class=z>{MENU_HTML}</div><div class=y><h1>Flood</h1><div class=x>In brief.</div>
        <div class=w>{FIRST_PARAGRAPH}</div><div class=w>{SECOND_PARAGRAPH}</div><div class=w>End</div></div>
        <div class=v>All ours, since 1900.</div>""",
        f"Flood\nIn brief.\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nEnd",
    ),
    "plain table": (
        f"<table><tr><td><a href=/>Home</a><td>{FIRST_PARAGRAPH}<br>End<tr><td>All ours.</table>",
        f"{FIRST_PARAGRAPH}\nEnd",
    ),
    "table layout in a form": (
        f"<form><table><tr><td class=left>{MENU_HTML}<td class=middle>{BODY_HTML}</table></form>",
        ARTICLE_TEXT,
    ),
    "title and code in boxes of their own": (
        f"""<article><header><h1>Flood</h1></header><div class="text"><p>{FIRST_PARAGRAPH}</p>
        <div class="box"><pre>a = 1 <span class="comment"># one</span></pre></div>
        <div class="box2"><a href=/x>Win, win, win!</a></div><p>{SECOND_PARAGRAPH}</p></div></article>""",
        f"Flood\n{FIRST_PARAGRAPH}\na = 1 # one\n{SECOND_PARAGRAPH}",
    ),
    "grid columns": (
        f"<div class=col-8>{BODY_HTML}</div><div class=col-4><h3>About</h3><p>{COMMENT_TEXT}</div>",
        ARTICLE_TEXT,
    ),
    "the site's header and the post's": (
        f"""<header><h1>The Daily</h1></header>
        <div class=post><header><h1>Flood</h1></header><div class=text><p>{FIRST_PARAGRAPH}</div></div>""",
        f"Flood\n{FIRST_PARAGRAPH}",
    ),
    "sections": (
        f"""<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><section><h2>Next</h2><p>End.</section></div>
        <div><p>All ours, since 1900.</div>""",
        f"Flood\n{FIRST_PARAGRAPH}\nNext\nEnd.",
    ),
    "tiny article": (
        f"<div>{COMMENT_TEXT}</div><article><h1>Hi</h1><p>Hi</article>",
        "Hi\nHi",
    ),
    "inline markup": (
        "<P>  A&amp;B <b>bo<i>ld</b>,\n\t&#233;&lt;p&gt;<!-- no --><span hidden>no</span><br>x < y",
        "A&B bold, é<p>\nx < y",
    ),
    "equal paths": (
        f"<div class=a>{FIRST_PARAGRAPH}</div><div class=b>{FIRST_PARAGRAPH}</div>",
        f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    "long": (
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ),
    "deep": ("<div>" * 20_000 + FIRST_PARAGRAPH + "</span>" * 20_000, FIRST_PARAGRAPH),
    "broken": (
        f"<![odd[ x ]]><p>{FIRST_PARAGRAPH}</div></p></p><a href='",
        FIRST_PARAGRAPH,
    ),
    "endless reference": (f"a&#{'9' * 5000};b", "a\ufffdb"),
    "no markup": ("just  text", "just text"),
    "only margins": (
        f"<nav>{MENU_HTML}</nav><div class=ad>Buy, now!</div><script>1</script>",
        "",
    ),
    "empty article": (
        "<div class=ad>Buy, now, please!</div><article><h1></h1></article>",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}
FUZZ_TAGS = "a article div form h1 h2 li main p section td".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in FUZZ_TAGS for slash in ("", "/")),
    *("<h2>3 comments</h2>", "<b class=share>", "<section id=related>"),
    *("<div class=ad>", "<header>", "<br>", "<![", "<!--", "<", "&#", "One, two.", "x"),
]


@pytest.fixture(scope="module")
def extracted(spark):
    records = [(name, page) for name, (page, _) in PAGES.items()] * 2
    pages_df = add_conflicting_columns(
        create_df(spark, "name string, html string", records)
    )
    return rows(pages_df.select("name", extract_main_text(pages_df.html)))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_full_article_without_boilerplate(extracted, name):
    assert [text for page_name, text in extracted if page_name == name] == [
        PAGES[name][1]
    ] * 2


@pytest.mark.parametrize("markup", MARKUP_STYLES)
def test_extracts_article_from_random_layouts(spark, markup):
    random_pages = (RandomPage(markup, seed) for seed in range(200))
    records = [(page.html, "\n".join(page.blocks)) for page in random_pages]
    pages_df = create_df(spark, "html string, article string", records)
    assert pages_df.filter(
        extract_main_text(pages_df.html) == pages_df.article
    ).count() >= 0.97 * len(records)


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_block_selection_matches_reference_scoring(spark, threshold):
    rng = random.Random(0)

    def make_sentence() -> str:
        clauses = (
            prose(rng.randint(1, 9), rng.random()) for _ in range(rng.randint(1, 4))
        )
        return ", ".join(clauses) + "."

    def score(blocks: list[tuple[str, str]]) -> float:
        stats_by_path = defaultdict(list)
        for tag, text in blocks:
            stats_by_path[tag].append((len(text), text.count(",") + 1.5))
        totals = [
            (*map(sum, zip(*stats)), len(stats)) for stats in stats_by_path.values()
        ]
        ratios = [
            (length, punct, length / count, punct / count)
            for length, punct, count in totals
        ]
        return math.prod(map(max, zip(*ratios))) ** 0.25

    def make_page_and_article() -> tuple[str, str]:
        tag_lists = (
            rng.choices(["p", "li", "h3", "pre"], k=rng.randrange(8)) for _ in range(5)
        )
        divs = [[(tag, make_sentence()) for tag in [*tags, "p"]] for tags in tag_lists]
        rendered = (
            "".join(f"<{tag}>{text}</{tag}>" for tag, text in div) for div in divs
        )
        selected = (
            div for div in divs if score(div) >= threshold * max(map(score, divs))
        )
        page = "".join(
            f"<div class=box{i}>{content}</div>" for i, content in enumerate(rendered)
        )
        return page, "\n".join(text for div in selected for _, text in div)

    pages_df = create_df(
        spark,
        "html string, article string",
        [make_page_and_article() for _ in range(300)],
    )
    assert (
        rows(
            pages_df.filter(
                extract_main_text(pages_df.html, threshold) != pages_df.article
            )
        )
        == []
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_whitespace_normalized_blocks(page):
    text = extraction._extract_article(page, threshold=0.75)
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_empty_input_returns_no_rows(spark):
    pages_df = create_df(spark, "html string", [])
    assert rows(pages_df.select(extract_main_text(pages_df.html))) == []


def test_sample_page_text_matches_article_element(spark):
    def extract_article_text(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    pages = rows(queries.read_table(spark, get_sample_dir("sf0.01"), "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows(queries.page_texts(spark, get_sample_dir("sf0.01"))) == expected
