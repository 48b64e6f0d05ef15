import html
import re

import pytest

from tests.llm.support import (
    keeps_clashing_columns,
    read,
    collect_records,
    table,
    with_conflicting_columns,
)
from tillwise.llm.extraction import extract_main_text
from tillwise.llm.queries import main_texts

FIRST_PARAGRAPH = (
    "The mill stood at the edge of the town, and it was older than any of the houses. "
    * 3
)
SECOND_PARAGRAPH = (
    "In the spring the river rose over its banks, so that the wheel could not be used. "
    * 3
)
FIRST_PARAGRAPH = FIRST_PARAGRAPH.strip()
SECOND_PARAGRAPH = SECOND_PARAGRAPH.strip()
KEYWORDS = (
    "cheap flour mill wheel bargain offer discount grain sacks wholesale delivery " * 2
)
LINKS = '<ul><li><a href="/a">Older mills</a><li><a href="/b">Newer mills</a></ul>'

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain text": ("just  some\n text", "just some text"),
    "only a menu": (LINKS, ""),
    "references and inline markup": (
        "<p> caf&eacute; <b>&amp;</b>&#x20;<i>b</i>ar&nbsp;&lt;p&gt;<br>x<br> <br>y</p>",
        "café & bar <p> x\ny",
    ),
    "endless references": (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    "what a reader never sees": (
        '<title>t</title><style>p{}</style><script>"<p>x</p>"</script><!-- <p>x --><![odd[ x ]]>'
        '<p hidden>x</p><div style="display: none"><p>x</div><p>seen<button>x</button> text',
        "seen text",
    ),
    "marked chrome": (
        f"<header><h1>Site</h1></header><nav>{FIRST_PARAGRAPH}</nav><div id='cookieNotice'>{FIRST_PARAGRAPH}</div>"
        f"<article><header><h1>Mill</h1>by us</header><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{SECOND_PARAGRAPH}</div>"
        f"<p>Yes</p><section class='comments'><article>{SECOND_PARAGRAPH}</article></section></article>"
        f"<div>{SECOND_PARAGRAPH}</div><aside>{SECOND_PARAGRAPH}</aside><form>{SECOND_PARAGRAPH}</form><footer>{SECOND_PARAGRAPH}",
        f"Mill\n{FIRST_PARAGRAPH}\nYes",
    ),
    "wrappers with misleading names": (
        f"<body class='nav-open'><form><div class='sidebar-layout'><main><p>{FIRST_PARAGRAPH}</p></main>"
        f"<div class='sidebar'>{SECOND_PARAGRAPH}</div></div></form>",
        FIRST_PARAGRAPH,
    ),
    "a short block between good ones": (
        f"<p>{FIRST_PARAGRAPH}<p>In 1820<p>{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH}\nIn 1820\n{SECOND_PARAGRAPH}",
    ),
    "short blocks beside bad ones": (
        f"<p>Welcome{LINKS}<p>Posted today<p>{FIRST_PARAGRAPH}<h2>See also</h2>{LINKS}<p>Page 1",
        FIRST_PARAGRAPH,
    ),
    "a heading before a good block": (
        f"{LINKS}<h2>The mill</h2><p>{FIRST_PARAGRAPH}",
        f"The mill\n{FIRST_PARAGRAPH}",
    ),
    "a sentence needs one good neighbour": (
        f"<p>{FIRST_PARAGRAPH}<p>It still stands.{LINKS}<p>We are hiring.{LINKS}",
        f"{FIRST_PARAGRAPH}\nIt still stands.",
    ),
    "a long block without stop words": (
        f"<p>{FIRST_PARAGRAPH}<p>{KEYWORDS}<p>{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "the same inside an article": (
        f"<article><p>{KEYWORDS}</article>",
        KEYWORDS.strip(),
    ),
    "links inside an article": (
        f"<article><p>{FIRST_PARAGRAPH}<h3>More</h3>{LINKS}</article>",
        FIRST_PARAGRAPH,
    ),
    "an unnamed box around the headline": (
        f"<div><h1>Mill</h1><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}<p>End</div><div><p>{SECOND_PARAGRAPH}</div>",
        f"Mill\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\nEnd\n{SECOND_PARAGRAPH}",
    ),
    "the same in a table, with more prose below": (
        f"<table><tr><td><h1>Site</h1><tr><td>{LINKS}<td><div><h1>Mill</h1></div><p>{FIRST_PARAGRAPH}"
        f"<tr><td><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</table>",
        f"Mill\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "an unmarked article in sibling sections": (
        f"<section><h1>Mill</h1><p>{FIRST_PARAGRAPH}</section><section><h2>Flood</h2><p>{SECOND_PARAGRAPH}</section>",
        f"Mill\n{FIRST_PARAGRAPH}\nFlood\n{SECOND_PARAGRAPH}",
    ),
    "sibling sections with a headline each": (
        f"<section><h1>Mill</h1><p>{FIRST_PARAGRAPH}</section><section><h1>Flood</h1><p>{SECOND_PARAGRAPH}</section>",
        f"Mill\n{FIRST_PARAGRAPH}\nFlood\n{SECOND_PARAGRAPH}",
    ),
    "sibling sections without stop words": (
        f"<section><h1>Mill</h1><p>{KEYWORDS}</section><section><p>{KEYWORDS}</section>",
        f"Mill\n{KEYWORDS.strip()}\n{KEYWORDS.strip()}",
    ),
    "clutter outside the headline's box": (
        f"<p>Welcome<div><h1>Mill</h1><p>{FIRST_PARAGRAPH}<p>End</div><p>{KEYWORDS}{LINKS}<p>We are hiring.",
        f"Mill\n{FIRST_PARAGRAPH}\nEnd",
    ),
    "a headline outside the article": (
        f"<h1>Mill</h1><div class='post-body'>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div>",
        f"Mill\n{FIRST_PARAGRAPH}",
    ),
    "a page that breaks off": (
        f'</div></p><p>{FIRST_PARAGRAPH}<a href="/ne',
        FIRST_PARAGRAPH,
    ),
    "very deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "very long": ("<article>" + "<p>line" * 30_000, "\n".join(["line"] * 30_000)),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list[dict]:
    rows = [(None, name, page) for name, (page, _) in CASES.items()] * 2
    pages = table(spark, rows, "page_id long, url string, html string")
    return collect_records(
        extract_main_text(with_conflicting_columns(pages, "text", "N_CHARS"))
    )


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(extracted, case):
    expected = CASES[case][1]
    actual = [(row["text"], row["n_chars"]) for row in extracted if row["url"] == case]
    assert actual == [(expected, len(expected))] * 2


def test_preserves_extra_columns_and_handles_empty_input(spark, extracted):
    assert keeps_clashing_columns(extracted)
    assert collect_records(extract_main_text(table(spark, [], "html string"))) == []


def test_query_extracts_every_article(spark, sample):
    def extract_article(page: str) -> str:
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        row["page_id"]: extract_article(row["html"]) for row in read(sample, "pages")
    }
    assert {
        row["page_id"]: row["text"]
        for row in collect_records(main_texts(spark, sample))
    } == expected
