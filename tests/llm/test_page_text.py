"""Main text of small pages made up for these tests."""

import random

import pytest

from cardvault.llm.page_text import extract_main_text, main_text

PROSE = ("The committee met on Tuesday and said that the bridge will be closed for the rest of the year, as the repair of its "
         "two towers takes longer than it was planned and the money for it has not been found yet, its chair told us.")
MENU = '<nav><ul><li><a href="/">Home</a><li><a href="/news">News</a></ul></nav>'


@pytest.mark.parametrize("page, expected", [
    # An article with a title, an unclosed paragraph, short and repeated lines, references and line breaks.
    (f"<head><title>T</title><style>p{{}}</style></head><body>{MENU}<div class='ad'>Buy now</div><article><h1>The  bridge</h1>"
     f"<p><b>{PROSE}<br><p>Fish &amp; chips&nbsp;&lt;3\n\tok<br/>now</p><p>No.<p>No.</article><footer>&copy; us</footer></body>",
     f"The bridge\n{PROSE}\nFish & chips <3 ok now\nNo.\nNo."),
    # Everything else that may stand in and around an article.
    (f"<header><h1>The Daily</h1></header><main><div class='cookie-notice'>{PROSE}</div><article><header><h2>Bridge</h2></header><p>{PROSE}</p>"
     f"<aside>{PROSE}</aside><form><label>Name</label><input><textarea>x</textarea></form><script>if (a < b) '</p>'</script><p>More.</p>"
     f"<section id='siteComments'><article><p>{PROSE} I agree!</p></article></section></article><div class=sidebar><p>{PROSE}</div></main>",
     f"Bridge\n{PROSE}\nMore."),
    # No marked article: prose counts, with the heading before it; lists of links and short lines beside them don't.
    (f"<div><a href=/a>One</a> <a href=/b>Two</a></div><div>Top</div><div><a href=/a>Three</a></div><h1>Bridge</h1><div>{PROSE}</div><p>Yes.</p>"
     "<div><a href=/c>Older</a></div>", f"Bridge\n{PROSE}\nYes."),
    # Text without any stop word inside an article stays.
    (f"<article><p>{'Oure ' * 80}</p><p>x</p></article>", f"{('Oure ' * 80).strip()}\nx"),
    # An advert that is never closed doesn't swallow the article.
    ("<div class=ad>Buy<article><p>Short text</p></article>", "Short text"),
    (None, ""), ("", ""), (" \n", ""), (MENU, ""), ("plain <b>words", "plain words"), ("<!-- <p>no</p> --><p>a<!-- b --> c", "a c"),
])
def test_main_text(page, expected):
    assert main_text(page) == expected


def test_broken_markup_never_fails():
    draw = random.Random(8)
    parts = ["<", ">", "</", "<p", "<!--", "-->", "<![CDATA[", "]]>", "<!", "<?", '"', "'", "=", " class", "a", "<script>", "</script", "&#xD800;",
             "&#0;", "&am", "<li>", "</ul>", "\0", "é", "<table>", "</p>", "<article>", "</article>"]
    for _ in range(3000):
        main_text("".join(draw.choice(parts) for _ in range(draw.randrange(40)))).encode()


def test_pages_of_a_table(spark):
    long = f"<article>{'<p>word</p>' * 50_000}</article>"
    rows = [(1, None, "old"), (1, None, "old"), (2, "<p>Hello", "x"), (None, long, "y")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted((row.page_id or 0, len(row.text)) for row in extract_main_text(table).collect())
    assert found == [(0, 50_000 * 5 - 1), (1, 0), (1, 0), (2, 5)]
    assert extract_main_text(table.limit(0)).count() == 0
