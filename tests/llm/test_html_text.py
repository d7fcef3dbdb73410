"""Tests for main text extraction from synthetic pages with and without semantic markup."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelscore.llm import queries
from panelscore.llm.html_text import extract_main_text
from tests.llm.corpora import sort_rows, generate_text, collect_sorted

pytestmark = pytest.mark.together

ONE = generate_text(1, 60)
TWO = generate_text(2, 50)
CHATTER = generate_text(3, 200)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 80).split()
)

PAGES = {
    f"""<title>Site</title><header><h1>Site</h1><ul>{LINKS}</ul></header>
    <div class="cookie-notice"><p>{generate_text(5, 40)}</div><main><article>
    <header><h1><a href="/">Head <i>line</i></a></h1><p>By nobody</p></header><p>{ONE}
    <div class="adSlot">Buy now</div><h2 id="related-work">Part</h2>
    <p>See <a href="/x">this</a><span class="sponsored"> offer</span>.<ul><li>a<li>b</ul>
    <footer>Tags</footer></article><section id="comments"><article><p>{CHATTER}</p></article>
    </section><form><label>{generate_text(6, 40)}</label></form></main><aside>{CHATTER}</aside>""": (
        f"Head line\n{ONE}\nPart\nSee this.\na\nb"
    ),
    f"""<div><ul>{LINKS}</ul></div><div>Welcome, guest</div><div><h2>Title</h2><p>{ONE}</p>
    <p>Short.</p><p>{TWO}</p></div><div>All rights reserved</div>""": (
        f"Title\n{ONE}\nShort.\n{TWO}"
    ),
    f"""<form><div class="page has-sidebar"><nav>{LINKS}</nav><div><h1>Title</h1><p>{CHATTER}</p>
    </div></div></form>""": f"Title\n{CHATTER}",
    f"""<div><div>{ONE}</div><div class="ad"><div>Buy</div></div><div>Short.</div>
    <div>{TWO}</div></div>""": f"{ONE}\nShort.\n{TWO}",
    """<script>var a = "</p><p>code";</script><style>p{}</style><!-- <p>note --><![odd[ x ]]>
    <p hidden>no</p><p> A&amp;B &lt;b&gt;\n &#x1F642;&nbsp; wo<b>rd<br>next""": (
        "A&B <b> 🙂 word\nnext"
    ),
    f"<div><p>{ONE}</p><aside>Buy</aside><p>End.</p></div><div>Imprint</div>": f"{ONE}\nEnd.",
    f"<article><p>{ONE}</p><aside><h1>Also read</h1></aside></article>": ONE,
    f"<article><h1>Brief</h1><div><p>Short.</div></article><div>{CHATTER}</div>": "Brief\nShort.",
    f"<article><p>{ONE}<div><ul>{LINKS}</ul></div><p>End.</article><div>Imprint</div>": "\n".join(
        [ONE, *generate_text(4, 80).split(), "End."]
    ),
    "<header><h1>The name of the site</h1></header><footer>End</footer>": "",
    "plain text": "plain text",
    f"<nav>{ONE}</nav><footer>{TWO}": "",
    "<div>" * 5000 + "<p>line" * 30_000: "\n".join(["line"] * 30_000),
    f"&#{'9' * 5000};&#{'0' * 5000}65;": "\N{REPLACEMENT CHARACTER}A",
    "cut off" + "<a " * 50_000: "cut off",
    "cut off" + "<!--" * 50_000: "cut off",
    "": "",
    None: "",
}


def test_extracts_text_with_duplicates_nulls_and_conflicting_columns(spark):
    rows = [(page_id, "u", page) for page_id, page in enumerate(PAGES)]
    rows += [rows[0], (None, None, "plain text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.withColumns({"text": F.lit(1), "value": F.lit(2)})
    expected = [
        (page_id, url, PAGES[page], len(PAGES[page])) for page_id, url, page in rows
    ]
    assert collect_sorted(
        extract_main_text(pages, keep=("page_id", "url", "text"))
    ) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_sample_corpus_matches_reference(spark, sample):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample.folder}/pages.parquet").to_pylist()
    assert collect_sorted(queries.page_texts(spark, sample.folder)) == sort_rows(
        map(build_expected_row, pages)
    )


def test_extracts_same_text_without_article_tags(spark, sample):
    pages = queries.read_table(spark, sample.folder, "pages")
    untagged_pages = pages.withColumn(
        "html", F.regexp_replace("html", "(</?)article>", "$1div>")
    )
    assert collect_sorted(extract_main_text(untagged_pages)) == collect_sorted(
        extract_main_text(pages)
    )
