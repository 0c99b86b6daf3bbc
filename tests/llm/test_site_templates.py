"""All pages and URLs in these tests are synthetic."""

import html
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm.html_blocks import extract_blocks
from stintwise.llm.queries import page_texts, read_corpus_table
from stintwise.llm.site_templates import TemplateRule, extract_main_text
from tests.llm.corpora import read_sample_rows, table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;  b\n&#233;<b>c</b><br>d<p>e", ["a & b éc d", "e"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->bare",
            ["bare"],
        ),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><form>f</form><footer>f</footer>",
            ["text"],
        ),
        (
            "<div class='cookieNotice'>c</div><div class='shadow'>text</div><div id=comments><p>r</div>",
            ["text"],
        ),
        (
            "<p>text <span class='ad'>buy</span> on<p hidden>h<p style='display: none'>h",
            ["text on"],
        ),
        (
            "<div><a href=a>Home</a> | <a href=b>News</a></div><p>see <a href=c>this</a> one",
            ["see this one"],
        ),
        (
            "<p>out</p><article><header><h1>Head</h1>by me</header><p><a href=a>link</a></article>",
            ["Head", "link"],
        ),
        (
            "<main><p>text</p><section class=comments><article>reply</article></section></main>out",
            ["text"],
        ),
        (
            "<form><h1>Head</h1><p>the long text</p><div class=menu>m</div></form>",
            ["Head", "the long text"],
        ),
        ("<p>a<![odd]> b</i></div>", ["a b"]),
        (
            '<article class="post has-comments"><p>Body one.</p><p>Body two.</p></article>',
            ["Body one.", "Body two."],
        ),
        (
            '<h1>T</h1><div class="content with-sidebar"><article><p>Body.</p></article></div>',
            ["T", "Body."],
        ),
        (
            '<article><p>A</p><section id="social-policy">B</section><p class="share-bar">C</article>',
            ["A", "B"],
        ),
        (
            '<article>The <span class="share-price">12 euro</span> price rose.</article>',
            ["The 12 euro price rose."],
        ),
        (
            "<main><p>The real body.</p><article><p>teaser</p></article></main>",
            ["The real body.", "teaser"],
        ),
        (
            "<p>The real body.</p><article><p>teaser</p></article>",
            ["The real body.", "teaser"],
        ),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_content_blocks_from_single_page(page, expected):
    assert [
        block.text for block in extract_blocks(page) if not block.is_furniture
    ] == expected


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> <! <![ <!-- &# & ; ' = 9 p a li nav svg script article x \x00".split(
                " "
            )
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_blocks("".join(parts))
    )


def test_removes_only_subtrees_repeated_within_host(spark):
    def make_plain_page(n: int) -> str:
        return f"<div id=top{n}><p>Alder Daily</p><p>Since 1901</p></div><p>Story {n}</p><div>All rights</div>"

    def make_article_page(n: int) -> str:
        return f"<article><p>Story {n}</p>{'<p>A refrain</p>' * (n % 2)}<p>Tell a friend</p></article>"

    full_text = "Alder Daily\n\nSince 1901\n\nStory 0\n\nAll rights"
    cases = [
        *(
            (f"https://alder.example/{n}", make_plain_page(n), f"Story {n}")
            for n in range(4)
        ),
        ("HTTP://me@WWW.Alder.example:80?q", make_plain_page(4), "Story 4"),
        ("https://alder.example/blank", "<div>All rights</div>", ""),
        ("https://alder.example/long", "word " * 500_000, " ".join(["word"] * 500_000)),
        *[("https://copies.example/", make_plain_page(0), full_text)] * 9,
        *(
            (
                f"https://birch.example/{n}",
                make_article_page(n),
                f"Story {n}" + "\n\nA refrain" * (n % 2),
            )
            for n in range(20)
        ),
        *(
            (
                f"https://cedar.example/{n}",
                f"<nav>{n}</nav><article>Only one</article>",
                "Only one",
            )
            for n in range(9)
        ),
        (None, make_plain_page(0), full_text),
        ("no address", make_plain_page(0), full_text),
        ("https://alder.example/null", None, ""),
    ]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    pages_df = add_conflicting_columns(
        table(spark, [*rows, rows[0], (None, None, "x")], PAGES_SCHEMA),
        "text",
        "host",
        "blocks",
    )
    actual = [(row.page_id, row.text) for row in extract_main_text(pages_df).collect()]
    expected = [*enumerate(text for _, _, text in cases), (0, "Story 0"), (None, "x")]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def extract_article_text(page: dict) -> str:
    article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", block)).split()
        for block in article.split("<p>")
    )
    return "\n\n".join(map(" ".join, filter(None, blocks)))


def test_frequency_only_extraction_matches_per_host_reference(spark, samples_dir):
    data_dir = f"{samples_dir}/sf0.1"
    rule = TemplateRule()
    pages_by_host = defaultdict(list)
    texts_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), by_markup=False
    )
    actual = dict(texts_df.select("page_id", "text").collect())
    for page in read_sample_rows(data_dir, "pages"):
        pages_by_host[urlsplit(page["url"]).hostname.removeprefix("www.")].append(
            (page["page_id"], extract_blocks(page["html"]))
        )
    for pages in pages_by_host.values():
        layouts = {
            tuple(dict.fromkeys(block.subtree for block in blocks))
            for _, blocks in pages
        }
        subtree_counts = Counter(subtree for layout in layouts for subtree in layout)
        min_shares = rule.min_share_beside_article, rule.min_share_in_article
        thresholds = [max(rule.min_pages, share * len(layouts)) for share in min_shares]
        for page_id, blocks in pages:
            content_texts = [
                block.text
                for block in blocks
                if subtree_counts[block.subtree] < thresholds[block.in_article]
            ]
            assert actual[page_id] == "\n\n".join(content_texts)


def test_frequency_only_extraction_finds_all_articles_when_host_has_enough_pages(
    spark, samples_dir
):
    pages = read_sample_rows(f"{samples_dir}/sf0.1", "pages")
    footer_host_pattern = re.compile(r"(?<=<footer>&copy; )\S+")
    single_host_rows = [
        (
            page["page_id"],
            "https://one.example",
            footer_host_pattern.sub("one.example", page["html"]),
        )
        for page in pages
    ]
    texts_df = extract_main_text(
        table(spark, single_host_rows, PAGES_SCHEMA), by_markup=False
    ).select("page_id", "text")
    assert dict(texts_df.collect()) == {
        page["page_id"]: extract_article_text(page) for page in pages
    }


def test_job_extracts_article_from_each_sample_page(spark, samples_dir):
    def build_expected_row(page: dict) -> tuple:
        return (
            page["page_id"],
            page["url"],
            extract_article_text(page),
            len(extract_article_text(page)),
        )

    # Only the largest sample has enough pages per host to detect templates.
    data_dir = f"{samples_dir}/sf0.1"
    rows = sorted(page_texts(spark, data_dir).collect())
    assert [row[:4] for row in rows] == sorted(
        map(build_expected_row, read_sample_rows(data_dir, "pages"))
    )
    assert any(row.n_template_blocks for row in rows)
