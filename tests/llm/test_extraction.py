import html
import re

from cinelake.llm import queries
from cinelake.llm.extraction import extract_main_text
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain &lt;b&gt; &#233;&nbsp;\n text < 3": "plain <b> é text < 3",
    "<title>T</title><script>a='<p>x</p>'</script><!-- <p>c --><p>a<b>b</b> c<p>d<br>e": "ab c\nd\ne",
    "<nav>m</nav><main><article><header><h1>T</h1>by</header><p>a</p><aside>s</aside></article></main>x": "T\na",
    '<article><p>a <span class="ad-slot">buy</span>b</p><div id="comments"><article>c</article></div></article>': "a b",
    '<body class="nav-open"><div class="has-sidebar"><p title="a>b">a</p><p hidden>h</p><a href=/>Home</a></div>': "a",
    'x<article class="post tag-cookies comments-open">a</article>': "a",
    "<form><nav>m</nav><main><p>a</p><form>search</form></main></form>": "a",
    '<ul><li class="ad">x<li>a<ul><li>b</ul></ul><table><tr><td>c<td>d<tr><td>e</table></i>': "a\nb\nc\nd\ne",
    "<div>" * 50_000 + "deep": "deep",
    "a<p " + "<a b=' " * 50_000: "a",
    "&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}",
}


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            [(page_id, *page) for page_id, page in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    return [
        text
        for _, text in sorted(
            extract_main_text(pages_df).select("page_id", "text").collect()
        )
    ]


def test_extracts_text_from_varied_markup_without_host(spark):
    assert extract_texts(
        spark, [(None, markup) for markup in SINGLE_PAGE_CASES]
    ) == list(SINGLE_PAGE_CASES.values())


def test_detects_unmarked_template_by_per_host_frequency(spark):
    def make_page(seed: int) -> str:
        return f'<div class="c{seed}"><p>Welcome<p>to <b>us</b></div><div><p>{generate_text(seed, 30)} <b>us</b></p></div>'

    pages = [(f"https://A.test/{seed}", make_page(seed)) for seed in range(6)] + [
        ("https://b.test/", make_page(6))
    ]
    expected = [f"{generate_text(seed, 30)} us" for seed in range(7)]
    assert extract_texts(spark, pages) == [
        *expected[:6],
        f"Welcome\nto us\n{expected[6]}",
    ]


def test_detects_unmarked_template_with_varying_text_by_dom_structure(spark):
    def make_page(seed: int) -> str:
        offers = "".join(
            f"<li>{generate_text(100 * seed + i, 3)}" for i in range(1, seed + 2)
        )
        rare_block = f"<blockquote>{generate_text(seed + 30, 4)}</blockquote>" * (
            seed == 0
        )
        article = f"<div><h1>Title {seed}</h1><div>Lead {seed}</div><div><p>{generate_text(seed, 80)}</div></div>"
        return f"<div><ul>{offers}</ul></div>{article}{rare_block}<div>{generate_text(seed + 50, 5)}</div>"

    pages = [(f"http://a.test/{seed}", make_page(seed)) for seed in range(6)] + [
        ("http://b.test/", make_page(1))
    ]
    expected = [
        f"Title {seed}\nLead {seed}\n{generate_text(seed, 80)}" for seed in range(6)
    ]
    single_page_host_text = "\n".join(
        [
            generate_text(101, 3),
            generate_text(102, 3),
            expected[1],
            generate_text(51, 5),
        ]
    )
    assert extract_texts(spark, pages) == [
        f"{expected[0]}\n{generate_text(30, 4)}",
        *expected[1:],
        single_page_host_text,
    ]


def test_keeps_body_that_is_occasionally_shorter_than_lead(spark):
    def make_blocks(seed: int) -> list[str]:
        return [
            f"Title {seed}",
            generate_text(seed, 20),
            generate_text(seed + 20, 5 if seed < 4 else 90),
        ]

    layout = "<div><h1>{}</h1><p>{}</div><div><p>{}</div>"
    pages = [
        ("http://a.test/", layout.format(*make_blocks(seed))) for seed in range(10)
    ]
    assert extract_texts(spark, pages) == [
        "\n".join(make_blocks(seed)) for seed in range(10)
    ]


def test_removes_per_section_templates_on_large_host(spark):
    def make_page(seed: int) -> str:
        tag = ["div", "section", "blockquote", "ul", "ol"][seed % 5]
        article = f"<div><h1>Title {seed}</h1><p>{generate_text(seed, 40)}<p>{generate_text(9000 + seed % 5, 60)}</div>"
        return f"{article}<{tag}>Offer {seed}</{tag}>"

    texts = extract_texts(
        spark,
        [("http://a.test/", make_page(seed)) for seed in range(500)]
        + [("http://b.test/", make_page(0))],
    )
    assert (
        sum(
            text == f"Title {seed}\n{generate_text(seed, 40)}"
            for seed, text in enumerate(texts)
        )
        == 500
    )
    assert (
        texts[500]
        == f"Title 0\n{generate_text(0, 40)}\n{generate_text(9000, 60)}\nOffer 0"
    )


def test_near_duplicates_and_short_bodies_are_not_treated_as_section_templates(spark):
    page_blocks = [
        [
            f"Title {seed}",
            generate_text(seed, 20),
            generate_text(seed + 500, 5 if seed < 120 else 90),
        ]
        for seed in range(400)
    ]
    page_blocks += [
        ["Copied", generate_text(9000, 60), f"Version {i}"] for i in range(110)
    ]
    layout = "<div><h1>{}</h1><p>{}</div><div><p>{}</div>"
    pages = [("http://a.test/", layout.format(*blocks)) for blocks in page_blocks]
    assert extract_texts(spark, pages) == ["\n".join(blocks) for blocks in page_blocks]


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def make_page(seed: int) -> str:
        return f"<article><p>{generate_text(seed, 30)}</p>{'<p>A saying.</p>' * (seed % 2)}<p>Follow us.</p></article>"

    expected = [
        generate_text(seed, 30) + "\nA saying." * (seed % 2) for seed in range(10)
    ]
    assert (
        extract_texts(
            spark, [("http://a.test/", make_page(seed)) for seed in range(10)]
        )
        == expected
    )


def test_duplicates_and_near_duplicates_are_not_treated_as_templates(spark):
    text = generate_text(1, 60)
    pages = [
        ("http://a.test/", f'<div class="ad">{i}</div><p>{text}</p>') for i in range(6)
    ]
    pages += [
        ("http://b.test/", f"<article><p>{text}</p><p>{i}</p></article>")
        for i in range(6)
    ]
    assert extract_texts(spark, pages) == [text] * 6 + [
        f"{text}\n{i}" for i in range(6)
    ]


def test_query_returns_article_text_for_each_page(spark, medium_catalogue):
    def make_expected_row(page: dict) -> tuple:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    rows = queries.page_texts(spark, medium_catalogue).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        map(make_expected_row, read_table_rows(medium_catalogue, "pages")),
    )
    assert sum(row.template_blocks > 0 for row in rows) > len(rows) / 2


def test_handles_empty_input(spark):
    assert extract_texts(spark, []) == []
