import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.extraction import extract_main_text, infer_wrappers
from offerlake.llm.html_tree import TEXT_TAG, Node, parse_html
from offerlake.llm.main_text import extract_article_text
from offerlake.llm.queries import extract_page_text
from offerlake.llm.wrappers import Wrapper
from tests.llm.support import LONG_TEXT, prose, table_rows, with_clashing_columns
from tests.support import create_df, records, to_sorted_tuples


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def build_wrapper(*sources):
    wrapper = Wrapper("page")
    for source in sources:
        wrapper.absorb(Wrapper.from_json(Wrapper.of(parse_html(source)).to_json()))
    return wrapper


def token_stream(node: Node) -> str:
    inner = "".join(map(token_stream, node.children))
    return TEXT_TAG if node.text else f"<{node.key}>{inner}</{node.key}>"


def test_wrapper_generalizes_mismatches_to_slots_and_optional_or_repeated_groups():
    wrapper = build_wrapper(
        "<h1>Books</h1><dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><p>Sale<dl><dt>c<dd>d<dt>e<dd>f</dl>",
    )
    assert wrapper.pattern() == (
        "<page><h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl></page>"
    )


TOKENS = [
    "<p>x",
    "<h2>y</h2>",
    "<ul>",
    "</ul>",
    "<li>",
    "<pre></pre>",
    "<div id=k>",
    "</div>",
    "z",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TOKENS), max_size=9).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_wrapper_matches_all_source_pages(sources):
    pattern = build_wrapper(*sources).pattern().replace("#slot", TEXT_TAG)
    assert "|" not in pattern
    assert all(
        re.fullmatch(pattern, token_stream(parse_html(source))) for source in sources
    )


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<p>a &amp;amp; b&#33;  c\n d<br>e<p>f<b>g</b>", "a &amp; b! c d e\n\nfg"),
        ('<script>x="</p>"</script><!-- <p>no --><p title="a>b">1 < 2', "1 < 2"),
        ("just text", "just text"),
        ("<div>a<br>b<br> <br><br>c<p>d<br><br>e", "a b\n\nc\n\nd e"),
        ("<div></div><h1>Only a title</h1>", "Only a title"),
        ("<h1>Syntax</h1><h2>Comments</h2><p>Use #.", "Syntax\n\nComments\n\nUse #."),
        ("<nav>only a menu</nav>", ""),
        ("<p>a <span class='ad'>buy <span>it</span> now</span>b<p hidden>c", "a b"),
        ("<header><h1>Site</h1></header><p>body", "body"),
        ("<form><article class=has-comments><p>body</article></form>", "body"),
        (
            f"<article><div id=post-header><h1>T</h1>by me</div><p>{'b' * 9}",
            f"T\n\n{'b' * 9}",
        ),
        ("<form><div class=sidebar-left><h1>T</h1><p>body</div></form>", "T\n\nbody"),
        ("<h1>T</h1><div><p>one<p>two</div><div id=x>tail</div>", "T\n\none\n\ntwo"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut <a href='", "cut"),
    ],
)
def test_extracts_article_text_without_wrapper(source, expected):
    assert extract_article_text(parse_html(source), None) == expected


@pytest.mark.parametrize("digits, expected", [("9", "\ufffd"), ("0", "A")])
def test_decodes_numeric_character_references_of_any_length(digits, expected):
    assert (
        extract_article_text(parse_html(f"<p>a &#{digits * 5000}65; b"), None)
        == f"a {expected} b"
    )


@pytest.mark.parametrize(
    "unshown",
    [
        "<!-->",
        "<!--->",
        "<!-- note --!>",
        "<script src=/code/>var x = 1</script>",
        '<script src="code"/>',
        "<svg><svg></svg><svg/><text>label</text></svg>",
        "<template><template></template><p>row</p></template>",
        "<svg-icon></svg-icon>",
        "<video src=film>Cannot be played</video>",
        "<object><p>Get the plugin</p></object>",
        "<div aria-hidden=true>decoration</div>",
        "<div role=search>Search this site</div>",
        "<a class=ad href=/>Now<div>Buy this</div>or<p>Today only</p>cheap</a>",
        "<span class=promo><span>Now</span><p>Buy <span class=ad>it</span> today</span>",
        "<button><div>Like it</div></button>",
        "<cookie-banner><p>We use cookies</p></cookie-banner>",
        '<i class="icon-share"/>',
        "<span class=ad>never closed",
    ],
)
def test_removes_non_content_markup_and_preserves_surrounding_text(unshown):
    source = f"<article><p>before</p>{unshown}<p>after</p></article>"
    assert extract_article_text(parse_html(source), None) == "before\n\nafter"


def test_inline_element_enclosing_article_is_not_boilerplate():
    source = "<page-frame class=sidebar-open><h1>T</h1><p>one<p>two</p></page-frame>"
    assert extract_article_text(parse_html(source), None) == "T\n\none\n\ntwo"


MALFORMED_TOKENS = [
    *TOKENS,
    *"<a/class=ad> </a> <a> <hr> <br> <svg> </svg> <label> </label> <td> &#".split(),
]


@given(st.lists(st.sampled_from(MALFORMED_TOKENS), max_size=30).map("".join))
@settings(deadline=None, max_examples=500)
def test_trailing_markup_does_not_affect_extraction(trailing_html):
    source = f"<article><h1>Title</h1><p>{prose(50, 0)}</p></article>{trailing_html}"
    assert (
        extract_article_text(parse_html(source), build_wrapper(source))
        == f"Title\n\n{prose(50, 0)}"
    )


def test_removes_deeply_nested_inline_boilerplate():
    source = "<p>body</p>" + "<b class=ad><div>buy</div>" * 3000 + "</b>" * 3000
    assert extract_article_text(parse_html(source), build_wrapper(source)) == "body"


def test_removes_boilerplate_longer_than_article():
    filler = prose(300, 1)
    source = f"""<header><h1>Site</h1></header><div class="cookie-notice">{filler}</div>
        <main><article><header><h1>Title</h1><p>by someone</header><p>First.
        <div class="adSlot">{filler}</div><ul><li>Point</ul><form><p>Subscribe</form></article>
        <section id="comments"><article><p>{filler}</article></section></main>
        <aside>{filler}</aside><footer>{filler}</footer>"""
    assert extract_article_text(parse_html(source), None) == "Title\n\nFirst.\n\nPoint"


def test_wrapper_finds_article_without_semantic_markup(spark, any_scale):
    def build_article(page_id):
        return [
            f"Title {page_id}",
            *(prose(9, 10 * page_id + i) for i in range(page_id % 3 + 1)),
        ]

    def build_page(page_id):
        title, *body = build_article(page_id)
        return f"""<div class=q><a href=/>{prose(30, page_id)}</a></div><div class=r>{prose(99, 0)}
            </div><div class=s><h2>{title}</h2><p>{"<p>".join(body)}<div>Print me</div></div>"""

    pages_df = pages(
        spark, [(n, f"https://Site.test:80/{n}", build_page(n)) for n in range(1, 13)]
    )
    pages_df = pages_df.repartition(4)
    assert to_sorted_tuples(infer_wrappers(pages_df), "host", "n_pages") == [
        ("site.test", 12)
    ]
    expected = [
        (page_id, "\n\n".join(build_article(page_id))) for page_id in range(1, 13)
    ]
    assert to_sorted_tuples(extract_main_text(pages_df), "page_id", "text") == expected


LAYOUTS = {
    "grid": "<div class=row><div class=col-8>{title}{lead}{body}</div><div class=col-4>{aside}",
    "table": "<table><tr><td>Site<tr><td>{menu}<td>{title}{lead}{body}<td>{aside}</table>",
    "wrapped title": "<div class=a><div class=b>{title}</div><div class=c>{lead}{body}</div>{menu}",
    "title in a header": "<main><header>{title}by someone</header><div class=a>{lead}{body}",
    "lead with the title": "<div class=a>{title}{lead}</div><div class=b>{body}</div>",
    "lead apart": "<main>{title}<div class=a>{lead}</div><div class=b>{body}</div></main>{aside}",
    "sections": "{title}<section id=a>{lead}</section><section id=b>{body}</section>",
    "in a form": "<form><div class=a>{title}{lead}{body}<div>Print me</div></div></form>",
    "unnamed comments": "{title}<div class=a>{lead}{body}</div><div class=b>{comments}</div>",
    "comments inside": "<article>{title}{lead}{body}<h3>Comments ({number})</h3>{comments}",
    "teasers": "<main><article>{title}{lead}{body}</article><div class=a>{teasers}</div></main>",
    "teasers alike": "<main><article><header>{title}</header>{lead}{body}</article>{teasers}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_common_layouts(layout):
    def build_article(page_id):
        return [f"Title {page_id}", *(prose(40, 10 * page_id + i) for i in range(6))]

    def build_page(page_id):
        title, lead, *body = build_article(page_id)
        filler = [prose(60, 1000 + 10 * page_id + i) for i in range(9)]
        return LAYOUTS[layout].format(
            number=page_id,
            title=f"<h1>{title}</h1>",
            lead=f"<p>{lead}</p>",
            body="".join(f"<p>{text}</p>" for text in body),
            aside=f"<p>{filler[0]}</p>",
            menu="".join(f"<li><a href=/>{text[:30]}</a></li>" for text in filler),
            comments="".join(
                f"<div class=z><b>{text[:6]}</b><p>{text}</div>" for text in filler
            ),
            teasers="".join(
                f"<article><header>New</header><p>{text}</article>" for text in filler
            ),
        )

    sources = [build_page(page_id) for page_id in range(6)]
    assert extract_article_text(
        parse_html(sources[0]), build_wrapper(*sources)
    ) == "\n\n".join(build_article(0))


def test_duplicate_page_text_is_not_treated_as_template():
    duplicate_page = "<div class=ad>Offer {}</div><article><h1>T</h1><p>body<h2>Part</h2><ul><li>point"
    sources = [
        *map(duplicate_page.format, range(6)),
        *map("<article><h1>{0}</h1><p>{0}".format, range(4)),
    ]
    assert (
        extract_article_text(parse_html(sources[0]), build_wrapper(*sources))
        == "T\n\nbody\n\nPart\n\npoint"
    )


def test_pruned_wrapper_extracts_full_text():
    sources = [f"<article><p class={name}>{name}</p><p>{name}!" for name in "abcdef"]
    wrapper = build_wrapper(*sources)
    wrapper.prune(4)
    assert "p-a" not in wrapper.pattern()
    assert extract_article_text(parse_html(sources[0]), wrapper) == "a\n\na!"


def test_template_with_over_1000_terms_is_not_truncated(spark):
    layout = "<p>label</p>"
    for _ in range(5):
        layout = "".join(f"<div class={name}>{layout}</div>" for name in "wxyz")
    articles = [prose(60, seed) for seed in range(20)]
    sources = [
        f"<nav>{layout}</nav><article><p>{text}<p class=q>Read us daily."
        for text in articles
    ]
    pages_df = pages(
        spark,
        [(n, f"https://site.example/{n}", page) for n, page in enumerate(sources)],
    )
    assert to_sorted_tuples(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(articles)
    )


def test_wrapper_at_size_limit_learns_new_layout():
    wrapper = build_wrapper(*(f"<div><h2>{n}</h2><p>{n}" for n in range(20)))
    for seed in range(30):
        page = f"<article><p>{prose(60, seed)}<p class=q>Read us daily."
        wrapper.absorb(Wrapper.of(parse_html(page)))
        wrapper.prune(5)
    assert extract_article_text(parse_html(page), wrapper) == prose(60, seed)


def test_heading_ids_are_ignored_in_template_and_boilerplate_detection():
    topics = ["social-history", "related-work", "methods"]
    sources = [f"<article><h2 id={topic}>{topic}</h2><p>On {topic}" for topic in topics]
    wrapper = build_wrapper(*sources)
    assert wrapper.pattern() == (
        "<page><article:h2><h2>#slot</h2><p>#slot</p></article:h2></page>"
    )
    assert (
        extract_article_text(parse_html(sources[0]), wrapper)
        == "social-history\n\nOn social-history"
    )


def test_siblings_with_unique_classes_form_one_repeated_group():
    class_names = ["".join(letters) for letters in product("qwxyz", repeat=5)]
    source = "".join(f"<p class={name}>{name}" for name in class_names)
    assert build_wrapper(source).pattern() == "<page>(<p>#text</p>)+</page>"
    assert extract_article_text(parse_html(source), None) == "\n\n".join(class_names)


def test_handles_edge_case_pages(spark):
    rows = [
        (1, "http://a.test/", None),
        (2, "http://a.test/", ""),
        (3, None, "<p>no address 🙂"),
        (4, "nonsense", f"<p>{LONG_TEXT}"),
        *[(5, "http://copies.test/", "<h1>Same</h1><p>again")] * 5,
        (None, "http://a.test/", "<p>no id"),
    ]
    assert to_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text", "n_chars"
    ) == [
        (None, "no id", 5),
        (1, "", 0),
        (2, "", 0),
        (3, "no address 🙂", 12),
        (4, LONG_TEXT, len(LONG_TEXT)),
        *[(5, "Same\n\nagain", 11)] * 5,
    ]
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_expected_text(source):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in table_rows(sample, "pages")
    }
    extracted = records(extract_page_text(spark, sample))
    assert {row["page_id"]: row["text"] for row in extracted} == expected
