"""The pages here, their readers' comments included, are made up for the tests."""

import html
import re
from collections import Counter
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm import html_extraction
from funnelscope.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from funnelscope.llm.html_pages import parse_page
from funnelscope.llm.queries import extracted_page_texts
from funnelscope.llm.wrappers import (
    GROUP,
    Term,
    page_to_wrapper,
    dump_wrapper,
    generalise,
    load_wrapper,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

BODY = random_text(1, 40)


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def induce_wrapper(*sources: str) -> Term:
    page_wrappers = (page_to_wrapper(parse_page(source)[0]) for source in sources)
    return load_wrapper(dump_wrapper(reduce(generalise, page_wrappers)))


def make_unmarked_page(number: int) -> str:
    """Build a page with no semantic markup and more boilerplate than main content."""
    content = "".join(
        f"<p>{random_text(10 * number + n, 8)}</p>" for n in range(1 + number % 3)
    )
    return f"<div>{random_text(-1, 90)}</div><div>{content}<div>Printed copy</div></div><div>{BODY}</div>"


def make_story_text(number: int) -> str:
    return "\n\n".join(random_text(10 * number + n, 8) for n in range(1 + number % 3))


@pytest.mark.parametrize(
    ("one", "other", "pattern"),
    [
        ("<h1>a</h1><p>b", "<h1>a</h1><p>c", "<h1>#FIXED</><p>#TEXT</>"),
        ("<h1>a</h1><p>b", "<p>b", "(<h1>#FIXED</>)?<p>#FIXED</>"),
        ("<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>", "<ul>(<li>#TEXT</>)+</>"),
        ("<dt>a<dd>b", "<dt>a<dd>c<dt>a<dd>d", "((<dt>#FIXED</>)?(<dd>#TEXT</>)?)+"),
    ],
)
def test_mismatches_generalise_to_text_fields_optionals_and_groups(one, other, pattern):
    assert induce_wrapper(one, other).pattern() == f"<page>{pattern}</>"
    assert induce_wrapper(other, one).pattern() == f"<page>{pattern}</>"


HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<p>",
    "<h2>",
    "<li>",
    "<nav>",
    "</nav>",
    "<a>",
    "<br>",
    "x",
    "y",
    "<",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_matches_all_source_pages_and_binds_every_block(sources):
    def to_regex(term: Term) -> str:
        body_pattern = "".join(map(to_regex, term.body))
        pattern = (
            f"(?:{body_pattern})+"
            if term.kind == GROUP
            else f"<{term.key}:{body_pattern};"
        )
        return f"(?:{pattern})?" if term.is_optional else pattern

    def get_bound_blocks(term: Term) -> list[int]:
        return [
            *term.blocks,
            *(block for child in term.body for block in get_bound_blocks(child)),
        ]

    wrapper = induce_wrapper(*sources)
    for page, blocks in map(parse_page, sources):
        assert re.fullmatch(to_regex(wrapper), to_regex(page))
        assert sorted(get_bound_blocks(generalise(wrapper, page))) == list(
            range(len(blocks))
        )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>{}</p>"
        "<aside>More</aside><form>Join<input></form><footer>Tags</footer></article></main>",
        "<div id=cookieNotice>Accept</div><div class='post-body'><h1>Title</h1><p>{}"
        "<div class=ad>Buy</div></div><section id=comments><article><p>{} {}</article></section>",
        "<form><div><a href=/>Home</a> | <a href=/b>Blog</a></div>"
        "<div><h1>Title</h1><p>{}</div></form>",
        "<table><tr><td><a href=/>Home</a><td><h1>Title</h1>{}<tr><td>All rights reserved</table>",
        "<div class='page has-sidebar'><div><h1>Title</h1></div><div><p>{}</div></div><p hidden>No",
        "<article><h1>Title</h1><p>{}<button>Like</button><ul><li><a href=/n>Next story</a></ul>"
        "<article>A reader's reply</article><script>'</article>'</script><!-- <p>old -->",
    ],
)
def test_removes_boilerplate(layout):
    assert extract_page_text(layout.format(BODY, BODY, BODY)) == f"Title\n\n{BODY}"


def test_deep_nesting_does_not_leak_boilerplate_or_close_elements_early():
    nested_divs = "<div>" * 2_000 + "{}" + "</div>" * 2_000
    sidebar = f"<div class=sidebar>{nested_divs.format('Tips')}More tips</div>"
    assert (
        extract_page_text(
            sidebar + nested_divs.format(f"<nav>Home</nav><a name=top><p>{BODY}")
        )
        == BODY
    )


@pytest.mark.parametrize("depth", [1, 60, 79, 100, 3_000])
@pytest.mark.parametrize("opener", ["<div>", "<span>", "<div class=post>", "<ul><li>"])
def test_removes_links_hidden_elements_and_boilerplate_at_any_depth(opener, depth):
    boilerplate = (
        "<ul><li><a href=/n>Next story</a></ul><nav>Home</nav><form>Join</form>"
        "<aside><header><h3>More</h3></header><nav>Up</nav>Tips</aside><div class=ad>Buy</div>"
        "<noscript><p>Enable</p></noscript><div hidden><div>No</div>Nor this</div>"
    )
    content = f"<header><h1>Title</h1></header>{boilerplate}<p>{BODY}<span class=share>Share</span>"
    assert (
        extract_page_text(f"<article>{opener * depth}{content}") == f"Title\n\n{BODY}"
    )


def test_extracts_content_wrapped_in_deeply_nested_form():
    form_html = f"<form><h1>Title</h1><div class=ad>Buy</div><p>{BODY}</form>"
    assert extract_page_text("<div class=post>" * 200 + form_html) == f"Title\n\n{BODY}"


def test_aligns_pages_with_deeply_nested_mixed_tags():
    page = (
        f"<p>{BODY}</p>" + "<main><article><blockquote><ul><li><nav><div>Menu" * 2_000
    )
    assert extract_page_text(page, induce_wrapper(page, page + "<p>More")) == BODY


def test_separates_article_from_longer_comments_without_semantic_class_names():
    paragraphs = [random_text(n, 12) for n in range(3)]
    comments = "".join(
        f"<div><div>reader {n}</div><p>{random_text(n, 40)}</div>" for n in range(4)
    )
    page = f"<div class=css-1ad3f><h1>Title</h1><p>{'<p>'.join(paragraphs)}</div><div>{comments}</div>"
    assert extract_page_text(page) == "\n\n".join(["Title", *paragraphs])


def test_decodes_entities_and_normalises_whitespace():
    page = "<P title='a>b'> caf&eacute; &lt;b&gt;\n\t1 < 2&#x21;"
    page += " un<b>bro</b>ken<br>line<br> <br>next"
    assert extract_page_text(page) == "café <b> 1 < 2! unbroken line\n\nnext"
    assert extract_page_text(f"&#{'9' * 5_000};") == "\ufffd"


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_wrapper_extracts_content_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (n, f"https://Plain.example:8080/{n}", make_unmarked_page(n))
        for n in range(300)
    ]
    assert extract_page_text(make_unmarked_page(1)) != make_story_text(1)
    result = extract_main_text(pages(spark, rows)).collect()
    assert {row.page_id: row.text for row in result} == {
        n: make_story_text(n) for n in range(300)
    }

    unseen_rows = [
        (1, "http://plain.example/new", make_unmarked_page(500)),
        (2, "http://new.example", BODY),
    ]
    result = extract_main_text(
        pages(spark, unseen_rows), infer_wrappers(pages(spark, rows[:9]))
    ).collect()
    assert {row.page_id: row.text for row in result} == {
        1: make_story_text(500),
        2: BODY,
    }


def make_alphabetic_name(number: int) -> str:
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_page_with_layout(number: int, layout_id: int, n_divs: int) -> str:
    """Wrap an unmarked page and ``n_divs`` static divs (two terms each) in a per-layout container."""
    static_divs = "".join(
        f"<div class={make_alphabetic_name(n)}>{n}</div>" for n in range(n_divs)
    )
    return f"<div class={make_alphabetic_name(layout_id)}>{make_unmarked_page(number)}{static_divs}</div>"


def induce_and_check_wrappers(spark, sources: list[str]):
    """Return one host's wrappers, asserting that they count every page and extract its content."""
    pages_df = pages(
        spark, [(n, f"//varied.example/{n}", page) for n, page in enumerate(sources)]
    )
    wrappers_df = infer_wrappers(pages_df)
    assert sum(load_wrapper(row.wrapper).count for row in wrappers_df.collect()) == len(
        sources
    )
    text_by_id = {
        row.page_id: row.text
        for row in extract_main_text(pages_df, wrappers_df).collect()
    }
    assert text_by_id == {n: make_story_text(n) for n in range(len(sources))}
    return wrappers_df


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_induction_uses_every_page_of_large_multi_layout_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    wrappers_df = induce_and_check_wrappers(
        spark, [make_page_with_layout(n, n % 60, 40) for n in range(600)]
    )
    wrappers = [load_wrapper(row.wrapper) for row in wrappers_df.collect()]
    assert [container.count for wrapper in wrappers for container in wrapper.body] == [
        10
    ] * 60
    assert (
        max(wrapper.size() for wrapper in wrappers)
        < html_extraction.MAX_WRAPPER_TERMS + 100
    )

    unseen_rows = [
        (n, "//varied.example", make_page_with_layout(n, n % 60, 40))
        for n in range(600, 660)
    ]
    result_df = extract_main_text(
        pages(spark, [*unseen_rows, (0, "//new.example", BODY)]), wrappers_df
    )
    expected_texts = {n: make_story_text(n) for n in range(600, 660)}
    assert {row.page_id: row.text for row in result_df.collect()} == {
        **expected_texts,
        0: BODY,
    }


def test_infers_shared_template_from_pages_exceeding_wrapper_size_limit(spark):
    sources = [make_page_with_layout(n, 0, 1_100 + n) for n in range(9)]
    # The last two divs appear on fewer than three pages, so they are not part of the template.
    rare_suffixes = ["", "\n\n1106", "\n\n1106\n\n1107"]
    expected_texts = [
        make_story_text(n) + rare_suffixes[max(0, n - 6)] for n in range(9)
    ]
    wrapper = induce_wrapper(*sources)
    assert [extract_page_text(source, wrapper) for source in sources] == expected_texts
    pages_df = pages(
        spark, [(n, "//large.example", page) for n, page in enumerate(sources)]
    )
    assert [
        row.text for row in sorted(extract_main_text(pages_df).collect())
    ] == expected_texts


def test_infers_shared_template_despite_page_specific_elements(spark):
    def make_links(number: int) -> str:
        names = map(make_alphabetic_name, range(100 * number + 100, 100 * number + 110))
        return "".join(
            f"<div class={name}><a href=/>{name}</a></div>" for name in names
        )

    induce_and_check_wrappers(
        spark, [make_unmarked_page(n) + make_links(n) for n in range(300)]
    )


def test_boilerplate_does_not_increase_wrapper_size(spark):
    menus = [f"<nav>{make_page_with_layout(n, n, 1_100)}</nav>" for n in range(9)]
    wrappers_df = induce_and_check_wrappers(
        spark, [menu + make_unmarked_page(n) for n, menu in enumerate(menus)]
    )
    assert [load_wrapper(row.wrapper).size() < 20 for row in wrappers_df.collect()] == [
        True
    ]


def make_article(number: int, extra_html: str = "") -> tuple[str, str]:
    """Return an article's HTML, ending in ``extra_html``, and its text excluding ``extra_html``."""
    paragraphs = [random_text(10 * number + n, 12) for n in range(1 + number % 3)]
    markup = f"<article><h1>Title {number}</h1><p>{'<p>'.join(paragraphs)}</p>{extra_html}</article>"
    return markup, "\n\n".join([f"Title {number}", *paragraphs])


def test_keeps_text_list_where_other_pages_have_link_lists():
    links = "<ul><li><a href=/a>An older story</a><li><a href=/b>A newer story</a></ul>"
    recipe_page, text = make_article(0, "<ul><li>two eggs<li>flour</ul>")
    wrapper = induce_wrapper(
        recipe_page, *(make_article(3 * n, links)[0] for n in range(1, 6))
    )
    assert extract_page_text(recipe_page, wrapper) == f"{text}\n\ntwo eggs\n\nflour"
    assert extract_page_text(make_article(3, links)[0], wrapper) == make_article(3)[1]


@pytest.mark.parametrize(
    ("markup", "kept"),
    [
        (
            "<section id=discussion><h2>Discussion</h2><p>It is.</section>",
            "Discussion|It is.",
        ),
        ("<section id=binary-search><p>Halve it.</section>", "Halve it."),
        ("<section id=social-history><p>Long ago.</section>", "Long ago."),
        (
            "<section id=discussion><h2>Talk</h2><div><p>A reader's view</div></section>",
            "",
        ),
        ("<section id=reader-comments><p>A reader's view</section>", ""),
        (
            "<p>With <span class=search-term>x</span> and <a class=related>y</a>.",
            "With x and y.",
        ),
        ("<p>Look up <span class=search-term>cats</span>", "Look up cats"),
        (
            "<p>One. <span class=ad>Buy</span> Two. <a class=share>Share</a> ",
            "One. Two.",
        ),
        (
            "<header><hgroup><h2>Part</h2></hgroup><p>A lead.<nav>Up</nav></header>",
            "Part|A lead.",
        ),
    ],
)
def test_class_and_id_heuristics_preserve_content_sections_and_inline_text(
    markup, kept
):
    page, text = make_article(1, markup)
    assert extract_page_text(page) == "\n\n".join(
        filter(None, [text, *kept.split("|")])
    )


@pytest.mark.parametrize("crawls", [2, 20])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_recrawls_of_same_page_are_not_treated_as_template(crawls, tag):
    layout = (
        f"<{tag}><h1>Title</h1><div>{BODY}</div><div>Viewed {{}} times</div></{tag}>"
    )
    sources = [layout.format(number) for number in range(crawls)]
    assert (
        extract_page_text(sources[0], induce_wrapper(*sources))
        == f"Title\n\n{BODY}\n\nViewed 0 times"
    )


@pytest.mark.parametrize("max_terms", [2_000, 3])
def test_extracted_text_does_not_depend_on_page_or_wrapper_size(
    spark, monkeypatch, max_terms
):
    monkeypatch.setattr(html_extraction, "MAX_WRAPPER_TERMS", max_terms)
    notice = "<p>Subscribe to our newsletter today.</p><h2>Notes</h2>"
    cases = []
    for number in range(50):
        link_div = (
            f"<div class={make_alphabetic_name(number)}><a href=/>More</a></div>"
            * (number % 2)
        )
        page, text = make_article(number, notice + link_div)
        cases.append((number, "//news.example", page, f"{text}\n\nNotes"))
    trailing_html = (
        "<div class=x>Chorus</div>" * 2
        + "<ul><li>Item<li><a href=/>A long link</a></ul>"
    )
    for n_lines in (900, 1_100):
        lines = [f"Verse {number}" for number in range(n_lines)]
        text = "\n\n".join([*lines, "Chorus", "Chorus", "Item"])
        page = "<p>".join(["<article>", *lines]) + trailing_html
        cases.append((n_lines, f"//{n_lines}.example", page, text))
    result = extract_main_text(pages(spark, [case[:3] for case in cases])).collect()
    assert sorted(map(tuple, result)) == cases
    assert "Subscribe" in extract_page_text(cases[0][2])


def test_extracts_articles_from_sample_data(spark, data_root):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (p["page_id"], p["url"], extract_article_text(p["html"]))
        for p in read_sample_rows(data_root, "pages")
    ]
    result = extracted_page_texts(spark, data_root / "sf0.01").collect()
    assert sorted(result) == sorted((*row, len(row[2])) for row in expected)


def test_handles_edge_case_rows(spark):
    paragraphs = [f"block {n}" for n in range(20_000)]
    cases = [
        (1, None, None, ""),
        (2, "no host", "", ""),
        (None, "//a.example", "<nav>only a menu</nav>", ""),
        (4, "//a.example", "<div>" * 5_000 + "deep", "deep"),
        (
            5,
            "//a.example",
            "<p>".join(["<article>", *paragraphs]),
            "\n\n".join(paragraphs),
        ),
        *[(6, "//b.example", f"<div>{BODY}</div>", BODY)] * 4,
        *(
            (7, "//c.example", f"<nav>{n}</nav><div>{BODY}</div>", BODY)
            for n in range(4)
        ),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [case[:3] for case in cases]), "text", "wrapper"
    )
    result = extract_main_text(pages_df).collect()
    assert Counter((*row[:3], row.text) for row in result) == Counter(
        cases
    ) and preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
