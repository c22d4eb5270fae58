import html
import math
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmill.llm import html_text
from matchmill.llm.html_blocks import parse_page, text_of
from matchmill.llm.html_text import (
    INWARD,
    OUTWARD,
    UNLIKELY,
    extract_main_text,
    main_text,
    score_paths,
)
from matchmill.llm.queries import run_page_text
from tests.llm.corpus import sort_rows, make_dataframe, sample
from tests.llm.pages import unmarked_page

# Synthetic page content.
ONE = "The mill stood by the river, and it ground all day. Nobody knew, or cared, who had built it."
SECOND_PARAGRAPH = "In winter the wheel froze, so the miller slept. In spring, he woke; the river had moved."
MENU = '<div><ul><li><a href="/">Home</a><li><a href="/a">About us, and more.</a></ul></div>'
BODY = f"<h1>Mill</h1><p>{ONE}<h2>Later</h2><ul><li>ice<li>mud</ul><p>{SECOND_PARAGRAPH}<p>End"
TEXT = f"Mill\n{ONE}\nLater\nice\nmud\n{SECOND_PARAGRAPH}\nEnd"
HTML_FRAGMENTS = [
    "<",
    "</",
    ">",
    "<p>",
    "<td>",
    "</p>",
    "<li>",
    "<h1>",
    "header",
    "a href",
    '="',
    "x ",
    "&",
]
EDGE_CASE_ROWS = [(1, None, None, ""), (None, "u", "", ""), *[(2, "u", BODY, TEXT)] * 2]


@pytest.mark.parametrize(
    "page",
    [
        f'{MENU}<div class="x1">Buy now!</div><div class="x2">{BODY}</div><div class="x3">© 2020, the mill.</div>',
        f'<div class="x0"><h1>Site</h1><p>News, daily.</div><div class="x2"><h2>Mill</h2>{BODY[13:]}</div>',
        f'<table><tr><td class="l">{MENU}<p>Since 1850.<td class="r">{BODY}</table>',
        f"<main><article>{BODY}</article>"
        f'<section id="comments">{f"<article><p>{ONE * 3}</article>" * 9}</section></main>',
        f'<div><article>{BODY}</article><div class="x9">{f"<p>{SECOND_PARAGRAPH * 3}" * 9}</div></div>',
        f'<article>{BODY}<div class="adBox">{ONE}</div><form><p>{SECOND_PARAGRAPH}</form>'
        f'<ul class="x"><li><a href="/">{ONE}</a></ul>',
        f'<form><header><h1>Site</h1></header><div class="page has-sidebar"><div>{BODY}</div><aside>{ONE}</aside>',
        f'<div role="main">{BODY}<p hidden>{ONE}<p style="display: none">{SECOND_PARAGRAPH}</div>'
        f'<div class="cookie-bar">{ONE * 9}</div>',
        f"<article><header><h1>Mill</h1><p>By Sam</header><section>{BODY[13:]}</section><footer>Tags</footer>",
        f'{MENU}<div class="x1"><h1>Mill</h1><div class="x2">{BODY[13:]}</div></div><div>© the mill</div>',
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f'<h1>Site</h1><div class="content-sidebar-wrap"><article><p>{ONE}<p>{SECOND_PARAGRAPH}</article></div>',
            f"{ONE}\n{SECOND_PARAGRAPH}",
        ),
        (
            f'<h1>Site</h1><div id="sidebar-wrap"><article><p>{ONE}</article><div id="sidebar">{SECOND_PARAGRAPH}</div></div>',
            ONE,
        ),
        (
            f'<main><h1>T</h1><div class="widget Blog"><p>{ONE}<p>{SECOND_PARAGRAPH}</div></main>',
            f"T\n{ONE}\n{SECOND_PARAGRAPH}",
        ),
        (
            f'<article>{BODY}<section id="related-work"><h2>Others</h2><p>Few.</section>',
            f"{TEXT}\nOthers\nFew.",
        ),
        (
            f'<article>{BODY}<h2 class="section-header">Sums</h2><table><tr class="header"><th>A',
            f"{TEXT}\nSums\nA",
        ),
        (
            f'<article>{BODY} at <span class="share-price">9.50</span> today.',
            f"{TEXT} at 9.50 today.",
        ),
        (
            f'<article>{BODY} <a class="ad" href="/">Buy!</a> here.</p><ins class="ad">{ONE}</ins>',
            f"{TEXT} here.",
        ),
        (
            f'<article>{BODY}<pre>x <span class="comment"># why</span></pre>',
            f"{TEXT}\nx # why",
        ),
        (
            f'<div>{MENU}<p>Since 1850.</div><div class="sidebar">{f"<p>{ONE * 6}" * 3}</div>',
            "\n".join([ONE * 6] * 3),
        ),
        (
            f'<div class="ad">{ONE}</div><article><h1>A</h1><p>A</article><footer>{SECOND_PARAGRAPH * 2}</footer>',
            "A\nA",
        ),
    ],
    ids=range(10),
)
def test_class_and_id_hints_weight_scores_without_hard_filtering(page, text):
    assert main_text(page) == text


def reference_block_scores(page):
    """Return each block's text and score for an `unmarked_page` by comparing every pair of DOM path tuples."""
    element_counts = Counter()
    texts = defaultdict(list)
    link_chars = Counter()
    blocks = []

    def walk(element, path):
        for child in element:
            child_path = (*path, (child.tag, child.get("class")))
            element_counts[child_path] += 1
            if child.tag in ("div", "ul"):
                walk(child, child_path)
            if text := child.text or child.findtext("a"):
                texts[child_path].append(text)
                link_chars[child_path] += len(child.findtext("a", ""))
                blocks.append((child_path, text))

    def count_records(path):
        if not path:
            return 1
        child_counts = [
            len(texts.get(path, [])),
            *(count for other, count in element_counts.items() if other[:-1] == path),
        ]
        is_record = (
            path[-1][0] in ("div", "li")
            and sum(count >= element_counts[path] for count in child_counts) > 1
        )
        return max(count_records(path[:-1]), element_counts[path] * is_record)

    def compute_ratio(path):
        punctuation = sum(map("".join(texts[path]).count, ".,")) + 1
        count = len(texts[path])
        fused_ratio = math.sqrt(
            text_chars[path] * punctuation / count / min(count_records(path), count)
        )
        return fused_ratio * UNLIKELY ** (
            (count_records(path) > 1)
            + (has_headline and path not in headline_neighbors)
        )

    def propagate_score(source, target):
        outward = [
            source[:n] for n in range(1, len(source) + 1) if source[:n] != target[:n]
        ]
        inward = [
            target[:n] for n in range(1, len(target) + 1) if source[:n] != target[:n]
        ]
        if target == headline and source in headline_neighbors:
            outward = outward[1:]
        inward_decays = [
            OUTWARD if count_records(step) > count_records(step[:-1]) else INWARD
            for step in inward
            if step[-1][0] == "div"
        ]
        return (
            compute_ratio(source)
            * math.prod(inward_decays)
            * OUTWARD ** sum(step[-1][0] == "div" for step in outward)
        )

    walk(
        ElementTree.fromstring(f"<body>{page.replace('</a>', '</a></li>')}</body>"), ()
    )
    text_chars = {
        path: sum(map(len, path_texts)) - link_chars[path]
        for path, path_texts in texts.items()
    }
    headline = next(path for path in texts if path[-1][0] == "h1")
    headline_neighbors = [
        path for path in texts if path[: len(headline) - 1] == headline[:-1]
    ]
    has_headline = (
        sum(map(text_chars.get, headline_neighbors)) > max(text_chars.values()) / 4
    )
    scores = {
        path: max(propagate_score(other, path) for other in texts)
        * (text_chars[path] > 0)
        for path in texts
    }
    return [(text, pytest.approx(scores[path])) for path, text in blocks]


def test_scores_match_reference_implementation():
    for page, _ in map(unmarked_page, range(100)):
        paths, blocks = parse_page(page)
        scores = score_paths(paths, blocks)
        assert [
            (text_of(block), scores[block[0].path]) for block in blocks if block
        ] == reference_block_scores(page)


def test_query_on_unmarked_pages_depends_on_text_ratios(spark, tmp_path, monkeypatch):
    pages, articles = zip(
        *((page, "\n".join(blocks)) for page, blocks in map(unmarked_page, range(200)))
    )
    pages = [page.replace("h1>", "h2>") for page in pages]
    pq.write_table(
        pa.table({"page_id": range(200), "url": [""] * 200, "html": pages}),
        tmp_path / "pages.parquet",
    )

    def count_correct(texts):
        return sum(
            text in (article, article.partition("\n")[2])
            for text, article in zip(texts, articles, strict=True)
        )

    assert (
        count_correct(
            row.text for row in sorted(run_page_text(spark, str(tmp_path)).collect())
        )
        > 180
    )
    monkeypatch.setattr(html_text, "_fused", lambda path, _: 10.0 * bool(path.blocks))
    assert count_correct(map(main_text, pages)) < 20


def test_text_ratios_alone_give_high_precision_and_recall():
    correct_chars = extracted_chars = expected_chars = 0
    for page, blocks in map(unmarked_page, range(300)):
        lines = main_text(page).splitlines()
        correct_chars += sum(map(len, set(lines) & set(blocks)))
        extracted_chars = extracted_chars + sum(map(len, lines))
        expected_chars = expected_chars + sum(map(len, blocks))
    assert (
        correct_chars / expected_chars > 0.99 and correct_chars / extracted_chars > 0.95
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x41; &amp;amp;\n\t x&nbsp; y </p>",
            "a&b <p> éA &amp; x y",
        ),
        (
            '<P title="a>b">in<B>line</B> <a href=x>link</a>, 1 < 2 and so on',
            "inline link, 1 < 2 and so on",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style><p>yes<!-- cut',
            "yes",
        ),
        ("<p><b>one<br><p>two</div></b><p>three<p", "one\ntwo\nthree"),
        (f"<nav>{ONE}</nav><article></article><footer>{SECOND_PARAGRAPH}</footer>", ""),
        ("bare text", "bare text"),
        ("<div>" * 20_000 + "deep &#" + "9" * 5_000 + ";", "deep �"),
    ],
    ids=range(7),
)
def test_decodes_entities_and_tolerates_malformed_html(page, text):
    assert main_text(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in main_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "cases",
    [[], [*EDGE_CASE_ROWS, (3, "u", "<p>a." * 99_999, "\na." * 99_999)]],
    ids=["no rows", "odd rows"],
)
def test_returns_text_for_every_input_row(spark, cases):
    pages = make_dataframe(
        spark,
        cases,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        text=pa.string(),
    )
    assert sort_rows(extract_main_text(pages).collect()) == sort_rows(
        (page_id, url, text.strip()) for page_id, url, _, text in cases
    )


def test_query_matches_reference_on_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in sample(medium_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(run_page_text(spark, medium_dir).collect()) == sort_rows(expected)
