import html
import random
import re
from itertools import combinations, product

import pytest

from tests.llm.support import get_executed_plan, generate_text
from tillhouse.llm.corpus import read_table
from tillhouse.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    train,
    with_main_text,
)
from tillhouse.llm.min_cut import source_side
from tillhouse.llm.queries import page_texts
from tillhouse.sources.literal import create_literal_df

# The pages below are synthetic test data.
FIRST, SECOND, NOISE = (f"{generate_text(40, seed)}." for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Short.</p><ul><li>one</li><li>two</li></ul><p>{SECOND}</p>"
EXPECTED = f"Headline\n{FIRST}\nShort.\none\ntwo\n{SECOND}"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">{generate_text(3, number)}</a>' for number in range(6)
    )
    + "</ul>"
)

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>Headline</h1>By me
        </header>{BODY}<footer>Filed under x</footer></article><p>Top of page</p></main><aside><p>{NOISE}</aside>""",
    "furniture inside": f"""<article><h1>Headline</h1><div class="ad-slot"><p>{NOISE}</div>{BODY}<form><p>{NOISE}</p>
        <button>Go</button></form><section id="comments">{f"<article><p>{NOISE}</article>" * 9}</section></article>""",
    "classes": f"""<div id="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div class="story">
        <h1>Headline</h1>{BODY}<span class="sponsored">Buy now</span></div><div class="sidebar"><p>{NOISE}</div>""",
    "unmarked": f"""<div>{LINKS}</div><div>Sale ends today!</div><div><h1>Headline</h1><div>{BODY}</div></div>
        <div>{LINKS}</div><div>&copy; Made Up Ltd. Terms apply.</div>""",
    "form around all": f"<form><div class=menu>{LINKS}</div><div><h1>Headline</h1>{BODY}</div><footer>Bye</form>",
    "layout classes": f"""<body class="sidebar-left"><div class="nav-open"><nav>{LINKS}</nav><article><h2>Headline</h2>
        {BODY}</article></div>""",
    "hidden": f"""<title>Tab</title><style>p {{}}</style><article><script>write("<p>x</p>")</script><h1>Headline</h1>
        <!-- <p>y</p> --><p hidden>{NOISE}</p><div style="display: none">{NOISE}</div>{BODY}""",
}


@pytest.fixture(scope="module")
def learned(spark, samples):
    return train(read_table(spark, samples("sf0.01"), "pages"), sample_pages=100)


def extract_article_text(page):
    blocks = re.split(
        r"</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_min_cut_minimizes_cost_and_breaks_ties_by_smallest_source_side():
    rng = random.Random(4)
    for _ in range(200):
        terminal_weights = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*pair, rng.randint(0, 5))
            for pair in rng.choices(list(combinations(range(7), 2)), k=10)
        ]
        costs = {
            labels: sum(
                capacity for src, dst, capacity in edges if labels[src] != labels[dst]
            )
            - sum(weight for weight, label in zip(terminal_weights, labels) if label)
            for labels in product([False, True], repeat=7)
        }
        _, _, best_labels = min(
            (cost, sum(labels), labels) for labels, cost in costs.items()
        )
        assert tuple(source_side(terminal_weights, edges)) == best_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, learned):
    assert (
        extract_main_text(LAYOUTS[layout], PRIOR_WEIGHTS)
        == extract_main_text(LAYOUTS[layout], learned)
        == EXPECTED
    )


def test_decodes_html_entities_and_normalizes_whitespace(learned):
    page = "<article><p> a&nbsp;&amp;\n <b>b</b>old<br>&#x263A; &amp;lt;<p><a href=x>link</a><pre>x\n  y</pre>"
    assert extract_main_text(page, learned) == "a & bold ☺ &lt;\nlink\nx y"


def test_extracts_sample_articles_with_and_without_semantic_markup(
    spark, samples, learned
):
    pages = {
        row.page_id: row.html
        for row in read_table(spark, samples("sf0.01"), "pages").collect()
    }
    rows = page_texts(spark, samples("sf0.01")).collect()
    assert {row.page_id: row.text for row in rows} == {
        page_id: extract_article_text(page) for page_id, page in pages.items()
    }
    assert all(row.n_chars == len(row.text) for row in rows)
    stripped_pages = {
        re.sub(r'<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page): page
        for page in pages.values()
    }
    assert sum(
        extract_main_text(stripped, learned) == extract_article_text(page)
        for stripped, page in stripped_pages.items()
    ) > 0.9 * len(stripped_pages)


def test_handles_edge_cases_and_empty_input(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (FIRST, FIRST),
        (
            f"</p></div><![odd]><p>{FIRST} &#{'9' * 5000};",
            f"{FIRST} \N{REPLACEMENT CHARACTER}",
        ),
        ("<div>" * 20_000 + FIRST, FIRST),
        (f"<p>{FIRST}" * 10_000, "\n".join([FIRST] * 10_000)),
    ]
    pages_df = create_literal_df(
        spark,
        [(None, page, 1, 2) for page, _ in cases],
        "page_id long, html string, text int, n int",
    )
    extracted_df = with_main_text(pages_df, train(pages_df))
    assert [(row.html, row.text) for row in extracted_df.collect()] == cases
    assert (
        extracted_df.columns == pages_df.columns
        and "Exchange" not in get_executed_plan(extracted_df)
    )
    assert (
        train(pages_df.limit(0)) == PRIOR_WEIGHTS
        and with_main_text(pages_df.limit(0), PRIOR_WEIGHTS).collect() == []
    )
