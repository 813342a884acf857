import random
import re
import textwrap
from itertools import pairwise

import pytest

from tests.llm.support import documents, get_executed_plan, generate_text, is_jvm_only
from tillhouse.llm.license_templates import (
    RIGHTS_RESERVED,
    Template,
    standard_templates,
)
from tillhouse.llm.licenses import with_licenses


def get_license_text(license_id):
    return next(
        template.text
        for template in standard_templates()
        if template.license == license_id
    )


def test_detects_full_embedded_and_rewrapped_licenses_and_notices(spark):
    comment_header = textwrap.indent(
        textwrap.fill(get_license_text("Apache-2.0"), 40), "# "
    )
    modified_mit = get_license_text("MIT").replace(
        "\nTHE SOFTWARE", "\nUse it for good, never for evil.\nTHE SOFTWARE"
    )
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2019 Made Up Ltd.\n{get_license_text('MIT')}",
            ["MIT"],
        ),
        (
            f"{generate_text(900, 1)}.\n{get_license_text('BSD-2-Clause')}\n{generate_text(900, 2)}",
            ["BSD-2-Clause"],
        ),
        (
            get_license_text("BSD-3-Clause").replace(
                "THE COPYRIGHT HOLDER OR", "MADE UP WIDGETS OR"
            ),
            ["BSD-3-Clause"],
        ),
        (f"{comment_header}\n\nimport os\n{generate_text(500, 3)}", ["Apache-2.0"]),
        (f"{generate_text(900, 4)}\n{modified_mit}", ["MIT"]),
        (get_license_text("AGPL-3.0"), ["AGPL-3.0"]),
        (
            f"{generate_text(30, 5)}. RELEASED UNDER THE MIT LICENCE. {generate_text(30, 6)}",
            ["MIT"],
        ),
        (
            "Licensed under CC BY-NC 4.0.\n© 2021 Made Up, all rights reserved",
            ["CC-BY-NC-4.0", RIGHTS_RESERVED],
        ),
        ("She lost her driving license. The rights of the author are in the book.", []),
    ]
    result_df = with_licenses(documents(spark, [text for text, _ in cases]))
    rows = result_df.orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [expected for _, expected in cases]
    assert [row.license for row in rows] == [
        next(iter(expected), None) for _, expected in cases
    ]
    # The first text contains the license's 149 bigrams plus two from its title.
    assert (rows[0].dice, rows[1].dice) == (2 * 149 / (149 + 151), 1.0) and 0.8 < rows[
        2
    ].dice < 1.0
    assert is_jvm_only(result_df) and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_filter_preserves_all_brute_force_matches(spark, threshold):
    rng = random.Random(1)
    templates = [
        Template(f"L{i:02}", generate_text(rng.randint(3, 40), i)) for i in range(30)
    ]
    texts = []
    for i in range(200):
        words = rng.choice(templates).text.split()
        texts.append(
            " ".join(
                [
                    *words[: rng.randint(2, len(words))],
                    generate_text(rng.randint(0, 6), -i),
                ]
            )
        )

    def dice_coefficient(left, right):
        left, right = (
            set(pairwise(re.findall(r"\w+", text))) for text in (left, right)
        )
        return 2 * len(left & right) / (len(left) + len(right))

    best_matches = [
        min(
            (-dice_coefficient(text, template.text), template.license)
            for template in templates
        )
        for text in texts
    ]
    expected = [
        (name, -neg_score) if -neg_score >= threshold else (None, 0.0)
        for neg_score, name in best_matches
    ]
    result_df = with_licenses(documents(spark, texts), templates, threshold).orderBy(
        "doc_id"
    )
    assert [
        tuple(row) for row in result_df.select("license", "dice").collect()
    ] == expected
    assert 20 < sum(name is not None for name, _ in expected) < 190


def test_breaks_ties_by_license_id(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "Free, for all!"),
        Template("C", ""),
        Template("D", None),
    ]
    assert with_licenses(
        documents(spark, ["free for all"]), templates
    ).first().licenses == ["A"]


def test_handles_edge_cases_and_empty_input(odd_documents, odd_rows, no_documents):
    rows = (
        with_licenses(odd_documents)
        .select("license", "dice", "licenses", "size")
        .collect()
    )
    assert [tuple(row) for row in rows] == [(None, 0.0, [], "own")] * len(odd_rows)
    assert with_licenses(no_documents, []).isEmpty()
