"""Detect licence texts and notices by comparing word bigrams against templates with the Dice coefficient.

A licence can span a whole document or just a few words, so candidate passages include the full text, each sentence
or line that overlaps heavily with the template vocabulary, and runs of such sentences. For bigram sets of size a and
b the coefficient is at most 2 * min(a, b) / (a + b), so a passage is only compared with templates of similar size.

The scan is a single column expression of built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    array_literal,
    literal_dataframe,
    let,
    clean_text,
    temp_column_name,
)
from tillhouse.llm.license_templates import Template, standard_templates

THRESHOLD = 0.8
# Templates are embedded in the query plan and sent to every task. Exceeding this total size raises an error.
MAX_TEMPLATE_CHARACTERS = 10_000_000

# Text that varies between copies of the same licence: URLs, copyright holders and clause numbers.
_VARIABLE_PARTS = (
    r"https?://\S+",
    r"(?:copyright|©)[ (c)©]{0,6}\d{4}.{0,200}?(?=all rights reserved|[.;] |$)",
    r"^[ \t#*/;-]{0,16}\(?\d{1,2}[.)](?= )",
)
_SENTENCE_END = r"[.!?]\s|[\r\n]"
# Maximum distance between licence-like sentences in a run: 0 (single sentence), 1 (adjacent), 3 (up to two between).
_PASSAGE_EXTENTS = (0, 1, 3)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the licences detected anywhere in ``text`` with a Dice coefficient of at least ``threshold``.

    Each passage matches only its nearest template. ``licenses`` is the sorted list of distinct matches. ``license``
    is the match with the most shared bigrams, so a full licence text outranks a notice, and ``dice`` is its
    coefficient. Ties are broken by highest coefficient, then by identifier.

    Texts with no match, including null or empty ones, get an empty list, null and 0. Rows are scanned independently,
    without deduplication. Existing columns with these three names are overwritten; all other columns are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    groups = _templates_by_size(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    vocabulary = sorted(
        {
            bigram
            for group in groups
            for template in group["templates"]
            for bigram in template["bigrams"]
        }
    )
    size_groups = array_literal(
        groups,
        "struct<size int, templates array<struct<license string, bigrams array<long>>>>",
    )

    def find_matches(sentences: Column) -> Column:
        def match_passage(span: Column) -> Column:
            passage = F.slice(
                sentences, span["first"] + 1, span["last"] - span["first"] + 1
            )
            return let(
                _bigram_set(passage),
                lambda bigrams: _nearest_template(bigrams, size_groups, threshold),
            )

        # A sentence can only match on its own if at least threshold / (2 - threshold) of its bigrams are in a template.
        spans = _candidate_passages(
            sentences, vocabulary, min(0.5, threshold / (2 - threshold))
        )
        return F.filter(
            F.transform(spans, match_passage), lambda match: match["dice"] >= threshold
        )

    def summarise_matches(matches: Column) -> Column:
        best = F.array_min(
            F.transform(
                matches, lambda match: F.struct(-match["shared"], match.alias("match"))
            )
        )["match"]
        return F.struct(
            best["license"].alias("license"),
            F.coalesce(best["dice"], F.lit(0.0)).alias("dice"),
            F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        )

    scan_col = temp_column_name()
    scanned = docs.withColumn(
        scan_col, let(let(_sentences(clean_text()), find_matches), summarise_matches)
    )
    return scanned.withColumns(
        {name: F.col(scan_col)[name] for name in ("license", "dice", "licenses")}
    ).drop(scan_col)


def _sentences(text: Column) -> Column:
    """Tokenise each sentence or line into normalised words, dropping those with no words."""
    normalised = F.regexp_replace(
        F.lower(text), f"(?m){'|'.join(_VARIABLE_PARTS)}", " "
    )
    segments = F.split(
        F.replace(normalised, F.lit("licence"), F.lit("license")), _SENTENCE_END
    )
    words = F.transform(
        segments,
        lambda segment: F.regexp_extract_all(segment, F.lit(r"[\p{L}\p{N}]+"), 0),
    )
    return F.filter(words, lambda sentence: F.size(sentence) > 0)


def _bigrams(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, prev_idx: F.xxhash64(words[prev_idx], word),
    )


def _bigram_set(sentences: Column) -> Column:
    return F.array_distinct(let(F.flatten(sentences), _bigrams))


def _templates_by_size(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Compute template bigram sets with the same expressions used for documents, and group them by size."""
    if (
        sum(len(template.text or "") for template in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    templates_df = literal_dataframe(
        spark,
        [template._asdict() for template in templates],
        "license string, text string",
    )
    by_size = defaultdict(list)
    for template in templates_df.select(
        "license", _bigram_set(_sentences(clean_text())).alias("bigrams")
    ).collect():
        by_size[len(template.bigrams)].append(template.asDict())
    return [
        {"size": size, "templates": group}
        for size, group in sorted(by_size.items())
        if size
    ]


def _candidate_passages(
    sentences: Column, vocabulary: Sequence[int], min_overlap: float
) -> Column:
    """Return the ``first`` and ``last`` sentence index of each candidate passage.

    A sentence is licence-like if the fraction of its bigrams found in ``vocabulary`` is at least ``min_overlap``.
    """

    def is_license_like(words: Column) -> Column:
        known_count = F.size(
            F.filter(_bigrams(words), lambda bigram: bigram.isin(vocabulary))
        )
        return known_count >= F.greatest(min_overlap * (F.size(words) - 1), F.lit(1))

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"))

    def find_runs(positions: Column, max_distance: int) -> Column:
        def find_boundaries(offset: int) -> Column:
            return F.filter(
                positions,
                lambda pos, i: F.ifnull(
                    F.abs(pos - F.get(positions, i + offset)) > max_distance,
                    F.lit(True),
                ),
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), make_span)

    full_span = F.array(make_span(F.lit(0), F.size(sentences) - 1))
    candidates = F.array_compact(
        F.transform(sentences, lambda words, pos: F.when(is_license_like(words), pos))
    )
    return let(
        candidates,
        lambda positions: F.concat(
            full_span,
            *(find_runs(positions, distance) for distance in _PASSAGE_EXTENTS),
        ),
    )


def _nearest_template(bigrams: Column, size_groups: Column, threshold: float) -> Column:
    """Return ``license``, ``dice`` and the ``shared`` bigram count for the best size-compatible template, or null."""
    size = F.size(bigrams)

    def score_template(template: Column) -> Column:
        def build_match(shared: Column) -> Column:
            dice = 2 * shared / (size + F.size(template["bigrams"]))
            return F.struct(
                -dice,
                template["license"].alias("license"),
                dice.alias("dice"),
                shared.alias("shared"),
            )

        return let(F.size(F.array_intersect(bigrams, template["bigrams"])), build_match)

    candidates = F.filter(
        size_groups,
        lambda group: 2 * F.least(size, group["size"]) / (size + group["size"])
        >= threshold,
    )
    return F.array_min(F.transform(F.flatten(candidates["templates"]), score_template))
