import math
import random
import re
from collections import Counter, defaultdict

from sensorloom.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_template_lines,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_words,
    words_of,
)


def remove_templates_reference(rows, config):
    """Remove template lines one at a time, as a pure-Python reference implementation."""

    def get_token_keys(line):
        tokens = [
            "<*>" if re.search("[0-9@]|://", word) else word for word in words_of(line)
        ]
        return [
            ((len(tokens), *tokens[: config.depth]), pos, t)
            for pos, t in enumerate(tokens)
        ]

    lines = [
        (row, line)
        for row in rows
        for line in (row[1] or "").split("\n")
        if words_of(line)
    ]
    support = Counter(key for _, line in lines for key in get_token_keys(line))

    def extract_template(line):
        ranked = sorted((support[key] for key in get_token_keys(line)), reverse=True)
        baseline_support = ranked[
            math.ceil(round(len(ranked) * config.similarity, 9)) - 1
        ]
        fields = [
            key[2] if 2 * support[key] > baseline_support else "<*>"
            for key in get_token_keys(line)
        ]
        return " ".join(fields if set(fields) != {"<*>"} else words_of(line))

    docs_by_template = defaultdict(set)
    for row, line in lines:
        docs_by_template[extract_template(line)].add(row)

    def should_keep(line):
        return (
            not words_of(line)
            or len(docs_by_template[extract_template(line)]) < config.min_documents
        )

    return [
        (n, text and "\n".join(filter(should_keep, text.split("\n"))))
        for n, text in rows
    ]


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(4)
    bodies = [" ".join(["It", "was", "a", *generate_words(rng, 6)]) for _ in range(8)]
    pages = [
        f"Page {n} of 90\n{body}\n\n  Last edited by {generate_words(rng, 1)[0]} on this site\r\n{n} {n}"
        for n, body in enumerate(bodies)
    ]
    docs_df = documents(spark, enumerate(pages))
    assert collect_sorted_rows(
        find_template_lines(docs_df).select("template", "documents").distinct()
    ) == [
        ("Last edited by <*> on this site", 8),
        ("Page <*> of <*>", 8),
    ]
    cleaned_df = drop_template_lines(docs_df)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped_lines"
    ) == [(n, f"{body}\n\n{n} {n}", 5, 2) for n, body in enumerate(bodies)]
    assert_extra_columns_preserved(cleaned_df)


def test_matches_reference_implementation(spark):
    rng = random.Random(5)
    tokens = ["a", "a", "a", "b", "c", "é", "7", "x@y"]
    texts = [
        "\n".join(" ".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(4))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "only here\n" * 20_000,
        " ".join(generate_words(rng, 30_000)),
    ]
    rows = [
        *enumerate(texts),
        *[(900, "a repeated row")] * 4,
        (None, "a\nkept"),
        (0, "kept too\na"),
    ]
    config = TemplateTreeConfig(depth=2, similarity=0.6, min_documents=3)
    expected = sort_rows(remove_templates_reference(rows, config))
    assert (
        collect_sorted_rows(
            drop_template_lines(documents(spark, rows), config), "doc_id", "text"
        )
        == expected
    )
    assert (None, "kept") in expected and (900, "a repeated row") in expected


def test_handles_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()
