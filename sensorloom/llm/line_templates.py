"""Line deduplication using a log template tree, in native Spark.

The tree has a fixed depth, as in Drain (He et al., ICWS 2017): lines are routed by token count and
then by their leading tokens, with obvious variables masked. Within a leaf, a token is treated as a
variable if it is much rarer at its position than the line's other tokens. This rule depends only on
counts, so unlike a sequential parser it produces the same templates regardless of line order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.frames import (
    join_document_results,
    unique_column_name,
    row_key,
    apply_bloom_filter,
    stage,
)
from sensorloom.llm.text import normalize_whitespace
from sensorloom.operators.rows import with_column_computed_once, prepare_for_skew_join

WILDCARD = "<*>"
# Matches tokens containing a digit, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for template extraction and line removal.

    The first ``depth`` tokens route a line to its leaf. A template retains at least the fraction
    ``similarity`` of the line's tokens, counting masked variables. A template is recurring if it
    appears in at least ``min_documents`` documents.
    """

    depth: int = 3
    similarity: float = 0.7
    min_documents: int = 5

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "need depth >= 1, 0 < similarity <= 1 and min_documents >= 2"
            )


def drop_template_lines(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``; add n_lines and n_dropped_lines.

    Text is split on line feeds, and retained lines are unchanged. Blank lines are always kept. A
    line containing only variables is its own template. Repeated lines within a document and
    duplicate rows count as one document. Null and empty texts are unchanged and have zero lines. A
    text becomes empty if all its lines are removed. Empty input produces an empty result.
    """
    dropped_lines = (
        find_template_lines(documents, config)
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set("number").alias("numbers"))
    )
    dropped_col = unique_column_name(documents, "dropped")
    lines_col = unique_column_name(documents, "lines")
    lines = F.col(lines_col)
    dropped_indices = F.col(dropped_col)["numbers"]
    joined = join_document_results(
        documents, stage(dropped_lines, "dropped-lines"), dropped_col, "left"
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), dropped_indices
    )
    cleaned_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    return (
        with_column_computed_once(joined, lines_col, F.split("text", "\n"))
        .withColumns(
            {
                "n_lines": F.when(F.col("text") != "", F.size(lines))
                .otherwise(0)
                .cast("long"),
                "n_dropped_lines": F.coalesce(
                    F.array_size(dropped_indices), F.lit(0)
                ).cast("long"),
                "text": F.when(dropped_indices.isNotNull(), cleaned_text).otherwise(
                    F.col("text")
                ),
            }
        )
        .drop(dropped_col, lines_col)
    )


def find_template_lines(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return lines matching recurring templates: doc_id, row_key, number, template, documents."""
    lines = stage(_find_candidate_lines(documents, config), "leaf-lines")
    templates = stage(_extract_templates(lines, config), "line-templates")
    occurrences = stage(
        lines.select("doc_id", "row_key", "number", "line_id").join(
            templates.select("line_id", "template_id"), "line_id"
        ),
        "template-uses",
    )
    recurring = (
        occurrences.groupBy("template_id")
        .agg(F.count_distinct("row_key").alias("documents"))
        .filter(F.col("documents") >= config.min_documents)
        .join(
            templates.select("template_id", "template").distinct(),
            "template_id",
            "left",
        )
    )
    return occurrences.join(prepare_for_skew_join(recurring), "template_id").select(
        "doc_id", "row_key", "number", "template", "documents"
    )


def _mask_variable_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _find_candidate_lines(
    documents: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Route lines to leaves and keep those in leaves large enough to have a recurring template.

    Leaves are identified by hash. Colliding leaves are processed together, but templates are still
    compared in full.
    """
    raw_lines = documents.select("doc_id", row_key().alias("row_key"), "text").select(
        "doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    line = F.col("line")
    num_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    prefix_tokens = _mask_variable_tokens(
        F.split(F.substring_index(line, " ", config.depth), " ")
    )
    lines = with_column_computed_once(
        raw_lines, "line", F.trim(normalize_whitespace("raw"))
    ).filter(line != "")
    routed_lines = with_column_computed_once(
        lines, "leaf", F.xxhash64(num_spaces, prefix_tokens)
    )
    leaf_counts = (
        routed_lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= config.min_documents)
    )
    frequent_leaves = stage(leaf_counts.select("leaf"), "busy-leaves")
    return (
        apply_bloom_filter(routed_lines, F.col("leaf"), frequent_leaves)
        .join(frequent_leaves, "leaf", "left_semi")
        .select(
            "doc_id",
            "row_key",
            "number",
            "leaf",
            line,
            F.unhex(F.md5(line)).alias("line_id"),
        )
    )


def _extract_templates(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return line_id, template_id and template for each distinct line.

    A token's support is the number of lines in its leaf with that token at the same position. A
    line's reference support (the ``backbone`` column) is the highest support reached by at least
    the fraction ``similarity`` of its tokens. Tokens with at most half that support are variables.
    """
    line_counts = stage(
        lines.groupBy("leaf", "line_id", "line").count(), "distinct-lines"
    )
    tokens = _mask_variable_tokens(F.split("line", " "))
    exploded = line_counts.select(
        "leaf", "line_id", "count", F.posexplode(tokens).alias("at", "token")
    )
    token_keys = exploded.select(
        "line_id", "count", "at", F.xxhash64("leaf", "at", "token").alias("cell")
    )
    token_supports = token_keys.groupBy("cell").agg(F.sum("count").alias("support"))
    line_supports = (
        token_keys.join(prepare_for_skew_join(token_supports), "cell")
        .groupBy("line_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "support")))["support"].alias(
                "supports"
            )
        )
    )
    min_fixed_tokens = F.greatest(
        F.ceil(F.round(F.size("supports") * config.similarity, 9)), F.lit(1)
    )
    reference_support = F.element_at(
        F.sort_array("supports", asc=False), min_fixed_tokens.cast("int")
    )
    template_tokens = F.zip_with(
        tokens,
        "supports",
        lambda token, support: F.when(2 * support > F.col("backbone"), token).otherwise(
            WILDCARD
        ),
    )
    parsed = with_column_computed_once(
        line_counts.join(line_supports, "line_id"), "backbone", reference_support
    )
    has_literal_tokens = F.size(F.array_remove("fields", WILDCARD)) > 0
    template = F.when(has_literal_tokens, F.array_join("fields", " ")).otherwise(
        F.col("line")
    )
    return with_column_computed_once(parsed, "fields", template_tokens).select(
        "line_id",
        F.unhex(F.md5(template)).alias("template_id"),
        template.alias("template"),
    )
