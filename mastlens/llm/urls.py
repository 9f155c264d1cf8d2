"""URL filtering: explicit rules, and path templates that carry labels over to the URLs that no rule covers."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    when,
)

from mastlens.llm.batches import with_struct_fields
from mastlens.operators.joins import skew_join
from mastlens.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
_COUNT_COLUMNS = ("urls", "labelled", "blocked")
# A place in a host's tree: so many levels below a node whose template is settled.
_NODE_KEY_COLUMNS = ["node", "level"]


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """How a host's tree of paths is generalised and judged."""

    # A segment with fewer URLs under its parent is a variable.
    min_support: int = 5
    # A branch whose share of blocked URLs is within so many standard errors of its siblings' merges with them.
    similar_within: float = 1.96
    # Purity is the blocked share after adding so many imagined labels of each kind.
    smoothing: float = 1.0
    # A template of at least this purity is rejected.
    min_purity: float = 0.85


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` that fits with its ``verdict``; both are null if none does.

    The host follows the first ``://`` and is lower-cased in A-Z. A null URL, or one without ``://``, has an empty
    host and path. The longest rule wins, and of equally long ones the first.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    parts = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    decisions = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return with_struct_fields(
        parts,
        coalesce(*decisions, lit(None).cast("struct<rule: string, verdict: string>")),
    )


def looks_like_junk(html: str, min_share: float = 0.1) -> Column:
    """A weak label: whether runs of three or more symbols, like ``###``, make up ``min_share`` of a page's text.

    Markup and white space don't count, and a character reference is one character. A page without text has no label.
    """
    text = regexp_replace(regexp_replace(html, _MARKUP, ""), r"&(?!amp;)#?\w+;", "_")
    text = regexp_replace(replace(text, lit("&amp;"), lit("&")), r"\s+", "")

    def share_of_symbols(visible: Column) -> Column:
        symbols = length(visible) - length(
            regexp_replace(visible, r"[#$%&*@^~|]{3,}", "")
        )
        return try_divide(symbols, length(visible))

    # As a function's argument, the text is worked out once for its three uses.
    return transform(array(text), share_of_symbols)[0] >= min_share


def _normalize_path() -> Column:
    """The ``path``, with identifiers and numbers replaced by placeholders."""
    return regexp_replace(regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}")


def _sum_counts(rows: DataFrame, by: Sequence[str], prefix: str = "") -> DataFrame:
    return rows.groupBy(*by).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _generalise_segments(segments: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Give each branch its ``step``: itself if it is frequent and not shown to behave like its siblings, else ``*``."""
    branches = _sum_counts(segments, [*_NODE_KEY_COLUMNS, "segment"])
    rows = skew_join(
        branches, _sum_counts(branches, _NODE_KEY_COLUMNS, "all_"), _NODE_KEY_COLUMNS
    )
    own = col("labelled")
    others = col("all_labelled") - col("labelled")
    pooled = try_divide("all_blocked", "all_labelled")
    gap = try_divide("blocked", own) - try_divide(
        col("all_blocked") - col("blocked"), others
    )
    error = sqrt(
        try_divide(
            pooled * (1 - pooled) * col("all_labelled"), own.cast("double") * others
        )
    )
    similar = (least(own, others) >= settings.min_support) & (
        F.abs(gap) <= settings.similar_within * error
    )
    stays = (col("urls") >= settings.min_support) & ~similar
    return rows.select(
        *_NODE_KEY_COLUMNS,
        "segment",
        when(stays, col("segment")).otherwise("*").alias("step"),
    )


def _extend_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Extend the templates under every node as far as the first level at which they part, or else to their ends.

    All levels are judged at once, as if the node's paths stayed together. Down to that level, they do.
    """
    node = unhex(md5(concat("host", "template"))).alias("node")
    segments = shapes.select(
        "number", node, *_COUNT_COLUMNS, posexplode("rest").alias("level", "segment")
    )
    steps = checkpoint(_generalise_segments(segments, settings))
    partings = (
        steps.groupBy(_NODE_KEY_COLUMNS)
        .agg((F.min("step") < F.max("step")).alias("parts"))
        .filter("parts")
    )
    settled = skew_join(
        steps,
        partings.groupBy("node").agg(F.min("level").alias("last")),
        ["node"],
        "left",
    )
    taken = skew_join(
        segments,
        settled.filter("last IS NULL OR level <= last"),
        [*_NODE_KEY_COLUMNS, "segment"],
    )
    taken = taken.groupBy("number").agg(
        expr("sort_array(collect_list((level, step))).step AS steps")
    )
    return shapes.join(taken, "number").selectExpr(
        *["number", "host", "shape", *_COUNT_COLUMNS],
        "concat_ws('/', template, steps) AS template",
        "slice(rest, size(steps) + 1, size(rest)) AS rest",
    )


def learn_templates(
    pages: DataFrame, blocked: Column, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Give every (``host``, ``shape`` of a path) its ``template`` and that template's ``purity``.

    ``blocked`` is a page's label, or null. The trees of all hosts grow together, on counts per shape, so a large host
    is never gathered in one task. Branches merged at one level pool their subtrees. Paths may be of any depth; it
    takes a pass for each fork on the way to a template, not for each segment.
    """
    counts = (
        count("*").alias("urls"),
        count(blocked).alias("labelled"),
        count_if(blocked).alias("blocked"),
    )
    shapes = pages.groupBy("host", _normalize_path().alias("shape")).agg(*counts)
    rest = "filter(split(shape, '/'), (segment, place) -> place > 0) AS rest"
    passes = [
        checkpoint(
            shapes.selectExpr(
                "monotonically_increasing_id() AS number", "*", "'' AS template", rest
            )
        )
    ]
    while (unfinished := passes[-1].filter("size(rest) > 0")).count():
        passes.append(checkpoint(_extend_templates(unfinished, settings)))
    shapes = (
        reduce(lambda some, more: some.union(more), passes)
        .filter("size(rest) = 0")
        .drop("number", "rest")
    )
    purity = (col("blocked") + settings.smoothing) / (
        col("labelled") + 2 * settings.smoothing
    )
    purities = _sum_counts(shapes, ["host", "template"]).select(
        "host", "template", purity.alias("purity")
    )
    return skew_join(shapes.drop(*_COUNT_COLUMNS), purities, ["host", "template"])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    blocked: str | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and a ``verdict``, which is ``allow`` or ``block``.

    A rule that fits decides (see ``apply_rules``). Any other URL is blocked if its template is rejected. Labels
    come from the boolean column ``blocked`` where it is given and not null, and else from the rules. A template
    without labels has purity 0.5 and is allowed.
    """
    given = col(blocked) if blocked else lit(None)
    packed = pages.select(
        struct("*").alias("page"),
        col(url).alias("url"),
        given.cast("boolean").alias("given"),
    )
    ruled = apply_rules(packed, rules)
    templates = learn_templates(
        ruled, coalesce("given", col("verdict") == BLOCK), settings
    )
    rows = skew_join(
        ruled.withColumn("shape", _normalize_path()), templates, ["host", "shape"]
    )
    verdict = coalesce(
        "verdict", when(col("purity") >= settings.min_purity, BLOCK).otherwise(ALLOW)
    )
    added = ["host", "path", "rule", "template", "purity", "verdict"]
    kept = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added
    ]
    return rows.withColumn("verdict", verdict).select(*kept, *added)
