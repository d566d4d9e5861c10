"""Detect large near-duplicate clusters without all-pairs comparisons.

Let P be any set of shingles, called the pattern. If two texts are missing a and b of its shingles
and have c and d extra ones, their Jaccard similarity is at least (|P| - a - b) / (|P| + c + d).
Texts that each use at most half of the slack allowed by the threshold therefore match pairwise and
form a *clique*. Finding one takes a single comparison per text. The choice of pattern affects only
performance, not correctness.

When edge counts are not needed, a weaker condition suffices: every text that matches the text
closest to the pattern is in its connected component, regardless of how similar those texts are to
each other. They form a *star*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from seriesflow.llm.columns import ascii_lower, digest, let
from seriesflow.operators.skew import Lookup
from seriesflow.workspace import materialize

# Approximate number of texts sampled per candidate group (``crowd``). The group's pattern consists
# of the shingles found in a majority of the sample.
_PATTERN_SAMPLE_SIZE = 32

_MEMBER_COLUMNS = ("node", "copies", "name")


def find_cliques(texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each member's ``node``, ``clique`` (lowest node id) and in-clique degree (``links``).

    ``texts`` must have the columns ``node``, ``copies``, ``text`` and ``crowds``, which lists the
    candidate groups the text belongs to, each with its ``size``. Each text is compared with the
    pattern of its largest group.
    """
    return _assign_cliques(
        _compare_to_patterns(texts, width).filter(col("bound") >= threshold)
    )


def find_stars(texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Like :func:`find_cliques`, but expand cliques to stars using one extra comparison per text.

    ``links`` counts the other members of the star, which are connected to the text but are not
    necessarily direct matches.
    """
    scored_df = _compare_to_patterns(texts, width)
    meets_threshold = col("bound") >= threshold
    node_texts_df = texts.select("node", "text")
    shingles = _shingle_set(width)
    closest_df = scored_df.groupBy("name").agg(
        F.max(struct("bound", "node")).node.alias("node")
    )
    centres_df = materialize(
        closest_df.join(node_texts_df, "node").select("name", shingles.alias("centre"))
    )
    unmatched_df = scored_df.filter(~meets_threshold).join(node_texts_df, "node")
    rescored_df = materialize(
        Lookup(centres_df, ["name"])
        .join(unmatched_df)
        .withColumn("shingles", shingles)
        .withColumn("shared", size(array_intersect("shingles", "centre")))
        .selectExpr(
            *_MEMBER_COLUMNS,
            "shared / (size(shingles) + size(centre) - shared) AS bound",
        )
    )
    return _assign_cliques(scored_df.union(rescored_df).filter(meets_threshold))


def _compare_to_patterns(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's pattern ``name`` and Jaccard similarity lower ``bound``.

    The bound holds for any two texts that deviate from the pattern as much as this one does.
    """
    shingles = _shingle_set(width).alias("shingles")
    lower_bound_expr = (
        "(2 * shared - size(pattern)) / (size(pattern) + 2 * (size(shingles) - shared))"
    )
    return materialize(
        Lookup(_build_consensus_patterns(texts, shingles), ["crowd"])
        .join(
            texts.select(
                "node", "copies", array_max("crowds").crowd.alias("crowd"), shingles
            )
        )
        .withColumn("shared", size(array_intersect("shingles", "pattern")))
        .selectExpr(*_MEMBER_COLUMNS, f"{lower_bound_expr} AS bound")
    )


def _build_consensus_patterns(texts: DataFrame, shingles: Column) -> DataFrame:
    sampled_groups = F.filter(
        "crowds",
        lambda group: pmod(xxhash64("node"), group["size"]) < _PATTERN_SAMPLE_SIZE,
    )
    sample_df = texts.select("text", inline(sampled_groups)).select("crowd", shingles)
    # Append a null shingle to each sampled text so that its count gives the group's sample size.
    shingles_df = sample_df.select(
        "crowd", explode(array_append("shingles", None)).alias("shingle")
    )
    return materialize(
        shingles_df.repartition("crowd")
        .groupBy("crowd", "shingle")
        .count()
        .withColumn("voters", expr("max(count) OVER (PARTITION BY crowd)"))
        .filter("2 * count > voters")
        .groupBy("crowd")
        .agg(sort_array(collect_list("shingle")).alias("pattern"))
        .withColumn("name", digest(array_join("pattern", "\n")))
    )


def _assign_cliques(members_df: DataFrame) -> DataFrame:
    agg_exprs = F.min("node").alias("clique"), F.sum("copies").alias("total")
    clique_lookup = Lookup(
        materialize(members_df.groupBy("name").agg(*agg_exprs)), ["name"]
    )
    return clique_lookup.join(members_df).selectExpr(
        "node", "clique", "total - copies AS links"
    )


def _shingle_set(width: int) -> Column:
    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    words = regexp_extract_all(ascii_lower(col("text")), lit(r"[^\t-\r ]+"), 0)
    return array_distinct(let(words, build_shingles))
