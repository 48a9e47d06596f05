"""Product category recommendations using naive Bayes on co-purchases.

A category's score is the log of its buyer count plus its affinity to each category the customer has
bought. Affinity is smoothed pointwise mutual information: the log ratio of observed to expected
co-purchases. Only pairs with a common buyer are stored, and joins are used to count and score them, so
the catalogue can be any size and no basket has to fit in a single task.

Popular categories co-occur with nearly all others, so exhaustive scoring would cross join customers with
the whole catalogue. Instead, the most popular categories are scored first, and the candidate set is expanded
only for customers whose top results could still be outscored. The output matches exhaustive scoring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    ceil,
    col,
    desc,
    least,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from ebbflow.functions.measures import sum_integers
from ebbflow.operators.activity import CUSTOMER
from ebbflow.operators.joins import filter_by_keys, lookup_join
from ebbflow.operators.placement import estimate_num_partitions
from ebbflow.operators.ranking import get_top_n_per_group, with_rank_by
from ebbflow.sources.folders import ScratchSpace

CATEGORY = "product_category"

# Additive smoothing of a pair's observed and expected buyer counts, to suppress spurious affinities.
PRIOR_BUYERS = 10

# Baskets are split into partitions of about this many categories for the self-join.
CATEGORIES_PER_PARTITION = 256

# Initial candidate set size and its growth factor per iteration. Neither affects the results.
FIRST_CHOICE = 32
CANDIDATE_GROWTH_FACTOR = 32


def recommend_categories(
    sales: DataFrame, scratch: ScratchSpace, count: int = 3
) -> DataFrame:
    """Return the top ``count`` unpurchased categories for each customer in ``sales``."""
    bought = scratch.keep(sales.select(CUSTOMER, CATEGORY).dropna().distinct())
    sizes = bought.groupBy(CUSTOMER).agg(F.count("*").alias("size"))
    catalogue, sizes = scratch.keep_all(_rank_by_popularity(bought), sizes)
    bought = lookup_join(
        lookup_join(bought, catalogue, [CATEGORY], "inner"), sizes, [CUSTOMER], "inner"
    )
    bought = scratch.keep(
        bought.select(
            CUSTOMER,
            "rank",
            ceil(col("size") / CATEGORIES_PER_PARTITION).alias("parts"),
        )
    )
    affinities = scratch.keep(_compute_affinities(bought, scratch))
    priors = scratch.keep(
        catalogue.select("rank", _fixed_point_log(col("buyers")).alias("prior"))
    )

    num_candidates = FIRST_CHOICE
    num_categories = priors.count()
    finalized = []
    while True:
        candidate_affinities = scratch.keep(
            affinities.where(col("other") < num_candidates)
        )
        top_n = scratch.keep(
            _best_of(
                min(num_candidates, num_categories),
                bought,
                sizes,
                candidate_affinities,
                priors,
                count,
            )
        )
        if num_candidates >= num_categories:
            break
        nth_scores = top_n.where(col("position") == count).select(CUSTOMER, "score")
        bounds = lookup_join(
            _compute_score_upper_bounds(num_candidates, bought, affinities, priors),
            nth_scores,
            [CUSTOMER],
        )
        pending, num_pending = scratch.keep_counted(
            bounds.where("score IS NULL OR score < ceiling").select(CUSTOMER)
        )
        if not num_pending:
            break
        finalized.append(lookup_join(top_n, pending, [CUSTOMER], "anti"))
        bought, sizes = scratch.keep_all(
            filter_by_keys(bought, pending), filter_by_keys(sizes, pending)
        )
        num_candidates *= CANDIDATE_GROWTH_FACTOR
    recommendations = reduce(DataFrame.unionByName, finalized, top_n)
    return lookup_join(recommendations, catalogue, ["rank"], "inner").select(
        CUSTOMER, "position", CATEGORY
    )


def _best_of(
    choice: int,
    bought: DataFrame,
    sizes: DataFrame,
    affinities: DataFrame,
    priors: DataFrame,
    count: int,
) -> DataFrame:
    """Score the ``choice`` most popular categories and return each customer's top ``count`` unpurchased ones."""
    # Repartition before the join fans out the rows.
    num_partitions = estimate_num_partitions(bought, choice)
    partitioned = bought.withColumn("part", _category_partition_id()).repartition(
        num_partitions, CUSTOMER, "part"
    )
    grouped_affinities = lookup_join(
        partitioned, affinities, ["rank"], "inner"
    ).groupBy(CUSTOMER, "part", "other")
    # For a customer with n purchased categories, at least ``count`` of the top n + ``count`` are unpurchased.
    popular = sizes.selectExpr(
        CUSTOMER,
        f"explode(sequence(0L, least(size + {count}, {choice}) - 1))",
        "0L",
        "false",
    )
    candidates = (
        grouped_affinities.agg(F.sum("affinity").alias("affinity"))
        .selectExpr(CUSTOMER, "other AS rank", "affinity", "false AS owned")
        .union(popular)
        .union(bought.selectExpr(CUSTOMER, "rank", "0L", "true"))
        .repartition(num_partitions, CUSTOMER)
        .groupBy(CUSTOMER, "rank")
        .agg(F.sum("affinity").alias("affinity"), bool_or("owned").alias("owned"))
    )
    unpurchased = lookup_join(
        candidates.where("NOT owned"),
        priors.where(col("rank") < choice),
        ["rank"],
        "inner",
    )
    scored = unpurchased.selectExpr(CUSTOMER, "rank", "affinity + prior AS score")
    return get_top_n_per_group(scored, [CUSTOMER], [desc("score"), asc("rank")], count)


def _compute_score_upper_bounds(
    choice: int, bought: DataFrame, affinities: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute each customer's score upper bound (``ceiling``) for categories outside the ``choice`` most popular.

    Each purchased category contributes at most its maximum affinity to any unscored category. In addition, a
    basket's popular categories together add at most the sum of all popular categories' positive affinities to it.
    """
    is_popular = col("rank") < choice
    positive_affinities = affinities.where(
        (col("other") >= choice) & (col("affinity") > 0)
    )
    terms = priors.where(~is_popular).selectExpr(
        "rank AS other", "prior", "prior AS affinity"
    )
    terms = terms.unionByName(
        positive_affinities.where(is_popular).drop("rank"), allowMissingColumns=True
    )
    category_bounds = terms.groupBy("other").agg(
        F.max("prior").alias("prior"), F.sum("affinity").alias("score")
    )
    max_prior, max_score = category_bounds.agg(F.max("prior"), F.max("score")).first()

    gains = lookup_join(
        bought,
        positive_affinities.groupBy("rank").agg(F.max("affinity").alias("gain")),
        ["rank"],
    )
    popular_gain, tail_gain = (
        sum_integers(when(condition, col("gain")))
        for condition in (is_popular, ~is_popular)
    )
    upper_bound = least(popular_gain + max_prior, lit(max_score)) + tail_gain
    return gains.groupBy(CUSTOMER).agg(upper_bound.alias("ceiling"))


def _rank_by_popularity(bought: DataFrame) -> DataFrame:
    """Count ``buyers`` per category and assign a zero-based ``rank`` by descending count."""
    ranked = with_rank_by(bought.groupBy(CATEGORY).count(), -col("count"), [CATEGORY])
    return ranked.selectExpr(CATEGORY, "count AS buyers", "ahead AS rank")


def _compute_affinities(bought: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the ``affinity`` of each category pair (``rank``, ``other``) with at least one common buyer."""
    replicated = bought.selectExpr(
        CUSTOMER, "rank AS other", "explode(sequence(0L, parts - 1)) AS part"
    )
    co_purchases = (
        bought.withColumn("part", _category_partition_id())
        .join(replicated, [CUSTOMER, "part"])
        .where("rank != other")
    )
    pairs = scratch.keep(
        co_purchases.groupBy("rank", "other").agg(F.count("*").alias("common"))
    )

    (total,) = pairs.agg(F.sum("common")).first()
    marginals = pairs.groupBy("rank").sum("common")
    for join_key in ("rank", "other"):
        pairs = lookup_join(
            pairs, marginals.toDF(join_key, f"with_{join_key}"), [join_key], "inner"
        )
    expected = col("with_rank") / lit(total) * col("with_other")
    affinity = _fixed_point_log(
        (col("common") + PRIOR_BUYERS) / (expected + PRIOR_BUYERS)
    )
    return pairs.select("rank", "other", affinity.alias("affinity"))


def _category_partition_id() -> Column:
    return pmod(xxhash64("rank"), "parts")


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as an integer scaled by 1e6, so that sums do not depend on row order."""
    return F.round(ln(value) * 1e6).cast("long")
