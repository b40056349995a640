"""User-by-product repeat-purchase features.

Inputs are the cleaned tables of :mod:`basketwise.sources.clean`: distinct
orders (all eval_set values, since the target order counts in the recency
window and in the totals) and distinct prior lines.  Each feature is also
available on its own, for inspection and tests; ``build_uxp`` computes all
of them in one fused plan.

Definitions (per user u, product p):

* uxp_total_bought   -- u's orders holding p.
* first_order_number -- smallest order_number of those orders.
* times_last5        -- those orders with order_number_back <= 5, where
  order_number_back = u's largest order_number - order_number + 1 (the target
  order is 1, so the window holds the target and four prior orders); null
  when none.  times_last5_ratio = times_last5 / 5, always over 5.
* total_orders       -- u's largest order_number, target included.
* order_size_avg     -- mean line count over all of u's orders, the target
  and empty orders counting 0.
* one_shot_ratio_product -- share of p's buyers with uxp_total_bought = 1,
  null when there is none.
* reorder_ratio, mean_add_to_cart_order -- means over all of p's lines,
  including lines of unknown orders, nulls skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.operators.skew import join_spread
from basketwise.sources.layout import dealt
from basketwise.sources.sinks import materialize, write_clustered

# Length of the recency window, in orders counted back from the target.
RECENT_ORDERS = 5

# Up to so many products their four numbers are sent to every executor (about 60 bytes each).
SMALL_CATALOGUE = 4_000_000

UXP_COLUMNS = (
    "user_id",
    "product_id",
    "uxp_total_bought",
    "one_shot_ratio_product",
    "times_last5",
    "times_last5_ratio",
    "total_orders",
    "first_order_number",
    "reorder_ratio",
    "mean_add_to_cart_order",
    "order_size_avg",
)

# Product-wide columns: the same value on every row of a product.
PRODUCT_COLUMNS = ("one_shot_ratio_product", "reorder_ratio", "mean_add_to_cart_order")

# Features that are null when absent and are filled with 0 before modelling.
FILLED_FEATURES = ("one_shot_ratio_product", "times_last5", "times_last5_ratio")


def order_number_back(orders: DataFrame) -> DataFrame:
    """Each order numbered backwards from its user's latest order (which gets 1)."""
    latest = F.max("order_number").over(Window.partitionBy("user_id"))
    return orders.select(
        "order_id",
        "user_id",
        "order_number",
        (latest - F.col("order_number") + 1).cast("int").alias("order_number_back"),
    )


def user_order_totals(orders: DataFrame) -> DataFrame:
    """Per user: largest order_number (target included) and distinct orders."""
    return orders.groupBy("user_id").agg(
        F.max("order_number").cast("int").alias("total_orders"),
        F.count_distinct("order_id").alias("n_orders"),
    )


def order_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct products per order, 0 for orders without lines.

    Both inputs are clustered by order_id, so the per-order count and the join
    run inside the partitions they arrive in.
    """
    counts = lines.groupBy("order_id").agg(F.count("product_id").alias("order_size"))
    return orders.select("order_id", "user_id").join(counts, "order_id", "left").select(
        "order_id", "user_id", F.coalesce("order_size", F.lit(0)).cast("long").alias("order_size")
    )


def user_basket_size(sizes: DataFrame) -> DataFrame:
    """Mean order size per user over all the user's orders."""
    return sizes.groupBy("user_id").agg(F.avg("order_size").alias("order_size_avg"))


def product_rates(lines: DataFrame) -> DataFrame:
    """Per product: mean reordered flag and mean cart position over its lines.

    Partial aggregation collapses each task's lines to one row per product
    before the shuffle, so a product carrying a large share of all lines does
    not create a hot partition.
    """
    return lines.groupBy("product_id").agg(
        F.avg("reordered").alias("reorder_ratio"),
        F.avg("add_to_cart_order").alias("mean_add_to_cart_order"),
    )


def known_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of known orders with user_id and order_number."""
    return lines.join(orders.select("order_id", "user_id", "order_number"), "order_id")


def pair_stats(known: DataFrame, totals: DataFrame) -> DataFrame:
    """One fused aggregation per (user, product).

    ``totals`` carries per-user columns (total_orders, and optionally
    order_size_avg) that are functionally dependent on user_id; they ride
    through the aggregation with ``max`` so no second join is needed.  The
    join to ``totals`` is on user_id, so the pair aggregation reuses that
    partitioning instead of shuffling the lines again.
    """
    extra = [c for c in totals.columns if c not in ("user_id", "total_orders", "n_orders")]
    back = F.col("total_orders") - F.col("order_number") + 1
    recent = F.count_if(back <= RECENT_ORDERS)
    return (
        known.join(totals, "user_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("uxp_total_bought"),
            F.nullif(recent, F.lit(0)).alias("times_last5"),
            F.max("total_orders").alias("total_orders"),
            F.min("order_number").cast("int").alias("first_order_number"),
            *[F.max(c).alias(c) for c in extra],
        )
        .withColumn("times_last5_ratio", F.col("times_last5") / F.lit(float(RECENT_ORDERS)))
    )


def pair_purchase_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders of each user holding each product (lines of unknown orders excluded)."""
    return (
        known_lines(orders, lines)
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("uxp_total_bought"))
    )


def recent_purchase_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Purchases inside each user's recency window; pairs outside it give no row."""
    totals = orders.groupBy("user_id").agg(F.max("order_number").alias("_latest"))
    recent_orders = (
        orders.join(totals, "user_id")
        .filter(F.col("_latest") - F.col("order_number") + 1 <= RECENT_ORDERS)
        .select("order_id", "user_id")
    )
    return (
        lines.join(recent_orders, "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("times_last5"))
        .withColumn("times_last5_ratio", F.col("times_last5") / F.lit(float(RECENT_ORDERS)))
    )


def first_purchase_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Smallest order_number in which each user bought each product."""
    return (
        known_lines(orders, lines)
        .groupBy("user_id", "product_id")
        .agg(F.min("order_number").cast("int").alias("first_order_number"))
    )


def product_one_shot(pairs: DataFrame) -> DataFrame:
    """Per product: buyers, one-time buyers and their share (null when no one-time buyer)."""
    one_shot = F.count_if(F.col("uxp_total_bought") == 1)
    return (
        pairs.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("buyers"), one_shot.alias("one_shot_buyers"))
        .withColumn(
            "one_shot_ratio_product",
            F.when(
                F.col("one_shot_buyers") > 0, F.col("one_shot_buyers") / F.col("buyers")
            ),
        )
    )


def pair_table(orders: DataFrame, lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Pair values and rate sums per (user, product), written once as parquet.

    Lines of unknown orders follow as rows without a user.  The line table is shuffled once by
    order_id and once by user_id:

    1. lines left-join orders inside their shared order_id clustering;
    2. the result is clustered by user_id and joined to per-user totals (an aggregate of the
       much smaller order table);
    3. one aggregation per (user, product) gives the pair features and the
       pair's sums of reordered flags and cart positions;
    4. a window over the same user clustering adds each user's line count.

    Lines of unknown orders are dealt by their order, so they cannot pile up in a null-key
    partition.  With ``parts`` the table is stored in so many buckets of user_id: what is later
    joined by user comes to the pairs, and the pairs stay where they are.
    """
    numbered = orders.select("order_id", "user_id", "order_number").hint("shuffle_hash")  # the lines need no sort
    pairs = _with_user_values(_pair_aggregates(lines.join(numbered, "order_id", "left"), orders, parts))
    # One written copy serves both consumers (the pair rows and the product
    # table); without it each consumer prunes columns differently and re-runs
    # its own shuffles of the line table.
    table = pairs.select("user_id", "product_id", *_PAIR_VALUES, *_RATE_SUMS)
    return write_clustered(table, "user_id", parts, "pair_table", dealt=True) if parts else materialize(table, "pair_table")


def product_values(both: DataFrame) -> DataFrame:
    """Per product of the pair table: buyers, one-time buyer share, reorder ratio, mean cart position.

    Partial aggregation keeps a product that sits in most baskets from making a hot partition.
    """
    pairs = both.filter(F.col("user_id").isNotNull())
    unknown = both.filter(F.col("user_id").isNull()).select(
        "product_id",
        F.lit(0).cast("long").alias("buyers"),
        F.lit(0).cast("long").alias("one_shot"),
        *_RATE_SUMS,
    )
    from_pairs = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("uxp_total_bought") == 1).alias("one_shot"),
        *[F.sum(c).alias(c) for c in _RATE_SUMS],
    )
    return (
        from_pairs.unionByName(unknown)
        .groupBy("product_id")
        .agg(*[F.sum(c).alias(c) for c in ("buyers", "one_shot", *_RATE_SUMS)])
        .select(
            "product_id",
            "buyers",
            F.when(F.col("one_shot") > 0, F.col("one_shot") / F.col("buyers")).alias(
                "one_shot_ratio_product"
            ),
            (F.col("reordered_sum") / F.col("reordered_n")).alias("reorder_ratio"),
            (F.col("cart_sum") / F.col("cart_n")).alias("mean_add_to_cart_order"),
        )
    )


def product_line_rates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: reorder ratio and mean cart position over all its lines.

    The same values as :func:`product_values` has, without bringing each customer's lines
    together; so ``buyers`` counts a customer once per order here.
    """
    return (
        lines.join(orders.select("order_id", "user_id").hint("shuffle_hash"), "order_id", "left")
        .groupBy("product_id")
        .agg(*_rate_sums(), F.count("user_id").alias("buyers"))
        .select(
            "product_id",
            "buyers",
            (F.col("reordered_sum") / F.col("reordered_n")).alias("reorder_ratio"),
            (F.col("cart_sum") / F.col("cart_n")).alias("mean_add_to_cart_order"),
        )
    )


def build_uxp(both: DataFrame) -> DataFrame:
    """The user-by-product feature table from the pair table, one row per pair bought in a known order.

    The product values are written first, so their size is known when the join is planned.
    """
    pairs = both.filter(F.col("user_id").isNotNull())
    products = materialize(product_values(both), "product_values")
    return join_spread(pairs, products, "product_id", "buyers", "user_id", small=SMALL_CATALOGUE).select(*UXP_COLUMNS)


def _pair_aggregates(lines: DataFrame, orders: DataFrame, parts: int | None = None) -> DataFrame:
    """One aggregation per (user, product) over lines with their user, clustered by ``owner``.

    The owner is the user, or a hash of the order where the order is unknown.
    """
    totals = orders.groupBy(F.col("user_id").alias("owner")).agg(
        F.max("order_number").cast("int").alias("total_orders"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    back = F.col("total_orders") - F.col("order_number") + 1
    recent = F.count_if(back <= RECENT_ORDERS)
    totals = dealt(totals, "owner", parts) if parts else totals
    owned = lines.withColumn("owner", F.coalesce("user_id", F.xxhash64("order_id"))).drop("order_id")
    return (
        dealt(owned, "owner", parts)
        .join(totals.hint("shuffle_hash"), "owner", "left")
        .groupBy("owner", "user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("uxp_total_bought"),
            F.nullif(recent, F.lit(0)).alias("times_last5"),
            F.max("total_orders").alias("total_orders"),
            F.min("order_number").cast("int").alias("first_order_number"),
            F.max("n_orders").alias("n_orders"),
            *_rate_sums(),
        )
    )


def _with_user_values(pairs: DataFrame) -> DataFrame:
    """Adds the recency share and the user's mean basket size (a window on the user clustering)."""
    user_lines = F.sum("uxp_total_bought").over(Window.partitionBy("owner", "user_id"))
    return pairs.withColumn(
        "times_last5_ratio", F.col("times_last5") / F.lit(float(RECENT_ORDERS))
    ).withColumn("order_size_avg", user_lines / F.col("n_orders"))


def user_pair_features(orders: DataFrame, lines: DataFrame, parts: int | None = None) -> DataFrame:
    """The per-user and per-pair feature columns, without the product-wide ones."""
    known = lines.join(orders.select("order_id", "user_id", "order_number").hint("shuffle_hash"), "order_id")
    return _with_user_values(_pair_aggregates(known, orders, parts)).select(
        *[c for c in UXP_COLUMNS if c not in PRODUCT_COLUMNS]
    )


# Per-pair partial sums from which product-level means are assembled.
_RATE_SUMS = ("reordered_sum", "reordered_n", "cart_sum", "cart_n")
# Per-pair and per-user values of the fused aggregation.
_PAIR_VALUES = (
    "uxp_total_bought",
    "times_last5",
    "times_last5_ratio",
    "total_orders",
    "first_order_number",
    "order_size_avg",
)


def _rate_sums() -> list:
    return [
        F.sum("reordered").cast("long").alias("reordered_sum"),
        F.count("reordered").alias("reordered_n"),
        F.sum("add_to_cart_order").cast("long").alias("cart_sum"),
        F.count("add_to_cart_order").alias("cart_n"),
    ]


def fill_features(uxp: DataFrame) -> DataFrame:
    """Null one-shot share and recency counts set to 0; other nulls kept."""
    return uxp.na.fill(0, subset=list(FILLED_FEATURES))


def user_reorder_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user with prior orders: orders, lines, distinct products, reorder share, mean gap."""
    prior = orders.filter(F.col("eval_set") == "prior")
    per_order = prior.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("prior_orders"),
        F.avg("days_since_prior_order").alias("mean_days_between_orders"),
    )
    per_line = (
        lines.join(prior.select("order_id", "user_id"), "order_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("prior_lines"),
            F.count_distinct("product_id").alias("distinct_products"),
            F.avg("reordered").alias("reorder_share"),
        )
    )
    return per_order.join(per_line, "user_id", "left").select(
        "user_id",
        "prior_orders",
        F.coalesce("prior_lines", F.lit(0)).cast("long").alias("prior_lines"),
        F.coalesce("distinct_products", F.lit(0)).cast("long").alias("distinct_products"),
        "reorder_share",
        "mean_days_between_orders",
    )
