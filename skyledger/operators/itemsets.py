"""Exact frequent itemsets and association rules over baskets of items.

Baskets here hold a handful of items (one per encoded attribute), so many are equal.
Equal baskets are counted first; then every non-empty subset of a distinct basket is
enumerated with a bit mask and takes its count.  Thresholds are compared in exact
integer arithmetic.  Optional ``by`` columns mine each group (for example each country)
separately in the same pass.  If some baskets are too wide to enumerate, MLlib's
FP-growth finds the same itemsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_checked
from skyledger.session import checkpoint_root

# Widest basket whose subsets are enumerated (2^16 - 1 subsets).
MAX_ENUMERATED_ITEMS = 16


def _fraction(x: float) -> Fraction:
    return Fraction(str(x))


def at_least(count: Column, total: Column, threshold: float) -> Column:
    """count / total >= threshold, exactly: count * den >= num * total."""
    t = _fraction(threshold)
    return count * F.lit(t.denominator) >= total * F.lit(t.numerator)


def subsets_expr(items: str, first: str, last: str) -> Column:
    """SQL expression: the subsets of the sorted array column ``items`` whose bit masks
    run from ``first`` to ``last`` (bit i set = item i taken)."""
    return F.expr(
        f"transform(sequence({first}, {last}), "
        f"m -> filter({items}, (x, i) -> (shiftright(m, i) & 1) = 1))"
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.03,
    items: str = "items",
    by: Sequence[str] = (),
    enumerated: int = MAX_ENUMERATED_ITEMS,
) -> DataFrame:
    """Every non-empty itemset held by at least ``min_support`` of the baskets (of its
    group), with ``count``, the group's basket count ``n``, ``support`` and ``length``.

    Items that a basket repeats count once.  Baskets with no items still count in ``n``.
    Baskets of up to ``enumerated`` items are enumerated.
    """
    by = list(by)
    checkpoint_root(baskets.sparkSession)
    sorted_items = F.array_sort(F.array_distinct(F.col(items)))
    b = baskets.groupBy(*by, sorted_items.alias("_items")).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    totals = b.groupBy(*by).agg(F.sum("_n").alias("n"))
    if (b.agg(F.max(F.size("_items"))).first()[0] or 0) > enumerated:
        counts = _fpgrowth_counts(baskets.select(*by, sorted_items.alias("_items")), totals, min_support, by)
    else:
        subsets = subsets_expr("_items", "1", "shiftleft(1, size(_items)) - 1")
        exploded = b.where(F.size("_items") > 0).select(*by, "_n", F.explode(subsets).alias("itemsets"))
        counts = exploded.groupBy(*by, "itemsets").agg(F.sum("_n").alias("count"))
    if by:
        counts = join_checked(counts, totals, by)
    else:
        counts = counts.withColumn("n", F.lit(totals.first()[0] or 0).cast("long"))
    return counts.where(at_least(F.col("count"), F.col("n"), min_support)).select(
        *by,
        "itemsets",
        "count",
        "n",
        (F.col("count") / F.col("n")).alias("support"),
        F.size("itemsets").cast("int").alias("length"),
    )


def _fpgrowth_counts(b: DataFrame, totals: DataFrame, min_support: float, by: Sequence[str]) -> DataFrame:
    """Itemsets with their counts from MLlib's parallel FP-growth, among them all frequent
    ones.  Items carry their group's values, so no itemset spans two groups, and the
    least count is that of the smallest group.  It is set a little lower, because
    FP-growth rounds it; the caller applies the exact threshold."""
    from pyspark.ml.fpm import FPGrowth

    sizes = totals.agg(F.min("n"), F.sum("n")).first()
    tagged = b.select(F.transform("_items", lambda x: F.struct(*by, x.alias("_item"))).alias("_items"))
    least = max(min_support * sizes[0] / sizes[1] - 1e-9, 0.0)
    found = FPGrowth(itemsCol="_items", minSupport=least).fit(tagged).freqItemsets
    group = [F.col("items")[0][c].alias(c) for c in by]
    return found.select(*group, F.array_sort("items._item").alias("itemsets"), F.col("freq").alias("count"))


def association_rules(
    itemsets: DataFrame, min_confidence: float = 0.7, by: Sequence[str] = ()
) -> DataFrame:
    """Every rule A -> C with A and C disjoint, non-empty and together a frequent
    itemset I, and f(I) / f(A) >= ``min_confidence`` (exact).  Rules with several
    items on either side are included.  support = f(I)/N, confidence = f(I)/f(A),
    lift = f(I)·N / (f(A)·f(C)), symmetric so mirrored rules tie exactly.

    ``itemsets`` is the output of ``frequent_itemsets``; every subset of a frequent
    itemset is frequent, so both sides find their counts there.
    """
    by = list(by)
    # The itemsets feed the splits and both count lookups, and each lookup is
    # counted before it is broadcast.  They are few (the support threshold bounds
    # them), so they are written once to the shared checkpoint folder rather than
    # derived again from the baskets by every branch.
    checkpoint_root(itemsets.sparkSession)
    itemsets = itemsets.checkpoint()
    size = F.size("itemsets")
    splits = itemsets.where(size >= 2).select(
        *by,
        "itemsets",
        F.col("count").alias("_f"),
        "n",
        F.explode(F.expr("sequence(1, shiftleft(1, size(itemsets)) - 2)")).alias("_mask"),
    )
    sides = splits.select(
        *by,
        "_f",
        "n",
        F.expr("filter(itemsets, (x, i) -> (shiftright(_mask, i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(itemsets, (x, i) -> (shiftright(_mask, i) & 1) = 0)").alias("consequents"),
    )
    lookup = itemsets.select(*by, "itemsets", "count")
    with_a = join_checked(
        sides,
        lookup.withColumnRenamed("itemsets", "antecedents").withColumnRenamed("count", "_fa"),
        [*by, "antecedents"],
    )
    rules = with_a.where(at_least(F.col("_f"), F.col("_fa"), min_confidence))
    with_c = join_checked(
        rules,
        lookup.withColumnRenamed("itemsets", "consequents").withColumnRenamed("count", "_fc"),
        [*by, "consequents"],
    )
    f = F.col("_f").cast("double")
    return with_c.select(
        *by,
        "antecedents",
        "consequents",
        (f / F.col("n")).alias("support"),
        (f / F.col("_fa")).alias("confidence"),
        ((f * F.col("n").cast("double")) / (F.col("_fa").cast("double") * F.col("_fc").cast("double"))).alias(
            "lift"
        ),
    )


def readable(items: str | Column) -> Column:
    """Items sorted and joined by ', '."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.array_sort(c), ", ")
