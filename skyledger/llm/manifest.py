"""A Merkle manifest of a table: one root hash, and a short proof for each row.

Every row is a leaf.  Rows of a group form a tree, by ascending key; the groups' roots,
by ascending group, form the tree above.  In each tree every ``ARITY`` consecutive nodes
become one, whose hash is that of their hashes, until one is left.

A level is built by one equijoin of its nodes with themselves: the first node of each run
computes the indices of its siblings, gets their hashes, and emits the parent.  Nodes are
spread by tree and index, so a group that holds most rows is split like any other.  The
way back down gives each node the hashes to its left and right on every level above.

The manifest is a folder of small tables, without texts.  A delivered copy of the table is
checked by hashing its rows and folding each one with its siblings up to the root.

Results for odd input: a null group comes before all others and differs from an empty
one; null keys come first; rows with equal keys are ordered by hash, and each is checked
against any row of the copy that equals it; an empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.places import placed

#: Nodes that become one on the next level.
ARITY = 8


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*fields: Column) -> Column:
    """The hash of a row's fields, each with its length in bytes, so that no two rows run together."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _hash(*map(framed, fields))


def _text_key(value: Column) -> Column:
    """``value`` as text that keeps its order and is never null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def siblings(at: Column, n: Column, arity: int) -> Column:
    """Indices of the other nodes in the run that starts at ``at``, in a tree level of ``n`` nodes."""
    others = F.array(at.bitwiseXOR(F.lit(1))) if arity == 2 else F.transform(F.array(*map(F.lit, range(1, arity))), lambda slot: at + slot)
    return F.filter(others, lambda i: i < n)


def parents(nodes: DataFrame, arity: int) -> DataFrame:
    """The next level over ``nodes`` (tree, at, n, hash), for trees that have several nodes.

    ``children`` holds the hashes that a parent is made of."""
    nodes = nodes.where("n > 1").select("tree", "at", "n", "hash")
    first = nodes.where(F.col("at") % arity == 0)
    asked = first.withColumn("other", F.explode_outer(siblings(F.col("at"), F.col("n"), arity)))
    found = asked.join(nodes.select("tree", F.col("at").alias("other"), F.col("hash").alias("sibling")), ["tree", "other"], "left")
    other = F.when(F.col("other").isNotNull(), F.struct("other", "sibling"))
    runs = found.groupBy("tree", "at", "n", "hash").agg(F.array_sort(F.collect_list(other)).alias("others"))
    children = F.concat(F.array("hash"), F.col("others.sibling"))
    return runs.select(
        "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("n") / arity).alias("n"), F.sha2(F.array_join(children, ""), 256).alias("hash"), children.alias("children")
    )


def _build(leaves: DataFrame, folder: str, arity: int) -> int:
    """Write the levels above ``leaves``; returns the greatest number of levels above a leaf."""
    spark, height = leaves.sparkSession, 0
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        height, most = height + 1, -(-most // arity)
        parents(leaves, arity).write.parquet(f"{folder}/level-{height}")
        leaves = spark.read.parquet(f"{folder}/level-{height}")
    return height


def _with_steps(leaves: DataFrame, tops: DataFrame, folder: str, height: int, arity: int) -> DataFrame:
    """``leaves`` with ``steps``, what stands before and after their hash on each level above,
    and with the columns of ``tops``, which has a row and the further steps for each tree."""
    above = None
    for level in range(height, -1, -1):
        nodes = leaves if level == 0 else leaves.sparkSession.read.parquet(f"{folder}/level-{level}")
        out = nodes.where("n = 1").join(tops, "tree")
        if above is not None:
            below = nodes.where("n > 1").withColumn("run", F.floor(F.col("at") / arity))
            slot = (F.col("at") % arity).cast("int")
            before = F.array_join(F.slice("siblings", F.lit(1), slot), "")
            after = F.array_join(F.slice("siblings", slot + 2, F.lit(arity)), "")
            below = below.join(above, ["tree", "run"]).withColumn("steps", F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "steps"))
            out = out.unionByName(below.drop("run", "siblings"))
        if level:
            above = out.select("tree", F.col("at").alias("run"), F.col("children").alias("siblings"), *[c for c in tops.columns if c != "tree"])
    return out


def fold(own: Column, steps: Column) -> Column:
    """The root that a leaf hash leads to over its steps."""
    return F.aggregate(steps, own, lambda node, step: _hash(step.before, node, step.after))


def write_manifest(df: DataFrame, folder: str, key: str, group: str, fields: list[str], arity: int = ARITY) -> None:
    """Write the manifest of ``df`` to the new folder ``folder``."""
    spark = df.sparkSession
    hashed = df.select(_text_key(F.col(f"`{group}`")).alias("tree"), F.col(f"`{key}`").alias("id"), leaf(*[F.col(f"`{f}`") for f in fields]).alias("hash"))
    hashed.write.parquet(f"{folder}/rows")  # ranges are drawn from this, not from the texts
    placed(spark.read.parquet(f"{folder}/rows"), "tree", ["id", "hash"], f"{folder}/ordered").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    height = _build(leaves, f"{folder}/groups", arity)

    roots = leaves.where("n = 1").select("tree", "hash")
    for level in range(1, height + 1):
        roots = roots.unionByName(spark.read.parquet(f"{folder}/groups/level-{level}").where("n = 1").select("tree", "hash"))
    upper = placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash"), "tree", ["group"], f"{folder}/roots")
    upper.write.parquet(f"{folder}/top/level-0")
    upper = spark.read.parquet(f"{folder}/top/level-0")
    above = _build(upper, f"{folder}/top", arity)
    last = spark.read.parquet(f"{folder}/top/level-{above}").where("n = 1")
    tops = last.select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("steps"))
    tops = _with_steps(upper, tops, f"{folder}/top", above, arity)
    tops = tops.select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "steps")
    tops.write.parquet(f"{folder}/tops")
    spark.createDataFrame([(height, arity, fields)], "height int, arity int, fields array<string>").write.parquet(f"{folder}/about")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A row per row of the table: id, leaf, subroot (of its group), root, and steps, the
    hashes to concatenate before and after its own on each level up to the root."""
    height, arity, _ = spark.read.parquet(f"{folder}/about").first()
    found = _with_steps(spark.read.parquet(f"{folder}/leaves"), spark.read.parquet(f"{folder}/tops"), f"{folder}/groups", height, arity)
    return found.select("id", F.col("hash").alias("leaf"), "subroot", "root", "steps")


def proof(steps: Column) -> Column:
    """All sibling hashes of a row, level by level, left to right, as one text."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step.before, step.after)), "")


def verify(copy: DataFrame, folder: str, key: str) -> DataFrame:
    """``read_manifest`` with ``folded_root``, which the row of ``copy`` with the same key leads
    to, and ``verified``, whether that is the root.  Without such a row they are null and false."""
    spark = copy.sparkSession
    height, arity, fields = spark.read.parquet(f"{folder}/about").first()
    given = copy.select(_text_key(F.col(f"`{key}`")).alias("key"), leaf(*[F.col(f"`{f}`") for f in fields]).alias("given"))
    given = given.groupBy("key", "given").agg(F.lit(True).alias("same"))
    leaves = spark.read.parquet(f"{folder}/leaves").withColumn("key", _text_key(F.col("id")))
    equal = leaves.join(given.withColumnRenamed("given", "hash"), ["key", "hash"], "left")
    other = given.groupBy("key").agg(F.min("given").alias("other"))
    checked = equal.join(other, "key", "left").withColumn("given", F.when(F.col("same"), F.col("hash")).otherwise(F.col("other")))
    found = _with_steps(checked.drop("key", "same", "other"), spark.read.parquet(f"{folder}/tops"), f"{folder}/groups", height, arity)
    found = found.withColumn("folded_root", fold(F.col("given"), F.col("steps")))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return found.select("id", F.col("hash").alias("leaf"), "subroot", "root", "steps", "folded_root", verified.alias("verified"))
