"""Building conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` marks, nested once per reply.  Lines are
hashed without their marks, case and spacing.  A message answers the one whose own text
and quotations are what it quotes, as deep as both go; so a common answer like "Yes
please" leads to the right one of many.  Where no message fits, each quoted line is joined
to the message that first wrote it, and the one with most of the direct lines counts;
quotes within quotes only help where the direct ones are unknown.  Following
the answers back gives the start of the conversation and the depth in it; the text
keeps the message's own lines.

Passages and lines count for the earliest message that has them, so common ones don't
multiply in the join.

Results for odd input: a null or empty text quotes nothing and starts a conversation;
quotes of unknown messages are dropped from the text like others; messages with equal
ids are treated as one, with the text that sorts first; messages without an id are
left out, as nothing can refer to them; of equally good originals the latest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKS = r"^\s*((?:>\s?)+)"


def _plain(line: Column) -> Column:
    """A line without quote marks, case and spacing."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def _passages(lines: DataFrame) -> DataFrame:
    """id, sent and own (whether the message has text of its own), with a hash per level of quotation."""
    levels = F.sort_array(F.collect_list(F.struct("level", "hash")))
    one = lines.groupBy("id", "sent", "level").agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("place", "hash"))).getField("hash")).alias("hash"))
    return one.groupBy("id", "sent").agg(levels.alias("levels")).select(
        "id", "sent", (F.col("levels")[0].level == 0).alias("own"), F.col("levels.hash").alias("hashes")
    )


def _runs(passages: Column, least: Column) -> Column:
    """Rank and hash of the first passages, ``least`` or more of them; all of them, with nothing after, rank above the same as a start."""
    starts = F.transform(F.sequence(least, F.size(passages)), lambda k: F.struct((2 * k).alias("rank"), F.xxhash64(F.slice(passages, 1, k), F.lit(0)).alias("run")))
    return F.concat(starts, F.array(F.struct((2 * F.size(passages) + 1).alias("rank"), F.xxhash64(passages, F.lit(1)).alias("run"))))


def _answered(lines: DataFrame) -> DataFrame:
    """id and parent of the messages that quote another one's text with what that quotes."""
    passages = _passages(lines)
    wrote = passages.where("own").select("id", "sent", F.explode(_runs(F.col("hashes"), F.lit(1))).alias("r"))
    wrote = wrote.groupBy("r.run").agg(F.min(F.struct("sent", "id")).alias("original"))
    quoted = passages.select("id", "sent", F.when(F.col("own"), F.slice("hashes", 2, F.size("hashes"))).otherwise(F.col("hashes")).alias("hashes"))
    # With a nested quotation, the direct one alone is no better than its lines.
    quoted = quoted.where(F.size("hashes") > 0).select("id", "sent", F.explode(_runs(F.col("hashes"), F.least(F.size("hashes"), F.lit(2)))).alias("r"))
    links = quoted.select("id", "sent", "r.*").join(wrote, "run").where(F.struct("sent", "id") > F.col("original"))
    return links.groupBy("id").agg(F.max_by("original", "rank").getField("id").alias("parent"))


def build_conversations(messages: DataFrame, message_id: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """A row per message: message_id, conversation, parent, depth, sent, text, quoted_lines.

    ``conversation`` is the id of its first message.  Rows are sorted by conversation,
    then depth, time and id: every message comes after what it answers.  Messages only
    answer earlier ones, by ``sent`` and then id."""
    rows = messages.select(
        F.col(f"`{message_id}`").alias("id"), F.col(f"`{sent}`").alias("sent"), F.coalesce(f"`{text}`", F.lit("")).alias("text")
    ).where("id IS NOT NULL")
    rows = rows.groupBy("id").agg(F.min_by(F.struct("sent", "text"), F.struct("text", "sent")).alias("m")).select("id", "m.*")
    level = F.length(F.regexp_replace(F.regexp_extract("line", _MARKS, 1), r"\s", ""))
    lines = (
        rows.select("id", "sent", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .select("id", "sent", "place", level.alias("level"), F.xxhash64(_plain(F.col("line"))).alias("hash"), (_plain(F.col("line")) != "").alias("full"))
        .where("full")
        .checkpoint()
    )
    answered = _answered(lines).checkpoint()
    wrote = lines.where("level = 0").groupBy("hash").agg(F.min(F.struct("sent", "id")).alias("original"))
    quoted = lines.where("level > 0").join(answered, "id", "left_anti").groupBy("id", "sent", "level", "hash").agg(F.count("*").alias("n"))
    links = quoted.join(wrote, "hash").where(F.struct("sent", "id") > F.col("original"))
    votes = links.groupBy("id", "level", "original").agg(F.sum("n").alias("n"))
    # The lowest level that is known, then the most lines, then the latest original.
    best = F.max_by("original", F.struct(-F.col("level"), "n", "original")).getField("id")
    parents = votes.groupBy("id").agg(best.alias("parent")).unionByName(answered)
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(_MARKS)), "\n")
    counted = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(_MARKS)))
    placed = _follow(rows.select("id").join(parents, "id", "left"))
    return (
        placed.join(rows.select("id", "sent", F.trim(own).alias("text"), counted.alias("quoted_lines")), "id")
        .select(F.col("id").alias("message_id"), "conversation", "parent", "depth", "sent", "text", "quoted_lines")
        .orderBy("conversation", "depth", "sent", "message_id")
    )


def _follow(parents: DataFrame) -> DataFrame:
    """Add the first message that each leads back to, and the number of steps to it.

    Steps double in every pass, so passes are few even for long conversations."""
    reached = parents.select(
        "id", "parent", F.coalesce("parent", "id").alias("conversation"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth")
    ).checkpoint()
    while True:
        further = reached.select(F.col("id").alias("conversation"), F.col("conversation").alias("next"), F.col("depth").alias("more"))
        reached = (
            reached.drop("more").join(further, "conversation")
            .select("id", "parent", F.col("next").alias("conversation"), (F.col("depth") + F.col("more")).alias("depth"), "more")
            .checkpoint()
        )
        if not reached.agg(F.max("more")).first()[0]:
            return reached.drop("more")
