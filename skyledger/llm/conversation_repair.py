"""Repairing the order of roles in conversations with the cheapest edits.

A sound conversation starts with a system turn or not, and then alternates between user
and assistant, who has the last word.  Turns are kept, given another role or deleted, and
empty turns are inserted.  Blank and repeated turns must go.  Of equally cheap repairs the
one wins whose edits, written as letters, come first in ASCII order.

The edits are found by depth-first branch and bound: an explicit stack of prefixes, lower
bounds on what the rest costs, the best repair so far, and for each turn and state the
best prefix that got there, which cuts off all worse ones.  The search ends when the stack
is empty, so the repair is proved best.

Conversations are cut into blocks of ``BLOCK`` turns.  A block is searched once for every
state before and after it, and only the costs and letters of a conversation's blocks meet
in one task.  So a conversation may hold any share of the rows, and texts are only read to
describe the turns and to write the repaired ones.

Results for odd input: turns without a number come first, and those with the same number
go by role and text; a null text is blank and a null role unknown; rows without a
conversation id are left out; a conversation whose turns must all go is repaired to none.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.places import placed
from skyledger.session import run_folder

#: What counts as white space in a turn.
BLANKS = " \t\n\v\f\r"

#: What a complete turn ends with.
STOPS = ".!?"

#: Costs of the edits.  A truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Turns searched at a time.
BLOCK = 200

#: States: nothing yet, then after a system, user or assistant turn; and those that may come last.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
#: Which state follows from a role's initial, by the state before it.
_AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The one role that a new turn may have, by state.
_NEXT = ("u", "u", "a", "u")
_NEVER = float("inf")


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a turn, given as its role's initial and its fault."""
    initial, fault = turn
    yield "D", DELETE, state
    if fault not in "br":
        extra = TRUNCATED if fault == "t" else 0
        if initial in _AFTER[state]:
            yield "K", extra, _AFTER[state][initial]
        yield "R", REROLE + extra, _AFTER[state][_NEXT[state]]


def _least_rest(turns: list[str], ends: Collection[int], insert_last: bool) -> list[list[float]]:
    """The least cost of all that follows, by number of turns done and state."""
    rest = [[0 if state in ends else _NEVER for state in range(4)]]
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            rest.append([min(cost + rest[-1][after] for _, cost, after in _edits(turns[i], state)) for state in range(4)])
        if i < len(turns) or insert_last:
            for _ in range(2):  # more than two new turns in a row never help
                rest[-1] = [min(own, INSERT + rest[-1][_AFTER[state][_NEXT[state]]]) for state, own in enumerate(rest[-1])]
    return rest[::-1]


def cheapest_edits(turns: list[str], start: int = START, ends: Collection[int] = COMPLETE, insert_last: bool = True) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from ``start`` to one of ``ends``.

    ``insert_last`` allows new turns behind the last one."""
    rest = _least_rest(turns, ends, insert_last)
    best: tuple[float, str] = (_NEVER, "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        done, state, cost, letters = stack.pop()
        bound = cost + rest[done][state]
        if bound == _NEVER or (bound, letters) > (best[0], best[1][: len(letters)]):
            continue
        if (done, state) in reached and reached[done, state] <= (cost, letters):
            continue
        reached[done, state] = cost, letters
        if done == len(turns) and state in ends:
            best = min(best, (cost, letters))
            continue
        options = [(letter, done + 1, own, after) for letter, own, after in _edits(turns[done], state)] if done < len(turns) else []
        if done < len(turns) or insert_last:
            options.append(("I", done, INSERT, _AFTER[state][_NEXT[state]]))
        # The most promising one comes last, to be opened first.
        options.sort(key=lambda o: (o[2] + rest[o[1]][o[3]], o[0]), reverse=True)
        stack += [(to, after, cost + own, letters + letter) for letter, to, own, after in options]
    return None if best[0] == _NEVER else (int(best[0]), best[1])


def _roles(turns: list[str], state: int, letters: str) -> tuple[str, int]:
    """The initial that each edit leaves, a dash for deleted turns, and the state after them."""
    out, at = [], 0
    for letter in letters:
        initial = "-" if letter == "D" else turns[at][0] if letter == "K" else _NEXT[state]
        state = state if letter == "D" else _AFTER[state][initial]
        at += letter != "I"
        out.append(initial)
    return "".join(out), state


@functools.lru_cache(maxsize=50_000)
def _routes(codes: str, first: bool, last: bool) -> list[dict]:
    """The best edits of a block for each state before it and, but for the last block, after it."""
    turns = [codes[i : i + 2] for i in range(0, len(codes), 2)]
    out = []
    for start in (START,) if first else range(4):
        for ends in (COMPLETE,) if last else [(end,) for end in range(4)]:
            if found := cheapest_edits(turns, start, ends, insert_last=last):
                roles, end = _roles(turns, start, found[1])
                out.append({"start": start, "end": end, "cost": found[0], "letters": found[1], "roles": roles})
    return out


def _chain(blocks: list[list[dict]]) -> list[dict]:
    """The route through each block that together are cheapest, the first in ASCII order on a tie."""
    rest = [{state: 0 for state in range(4)}]
    for routes in reversed(blocks):
        costs: dict[int, float] = {}
        for r in routes:
            costs[r["start"]] = min(costs.get(r["start"], _NEVER), r["cost"] + rest[-1].get(r["end"], _NEVER))
        rest.append(costs)
    rest.reverse()
    # Several states may have equal letters up to here; each keeps the route that led to it.
    steps, alive = [], {START}
    for i, routes in enumerate(blocks):
        cheap = [r for r in routes if r["start"] in alive and r["cost"] + rest[i + 1].get(r["end"], _NEVER) == rest[i][r["start"]]]
        letters = min(r["letters"] for r in cheap)
        steps.append({r["end"]: r for r in cheap if r["letters"] == letters})
        alive = set(steps[-1])
    state, out = min(alive), []
    for step in reversed(steps):
        out.append(step[state])
        state = step[state]["start"]
    return out[::-1]


_ROUTES = "array<struct<start:int,end:int,cost:bigint,letters:string,roles:string>>"
_REPAIR = "cost bigint, illegal bigint, pieces array<struct<letters:string,roles:string>>"


def _block_routes(codes: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    rows = [_routes(*row) for row in zip(codes.to_pylist(), first.to_pylist(), last.to_pylist())]
    kinds = [("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string()), ("roles", pa.string())]
    return pa.array(rows, pa.list_(pa.struct(kinds)))


def _repair(blocks: pa.Array) -> pa.Array:
    rows = []
    for own in blocks.to_pylist():
        chain = _chain([b["routes"] for b in own])
        initials = "".join(b["codes"][::2] for b in own)
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))
        pieces = [{"letters": r["letters"], "roles": r["roles"]} for r in chain]
        rows.append({"cost": sum(r["cost"] for r in chain), "illegal": illegal, "pieces": pieces})
    piece = pa.struct([("letters", pa.string()), ("roles", pa.string())])
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("pieces", pa.list_(piece))]))


class Repaired(NamedTuple):
    """Two tables.

    ``conversations``: conv, gaps (missing turn numbers), blank, duplicate, truncated (turns
    by first fault), illegal (neighbours whose roles don't follow each other), cost, and
    audit, the edits as letters: Keep, Rerole, Delete, Insert.
    ``turns``: conv, place (ascending in each conversation), role and text."""

    conversations: DataFrame
    turns: DataFrame


def _identity(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit(" ")), F.coalesce(text, F.lit(" "))
    return F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))


def _described(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """A narrow row per turn: what orders it, its role's initial, and b(lank), t(runcated) or a dash."""
    role_, text_ = F.col(f"`{role}`"), F.col(f"`{text}`")
    end = F.rtrim(F.coalesce(text_, F.lit("")), F.lit(BLANKS))
    initial = F.substring(role_, 1, 1)
    return df.where(F.col(f"`{conv}`").isNotNull()).select(
        F.col(f"`{conv}`").alias("conv"),
        F.col(f"`{turn}`").alias("turn"),
        role_.alias("role"),
        F.substring(text_, 1, 20).alias("begin"),
        _identity(role_, text_).alias("identity"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(end == "", "b").when(~F.right(end, F.lit(1)).isin(*STOPS), "t").otherwise("-").alias("fault"),
    )


def repair(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block: int = BLOCK) -> Repaired:
    """Find the cheapest repair of each conversation, and apply it."""
    folder = run_folder(df.sparkSession, "conversation_repair")
    ordered = placed(_described(df, conv, turn, role, text), "conv", ["turn", "role", "begin", "identity"], f"{folder}/ordered")
    earliest = ordered.groupBy("conv", "identity").agg(F.min("at").alias("earliest"))
    again = (F.col("fault") != "b") & (F.col("at") > F.col("earliest"))
    rows = ordered.join(earliest, ["conv", "identity"]).withColumn("fault", F.when(again, "r").otherwise(F.col("fault")))

    blocks = rows.groupBy("conv", F.floor(F.col("at") / block).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", F.concat("initial", "fault").alias("code"), "identity"))).alias("rows"),
        F.first("n").alias("n"),
        *[F.sum((F.col("fault") == fault).cast("long")).alias(name) for name, fault in (("blank", "b"), ("duplicate", "r"), ("truncated", "t"))],
    )
    codes = F.array_join("rows.code", "")
    last = (F.col("block") + 1) * block >= F.col("n")
    blocks.withColumn("codes", codes).withColumn("routes", F.arrow_udf(_block_routes, _ROUTES)("codes", F.col("block") == 0, last)).write.parquet(f"{folder}/blocks")
    blocks = df.sparkSession.read.parquet(f"{folder}/blocks")

    numbers = ordered.where("turn IS NOT NULL").groupBy("conv", "turn").agg(F.lit(1).alias("one")).groupBy("conv")
    numbers = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).cast("long").alias("gaps"))
    whole = blocks.groupBy("conv").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], F.array_sort(F.collect_list(F.struct("block", "codes", "routes"))).alias("blocks")
    )
    whole.withColumn("repair", F.arrow_udf(_repair, _REPAIR)("blocks")).drop("blocks").join(numbers, "conv", "left").write.parquet(f"{folder}/repairs")
    repairs = df.sparkSession.read.parquet(f"{folder}/repairs")
    conversations = repairs.select(
        "conv",
        F.coalesce("gaps", F.lit(0)).alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "repair.illegal",
        "repair.cost",
        F.array_join("repair.pieces.letters", "").alias("audit"),
    )
    return Repaired(conversations, _turns(df, blocks, repairs, (conv, role, text), block))


def _turns(df: DataFrame, blocks: DataFrame, repairs: DataFrame, names: tuple[str, str, str], block: int) -> DataFrame:
    """The turns that the repairs leave, with their texts."""
    conv, role, text = (F.col(f"`{c}`") for c in names)
    pieces = repairs.select("conv", F.posexplode("repair.pieces").alias("block", "piece"))
    edited = blocks.select("conv", "block", F.col("rows.identity").alias("identities")).join(pieces, ["conv", "block"])
    edited = edited.select("conv", "block", "identities", "piece.letters", F.posexplode(F.split("piece.roles", "")).alias("i", "initial"))
    letter = F.substring("letters", F.col("i") + 1, F.lit(1))
    earlier = F.length(F.replace(F.substring("letters", F.lit(1), F.col("i")), F.lit("I"), F.lit("")))
    edited = edited.where("initial IN ('s', 'u', 'a')").select(
        "conv",
        # A block has at most two new turns before each of its own, and two behind them.
        (F.col("block") * (3 * block + 2) + F.col("i")).alias("place"),
        F.when(letter != "K", F.when(F.col("initial") == "u", "user").otherwise("assistant")).alias("new_role"),
        F.when(letter != "I", F.get("identities", earlier)).alias("identity"),
    )
    texts = df.select(conv.alias("conv"), _identity(role, text).alias("identity"), role.alias("role"), text.alias("text")).dropDuplicates(["conv", "identity"])
    found = edited.join(texts, ["conv", "identity"], "left")
    return found.select("conv", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """conv and the SHA-256 of its ``role:text`` lines, for turns as ``repair`` returns them.

    A task reads a conversation in order and holds no more than a batch of it."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for own, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or own != conv:
                    done += [(conv, running.hexdigest())] if running else []
                    conv, running = own, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in ((0, batch.schema.types[0]), (1, pa.string()))], ["conv", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv]).cast(batch.schema.types[0]), pa.array([running.hexdigest()])], ["conv", "sha256"])

    lines = turns.repartition("conv").sortWithinPartitions("conv", "place").select("conv", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(digest, f"conv {turns.schema['conv'].dataType.simpleString()}, sha256 string")
