"""Secret scanning with corpus-wide ownership of each candidate.

Patterns find credentials by their form: assignments to names such as ``password``,
access key ids, and long hexadecimal strings.  How many repositories and owners hold
the same value then says what it is: documentation examples are copied by many
owners, a live credential belongs to one.  Long random-looking strings that no pattern
covers are reported only if they have a single owner.

Only spans and hashes of candidates are gathered, never the values or the texts.

Results for odd input: a null or empty text has no secrets; a null repository or owner
counts as one of its own; copies of a row all keep their secrets.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{24,}")

#: Characters of an assigned value, and different ones of a random-looking string, at least.
LEAST_VALUE = 8
LEAST_DISTINCT = 12


def candidates(text: str | None) -> list[tuple[int, int, int, int]]:
    """Spans that may be secrets: start, place of the kind in ``KINDS``, end, hash of the value."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    covered = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for m in _RANDOM.finditer(text):
        value = m[0]
        if len(set(value)) < LEAST_DISTINCT or not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
            continue
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if at == len(covered) or covered[at][0] >= m.end():
            found.append((m.start(), 3, m.end(), value))
    return sorted((s, k, e, int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)) for s, k, e, v in found)


_CANDIDATES = "array<struct<start: int, kind: int, end: int, value: bigint>>"


def _candidates(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [dict(zip(("start", "kind", "end", "value"), c)) for c in candidates(t)])


def find_secrets(df: DataFrame, repository: str, owner: str, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """``df`` without its text, and with an array of the secrets in it.

    Each has ``start``, ``kind`` (a place in ``KINDS``), ``end``, the number of
    ``repositories`` and ``owners`` with that value, and ``live``: whether it has one
    owner only."""
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in (text.lower(), secrets.lower())]
    # Written once, so that the row numbers below stay what they are.
    scanned = df.select(
        F.struct(*kept).alias("row"),
        F.xxhash64(F.col(f"`{repository}`")).alias("repository"),
        F.xxhash64(F.col(f"`{owner}`")).alias("owner"),
        F.pandas_udf(_candidates, _CANDIDATES)(F.col(f"`{text}`")).alias("found"),
        F.monotonically_increasing_id().alias("number"),
    ).checkpoint()
    spans = scanned.select("number", "repository", "owner", F.inline("found"))
    held = spans.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    held = held.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    known = spans.join(held, "value").withColumn("live", F.col("owners") == 1)
    # What only looks random counts where it has a single owner.
    known = known.where((F.col("kind") < KINDS.index("random")) | F.col("live"))
    listed = F.sort_array(F.collect_list(F.struct("start", "kind", "end", "repositories", "owners", "live")))
    by_row = known.groupBy("number").agg(listed.alias("listed"))
    none = F.array().cast(by_row.schema["listed"].dataType)
    joined = scanned.select("number", "row").join(by_row, "number", "left")
    return joined.select("row.*", F.coalesce("listed", none).alias(secrets))


def spans_text(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")
