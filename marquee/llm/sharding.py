"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a 64-bit key whose upper half comes from the text and
whose lower half from the id, so equal texts lie side by side.  Boundaries
between shards are found by probing: exact byte and row counts below evenly
spaced candidate keys are summed over all partitions, and the interval around
each wanted boundary is probed again, finer, until the count below a candidate
is within the tolerance.  The documents then move once, to their final place.
Candidates of the first rounds differ only in the text's half of the key, so a
group of equal texts is cut only where no boundary beside it is close enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.tables import kept, without

#: Bits of the key that a round of probes resolves.
ROUND_BITS = 8
#: Bits of the key that come from the text; where they end, a group of equal
#: texts is cut only if leaving it whole misses by over GROUP_SLACK tolerances.
TEXT_BITS = 32
GROUP_SLACK = 4


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def sort_key(doc_id: Column, text: Column) -> Column:
    """Text hash in the upper 32 bits, id hash in the lower 32."""
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 32), 32)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id, text), 32))


def find_splitters(keys: DataFrame, wanted: list[int], slack: int) -> list[tuple[int, int, int]]:
    """For each wanted number of bytes, a key with about so many bytes below it.

    `keys` has columns key (read as unsigned) and size.  Returns (key, bytes
    below, rows below) for each wanted count: within `slack` bytes of it, or
    else the closest that any key allows.
    """
    found: dict[int, tuple[int, int, int]] = {}
    best: dict[int, tuple[int, int, int]] = {j: (0, 0, 0) for j in range(len(wanted))}
    # Of each open boundary: the key prefix around it, and what lies below that prefix.
    around = {j: (0, 0, 0) for j in range(len(wanted))}
    for bits in range(ROUND_BITS, 65, ROUND_BITS):
        prefix = F.shiftrightunsigned("key", 64 - bits)
        probed = keys
        if bits > ROUND_BITS:
            parents = sorted({p for p, _, _ in around.values()})
            probed = keys.filter(F.shiftrightunsigned("key", 64 - bits + ROUND_BITS).isin(parents))
        counts = probed.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        bins: dict[int, list[tuple[int, int, int]]] = {}
        for p, size, rows in sorted((r.prefix % 2**bits, r.bytes, r.rows) for r in counts.collect()):
            bins.setdefault(p >> ROUND_BITS, []).append((p, size, rows))
        for j, (parent, below, rows_below) in list(around.items()):
            for p, size, rows in bins.get(parent, []):
                for edge in ((p, below, rows_below), (p + 1, below + size, rows_below + rows)):
                    if abs(edge[1] - wanted[j]) < abs(best[j][1] - wanted[j]):
                        best[j] = (edge[0] << (64 - bits), *edge[1:])
                if below + size >= wanted[j]:
                    around[j] = (p, below, rows_below)
                    break
                below, rows_below = below + size, rows_below + rows
            if abs(best[j][1] - wanted[j]) <= (GROUP_SLACK * slack if bits == TEXT_BITS else slack):
                found[j] = best[j]
                del around[j]
        if not around:
            break
    return [found.get(j, best[j]) for j in range(len(wanted))]


def arrange(rows: DataFrame, keys: DataFrame, parts: int, tolerance: float, per_group: int = 1) -> DataFrame:
    """Give every row of `rows` (with a column __key) the part of the key order in which it lies.

    `keys` has the key and size of every row.  Adds __part, a struct of the
    part's number and of the exact bytes and rows that come before it within
    its group of `per_group` parts.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = [total * j // parts for j in range(1, parts)]
    edges = [(0, 0, 0), *find_splitters(keys, wanted, int(tolerance * total / parts / 2))]

    # For each 1/256 of the key range: the parts that begin in it, after the last that begins before it.
    starts: list[list] = [[] for _ in range(256)]
    for part, (first, size, count) in enumerate(edges):
        _, size_before, count_before = edges[part - part % per_group]
        if first < 2**64:
            starts[first >> 56].append((first - 2**63, part, size - size_before, count - count_before))
    ranges, latest = [], starts[0][0]
    for top, begins in enumerate(starts):
        ranges.append((top, [latest, *begins]))
        latest = begins[-1] if begins else latest
    ranges = rows.sparkSession.createDataFrame(
        ranges, "__top int, __begins array<struct<first: bigint, part: int, bytes: bigint, rows: bigint>>")
    return (
        rows.withColumn("__top", F.shiftrightunsigned("__key", 56).cast("int"))
        .join(F.broadcast(ranges), "__top")  # 256 rows with one entry per part
        .withColumn("__part", F.array_max(F.filter("__begins", lambda b: b["first"] <= as_signed("__key"))))
        .drop("__top", "__begins")
    )


def as_signed(key: str) -> Column:
    """An unsigned key as the signed number of the same rank."""
    return F.col(key).bitwiseXOR(F.lit(-2**63))


def shard_by_bytes(docs: DataFrame, shards: int, *, row_bytes: int = 0, tolerance: float = 0.005,
                   part_bytes: int = 1 << 31) -> DataFrame:
    """All documents with their shard (0 .. shards-1) and their slot in it.

    A document's size is the UTF-8 bytes of its text (null: none) plus
    `row_bytes`.  Shard sizes differ from the mean by `tolerance` of it, or by
    part of one document where documents are larger than that.  Slots count
    from 0 without gaps in key order.  A shard above `part_bytes` is sorted in
    several tasks.  Rows that repeat both id and text share a key and stay
    together; null ids and texts are ordinary values; an empty table gives an
    empty result.  Input columns named shard or slot are replaced.
    """
    docs = without(docs, "shard", "slot")
    size = text_bytes(F.col("text")) + F.lit(row_bytes)
    key = sort_key(F.col("doc_id"), F.col("text"))
    keys = kept(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * part_bytes)))
    placed = arrange(docs.withColumn("__key", key), keys, shards * per_shard, tolerance, per_shard)
    in_part = Window.partitionBy("__at").orderBy(as_signed("__key"), "doc_id")
    return (
        placed.withColumn("__at", F.col("__part.part"))
        .withColumn("slot", F.row_number().over(in_part) - 1 + F.col("__part.rows"))
        .withColumn("shard", F.floor(F.col("__at") / per_shard).cast("int"))
        .drop("__key", "__part", "__at")
    )
