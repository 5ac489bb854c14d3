"""Groups of documents whose sets of word n-grams overlap almost wholly.

A prefix-tree join.  All n-grams have one global order, rare ones first, and
two sets can only reach the similarity if they share one of the first few
n-grams of each; most documents have too many n-grams of their own to be linked
with anything and leave at once.  The others meet in small groups, of sets that
share such an n-gram and are about equally large, since sets of other sizes cannot
be similar: a passage that thousands of documents share unites few of them.  There
sets are kept in a prefix tree: documents that begin alike share the branches, an
overlap is counted once per branch, and a subtree is left as soon as what
remains of both sets cannot reach the similarity (the tree is held in arrays, a
level at a time).  Links become components, so
a group of thousands of near copies needs no list of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.tables import columns_of, in_tasks, kept, row_mark, ship_code, without
from marquee.llm.words import Windows, mix, signed, word_hashes
from marquee.operators.graph import connected_components

#: Sets joined in one task; larger groups are dealt out in blocks of this size.
BLOCK = 2000
#: Levels of the prefix tree: each holds the n-grams of one part of the hash range, which their highest bits name.
LEVELS = 8
SHIFT = np.uint64(61)


def gram_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct n-grams of a text, A-Z read as a-z; a shorter text is one n-gram."""
    words = Windows(word_hashes(text, fold_case=True))
    return np.unique(words.runs(min(size, words.n) or size))


def _misses(n: Column, percent: int) -> Column:
    """How many of a set's n-grams a linked set may lack."""
    return n - F.ceil(n * percent / 100)


def _growing(df: DataFrame) -> DataFrame:
    """A join side that grows with the input: it is never broadcast, so small inputs run the plan of large ones."""
    return df.hint("merge")


def _bands(n: Column, percent: int) -> Column:
    """The size bands in which a set meets others: its own (first) and the next.

    Sets that can be linked are in the same band or in neighbouring ones.
    """
    width = max(math.log(100 / percent) * (1 + 1e-6), 1e-9)
    own = F.floor(F.log(n) / width)
    return F.array(own, own + 1)


def _describe(size: int, percent: int, limit: int):
    """Per document: its set's size and hash, and the n-grams below `limit` (at least those of its prefix)."""
    schema = pa.schema([("mark", pa.int64()), ("doc", pa.int64()), ("n", pa.int64()), ("whole", pa.int64()), ("grams", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, docs, texts = columns_of(batch)
            sizes, wholes, grams, ends = [], [], [np.empty(0, np.uint64)], [0]
            for text in texts:
                own = gram_set(text, size)
                least = len(own) - -(-len(own) * percent // 100) + 1
                shown = own[:max(int(np.searchsorted(own, np.uint64(limit))), least)]
                sizes.append(len(own))
                wholes.append(mix(mix(own).sum(keepdims=True) + np.uint64(len(own)))[0])
                grams.append(shown)
                ends.append(ends[-1] + len(shown))
            yield pa.record_batch([
                pa.array(marks, pa.int64()), pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(signed(np.array(wholes, np.uint64))),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed(np.concatenate(grams))))], schema=schema)

    return run, "mark long, doc long, n long, whole long, grams array<long>"


def _sets(size: int):
    schema = pa.schema([("whole", pa.int64()), ("grams", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wholes, texts = columns_of(batch)
            yield pa.record_batch([pa.array(wholes, pa.int64()), pa.array([gram_set(t, size).tobytes() for t in texts], pa.binary())], schema=schema)

    return run, "whole long, grams binary"


class PrefixTree:
    """Sets of n-grams by their parts in hash order; finds those similar enough to one of them.

    Sets that begin alike lie side by side and share a node on each level, an
    array entry.  A search walks down level by level over all nodes it has not
    yet left, so a group of thousands of sets takes a few array operations.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        sizes = np.array([len(s) for s in sets])
        grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        counts = np.bincount(owner * LEVELS + (grams >> SHIFT).astype(np.int64), minlength=len(sets) * LEVELS).reshape(-1, LEVELS)
        seen = counts.cumsum(axis=1)
        start = np.cumsum(sizes) - sizes
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
        begins = mix(sums[start[:, None] + seen] - sums[start][:, None] + seen.astype(np.uint64))
        #: The given places of the sets, in the order of the tree.
        self.order = np.lexsort(begins.T[::-1])
        begins, seen, counts, start, self.sizes = (x[self.order] for x in (begins, seen, counts, start, sizes))
        self.rest = self.sizes[:, None] - seen
        self.start = start
        _, self.codes = np.unique(grams, return_inverse=True)
        self.own = np.zeros(len(grams), bool)
        self.levels, above = [], np.zeros(len(sets), np.int64)
        for depth in range(LEVELS):
            new = np.diff(begins[:, depth], prepend=~begins[:1, depth]) != 0
            first = np.flatnonzero(new)
            rest, end = self.rest[:, depth], np.append(first[1:], len(sets))
            self.levels.append((above[first], end, (start + seen[:, depth] - counts[:, depth])[first], counts[first, depth], seen[first, depth],
                                np.minimum.reduceat(rest, first), np.maximum.reduceat(rest, first)))
            above = np.cumsum(new) - 1

    def similar(self, place: int) -> np.ndarray:
        """The places after this one, in the order of the tree, whose sets are linked with the set here."""
        size, start = self.sizes[place], self.start[place]
        mine = self.codes[start:start + size]
        self.own[mine] = True
        shared = np.zeros(1, np.int64)  # by node of the level above; -1 where the search has left it
        for depth, (above, end, first, length, seen, least, most) in enumerate(self.levels):
            nodes = np.flatnonzero((shared[above] >= 0) & (end > place + 1))
            sizes = length[nodes]
            ends = np.cumsum(sizes)
            hits = self.own[self.codes[np.repeat(first[nodes] - ends + sizes, sizes) + np.arange(sizes.sum())]]
            total = np.append(0, np.cumsum(hits))
            common = shared[above[nodes]] + total[ends] - total[ends - sizes]
            # The most that the rest of both sets can add, for the set below the node that suits best.
            rest = self.rest[place, depth]
            more = np.minimum(np.maximum(rest, least[nodes]), most[nodes])
            possible = (common + np.minimum(rest, more)) * (100 + self.percent) >= self.percent * (size + seen[nodes] + more)
            shared = np.full(len(end), -1)
            shared[nodes[possible]] = common[possible]
        self.own[mine] = False
        return np.flatnonzero(shared >= 0)


def _join_group(percent: int):
    """Components of a group's sets; sets with one `known` component are not compared again."""
    schema = pa.schema([("member", pa.int64()), ("component", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        members, at = np.unique(table["member"].to_numpy(), return_index=True)
        component = table["known"].to_numpy()[at]
        if len(np.unique(component)) > 1:
            grams = table["grams"].combine_chunks()
            tree = PrefixTree([np.frombuffer(grams[i].as_py(), np.uint64) for i in at.tolist()], percent)
            members, component = members[tree.order], component[tree.order]
            for place in range(len(members)):
                linked = np.unique(np.append(component[tree.similar(place)], component[place]))
                if len(linked) > 1:
                    component[np.isin(component, linked)] = linked[0]
        return pa.table([pa.array(members), pa.array(component)], schema=schema)

    return run, "member long, component long"


def _joined(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Join within each (leader, band, left, right) group; rows (member, link) say what each member is connected to."""
    ship_code()
    run, schema = _join_group(percent)
    rows = groups.join(sets.withColumnRenamed("whole", "member"), "member")
    group = ["leader", "band", "left", "right"]
    # Groups are small in bytes but long in work: with a fixed number of tasks they are not merged into a few.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.repartition(tasks, *group).groupBy(*group).applyInArrow(run, schema)
    return found.filter("member != component")


def _components(links: DataFrame) -> DataFrame:
    """(member, component) from links between members."""
    edge = F.xxhash64("member", "component")
    ends = links.select(F.explode(F.array("member", "component")).alias("member"), edge.alias("edge"))
    return connected_components(ends, "member", "edge")


def one_of_each(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """The first document (by doc_id) of every group of near copies; documents without words stay."""
    grouped = _grouped(docs, size, percent)
    first = grouped.filter(F.col("__first").isNull() | (F.col("__first") == F.col("__mark")))
    return first.dropDuplicates(["__mark"]).select(*docs.columns)


def similar_documents(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """All documents with n_shingles and component_id.

    Two documents are linked when their sets of distinct `size`-word n-grams
    (letters A-Z lower-cased) have a Jaccard similarity of at least `percent`
    in 100; component_id is the smallest doc_id reachable by links.  A text of
    fewer words is one n-gram.  Documents without words or text have an empty
    set and no links.  A null doc_id comes after all others and is its own
    component unless linked.  Repeated rows and ids are linked like any others.
    """
    grouped = _grouped(without(docs, "n_shingles", "component_id"), size, percent).drop("__mark", "__first")
    return grouped.withColumnsRenamed({"__n": "n_shingles", "__component": "component_id"})


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The documents with their group, their mark, and the mark of the group's first document."""
    limit = int(min(0.5, 2.5 * (100 - percent) / 100) * 2**64)
    texts = docs.select(row_mark(docs).alias("mark"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                        F.col("text").cast("binary").alias("text"))
    described = kept(in_tasks(texts, *_describe(size, percent, limit)), "jaccard-sets")
    classes = kept(described.filter("n > 0").groupBy("whole").agg(
        F.first("n").alias("n"), F.min(F.struct("doc", "mark")).alias("first")).withColumn("mark", F.col("first.mark")), "jaccard-classes")

    # Leave out sets with too many n-grams that no other set has; twice, as their leaving makes more n-grams unshared.
    grams = described.filter("n > 0").select("whole", F.explode("grams").alias("gram"))
    near = classes
    for _ in range(2):
        alone = (
            grams.filter(F.col("gram").between(0, limit - 1)).groupBy("gram")
            .agg(F.min("whole").alias("whole"), F.max("whole").alias("other")).filter("whole = other")
            .groupBy("whole").agg(F.count("*").alias("alone")))
        near = kept(near.join(_growing(alone), "whole", "left").filter(F.coalesce("alone", F.lit(0)) <= _misses(F.col("n"), percent))
                    .drop("alone"), "jaccard-near")
        if "n" in grams.columns:
            grams = grams.join(_growing(near.select("whole")), "whole", "left_semi")
        else:
            # Repeated rows share a mark; each set counts once.
            sets = described.select("mark", "grams").join(_growing(near), "mark").dropDuplicates(["mark"])
            grams = sets.select("whole", "n", F.explode("grams").alias("gram"))
        grams = kept(grams, "jaccard-grams")

    counted = grams.join(grams.groupBy("gram").agg(F.count("*").alias("sets")), "gram")
    rare_first = Window.partitionBy("whole").orderBy(F.col("gram").between(0, limit - 1).desc(), "sets", "gram")
    prefixes = (counted.withColumn("place", F.row_number().over(rare_first))
                .filter((F.col("place") <= _misses(F.col("n"), percent) + 1) & (F.col("sets") > 1)).select("whole", "gram", F.posexplode(_bands(F.col("n"), percent)).alias("above", "band")))
    prefixes = kept(prefixes, "jaccard-prefixes")
    # Sets that are all from the band below meet there.
    leaders = (prefixes.groupBy("gram", "band").agg(F.min("whole").alias("leader"), F.max("whole").alias("last"), F.min("above").alias("above"))
               .filter("leader < last AND above = 0").drop("above", "last"))
    members = kept(prefixes.join(leaders, ["gram", "band"]).select("leader", "band", F.col("whole").alias("member")).distinct(), "jaccard-members")
    chosen = near.join(members.select(F.col("member").alias("whole")).distinct(), "whole").select("mark", "whole")
    sets = kept(in_tasks(texts.join(_growing(chosen), "mark").select("whole", "text"), *_sets(size)), "jaccard-near-sets")

    group = ["leader", "band"]
    blocks = members.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, group).withColumn("right", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    # The leader is in every block, so that what is linked to it in one is linked in all.
    everywhere = F.when(F.col("member") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("right"))
    within = dealt.select(*group, "member", F.lit(-1).alias("left"), F.explode(everywhere).alias("right"), F.col("member").alias("known"))
    links = kept(_joined(within, sets, percent), "jaccard-links")
    components = kept(_components(links), "jaccard-components")

    # In groups of several blocks, members outside the leader's component still have to meet the other blocks.
    large = dealt.filter("blocks > 1").join(components, "member", "left").withColumn("known", F.coalesce("component", "member")).drop("component")
    own = large.filter("member = leader").select(*group, F.col("known").alias("main"))
    outside = large.join(own, group).filter("known != main").drop("main")
    if outside.limit(1).count():
        probes = outside.select(*group, "member", "known", F.col("right").alias("left"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("right"))
        lefts = outside.groupBy(*group).agg(F.collect_set("right").alias("lefts"))
        targets = large.join(lefts, group).select(*group, "member", "known", F.explode("lefts").alias("left"), "right")
        links = links.unionByName(kept(_joined(probes.unionByName(targets).distinct(), sets, percent), "jaccard-links"))
        components = kept(_components(links.unionByName(components.filter("member != component"))), "jaccard-components")

    labelled = classes.join(components.withColumnRenamed("member", "whole"), "whole", "left").withColumn("component", F.coalesce("component", "whole"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("smallest"))
    by_set = labelled.join(smallest, "component").select("whole", "smallest.doc", F.col("smallest.mark").alias("__first"))
    results = (described.select("mark", "n", "whole").distinct().join(by_set, "whole", "left")
               .select(F.col("mark").alias("__mark"), F.col("n").alias("__n"), F.col("doc").alias("__component"), "__first"))
    own = F.coalesce(F.nullif(F.col("__component"), F.lit(2**63 - 1)), F.col("doc_id").cast("long"))
    return docs.withColumn("__mark", row_mark(docs)).join(_growing(results), "__mark").withColumn("__component", own)
