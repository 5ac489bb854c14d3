"""Mixing sources to target weights by entropy balancing.

Of all ways to weight the documents so that every source meets its token
target, entropy balancing takes the one closest to weight 1 for each document.
Its dual is convex with one unknown per source: a document of size n gets the
rate exp(a * n), cut at the largest rate allowed, and Newton's method finds the
`a` at which the source's expected tokens equal its target.  Documents are first
summed by source and size, over all tasks, into classes so narrow that their
number per source has a bound; the iterations then run on these sums, for all
sources side by side.  Rates become whole copies: a hash of the document decides
between the two nearest numbers, with one threshold per source placed so that
the copies add up to the target, and up to two documents near the threshold are
moved to their other number to close what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.tables import kept, word_count

NEWTON_STEPS = 30
#: Share of its target by which a source may miss it before rounding.
GAP = 1e-6
#: Size classes per doubling of the size: sizes in a class differ by less than 0.3%.
CLASSES = 256
#: Equal parts of the order in which documents round up; a source's threshold lies between two of them.
BINS = 1 << 16
#: Documents nearest to a source's threshold among which two can be moved.
CANDIDATES = 64


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def capped_targets(sources: DataFrame, share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Split `share` times all tokens among sources by weight, at most `cap` times each source's own.

    What a source cannot take goes to the others by weight.  The level (tokens
    per unit of weight) at which this ends is the largest that any number of
    sources, capped in the order in which they fill up, would give.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    room = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filling), F.lit(0.0))
    return (
        sources.withColumn("most", cap * F.col("source_size"))
        .withColumn("level", left / room)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .drop("most", "level")
    )


def _rate(cap: float) -> Column:
    """exp(tilt * size / unit), at most the cap; the cap itself where the target asks for everything."""
    return F.when(F.col("full"), F.lit(cap)).otherwise(_tilted(F.col("tilt"), F.col("size"), cap))


def _tilted(tilt: Column, size: Column, cap: float) -> Column:
    return F.least(F.lit(cap), F.exp(F.least(tilt * size / F.col("unit"), F.lit(50.0))))


def _beside(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join the row of each one's source; null is a source too."""
    sources = sources.withColumnRenamed("source", "__source")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def solve_rates(rows: DataFrame, targets: DataFrame, cap: float = 2.0) -> DataFrame:
    """The tilt of every source by Newton's method on the dual.

    `rows` has (source, size, docs) with sizes above 0, `targets` (source,
    target).  Adds to `targets` the columns tilt, unit (the source's
    token-weighted mean size) and full (the target is all that the cap allows).
    """
    tokens = F.col("docs") * F.col("size")
    classes = (
        rows.groupBy("source", F.floor(F.log2("size") * CLASSES).alias("class"))
        .agg(F.sum(tokens).alias("tokens"), F.sum("docs").alias("docs"))
        .groupBy("source").agg(F.sort_array(F.collect_list(  # at most 32 * CLASSES of them for sizes below 2**32
            F.struct((F.col("tokens") / F.col("docs")).alias("size"), "tokens"))).alias("classes"), F.sum("tokens").alias("tokens")))
    squares = F.aggregate("classes", F.lit(0.0), lambda total, c: total + c["tokens"] * c["size"])
    start = (
        _beside(targets, classes)
        .withColumn("unit", squares / F.col("tokens"))
        .withColumn("full", F.col("target") >= cap * (1 - 1e-9) * F.col("tokens")))

    def expected(tilt: Column) -> Column:
        """Expected tokens at a tilt, and their slope."""
        def add(sums: Column, c: Column) -> Column:
            rate = _tilted(tilt, c["size"], cap)
            return F.struct((sums["mass"] + c["tokens"] * rate).alias("mass"), (sums["slope"] + F.when(
                rate < cap, c["tokens"] * rate * c["size"] / F.col("unit")).otherwise(0.0)).alias("slope"))
        return F.aggregate("classes", F.struct(F.lit(0.0).alias("mass"), F.lit(0.0).alias("slope")), add)

    def better(state: Column, sums: Column) -> Column:
        """One Newton step of at most 2, or half the interval where it would leave that."""
        missing = F.col("target") - sums["mass"]
        low = F.when(missing > 0, state["tilt"]).otherwise(state["low"])
        high = F.when(missing > 0, state["high"]).otherwise(state["tilt"])
        newton = state["tilt"] + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), missing / F.greatest(sums["slope"], F.lit(1e-9))))
        done = F.abs(missing) <= GAP * F.col("target")
        tilt = F.when(done, state["tilt"]).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        return F.struct(tilt.alias("tilt"), low.alias("low"), high.alias("high"), done.alias("done"))

    def step(state: Column, _: Column) -> Column:
        once = F.transform(F.array(expected(state["tilt"])), lambda sums: better(state, sums))
        return F.when(state["done"], state).otherwise(F.get(once, F.lit(0)))

    first = F.log(F.greatest("target", F.lit(1e-9)) / F.col("tokens"))
    state = F.struct(first.alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.col("full").alias("done"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), state, step, lambda state: state["tilt"])
    return kept(start.select("source", "target", solved.alias("tilt"), "unit", "full"), "mix-rates")


def _place(cap: float) -> Column:
    """Where among BINS a document stands in the order in which documents round up.

    The draw u in [0, 1) over the fractional part f is below 1 for a share f of
    the documents, so near BINS / 2 the expected number rounds up.
    """
    draw = F.shiftrightunsigned("mark", 11) / F.lit(float(2**53))
    ratio = draw / F.greatest(_rate(cap) - F.floor(_rate(cap)), F.lit(1e-12))
    return F.least(F.floor(BINS * ratio / (1 + ratio)), F.lit(BINS - 1))


def _rounded_up() -> Column:
    return (F.col("place") < F.col("threshold")).cast("long")


def _with_threshold(rows: DataFrame, rates: DataFrame, cap: float) -> DataFrame:
    """Per source the place below which documents round up, and by how many tokens their sum then misses the target."""
    tokens = F.col("docs") * F.col("size")
    sums = _beside(rows, rates).groupBy("source", "target", _place(cap).alias("place")).agg(
        F.sum(tokens * F.floor(_rate(cap))).alias("base"), F.sum(F.when(_rate(cap) < cap, tokens).otherwise(0)).alias("extra"))
    source = Window.partitionBy("source")
    reached = sums.withColumn("reach", F.sum("base").over(source) + F.sum("extra").over(source.orderBy("place")))
    # A place is passed when taking all of it stays at or below the target.
    found = reached.groupBy("source").agg(
        F.min(F.when(F.col("reach") > F.col("target"), F.struct("place", (F.col("reach") - F.col("extra")).alias("taken")))).alias("stop"),
        F.max("reach").alias("all"))
    return kept(_beside(rates, found).select(
        *rates.columns, F.coalesce("stop.place", F.lit(BINS)).alias("threshold"),
        (F.coalesce("stop.taken", "all") - F.col("target")).alias("over")), "mix-thresholds")


def _with_moves(rows: DataFrame, rates: DataFrame, cap: float) -> DataFrame:
    """Per source, the at most two documents whose move to their other number brings the sum closest to the target."""
    placed = _beside(rows, rates).filter(_rate(cap) < cap).withColumn("place", _place(cap))
    change = F.col("docs") * F.col("size") * (1 - 2 * _rounded_up())
    nearest = Window.partitionBy("source").orderBy(F.abs(F.col("place") - F.col("threshold")), "mark")
    near = (placed.select("source", "mark", change.alias("change"), F.row_number().over(nearest).alias("n"))
            .filter(F.col("n") <= CANDIDATES)
            .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("change", "mark"))).alias("near")))
    nobody = F.struct(F.lit(0).cast("long").alias("change"), F.lit(None).cast("long").alias("mark"))
    near = near.withColumn("near", F.concat(F.array(nobody, nobody), "near"))
    pairs = F.flatten(F.transform("near", lambda a, i: F.transform("near", lambda b, j: F.when(i < j, F.struct(
        F.abs(F.col("over") + a["change"] + b["change"]).alias("miss"), F.array(a["mark"], b["mark"]).alias("marks"))))))
    moved = F.coalesce(F.array_compact(F.array_min(pairs)["marks"]), F.array().cast("array<bigint>"))
    return kept(_beside(rates, near, "left").select(*rates.columns, moved.alias("moved")), "mix-moves")


def mix_sources(docs: DataFrame, targets: DataFrame, *, cap: int = 2, size: Column | None = None, mark: Column | None = None) -> DataFrame:
    """All documents with the number of copies (0 .. cap) that the mix takes.

    `targets` has (source, target) with the tokens wanted per source; a source
    without a row there is not taken.  `size` defaults to the number of words
    (null text: 0), `mark`, by whose value documents are chosen, to a hash of id
    and text.  Each source's taken tokens come near the target, where the cap
    allows: a source of few documents may miss it by part of one.  Reruns give
    the same copies.  Null sources form a source of their own; documents of size
    0 change no sum; repeated rows get the same copies; empty tables give an
    empty result.  Output columns size, copies and target replace input columns
    of those names.
    """
    size = word_count(F.col("text")) if size is None else size
    mark = F.xxhash64(F.col("doc_id"), F.col("text")) if mark is None else mark
    names = [c for c in docs.columns if c.lower() not in ("size", "copies", "target")]
    # The documents' own columns travel in one, so that none can clash with those used here.
    own = F.struct(*[F.col(f"`{c}`") for c in names]).alias("own")
    marked = docs.select(own, "source", size.cast("long").alias("size"), mark.alias("mark"))
    rows = kept(marked.filter("size > 0").groupBy("source", "size", "mark").agg(F.count("*").alias("docs")), "mix-documents")
    rates = solve_rates(rows, targets.select("source", F.col("target").cast("double")), float(cap))
    rates = _with_moves(rows, _with_threshold(rows, rates, float(cap)), float(cap))

    taken = _beside(marked, rates, "left").withColumn("place", _place(float(cap)))
    whole = F.floor(_rate(float(cap)))
    up = F.when(F.array_contains("moved", F.col("mark")), 1 - _rounded_up()).otherwise(_rounded_up())
    copies = F.when(_rate(float(cap)) >= cap, F.lit(cap)).otherwise(whole + up)
    return taken.select("own.*", "size", "target", F.coalesce(copies, F.lit(0)).cast("int").alias("copies"))
