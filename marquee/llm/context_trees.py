"""Scoring texts with a byte model built by context-tree weighting.

A byte is read as eight binary choices.  For each choice, every context (the
last 0, 1, .. DEPTH bytes) has a Krichevsky-Trofimov estimate from the corpus,
and the weighting mixes the estimates of all depths by how well each explains
the corpus.  Byte n-grams are counted over all training texts by Spark, and
every context that occurs there takes part.  The contexts are dealt to tasks by
their latest bytes; what results is a table with the probability of every n-gram
of the texts.  Tasks hold its most frequent rows, the others are joined.

Beside it stands a word-frequency score as a baseline, with exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import in_tasks, kept
from marquee.llm.words import signed, word_hashes

DEPTH = 6
#: Contexts are dealt to tasks by one byte more; those up to this length (at most 256 per byte) are weighted together.
SHORT = 2
#: Byte n-grams weighted at once, unless more of them share their latest SHORT + 1 bytes of context.
GROUP = 1 << 17
#: The most frequent byte n-grams, so many at most, whose probability every task holds; others are joined.
HELD_GRAMS = 1 << 20
#: Least share of the corpus for a word whose count every task holds; others are joined.
WORD_SHARE = 2.0**-20
#: What ends a text: a byte for the model, a word for the baseline.
END, END_WORD = b"\n", np.uint64(1)
#: Bytes counted at once, and looked up at once.
CHUNK, PIECE = 1 << 22, 1 << 16
#: Distinct codes whose counts a task holds before it sends them.
RUN = 1 << 21
#: Counts are summed in so many parts, as a power of two.
PART_BITS = 11
#: Spreads codes over 64 bits when multiplied by it; its inverse gives them back.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GATHER = np.uint64(pow(int(SPREAD), -1, 2**64))
#: The bits of a word's hash and of DEPTH + 1 bytes.
MASKS = np.uint64(2**64 - 1), np.uint64((1 << 8 * (DEPTH + 1)) - 1)
#: Each gives a code another slot.
FACTORS = SPREAD, GATHER, np.uint64(0xD1342543DE82EF95)
#: Stands in slots without a code.
NO_CODE = np.uint64(2**64 - 1)


class Symbols:
    """Several texts as one run of bytes: of each, DEPTH ends, its lower-cased words with one space between them, and an end."""

    def __init__(self, texts: list[bytes | None]):
        parts, n_words = [], []
        for text in texts:
            words = (text or b"").lower().split()
            parts.append(END * DEPTH + b" ".join(words) + END)
            n_words.append(len(words))
        self.data, self.n_words = b"".join(parts), np.array(n_words)
        self.ends = np.cumsum([len(p) for p in parts])

    def words(self) -> np.ndarray:
        """Hashes of the words, each text's followed by END_WORD."""
        return np.insert(word_hashes(self.data), np.cumsum(self.n_words), END_WORD)

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Every DEPTH + 1 bytes in a row as one number, by first byte, in pieces: the place of the first, all, and those within one text."""
        for start in range(0, len(self.data) - DEPTH, PIECE):
            codes = _grams(self.data[start:start + PIECE + DEPTH])
            inside = np.ones(len(codes), bool)
            first, last = np.searchsorted(self.ends, (start, start + len(codes) + DEPTH), "right")
            across = (self.ends[first:last, None] - np.arange(1, DEPTH + 1)).ravel() - start
            inside[across[(across >= 0) & (across < len(codes))]] = False
            yield start, codes, inside


def _grams(symbols: bytes) -> np.ndarray:
    """Every byte after the first DEPTH, with the DEPTH bytes before it in the higher places."""
    codes, width = np.frombuffer(symbols, np.uint8).astype(np.uint64), 1
    while width <= DEPTH:  # two runs side by side, or overlapping, make a longer one
        step = min(width, DEPTH + 1 - width)
        codes, width = (codes[:-step] << np.uint64(8 * step)) | codes[step:], width + step
    return codes


def _summed(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of some runs of codes and counts, in order, and the sums of their counts; empties the list."""
    codes, counts = (np.concatenate([run[i] for run in runs]) for i in (0, 1))
    runs.clear()
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(counts[order], first)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all lowest bytes first and all highest last: high bytes that are alike compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of DEPTH + 1 bytes in a row (kind 1), summed as far as a task can hold them.

    Bytes of texts that are not for training are listed with a count of 0.  A
    row holds all codes of one part, spread and in order, and their counts.
    """
    texts: dict[bool, list[bytes]] = {True: [], False: []}
    size = {True: 0, False: 0}
    runs: tuple[list, list] = [], []

    def count(trained: bool) -> None:
        symbols = Symbols(texts[trained])
        texts[trained], size[trained] = [], 0
        for kind in (0, 1) if trained else (1,):
            if kind:
                codes, n = np.empty(len(symbols.data), np.uint64), 0
                for _, piece, inside in symbols.grams():
                    piece = piece[inside]
                    codes[n:n + len(piece)] = piece
                    n += len(piece)
                codes = codes[:n]
            else:
                codes = symbols.words()
            codes *= SPREAD
            codes &= MASKS[kind]
            codes.sort()  # in place, as tasks have little memory
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            runs[kind].append((codes[first], np.diff(first, append=len(codes)) * trained))

    def sent(most: int) -> Iterator[pa.RecordBatch]:
        for kind, of_kind in enumerate(runs):
            if sum(len(codes) for codes, _ in of_kind) <= most:
                continue
            codes, counts = _summed(of_kind)
            if len(codes) <= most * 3 // 4:
                of_kind.append((codes, counts))
                continue
            width = int(MASKS[kind]).bit_length() - PART_BITS
            edges = np.append(np.searchsorted(codes, np.arange(1 << PART_BITS, dtype=np.uint64) << np.uint64(width)), len(codes))
            there = np.flatnonzero(np.diff(edges))
            yield pa.record_batch([pa.array(there, pa.int32()), pa.array(np.full(len(there), kind, np.int32)),
                                   *[pa.array([_packed(v[edges[i]:edges[i + 1]]) for i in there], pa.binary()) for v in (codes, counts)]],
                                  names=["part", "kind", "codes", "counts"])

    for batch in batches:
        for trained, text in zip(*batch.columns):
            trained = trained.as_py()
            texts[trained].append(text.as_py() or b"")
            size[trained] += len(texts[trained][-1])
            if size[trained] > CHUNK:
                count(trained)
                yield from sent(RUN)
    for trained in texts:
        if texts[trained]:
            count(trained)
    yield from sent(0)


def _sum_part(rows: pa.Table) -> pa.Table:
    """One row for each kind and code of a part, with the sum of its counts."""
    runs: tuple[list, list] = [], []
    for kind, codes, counts in zip(*(rows[c].to_pylist() for c in ("kind", "codes", "counts"))):
        runs[kind].append((_unpacked(codes, np.uint64), _unpacked(counts, np.int64)))
    sums = [(kind, *_summed(of_kind)) for kind, of_kind in enumerate(runs) if of_kind]
    return pa.concat_tables([pa.table([pa.array(np.full(len(codes), kind, np.int32)), pa.array(signed((codes * GATHER) & MASKS[kind])), pa.array(counts)],
                                      names=["kind", "code", "n"]) for kind, codes, counts in sums])


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log(gamma(n + 1/2) / gamma(1/2)), by Stirling's series from 8 on."""
    small = np.concatenate([[0.0], np.cumsum(np.log(np.arange(8) + 0.5))])
    x = np.maximum(n, 8) + 0.5
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - 0.5 * np.log(np.pi)
    return np.where(n < 8, small[np.minimum(n, 8).astype(int)], series)


def _kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with so many zeros and ones under the Krichevsky-Trofimov estimate."""
    total = zeros + ones
    x = total + 1
    factorial = np.where(total < 1, 0.0, (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3))
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - factorial


def _choices(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight binary choices behind each n-gram's last byte, one after the other, and which of them are ones.

    A choice is named by the context and, in the lowest byte, a one and the bits chosen before.
    """
    bit = np.arange(8, dtype=np.uint64)
    last = grams[:, None] & np.uint64(255)
    node = (np.uint64(1) << bit) | (last >> (np.uint64(8) - bit))
    return ((grams[:, None] - last) | node).ravel(), ((last >> (np.uint64(7) - bit)) & np.uint64(1)).astype(bool).ravel()


def _shorter(choices: np.ndarray, depth: int) -> np.ndarray:
    """The same choices with only the latest `depth` bytes as context."""
    return choices & np.uint64((1 << 8 * (depth + 1)) - 1)


class ContextTrees:
    """Binary choices merged into those of ever shorter contexts, from `deepest` to `shortest` bytes.

    `zeros` and `ones` count what followed each choice in training; `longer` is
    the log probability that still longer contexts give to it.
    """

    def __init__(self, choices: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray, deepest: int, shortest: int):
        self.levels = []
        for depth in range(deepest, shortest - 1, -1):
            choices, place = np.unique(_shorter(choices, depth), return_inverse=True)
            zeros, ones, longer = (np.bincount(place, v, len(choices)) for v in (zeros, ones, longer))
            own, share = _kt_log(zeros, ones), np.ones(len(choices))
            if depth < DEPTH:
                both = np.logaddexp(own, longer) - np.log(2)
                own, share = both, 0.5 * np.exp(own - both)
            self.levels.append((place, zeros, ones, share))
            longer = own
        self.choices, self.zeros, self.ones, self.weighted = choices, zeros, ones, longer

    def chances(self, mixed: np.ndarray, left: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of a one for every choice that was given, as the last of three arrays.

        The arguments say the same of the next shorter contexts: what these add
        to the mixture, the weight they leave, and the probability if a choice
        never came up in a longer context.
        """
        for place, zeros, ones, share in reversed(self.levels):
            one = (ones + 0.5) / (zeros + ones + 1)
            chance = np.where(zeros + ones > 0, mixed + left * one, chance)
            mixed, left = mixed + left * share * one, left * (1 - share)
            mixed, left, chance = mixed[place], left[place], chance[place]
        return mixed, left, chance


def _root(trees: ContextTrees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(trees.choices)
    return np.zeros(n), np.ones(n), np.full(n, 0.5)


def _trees(grams: np.ndarray, counts: np.ndarray) -> tuple[ContextTrees, np.ndarray]:
    """The contexts longer than SHORT of some n-grams, and which of the n-grams' choices are ones."""
    choices, is_one = _choices(grams)
    n = np.repeat(counts, 8)
    return ContextTrees(choices, n * ~is_one, n * is_one, np.zeros(len(n)), DEPTH, SHORT + 1), is_one


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A task's n-grams and counts in groups that no context longer than SHORT is in twice."""
    parts = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches]
    if not parts:
        return
    grams, counts = (np.concatenate(p) for p in zip(*parts))
    latest = _shorter(grams, SHORT + 1) >> np.uint64(8)
    order = np.argsort(latest, kind="stable")
    grams, counts, latest = grams[order], counts[order], latest[order]
    start = 0
    while start < len(grams):
        end = np.searchsorted(latest, latest[min(start + GROUP, len(grams)) - 1], "left")
        if end <= start or start + GROUP >= len(grams):
            end = np.searchsorted(latest, latest[min(start + GROUP, len(grams)) - 1], "right")
        yield grams[start:end], counts[start:end]
        start = end


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's contexts add to the choices in contexts of SHORT bytes."""
    for grams, counts in _groups(batches):
        trees, _ = _trees(grams, counts)
        choices, place = np.unique(_shorter(trees.choices, SHORT), return_inverse=True)
        sums = [np.bincount(place, v, len(choices)) for v in (trees.zeros, trees.ones, trees.weighted)]
        yield pa.record_batch([pa.array(signed(choices)), *map(pa.array, sums)], names=["choice", "zeros", "ones", "longer"])


def _gram_scores(short: np.ndarray, states: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Log10 probability of every n-gram's last byte; `states` are those of the choices `short`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _groups(batches):
            trees, is_one = _trees(grams, counts)
            at = np.searchsorted(short, _shorter(trees.choices, SHORT))
            one = trees.chances(*[s[at] for s in states])[2]
            logs = np.log10(np.where(is_one, one, 1 - one)).reshape(-1, 8).sum(axis=1)
            yield pa.record_batch([pa.array(signed(grams)), pa.array(counts), pa.array(logs)], names=["code", "n", "log10"])

    return run


def score_grams(grams: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of every n-gram (code, n) after the others, from all their counts."""
    dealt = grams.select("code", "n").repartition(F.shiftrightunsigned("code", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1)))
    merged = in_tasks(dealt, _merge, "choice long, zeros double, ones double, longer double").groupBy("choice").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")])
    rows = merged.toArrow().sort_by("choice")  # at most 255 choices for each of 256**SHORT contexts
    short, *sums = (rows[c].to_numpy() for c in rows.column_names)
    top = ContextTrees(short.view(np.uint64), *sums, SHORT, 0)
    return kept(in_tasks(dealt, _gram_scores(short.view(np.uint64), top.chances(*_root(top))), "code long, n long, log10 double"), "scores-grams")


def _frequent(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and log10 probabilities of the most frequent n-grams, at most HELD_GRAMS, the most frequent last."""
    level = F.floor(8 * F.log2("n"))
    sizes = sorted(grams.filter("n > 0").groupBy(level.alias("level")).count().collect(), reverse=True)  # 8 for each power of two
    totals = np.cumsum([r[1] for r in sizes])
    levels = [r.level for r, total in zip(sizes, totals) if total <= HELD_GRAMS]
    rows = grams.filter((F.col("n") > 0) & (level >= (levels[-1] if levels else 1 << 20))).select("n", "code", "log10").toArrow().sort_by("n")
    return rows["code"].to_numpy().view(np.uint64), rows["log10"].to_numpy()


class Held:
    """Values of codes, given with the most frequent last, for quick look-up.

    A code has a slot for each of FACTORS; the few whose slots more frequent ones took are not held.
    """

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        bits = (4 * len(codes) - 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.codes, self.values = np.full(1 << bits, NO_CODE), np.zeros(1 << bits)
        for factor in FACTORS:
            slot = (codes * factor) >> self.shift
            free = self.codes[slot] == NO_CODE
            self.codes[slot[free]], self.values[slot[free]] = codes[free], values[free]
            left = self.codes[slot] != codes
            codes, values = codes[left], values[left]

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes' values, 0 for those that are not held, and the places of these."""
        slot = (codes * FACTORS[0]) >> self.shift
        there = self.codes[slot] == codes
        values, others = self.values[slot] * there, np.flatnonzero(~there)
        for factor in FACTORS[1:]:
            codes = codes[~there]
            slot = (codes * factor) >> self.shift
            there = self.codes[slot] == codes
            values[others[there]] = self.values[slot[there]]
            others = others[~there]
        return values, others


def _score(words: tuple[np.ndarray, np.ndarray], grams: tuple[np.ndarray, np.ndarray]):
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()), ("common_known", pa.int64()), ("common_score", pa.float64()),
                        ("held_score", pa.float64()), ("rare", pa.list_(pa.int64())), ("rare_grams", pa.list_(pa.int64()))])

    def groups(texts: pa.Array) -> Iterator[list[bytes | None]]:
        group, size = [], 0
        for text in texts:
            group.append(text.as_py())
            size += len(group[-1] or b"")
            if size > 4 * PIECE:
                yield group
                group, size = [], 0
        if group:
            yield group

    def lists(counts: np.ndarray, parts: list[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(signed(np.concatenate(parts))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_words, held_grams = Held(*words), Held(*grams)
        for batch in batches:
            if not batch.num_rows:
                continue
            found, rare, rare_grams = [], [], []
            for texts in groups(batch.column(3)):
                symbols = Symbols(texts)
                tokens, ends = symbols.words(), np.cumsum(symbols.n_words + 1)
                values, others = held_words.find(tokens)
                n_rare = np.diff(np.searchsorted(others, ends), prepend=0)
                common = np.add.reduceat(values, np.append(0, ends[:-1]))
                rare.append(tokens[others])

                scores, n_rare_grams = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
                for start, codes, inside in symbols.grams():
                    values, others = held_grams.find(codes)
                    others = others[inside[others]]
                    first, last = np.searchsorted(symbols.ends, (start, start + len(codes) - 1), "right")
                    ends = symbols.ends[first:last + 1] - start
                    scores[first:last + 1] += np.add.reduceat(values * inside, np.append(0, ends[:-1]))
                    n_rare_grams[first:last + 1] += np.diff(np.searchsorted(others, ends), prepend=0)
                    rare_grams.append(codes[others])
                found.append((symbols.n_words + 1, symbols.n_words + 1 - n_rare, common, scores, n_rare, n_rare_grams))
            *columns, n_rare, n_rare_grams = (np.concatenate(c) for c in zip(*found))
            yield pa.record_batch([*batch.columns[:3], *map(pa.array, columns), lists(n_rare, rare), lists(n_rare_grams, rare_grams)], schema=schema)

    return run, ("row long, doc_id long, trained boolean, n_tokens long, common_known long, common_score double, held_score double, "
                 "rare array<long>, rare_grams array<long>")


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Every document's log10 probability under the byte model and under word frequencies.

    Both learn from the rows with `is_training`.  Returns doc_id, trained,
    n_tokens (words and one end), n_known (tokens that occur in training),
    train_tokens, base_score (add-one smoothed word frequencies) and score.
    Letters A-Z are lower-cased; a null text is an end alone; repeated
    rows are scored, and learnt from, once each.  Without training rows both
    models are uniform.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(is_training, F.lit(False)).alias("trained"), F.col("text").cast("binary").alias("text"))
    parts = in_tasks(texts.select("trained", "text"), _count, "part int, kind int, codes binary, counts binary")
    counts = kept(parts.groupBy("part").applyInArrow(_sum_part, "kind int, code long, n long"), "scores-counts")
    words, grams = counts.filter("kind = 0").select("code", "n"), counts.filter("kind = 1").select("code", "n")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    gram_scores = score_grams(grams)

    common = words.filter(F.col("n") >= WORD_SHARE * train_tokens).toArrow().sort_by("n")  # at most 1 / WORD_SHARE rows
    held_words = common["code"].to_numpy().view(np.uint64), np.log10(common["n"].to_numpy() + 1.0)

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "trained", "text")
    scored = kept(in_tasks(numbered, *_score(held_words, _frequent(gram_scores))), "scores-texts")
    rare = scored.select("row", F.explode("rare").alias("code"))
    found = rare.join(words, "code").groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_score"))
    rare_grams = scored.select("row", F.explode("rare_grams").alias("code"))
    others = rare_grams.join(gram_scores, "code").groupBy("row").agg(F.sum("log10").alias("others_score"))
    level = float(np.log10(train_tokens + distinct + 1.0))
    return scored.join(found, "row", "left").join(others, "row", "left").select(
        "doc_id", "trained", "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * level).alias("base_score"),
        (F.col("held_score") + F.coalesce("others_score", F.lit(0.0))).alias("score"))
