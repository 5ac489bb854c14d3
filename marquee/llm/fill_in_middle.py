"""Turn documents into fill-in-the-middle training texts.

A text is cut into prefix, middle and suffix at word ends, and the parts are
written behind markers in an order in which the middle comes last.

All texts of a batch lie end to end in one wavelet matrix over the classes of
their bytes: white space, first byte of a word, further character of a word,
continuation byte of a character.  Ranks of these classes combine into the
number of words ended, and of code points, before any position; the cuts are
found by bisection on those counts, for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import in_tasks, without

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OUTPUT = [T.StructField("n", T.LongType()), T.StructField("prefix_chars", T.LongType()),
          T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]

SPACE, WORD_START, IN_WORD, CONTINUED = range(4)
#: Bytes of text indexed at once; a longer text is indexed alone.
BATCH_BYTES = 1 << 22


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[:len(packed)] = packed
        self._before = np.zeros(len(self._words), np.int64)
        np.cumsum(np.bitwise_count(self._words[:-1]), out=self._before[1:])

    def ones(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & low)


class WaveletMatrix:
    """Counts how often any of four classes occurs before a position."""

    def __init__(self, classes: np.ndarray):
        high = classes >= 2
        self._zeros = int(np.count_nonzero(~high))
        self._high = Bits(high)
        self._low = Bits(np.concatenate([classes[~high], classes[high]]) & 1 == 1)
        self._low_ones = int(self._low.ones(np.array([self._zeros]))[0])

    def rank(self, kind: int, i: np.ndarray) -> np.ndarray:
        ones = self._high.ones(i)
        if kind >= 2:
            found = self._low.ones(self._zeros + ones) - self._low_ones
            return found if kind & 1 else ones - found
        found = self._low.ones(i - ones)
        return found if kind & 1 else i - ones - found


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; ``starts`` are the offsets at which texts begin."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~space
    first[1:] &= space[:-1]
    first[starts[starts < len(data)]] = ~space[starts[starts < len(data)]]
    continued = (data & 0xC0) == 0x80
    return np.where(space, SPACE, np.where(first, WORD_START, np.where(continued, CONTINUED, IN_WORD))).astype(np.uint8)


class Texts:
    """Texts laid end to end, and where their units end.

    A unit is a word with the white space before it; white space at the end
    of a text is a unit too.
    """

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        self.start, self.end = edges[:-1], edges[1:]
        self._index = WaveletMatrix(byte_classes(data, self.start))
        self._words_before = self._index.rank(WORD_START, self.start)
        ends_in_space = np.zeros(len(self.start), bool)
        filled = self.end > self.start
        ends_in_space[filled] = self._is_space(self.end[filled] - 1)
        self.words = self._index.rank(WORD_START, self.end) - self._words_before
        self.units = self.words + ends_in_space

    def _is_space(self, i: np.ndarray) -> np.ndarray:
        return self._index.rank(SPACE, i + 1) > self._index.rank(SPACE, i)

    def _words_ended(self, i: np.ndarray) -> np.ndarray:
        """Words of each text that end at or before a position inside it."""
        begun = self._index.rank(WORD_START, i) - self._words_before
        after = np.minimum(i + 1, self.end)
        going_on = sum(self._index.rank(kind, after) - self._index.rank(kind, i) for kind in (IN_WORD, CONTINUED))
        return begun - going_on

    def ends_of(self, unit: np.ndarray) -> np.ndarray:
        """Where each text's given unit ends (its start for 0): the first position with so many words ended."""
        low, high = self.start.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._words_ended(middle) >= unit
            high = np.where(enough, middle, high)
            low = np.where(enough | (low >= high), low, middle + 1)
        return np.where(unit > self.words, self.end, low)

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - start - (self._index.rank(CONTINUED, end) - self._index.rank(CONTINUED, start))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about BATCH_BYTES of text each."""
    sizes = batch["__text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    run = np.cumsum([len(s) for s in sizes]) // BATCH_BYTES
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for start, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(start, end - start)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for batch in (part for whole in batches if whole.num_rows for part in _slices(whole)):
        texts = batch["__text"].cast(pa.binary()).to_pylist()
        edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        index = Texts(np.frombuffer(b"".join(texts), np.uint8), edges)
        one, two = (batch[c].to_numpy() % (index.units + 1) for c in ("__one", "__two"))
        cut1, cut2 = index.ends_of(np.minimum(one, two)), index.ends_of(np.maximum(one, two))
        forms = batch["form"].to_pylist()
        plain = np.array([f == "plain" for f in forms], bool)
        output = []
        for text, form, a, b in zip(texts, forms, cut1 - index.start, cut2 - index.start):
            if form == "psm":
                text = b"".join((p, text[:a], s, text[b:], m, text[a:b]))
            elif form == "spm":
                text = b"".join((s, text[b:], p, text[:a], m, text[a:b]))
            output.append(text)
        columns = [c for n, c in zip(batch.schema.names, batch.columns) if not n.startswith("__")]
        columns += [pa.array(index.units, pa.int64()),
                    pa.array(index.characters(index.start, cut1), pa.int64(), mask=plain),
                    pa.array(index.characters(cut1, cut2), pa.int64(), mask=plain),
                    pa.array(output, pa.binary()).cast(pa.string())]
        names = [n for n in batch.schema.names if not n.startswith("__")] + [f.name for f in OUTPUT]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange about ``percent`` of the documents, ``suffix_first_percent`` of those with the suffix first.

    Which documents, and where they are cut, follows from a hash of seed and
    doc_id, so reruns agree.  Adds to the input columns

    * ``form``: ``plain`` (text as it was), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle),
    * ``n``: units that the text can be cut between,
    * ``prefix_chars``, ``middle_chars``: code points in these parts (null if plain),
    * ``output``: the training text.

    Null text counts as empty; empty texts and those that hold a marker stay
    plain.  A null doc_id counts as an empty one.  Repeated rows give repeated
    results, an empty table an empty one.  Input columns named like a new one
    are replaced, and those that begin with two underscores are left out.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (three % 100 >= percent)
    form = F.when(plain, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = without(docs, "form", *[f.name for f in OUTPUT], *[c for c in docs.columns if c.startswith("__")])
    rows = rows.select("*", form.alias("form"), text.alias("__text"), one.alias("__one"), two.alias("__two"))
    fields = [f for f in rows.schema.fields if not f.name.startswith("__")]
    return in_tasks(rows, _rearranged, T.StructType(fields + OUTPUT))


def restored(output: Column, form: Column) -> Column:
    """The text from which fill_in_middle made ``output``."""
    def between(left: str, right: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(left), F.lit(2)), F.lit(right), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
