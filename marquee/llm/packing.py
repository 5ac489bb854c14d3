"""Packing of documents into token sequences along a space-filling curve.

Each document's tokens, hashed to random directions and summed, give a point in
a few dimensions; documents that use the same words lie close together.  The
points are ordered by their place on a Hilbert curve, which passes through
neighbouring points one after another, and the documents' tokens are laid end to
end in that order and cut every so many tokens.  Only the last sequence can have
padding.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import chain
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.sharding import arrange, as_signed
from marquee.llm.tables import columns_of, in_tasks, kept
from marquee.llm.words import word_edges, word_hashes

DIMENSIONS, GRID_BITS = 4, 10
#: Tokens that one task sorts, and the most parts into which a corpus is dealt.
PART_TOKENS, MOST_PARTS = 1 << 24, 20_000
#: Places for strings whose tokens a task remembers, the most such tokens, and bytes of text that it splits at once.
PLACES, MOST_IDS, CHUNK = 1 << 19, 1 << 21, 1 << 21
#: Kinds of bytes: of letters and of punctuation that never belong to one token, of white space, and all others.
_OTHER, _LETTER, _MARK, _SPACE = 0, 1, 2, 8
#: First byte of the letters from À to ÿ in UTF-8.
_WESTERN = 0xC3


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows), `bits` per coordinate.

    Bit by bit from the top, the part of the cube that a point lies in is
    rotated and reflected into the curve's standard position; the coordinates'
    bits, Gray-decoded, then interleave to the key.
    """
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        low = np.uint64((1 << level) - 1)
        for axis in range(len(x)):
            inside = (x[axis] >> np.uint64(level)) & one == one
            swap = np.where(inside, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(level)) & one == one, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << one) | ((x[axis] >> np.uint64(level)) & one)
    return key


def _cut(text: AnyStr, starts: np.ndarray, ends: np.ndarray) -> list[AnyStr]:
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


class KnownIds:
    """Token ids of strings, found by the strings' hashes, in bounded memory.

    Every hash has one place; a newer string takes it from an older one.
    """

    def __init__(self):
        self.hashes = np.zeros(PLACES, np.uint64)
        self.starts, self.counts = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
        self.ids = np.empty(0, np.uint32)

    def lay(self, hashes: np.ndarray,
            learn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """All strings' ids in a row, and where each string's begin (and the last one's end).

        `learn` gets the positions of strings not met before and returns ids,
        and where each string's start in them and how many they are.
        """
        if len(self.ids) > MOST_IDS:
            self.__init__()
        places = (hashes & np.uint64(PLACES - 1)).view(np.int64)
        starts, counts = self.starts[places], self.counts[places]
        new = np.flatnonzero(self.hashes[places] != hashes)
        if len(new):
            distinct, first, at = np.unique(hashes[new], return_index=True, return_inverse=True)
            ids, begins, lengths = learn(new[first])
            begins = begins + len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            starts[new], counts[new] = begins[at], lengths[at]
            taken = places[new[first]]
            self.hashes[taken], self.starts[taken], self.counts[taken] = distinct, begins, lengths
        stops = np.append(0, np.cumsum(counts))
        return self.ids[np.repeat(starts - stops[:-1], counts) + np.arange(stops[-1])], stops


class WordTokenizer:
    """Token ids of whole texts by way of their distinct words.

    For tokenizers that drop white space and never join words across it, a
    text's ids are its words' ids in a row.  Where the tokenizer also reads
    capitals as small letters and parts letters from punctuation, a word of
    Western European letters and punctuation has the ids of its runs of either.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.words, self.runs = KnownIds(), KnownIds()
        # Runs go to the vocabulary's model at once, with each byte as the character that stands for it there.
        self.model, as_bytes = self.tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.characters = np.arange(256, dtype="<u4")
        for letter in map(chr, range(256)):
            self.characters[list(letter.encode())] = [ord(c) for c in as_bytes.pre_tokenize_str(letter)[0][0]]
        # An apostrophe can belong to the letters after it, and the vocabulary's own marks are found across runs.
        apart = "'" + "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds = np.full(256, _OTHER, np.uint8)
        self.kinds[[ord(c) for c in string.punctuation if c not in apart]] = _MARK
        self.kinds[list(string.ascii_letters.encode())], self.kinds[ord(" ")] = _LETTER, _SPACE
        sample = "(Été-ÀB_c.)$$ß".encode()
        by_runs, _ = self._of_runs(np.frombuffer(sample, np.uint8), self._kinds_of(sample), np.zeros(1, np.int64))
        if not np.array_equal(by_runs, self._whole([sample])[0]):
            self.kinds[:] = _OTHER

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of every text."""
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHUNK or end == len(texts):
                yield from self._encode(texts[start:end])
                start, size = end, 0

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = b" ".join(texts)
        starts, ends = word_edges(joined)
        laid, stops = self.words.lay(word_hashes(joined), lambda new: self._learn(_cut(joined, starts[new], ends[new])))
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(laid, stops[np.searchsorted(starts, text_ends[:-1])])

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of new words, where each word's start in them and how many they are."""
        lines = b" ".join(words) + b" "
        sizes = np.array([len(w) + 1 for w in words])
        starts, kinds = np.cumsum(sizes) - sizes, self._kinds_of(lines)
        in_runs = np.minimum.reduceat(kinds, starts) != _OTHER
        inside, sizes = np.repeat(in_runs, sizes), sizes[in_runs]
        ids, counts = self._of_runs(np.frombuffer(lines, np.uint8)[inside], kinds[inside], np.cumsum(sizes) - sizes)
        others, other_counts = self._whole([words[i] for i in np.flatnonzero(~in_runs)])
        order = np.argsort(~in_runs, kind="stable")
        lengths, begins = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        lengths[order] = counts = np.concatenate([counts, other_counts])
        begins[order] = np.cumsum(counts) - counts
        return np.concatenate([ids, others]), begins, lengths

    def _whole(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and their numbers, by the whole tokenizer."""
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def _kinds_of(self, lines: bytes) -> np.ndarray:
        data = np.frombuffer(lines, np.uint8)
        kinds = self.kinds[data]
        western = np.flatnonzero(data[:-1] == _WESTERN)
        second = data[western + 1]
        # The signs × and ÷ lie among these letters.
        western = western[(second >= 0x80) & (second != 0x97) & (second != 0xB7)]
        kinds[western] = kinds[western + 1] = self.kinds[ord("a")]
        return kinds

    def _of_runs(self, data: np.ndarray, kinds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters and punctuation and their numbers, from the ids of their runs of either."""
        small = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        western = np.flatnonzero(data[:-1] == _WESTERN) + 1
        small[western] += np.uint8(32) * (data[western] < 0x9F)
        cuts = np.flatnonzero(kinds[1:] + kinds[:-1] == _LETTER + _MARK) + 1
        runs = np.insert(small, cuts, ord(" ")).tobytes()
        ids, stops = self.runs.lay(word_hashes(runs), lambda new: self._learn_runs(runs, new))
        firsts = np.arange(len(starts)) + np.searchsorted(cuts, starts)
        return ids, np.diff(stops[np.append(firsts, len(stops) - 1)])

    def _learn_runs(self, runs: bytes, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends = word_edges(runs)
        text = self.characters[np.frombuffer(runs, np.uint8)].tobytes().decode("utf-32-le")
        found = [[t.id for t in self.model.tokenize(run)] for run in _cut(text, starts[new], ends[new])]
        lengths = np.array([len(ids) for ids in found], np.int64)
        return np.array(list(chain.from_iterable(found)), np.uint32), np.cumsum(lengths) - lengths, lengths


def _tokenize(definition: str, end_id: int):
    schema = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        size = max(tokenizer.tokenizer.get_vocab_size(), end_id + 1)
        width = "<u2" if size <= 1 << 16 else "<u4"
        # Later ids are longer, rarer strings and say more about a text.
        directions = np.random.RandomState(7).normal(size=(size, DIMENSIONS)) * np.log(np.arange(size) + 2.0)[:, None]
        lengths = np.log(np.arange(size) + 2.0) ** 2
        for batch in batches:
            docs, marks, texts = columns_of(batch)
            points, counts, out = np.zeros((len(docs), DIMENSIONS)), [], []
            for row, ids in enumerate(tokenizer.encode([t or b"" for t in texts])):
                ids = np.append(ids, np.uint32(end_id))
                used, times = np.unique(ids, return_counts=True)
                points[row] = np.sqrt(times) @ directions[used] / np.sqrt(times @ lengths[used])
                counts.append(len(ids))
                out.append(ids.astype(width).tobytes())
            grid = np.minimum((1 << GRID_BITS) / (1 + np.exp(-1.7 * points)), (1 << GRID_BITS) - 1)
            places = hilbert_keys(grid, GRID_BITS) if docs else np.empty(0, np.uint64)
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(marks, pa.int64()), pa.array(places.astype(np.int64)),
                                   pa.array(counts, pa.int64()), pa.array(out, pa.binary())], schema=schema)

    return run, "doc_id long, mark long, place long, n_tokens long, ids binary"


def _pieces(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, total, ids, first in zip(*columns_of(batch)):
                ids = np.frombuffer(ids, f"<u{len(ids) // total}").astype("<u4")
                cuts = [0, *range(length - first % length, total, length), total]
                rows += [(doc, a, b - a, ids[a:b].tobytes(), total, *divmod(first + a, length)) for a, b in zip(cuts, cuts[1:])]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces that fill sequences of `length` tokens.

    `tokenizer` is the text of a tokenizer definition (JSON).  A document's
    tokens are those of its text (null or empty: none), then `end_id`.  Returns
    per piece doc_id, start (in the document), length, ids (little-endian
    32-bit), doc_tokens, sequence_id and offset (in the sequence).  Every
    sequence but the last is full.  Repeated rows are packed once each.
    """
    marked = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("mark"), F.col("text").cast("binary").alias("text"))
    tokens = kept(in_tasks(marked, *_tokenize(tokenizer, end_id)), "packing-tokens")
    # The hash in the lower bits lets many equal documents be dealt to several tasks.
    hashed = 64 - DIMENSIONS * GRID_BITS
    key = F.shiftleft("place", hashed).bitwiseOR(F.shiftrightunsigned("mark", 64 - hashed))
    keys = tokens.select(key.alias("key"), F.col("n_tokens").alias("size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    placed = arrange(tokens.withColumn("__key", key), keys, min(MOST_PARTS, total // PART_TOKENS + 1), 0.1, MOST_PARTS)
    along = Window.partitionBy("__at").orderBy(as_signed("__key"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = placed.withColumn("__at", F.col("__part.part")).withColumn("first", F.sum("n_tokens").over(along) - F.col("n_tokens") + F.col("__part.bytes"))
    return in_tasks(laid.select("doc_id", "n_tokens", "ids", "first"), *_pieces(length))
