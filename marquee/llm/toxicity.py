"""Find toxic documents, learning from confirmed ones and from unlabelled text.

Hardly anybody labels harmless text well, so the classifier never sees a
"harmless" label.  It learns from two samples: confirmed toxic documents, and
documents drawn from the whole corpus, of which an unknown part is toxic.  The
risk of calling harmless text toxic is estimated on the second sample less the
part that toxic documents must contribute, given their share of the corpus;
where that estimate turns negative, the model has begun to fit the sample by
heart, and training steps back (non-negative positive-unlabelled learning).

A document's features are its distinct words and their beginnings, so a stem
counts under any ending and in any language.  Only features that are clearly
more frequent in confirmed toxic documents take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import in_tasks, kept, without
from marquee.llm.words import blocks, mix, powers, signed

#: Sampled documents of either kind from which the classifier learns, at most.
SAMPLE = 20_000
#: Evidence (twice the log-likelihood ratio) that a feature must show, chosen on a validation part of the learnable rows.
EVIDENCE = 12.0
#: Features of the model at most; those with the most evidence.
FEATURES = 1 << 13

_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2**64)
_VALUES = np.random.RandomState(12).randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER = np.array([chr(i).isalnum() or i > 127 for i in range(256)])
#: Bytes of a word's beginnings.
BEGINNINGS = (4, 5, 6, 7, 8)


def word_features(text: bytes) -> np.ndarray:
    """Hashes of all words and their beginnings, repeats included."""
    out = []
    for block in blocks(text):
        data = np.frombuffer(block, np.uint8)
        letter = np.zeros(len(data) + 2, bool)
        letter[1:-1] = _LETTER[data]
        edges = np.flatnonzero(letter[1:] != letter[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
        undo = powers(_UNDO, len(data) + 1)
        out.append(mix((sums[end] - sums[start]) * undo[start]))
        for size in BEGINNINGS:
            begin = start[end - start >= size]
            out.append(mix((sums[begin + size] - sums[begin]) * undo[begin] + np.uint64(size)))
    return signed(np.concatenate(out))


@dataclass
class Model:
    """Sorted feature hashes with their weights; a score is the sigmoid of their sum over the features present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.features & 0xFFFFF] = True

    def present(self, text: bytes) -> np.ndarray:
        """Places of the model's features that the text has."""
        found = word_features(text)
        found = np.unique(found[self._maybe[found & 0xFFFFF]])
        place = np.searchsorted(self.features, found)
        return place[self.features[np.minimum(place, len(self.features) - 1)] == found] if len(self.features) else place[:0]

    def score(self, text: bytes) -> float:
        return float(_sigmoid(self.weights[self.present(text)].sum() + self.bias))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], features: int, share: float,
                steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the logistic risk, corrected for the toxic ``share`` of unlabelled text.

    Each document is the array of its features' places.
    """
    def entries(docs):
        return np.repeat(np.arange(len(docs), dtype=np.int32), [len(d) for d in docs]), np.concatenate([*docs, np.empty(0, np.int32)])

    (toxic_row, toxic_feature), (any_row, any_feature) = entries(toxic), entries(unlabelled)
    w = np.zeros(features + 1)
    w[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z_toxic = np.bincount(toxic_row, w[toxic_feature], len(toxic)) + w[-1]
        z_any = np.bincount(any_row, w[any_feature], len(unlabelled)) + w[-1]
        harmless_risk = np.logaddexp(0, z_any).mean() - share * np.logaddexp(0, z_toxic).mean()
        if harmless_risk >= 0:
            slope_toxic = np.full(len(toxic), -share / len(toxic))
            slope_any = _sigmoid(z_any) / len(unlabelled)
        else:  # step back: only undo the fit to the unlabelled sample
            slope_toxic = share * _sigmoid(z_toxic) / len(toxic)
            slope_any = -_sigmoid(z_any) / len(unlabelled)
        slope = np.append(np.bincount(toxic_feature, slope_toxic[toxic_row], features)
                          + np.bincount(any_feature, slope_any[any_row], features) + decay * w[:-1],
                          slope_toxic.sum() + slope_any.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _sampled(rows: DataFrame, bound: int) -> DataFrame:
    """About ``bound`` rows, chosen by their ids' hashes; all if there are no more."""
    n = rows.count()
    return rows if n <= bound else rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(bound / n * (1 << 30)))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For runs of documents: how many of each kind have a feature."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            of_kind = part["toxic"].to_numpy(zero_copy_only=False)
            texts = part["__text"].cast(pa.binary()).to_pylist()
            counts = []
            for kind in (True, False):
                found = [np.unique(word_features(t)) for t, k in zip(texts, of_kind) if k == kind]
                counts.append(np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True))
            for (feature, n), name in zip(counts, ("toxic", "unlabelled")):
                zero = np.zeros(len(n), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(feature), pa.array(n if name == "toxic" else zero), pa.array(zero if name == "toxic" else n)],
                    names=["feature", "toxic", "unlabelled"])


def train(toxic_docs: DataFrame, any_docs: DataFrame, share: float) -> Model:
    """A model from samples of confirmed toxic documents and of all documents (column ``__text``).

    Without confirmed documents every text scores 0.
    """
    toxic_docs = toxic_docs.select("__text", F.lit(True).alias("toxic"))
    any_docs = any_docs.select("__text", F.lit(False).alias("toxic"))
    learnt = kept(toxic_docs.unionByName(any_docs), "toxicity-sample")
    size = {r.toxic: r["count"] for r in learnt.groupBy("toxic").count().collect()}
    if True not in size:
        return Model(np.empty(0, np.int64), np.empty(0), -40.0)
    counts = (in_tasks(learnt, _feature_counts, "feature long, toxic long, unlabelled long")
              .groupBy("feature").agg(F.sum("toxic").alias("n"), F.sum("unlabelled").alias("m")))
    expected = (F.col("m") + 1) * (size[True] / (size[False] + 1))
    evidence = 2 * (F.col("n") * F.log(F.col("n") / expected) - F.col("n") + expected)
    clear = counts.filter((F.col("n") > expected) & (evidence > EVIDENCE)).orderBy(F.desc(evidence), "feature").limit(FEATURES)
    features = np.sort(np.array([r.feature for r in clear.select("feature").collect()], np.int64))
    finder = Model(features, np.zeros(len(features)), 0.0)

    def present(batches):
        for batch in batches:
            found = [finder.present(t) for t in batch["__text"].cast(pa.binary()).to_pylist()]
            places = pa.array([f.astype(np.int32).tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["toxic"], places], names=["toxic", "places"])

    # Two samples of bounded size, as packed integers.
    rows = in_tasks(learnt, present, "toxic boolean, places binary").orderBy("toxic", "places").collect()
    weights, bias = fit_weights(*[[np.frombuffer(r.places, np.int32) for r in rows if r.toxic == kind] for kind in (True, False)],
                                len(features), min(max(share, 1e-3), 0.9))
    return Model(features, weights, bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, share: float | None = None,
                   sample: int = SAMPLE) -> DataFrame:
    """Add ``toxicity`` to every document: 0 to 1, higher where ``labels.toxic`` is likelier 1.

    ``labels`` has ``doc_id`` and ``toxic``.  Only documents for which
    ``learn_from`` (an expression on ``doc_id``) holds, and only their labels,
    are learnt from: about ``sample`` confirmed toxic ones and as many of all.
    ``share`` is the toxic part of the corpus; by default
    that of the labelled documents.  Scores depend on the text alone.

    Null text counts as empty.  A document whose labels contradict each other
    is toxic; null labels and null ids label nothing.  Repeated rows are scored
    alike, an empty table gives an empty result, and an input column named
    toxicity is replaced.
    """
    rows = without(docs, "toxicity", "__text").withColumn("__text", F.lower(F.coalesce("text", F.lit(""))))
    known = labels.filter(learn_from & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("__toxic"))
    if share is None:
        share = known.agg(F.avg(F.when(F.col("__toxic") == 1, 1.0).otherwise(0.0))).first()[0] or 0.0
    confirmed = _sampled(known.filter("__toxic = 1"), sample)  # few enough to broadcast, by the bound
    learnable = rows.filter(learn_from).select("doc_id", "__text")
    model = train(learnable.join(F.broadcast(confirmed), "doc_id"), _sampled(learnable, sample), share)

    def score(batches):
        for batch in batches:
            scores = [model.score(t) for t in batch["__text"].cast(pa.binary()).to_pylist()]
            out = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "__text"] + [("toxicity", pa.array(scores, pa.float64()))]
            yield pa.RecordBatch.from_arrays([c for _, c in out], names=[n for n, _ in out])

    return in_tasks(rows, score, rows.drop("__text").schema.add("toxicity", "double"))
