"""A quality classifier that reads documents passage by passage.

Labels belong to documents, but what makes one bad may stand in a few of its
passages.  Every passage is encoded as a vector, gated attention learns from the
document labels how much each passage counts, and the weighted sum of a document's
passages is scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_columns import add_text_columns, text_blocks
from riskspark.llm.word_arrays import WHITE_SPACE, SpanHasher, word_spans

PASSAGE_WORDS = 64
#: Labelled documents to learn from; a larger set of labels is sampled by the hash of its ids.
SAMPLE_DOCS = 6000
#: Score from which a document counts as good.
THRESHOLD = 0.3
#: Kinds of characters whose share in a passage is a feature.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>@=_~^{}[]", "|/\\", "!?", ".,;:", "\"'()-"]
#: Buckets for the hashes of words, whose shares are features too.
WORD_BUCKETS = 16
HIDDEN, STEPS, BATCH, RATE, DECAY = 16, 1500, 128, 0.01, 1e-4


class AttentionModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    weight: np.ndarray
    bias: np.ndarray


def encode_passages(hasher: SpanHasher, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature vector for each passage of the rows of a text block, and its row.
    A text without words is one passage of zeros."""
    rows = len(bounds) - 1
    starts, ends, row = word_spans(~WHITE_SPACE[data], bounds)
    n_words = np.bincount(row, minlength=rows)
    passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    before, base = np.cumsum(n_words) - n_words, np.cumsum(passages) - passages
    passage = base[row] + (np.arange(len(row)) - before[row]) // PASSAGE_WORDS
    total = int(passages.sum())
    count = lambda x=None: np.bincount(passage, x, minlength=total)
    words = hasher.hashes(hasher.prefix(data), starts, ends)
    size = ends - starts
    n, chars = np.maximum(count(), 1), np.maximum(count(size), 1)
    kind_of = np.zeros(256, np.uint8)
    for k, members in enumerate(KINDS, 1):
        kind_of[list(members.encode())] = k
    kinds = kind_of[data]
    features = [np.log1p(count()), count(size) / n / 10]
    for k in range(1, len(KINDS) + 1):
        sums = np.concatenate([[0], np.cumsum(kinds == k)])
        features.append(count(sums[ends] - sums[starts]) / chars)
    same = np.append(False, (words[1:] == words[:-1]) & (passage[1:] == passage[:-1]))[: len(words)]
    keys = np.unique(words ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    features += [count(same) / n, np.bincount(passage[keys], minlength=total) / n]
    buckets = np.bincount(passage * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=total * WORD_BUCKETS)
    features = np.column_stack([*features, buckets.reshape(total, WORD_BUCKETS) / n[:, None]])
    return features, np.repeat(np.arange(rows), passages)


def _forward(m: AttentionModel, x: np.ndarray, first: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    value, gate = np.tanh(x @ m.value), 1 / (1 + np.exp(-(x @ m.gate)))
    logit = (value * gate) @ m.attention
    share = np.exp(logit - np.maximum.reduceat(logit, first)[row])
    share /= np.add.reduceat(share, first)[row]
    pooled = np.add.reduceat(x * share[:, None], first)
    return value, gate, share, pooled, 1 / (1 + np.exp(-np.clip(pooled @ m.weight + m.bias, -30, 30)))


def _standard(m: AttentionModel, features: np.ndarray) -> np.ndarray:
    return np.clip((features - m.mean) / m.scale, -8, 8)


def fit_attention(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Learns from documents of ``sizes`` passages each, by Adam on the log loss."""
    random = np.random.default_rng(seed)
    n = features.shape[1]
    scale = features.std(axis=0)
    model = AttentionModel(features.mean(axis=0), np.where(scale > 1e-9, scale, 1), random.normal(0, 0.3, (n, HIDDEN)), random.normal(0, 0.3, (n, HIDDEN)), np.zeros(HIDDEN), np.zeros(n), np.zeros(1))
    x, start = _standard(model, features), np.cumsum(sizes) - sizes
    weights = [w.copy() for w in model[2:]]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        docs = random.integers(0, len(sizes), BATCH)
        own = np.concatenate([np.arange(start[d], start[d] + sizes[d]) for d in docs])
        first, row = np.cumsum(sizes[docs]) - sizes[docs], np.repeat(np.arange(BATCH), sizes[docs])
        m, own = AttentionModel(*model[:2], *weights), x[own]
        value, gate, share, pooled, score = _forward(m, own, first, row)
        error = (score - labels[docs]) / BATCH
        slope = error[row] * share * (own @ m.weight - (pooled @ m.weight)[row])
        inner = slope[:, None] * m.attention
        slopes = [own.T @ (inner * gate * (1 - value**2)), own.T @ (inner * value * gate * (1 - gate)), (value * gate).T @ slope, pooled.T @ error, np.array([error.sum()])]
        for w, g, (mean, square) in zip(weights, slopes, moments, strict=True):
            g = g + DECAY * w
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= RATE * (1 - step / STEPS) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(*model[:2], *weights)


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely a document is good.  Null
    and empty texts are scored as one empty passage; repeated rows score alike."""
    def start():
        hasher = SpanHasher()

        def compute(texts: pa.Array) -> list[pa.Array]:
            scores = [np.zeros(0)]
            for data, bounds in text_blocks(texts):
                features, row = encode_passages(hasher, data, bounds)
                scores.append(_forward(model, _standard(model, features), np.searchsorted(row, np.arange(len(bounds) - 1)), row)[-1])
            return [pa.array(np.round(np.concatenate(scores), 9))]  # matrix products differ in the last bits with the rows around

        return compute

    return add_text_columns(docs, text_col, "score double", start)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> AttentionModel:
    """Fits the model to ``sample_docs`` labelled documents, or all if there are fewer.

    Null labels and labels without a document are left out, and of several labels
    of an id the largest counts.  Without any labelled document, every score is 0.5.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(sample_docs)
    found = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("_label", text_col)

    def start():
        hasher = SpanHasher()

        def compute(texts: pa.Array) -> list[pa.Array]:
            vectors = []
            for data, bounds in text_blocks(texts):
                features, row = encode_passages(hasher, data, bounds)
                vectors += [own.astype(np.float32).tobytes() for own in np.split(features, np.searchsorted(row, np.arange(1, len(bounds) - 1)))]
            return [pa.array(vectors, pa.binary())]

        return compute

    rows = add_text_columns(found, text_col, "_vectors binary", start).select("_label", "_vectors").collect()
    n = 2 + len(KINDS) + 2 + WORD_BUCKETS
    if not rows:
        return AttentionModel(np.zeros(n), np.ones(n), np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), np.zeros(HIDDEN), np.zeros(n), np.zeros(1))
    rows.sort(key=lambda r: (bytes(r["_vectors"]), r["_label"]))  # the same model in whatever order tasks end
    vectors = [np.frombuffer(r["_vectors"], np.float32).reshape(-1, n) for r in rows]
    return fit_attention(np.concatenate(vectors).astype(float), np.array([len(v) for v in vectors]), np.array([r["_label"] for r in rows]))


def held_out(id_: Column) -> Column:
    """A fifth of all documents, by the checksum of their id; null ids are held out."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 5 == 0, F.lit(True))
