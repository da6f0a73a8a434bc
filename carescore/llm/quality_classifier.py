"""A quality classifier on word vectors made by random indexing.

Every word has a fixed random index vector, drawn from its hash.  The context vector of a
frequent word is the sum of its neighbours' index vectors over the training texts, so words
used alike have vectors alike.  A text is the mean of its words' context and index vectors,
with how far these means are from chance and how long the text is.  A network of two layers
turns that into a score; a temperature, fitted on texts kept out of training, makes the
scores honest probabilities.

Training takes a bounded number of labelled texts and runs as one Spark task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.llm.tasks import map_batches
from carescore.llm.textbatch import hash_words, mix, split_words, text_bytes

MAX_TRAINING_TEXTS = 12_000
DIMENSIONS = 32
VOCABULARY = 30_000
MIN_COUNT = 3
WINDOW = 2
HIDDEN = 32
EPOCHS = 60
CUTOFF = 0.3
_TABLE = np.random.default_rng(20).standard_normal((4096, DIMENSIONS)).astype(np.float32)  # index vectors by hash
_STEP = 1 << 16


def _text_sums(first: np.ndarray, vectors_of) -> np.ndarray:
    """Sums of word vectors by text; only some words' vectors are in memory at a time."""
    out, n = np.zeros((len(first) - 1, DIMENSIONS)), int(first[-1])
    for a in range(0, n, _STEP):
        b = min(a + _STEP, n)
        low, high = int(np.searchsorted(first, a, side="right")) - 1, int(np.searchsorted(first, b, side="left"))
        starts = np.clip(first[low:high], a, b)
        full = np.diff(np.append(starts, b)) > 0
        out[np.arange(low, high)[full]] += np.add.reduceat(vectors_of(a, b), starts[full] - a, axis=0)
    return out


class WordVectors:
    """Context vectors of the frequent words, by word hash."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors

    @classmethod
    def learn(cls, hashes: np.ndarray, first: np.ndarray) -> WordVectors:
        """From the words of some texts; windows stay within a text."""
        keys, counts = np.unique(hashes, return_counts=True)
        frequent = np.argsort(-counts, kind="stable")[:VOCABULARY]
        keys = np.sort(keys[frequent[counts[frequent] >= MIN_COUNT]])
        sums = np.zeros((len(keys) + 1, DIMENSIONS))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        index = (mix(hashes) & np.uint64(4095)).astype(np.int64)
        place = np.searchsorted(keys, hashes)
        place[keys[np.minimum(place, len(keys) - 1)] != hashes if len(keys) else slice(None)] = len(keys)
        for a in range(0, len(hashes), _STEP):
            at = np.arange(a, min(a + _STEP, len(hashes)))
            near = np.zeros((len(at), DIMENSIONS), dtype=np.float32)
            for d in (*range(-WINDOW, 0), *range(1, WINDOW + 1)):
                other = np.clip(at + d, 0, len(hashes) - 1)
                near += _TABLE[index[other]] * ((text[other] == text[at]) & (other == at + d))[:, None]
            order = np.argsort(place[at], kind="stable")
            groups, starts = np.unique(place[at][order], return_index=True)
            sums[groups] += np.add.reduceat(near[order], starts, axis=0)
        sums = sums[:-1] - sums[:-1].mean(axis=0) if len(keys) else sums[:-1]
        return cls(keys, (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32))

    def pool(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One row of features per text; a text without words is all zeros."""
        index = (mix(hashes) & np.uint64(4095)).astype(np.int64)
        place = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        known = self.keys[place] == hashes if len(self.keys) else np.zeros(len(hashes), bool)
        context = lambda a, b: self.vectors[place[a:b]] * known[a:b, None] if len(self.keys) else np.zeros((b - a, DIMENSIONS))
        n = np.maximum(np.diff(first), 1)[:, None]
        means = [_text_sums(first, context) / n, _text_sums(first, lambda a, b: _TABLE[index[a:b]]) / n]
        share = np.diff(np.concatenate(([0], np.cumsum(known)))[first])[:, None] / n
        # Means of unrelated vectors shrink with the root of the count; those of repeated words do not.
        spread = [np.log1p(np.linalg.norm(m, axis=1, keepdims=True) * np.sqrt(n)) for m in means]
        return np.hstack([*means, *spread, share, np.log(n)])


class Network:
    """Two layers: tanh units, then one logit, divided by a temperature."""

    def __init__(self, inputs: int, seed: int = 1):
        pick = np.random.default_rng(seed)
        self.weights = [pick.standard_normal((inputs, HIDDEN)) / np.sqrt(inputs), np.zeros(HIDDEN), pick.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
        self.mean, self.scale, self.temperature = np.zeros(inputs), np.ones(inputs), 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))

    def train(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adam on the log loss with some weight decay; one text in five only sets the temperature."""
        kept_out = np.arange(len(x)) % 5 == 4
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        inputs, target = ((x - self.mean) / self.scale)[~kept_out], y[~kept_out]
        slope, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        pick, step = np.random.default_rng(2), 0
        for _ in range(EPOCHS):
            order = pick.permutation(len(inputs))
            for a in range(0, len(order), 128):
                a_x, a_y, step = inputs[order[a:a + 128]], target[order[a:a + 128]], step + 1
                w1, b1, w2, b2 = self.weights
                hidden = np.tanh(a_x @ w1 + b1)
                error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -500, 500))) - a_y) / len(a_y)
                back = np.outer(error, w2) * (1 - hidden**2)
                for i, g in enumerate((a_x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True))):
                    slope[i] = 0.9 * slope[i] + 0.1 * g
                    square[i] = 0.999 * square[i] + 0.001 * g**2
                    self.weights[i] = self.weights[i] - 0.003 * (slope[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
        if kept_out.any():
            logits, target = self.logits(x[kept_out]), y[kept_out]
            losses = {t: np.mean(np.logaddexp(0, np.where(target == 1, -1, 1) * logits / t)) for t in np.geomspace(0.25, 10, 60)}
            self.temperature = min(losses, key=losses.get)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    return hash_words(data, words), words.first


def _trained(words: np.ndarray, first: np.ndarray, labels: np.ndarray) -> bytes:
    """Word vectors and network of some texts, given by the hashes of their words."""
    vectors = WordVectors.learn(words, first)
    network = Network(2 * DIMENSIONS + 4)
    if len(labels):
        network.train(vectors.pool(words, first), labels)
    else:
        network.weights[2][:] = 0
    out = io.BytesIO()
    np.savez(out, keys=vectors.keys, vectors=vectors.vectors, mean=network.mean, scale=network.scale, temperature=network.temperature, **{f"w{i}": w for i, w in enumerate(network.weights)})
    return out.getvalue()


def fit_classifier(labelled: DataFrame, text_col: str, label_col: str, max_texts: int = MAX_TRAINING_TEXTS) -> bytes:
    """The model of at most ``max_texts`` labelled texts (0 or 1), those with the lowest hashes of their text.

    Rows without a label are left out.  With no labels every score is a half; with one
    label only, scores lean towards it.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.xxhash64(text_col).alias("order"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("double").alias("label"))
    total = rows.count()
    if not total:
        return _trained(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0))
    if total > max_texts:  # a little over the share needed, then the exact number
        share = min(1.0, 1.1 * max_texts / total + 0.001)
        rows = rows.where(F.col("order") <= int(-(1 << 63) + share * ((1 << 64) - 1)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, firsts, labels, n = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], [np.zeros(0)], 0
        for batch in batches:
            batch = batch.slice(0, max_texts - sum(map(len, labels)))
            h, first = _words(batch.column(1))
            hashes, firsts, labels, n = [*hashes, h], [*firsts, first[1:] + n], [*labels, batch.column(2).to_numpy()], n + len(h)
        model = _trained(np.concatenate(hashes), np.concatenate(firsts), np.concatenate(labels))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    return bytes(map_batches(rows.repartition(1).sortWithinPartitions("order", "text", "label"), train, "model binary").first().model)


def load_classifier(model: bytes) -> tuple[WordVectors, Network]:
    parts = np.load(io.BytesIO(model))
    network = Network(len(parts["mean"]))
    network.weights = [parts[f"w{i}"] for i in range(4)]
    network.mean, network.scale, network.temperature = parts["mean"], parts["scale"], float(parts["temperature"])
    return WordVectors(parts["keys"], parts["vectors"]), network


def score_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, high is good) of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: VOCABULARY vectors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = load_classifier(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probability(vectors.pool(*_words(batch.column(1)))))], ["doc_id", "score"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)), score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark, base_dir: str) -> DataFrame:
    """A quality score for every document, by a classifier fitted on labelled ones that are not held out."""
    docs, labels = spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet")
    labelled = docs.select("doc_id", "text").join(labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality"), "doc_id")
    scores = score_texts(docs, fit_classifier(labelled, "text", "quality"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
