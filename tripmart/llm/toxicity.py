"""Toxic texts, by a small convolutional network over hashed words.

The hashes of each word and of its beginnings, which its inflected forms share,
select embeddings that are added up; filters over one, two and three words
run along the whole text, the largest response of each counts, and a logistic
layer weighs them.  Numpy trains it on a bounded set of labelled texts.  The
score is then shifted so that 0.5 is the best threshold for the text's
language, which is guessed from its function words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import word_hashes

#: Labelled texts learned from at most, those whose ids have the smallest hashes.
MOST_TEXTS = 3000

#: Texts that a word or beginning must be in to have an embedding; others add nothing.
LEAST_TEXTS = 4

#: Lengths of the beginnings of a word, in bytes.
BEGINNINGS = (4, 5)

DIMENSIONS, FILTERS, WIDTHS, EPOCHS = 8, 8, (1, 2, 3), 40

#: Function words that tell languages apart.
LANGUAGES = {
    "en": "the and of is that with was for this are",
    "de": "der die und den das ist nicht mit von ein",
    "fr": "le les des une est et dans pour qui du",
    "es": "el los las una y por con del su que",
}


@dataclass
class Network:
    """``words`` are sorted hashes; row i + 1 of ``embedding`` belongs to the i-th, row 0 to all others."""

    words: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0).astype(np.int32)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """What every filter makes of every place; a filter that would reach beyond the end sees unknown words there."""
        x = self.embedding[rows].sum(1)
        out = np.empty((len(rows), len(self.biases)), dtype=np.float32)
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            part = x @ filters[0]
            for i in range(1, width):
                part[: len(x) - i] += x[i:] @ filters[i]
            out[:, k * FILTERS : (k + 1) * FILTERS] = part
        return out + self.biases

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled, 0) @ self.weights + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, starts = _padded(self, *word_hashes(texts, BEGINNINGS))
        logits = self.logits(np.maximum.reduceat(self.responses(rows), starts[:-1]))
        return 1 / (1 + np.exp(self.thresholds[self.language(rows, starts)] - logits))

    def language(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Place in LANGUAGES, or behind them if no function word tells."""
        votes = np.add.reduceat(self.languages[rows[:, 0]], starts[:-1])
        return np.where(votes.max(1) > 0, votes.argmax(1), len(LANGUAGES))


def _padded(network: Network, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all texts, with unknown words between them so that no filter sees two texts."""
    gap = max(WIDTHS)
    starts = offsets + gap * np.arange(len(offsets))
    rows = np.zeros((starts[-1], hashes.shape[1]), dtype=np.int32)
    rows[np.arange(len(hashes)) + gap * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = network.rows(hashes)
    return rows, starts


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap at which the fewest texts fall on the wrong side."""
    order = np.argsort(logits)
    x, y = logits[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + (~y).sum() - np.concatenate([[0], np.cumsum(~y)])
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    gaps = edges[best + 1] - edges[best]
    at = best[gaps.argmax()]
    return float((edges[at] + edges[at + 1]) / 2)


def train(texts: list[str], toxic: np.ndarray, seed: int = 1) -> Network:
    """Learn from texts and their labels; with only one kind of label all texts get its score."""
    toxic = np.asarray(toxic, dtype=bool)
    rng = np.random.default_rng(seed)
    hashes, offsets = word_hashes(pa.array(texts, pa.string()), BEGINNINGS)
    of = np.repeat(np.arange(len(texts)), np.diff(offsets) * hashes.shape[1])
    known, each = np.unique(hashes, return_inverse=True)
    pairs = np.unique(each.ravel() * np.int64(max(1, len(texts))) + of)
    word, text = np.divmod(pairs, max(1, len(texts)))
    count = np.bincount(word, minlength=len(known))
    bad = np.bincount(word, weights=toxic[text], minlength=len(known))
    function_words = {k: word_hashes(pa.array([w]))[0] for k, w in LANGUAGES.items()}
    enough = (count >= LEAST_TEXTS) | np.isin(known, np.concatenate([*function_words.values()]))
    known, count, bad = known[enough], count[enough], bad[enough]
    if not len(known):
        known, count, bad = np.zeros(1, np.uint64), np.ones(1), np.zeros(1)

    # An embedding begins with how much more often its word is in toxic texts than in others.
    share = max(1, toxic.sum()) / max(1, (~toxic).sum())
    odds = np.clip(np.log((bad + 0.3) / (count - bad + 0.3) / share), -3, 3)
    embedding = rng.normal(0, 0.05, (len(known) + 1, DIMENSIONS)).astype(np.float32)
    embedding[0], embedding[1:, 0] = 0, odds
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 0.7
    languages = np.zeros((len(known) + 1, len(LANGUAGES)), dtype=np.float32)
    for k, words in enumerate(function_words.values()):
        languages[1:, k] = np.isin(known, words)
    parts = len(WIDTHS) * FILTERS
    network = Network(
        known, embedding, filters, np.full(parts, -0.5, np.float32), np.full(parts, 0.1, np.float32), -1.0, languages, np.zeros(len(LANGUAGES) + 1)
    )
    if not toxic.any() or toxic.all():
        network.weights[:], network.bias = 0, 4.0 if toxic.any() else -4.0
        return network

    rows, starts = _padded(network, hashes, offsets)
    balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (~toxic).mean())
    moments: dict[int, list[np.ndarray]] = {}

    def step(k: int, values: np.ndarray, gradient: np.ndarray, t: int) -> None:
        """Adam."""
        m, v = moments.setdefault(k, [np.zeros_like(values), np.zeros_like(values)])
        m += 0.1 * (gradient - m)
        v += 0.01 * (gradient**2 - v)
        values -= (0.02 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)).astype(np.float32)

    docs = np.arange(len(texts))
    for t in range(1, EPOCHS + 1):
        if t % 5 == 1:  # where the filters respond most changes slowly
            top = np.stack([a + network.responses(rows[a:b]).argmax(0) for a, b in zip(starts[:-1], starts[1:], strict=True)])
        pooled = np.tile(network.biases, (len(texts), 1))
        windows = []
        for k, width in enumerate(WIDTHS):
            at = top[:, k * FILTERS : (k + 1) * FILTERS]
            windows.append([rows[np.minimum(at + i, len(rows) - 1)] for i in range(width)])
            for i in range(width):
                pooled[:, k * FILTERS : (k + 1) * FILTERS] += np.einsum("nfd,df->nf", network.embedding[windows[k][i]].sum(2), network.filters[k][i])
        error = balance * (1 / (1 + np.exp(-network.logits(pooled))) - toxic) / len(docs)
        back = (error[:, None] * network.weights * (pooled > 0)).astype(np.float32)
        to_embedding = 1e-5 * network.embedding
        for k, width in enumerate(WIDTHS):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            gradient = 1e-5 * network.filters[k]
            for i in range(width):
                gradient[i] += np.einsum("nfd,nf->df", network.embedding[windows[k][i]].sum(2), part)
                np.add.at(to_embedding, windows[k][i], (part[:, :, None] * network.filters[k][i].T)[:, :, None])
            step(k, network.filters[k], gradient, t)
        weights = np.maximum(pooled, 0).T @ error + 1e-4 * network.weights
        step(10, network.biases, back.sum(0), t)
        step(11, network.weights, weights.astype(np.float32), t)
        to_embedding[0] = 0
        step(12, network.embedding, to_embedding, t)
        network.embedding[0] = 0
        network.bias -= 0.5 * float(error.sum())

    logits = network.logits(np.stack([network.responses(rows[a:b]).max(0) for a, b in zip(starts[:-1], starts[1:], strict=True)]))
    language = network.language(rows, starts)
    network.thresholds[:] = _threshold(logits, toxic)
    for k in range(len(LANGUAGES)):
        own = language == k
        if min(toxic[own].sum(), (~toxic[own]).sum()) >= 20:
            network.thresholds[k] = _threshold(logits[own], toxic[own])
    return network


def train_on(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Network:
    """Learn from the texts of at most MOST_TEXTS labelled rows; rows without a label or text are left out."""
    chosen = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(id_column, F.col(label_column).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_column), "label").limit(MOST_TEXTS)
    rows = docs.select(id_column, F.col(text_column).alias("text")).where("text is not null").join(F.broadcast(chosen), id_column)
    rows = rows.select("text", "label").toPandas()
    return train(rows["text"].tolist(), rows["label"].to_numpy(dtype=np.int64) == 1)


def toxicity(text: Column | str, network: Network) -> Column:
    """Score from 0 to 1 of a whole text, toxic from 0.5 on; a null or empty text is scored as one without words."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([network.scores(texts.slice(at, 64)) for at in range(0, len(texts), 64)] or [np.empty(0)]).astype(np.float64))

    return of(text)
