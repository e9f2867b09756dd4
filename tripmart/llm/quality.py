"""Text quality without labels: simple rules vote, and a linear scorer learns from what they agree on.

Each rule calls a text good or bad or abstains.  Expectation-maximisation over
the counts of all vote patterns estimates how often each rule is right, and
with that the probability that a text of each pattern is good.  These
probabilities train a linear scorer on hashed three-byte sequences, which also
tells texts apart on which rules abstain or disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.toxicity import LANGUAGES
from tripmart.llm.words import text_bytes, word_hashes

#: About so many texts, chosen by the hash of their ids, train the scorer; votes are counted over all.
MOST_TEXTS = 4000

#: Hash buckets as bits, and training steps.
BUCKET_BITS, STEPS = 16, 120

BAD, GOOD, ABSTAINS = 0, 1, 2


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: First bytes of the letters beyond a-z, and of those from scripts that mostly write without spaces.
BEYOND, UNSPACED = np.arange(256) >= 0xC0, np.arange(256) >= 0xE3
LETTER = UPPER | _bytes("abcdefghijklmnopqrstuvwxyz") | BEYOND
SYMBOL = _bytes("#$%&*|<>{}[]=^~\\@_+")
SHOUT = _bytes("!")

#: Rules: what they measure, bad below, good from, good up to, bad above.
RULES = (
    ("capitals among letters", -1.0, 0.0, 0.12, 0.3),
    ("symbols for each word", -1.0, 0.0, 0.05, 0.3),
    ("exclamation marks for each word", -1.0, 0.0, 0.03, 0.2),
    ("words equal to the one before", -1.0, 0.0, 0.05, 0.2),
    ("words equal to the second one before", -1.0, 0.0, 0.06, 0.2),
    ("function words among words", 0.01, 0.08, 0.7, 0.9),
    ("letters for each word", 1.5, 3.0, 9.0, 14.0),
)


def _repeats(words: np.ndarray, starts: np.ndarray, back: int) -> np.ndarray:
    """Whether each word is the one so many places before it in its text."""
    same = np.zeros(len(words), dtype=bool)
    same[back:] = words[back:] == words[:-back]
    for k in range(back):
        first = starts[:-1] + k
        same[first[first < starts[1:]]] = False
    return same


#: The lack of known function words says nothing about a text with fewer words, or with a larger share of letters
#: beyond a-z, which may be in another language.
FEW_WORDS, ANOTHER_LANGUAGE = 40, 0.05

#: Values on which the rules for function words and for letters abstain.
NO_FUNCTION_WORDS, NO_LETTERS = 0.05, 2.0


def measures(texts: pa.Array) -> np.ndarray:
    """What each rule measures, a row for each text; NaN for a text without words."""
    data, offsets = text_bytes(texts)
    words, starts = word_hashes(texts)

    def count(marked: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[at]).astype(np.float64)

    known = word_hashes(pa.array([" ".join(LANGUAGES.values())]))[0]
    n = np.where(np.diff(starts) > 0, np.diff(starts), np.nan)
    letters = count(LETTER[data])
    function_words = count(np.isin(words, known), starts) / n
    foreign = (count(BEYOND[data]) > ANOTHER_LANGUAGE * letters) & (function_words < 0.01)
    shares = (
        count(UPPER[data]) / np.maximum(letters, 1),
        count(SYMBOL[data]) / n,
        count(SHOUT[data]) / n,
        count(_repeats(words, starts, 1), starts) / n,
        count(_repeats(words, starts, 2), starts) / n,
        np.where((n >= FEW_WORDS) & ~foreign, function_words, NO_FUNCTION_WORDS),
        np.where(count(UNSPACED[data]) > 0.3 * letters, NO_LETTERS, letters / n) + 0 * n,
    )
    return np.stack(shares, axis=1)


def votes(texts: pa.Array) -> np.ndarray:
    """Each rule's vote, a row for each text; a text without words is bad by all."""
    found = measures(texts)
    out = np.full(found.shape, ABSTAINS)
    for k, (_, bad_below, good_from, good_to, bad_above) in enumerate(RULES):
        x = found[:, k]
        out[(x >= good_from) & (x <= good_to), k] = GOOD
        out[(x < bad_below) | (x > bad_above), k] = BAD
    out[np.isnan(found[:, -1])] = BAD
    return out


def vote_pattern(text: Column | str) -> Column:
    """The votes of all rules on a text, a digit for each."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        rows = [votes(texts.slice(at, 256)) for at in range(0, len(texts), 256)]
        return pa.array(["".join(map(str, row)) for part in rows for row in part.tolist()], pa.string())

    return of(text)


def agree(patterns: dict[str, int], rounds: int = 200) -> tuple[dict[str, float], np.ndarray]:
    """The probability of good for each vote pattern, and how likely each rule is right when it votes.

    Starts from bad for any text with a bad vote, since each rule looks for a
    fault of its own, and alternates between estimating each rule's votes on
    good and on bad texts, and each pattern's probability from those.
    """
    seen = np.array([[int(v) for v in p] for p in patterns])
    weight = np.array([*patterns.values()], dtype=np.float64)
    good = np.where((seen == BAD).any(1), 0.2, 0.9)
    hits = np.stack([seen == v for v in (BAD, GOOD, ABSTAINS)], axis=2).astype(np.float64)
    for _ in range(rounds):
        both = np.stack([1 - good, good])
        chance = np.einsum("yp,p,prv->yrv", both, weight, hits) + 0.5
        chance /= chance.sum(2, keepdims=True)
        share = both @ weight + 1
        logs = np.log(share / share.sum())[:, None] + np.einsum("prv,yrv->yp", hits, np.log(chance))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    right = (weight * good) @ hits[:, :, GOOD] + (weight * (1 - good)) @ hits[:, :, BAD]
    return dict(zip(patterns, good.tolist(), strict=True)), right / np.maximum(weight @ (hits[:, :, GOOD] + hits[:, :, BAD]), 1)


@dataclass
class Scorer:
    """A weight for each bucket, one for the share of repeated words, and the bias.

    Buckets that no text learned from had, as in another language, weigh nothing;
    so far as a text consists of them, ``prior``, the log odds of good texts in the corpus, takes the place of the bias.
    """

    weights: np.ndarray
    repeats: float
    bias: float
    prior: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        buckets, starts, ends = _buckets(texts)
        sums = np.concatenate([[0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        new = np.concatenate([[0], np.cumsum((self.weights == 0)[buckets], dtype=np.int64)])
        length = np.maximum(ends - starts, 1)
        logits = self.bias + (sums[ends] - sums[starts] + (self.prior - self.bias) * (new[ends] - new[starts])) / length
        return 1 / (1 + np.exp(-logits - self.repeats * _repeated_share(texts)))


def _repeated_share(texts: pa.Array) -> np.ndarray:
    words, starts = word_hashes(texts)
    sums = np.concatenate([[0], np.cumsum(_repeats(words, starts, 1))])
    return (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all three-byte sequences of the joined texts, and where each text's own begin and end."""
    data, offsets = text_bytes(texts)
    x = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    keys = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
    buckets = (keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return buckets, offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])


def train(texts: list[str], good: np.ndarray) -> Scorer:
    """Logistic regression on the share that each bucket has of a text, for probabilities as labels."""
    good = np.asarray(good, dtype=np.float64)
    size = 1 << BUCKET_BITS
    scorer = Scorer(np.zeros(size, dtype=np.float32), 0.0, 0.0)
    if not len(texts):
        return scorer
    scorer.prior = float(np.log((good.sum() + 1) / ((1 - good).sum() + 1)))
    repeated = np.concatenate([_repeated_share(pa.array(texts[at : at + 256], pa.string())) for at in range(0, len(texts), 256)])
    rows, columns, shares = [], [], []
    for i, text in enumerate(texts):
        buckets, starts, ends = _buckets(pa.array([text]))
        found, n = np.unique(buckets[starts[0] : ends[0]], return_counts=True)
        rows.append(np.full(len(found), i))
        columns.append(found)
        shares.append(n / max(1, n.sum()))
    row, column, share = (np.concatenate(x) for x in (rows, columns, shares))
    w, m, v = np.zeros((3, size))
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 0.01), 0.5 / max(1 - good.mean(), 0.01)) / len(texts)
    for t in range(1, STEPS + 1):
        logits = scorer.bias + scorer.repeats * repeated + np.bincount(row, share * w[column], len(texts))
        error = balance * (1 / (1 + np.exp(-logits)) - good)
        gradient = np.bincount(column, share * error[row], size) + 1e-7 * w
        m += 0.1 * (gradient - m)
        v += 0.01 * (gradient**2 - v)
        w -= 0.5 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
        scorer.bias -= 0.5 * float(error.sum())
        scorer.repeats -= 5.0 * float(error @ repeated)
    scorer.weights = w.astype(np.float32)
    return scorer


def train_on(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Scorer:
    """Count the votes on all texts, weigh the rules, and train the scorer on about MOST_TEXTS of the texts."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counted = rows.groupBy(vote_pattern("text").alias("votes")).count().collect()  # at most 3 to the number of rules
    if not counted:
        return Scorer(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 0.0, 0.0)
    probability, _ = agree({r["votes"]: r["count"] for r in counted})
    share = min(1.0, MOST_TEXTS / sum(r["count"] for r in counted))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000)).select("text").limit(2 * MOST_TEXTS)
    texts = [r["text"] for r in chosen.collect()]
    patterns = ["".join(map(str, v)) for at in range(0, len(texts), 256) for v in votes(pa.array(texts[at : at + 256])).tolist()]
    return train(texts, np.array([probability.get(p, 0.5) for p in patterns]))


def quality(text: Column | str, scorer: Scorer) -> Column:
    """Probability from 0 to 1 that a whole text is good; 0 for a null text or one without words."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for at in range(0, len(texts), 256):
            part = texts.slice(at, 256)
            out.append(np.where(np.diff(word_hashes(part)[1]) > 0, scorer.scores(part), 0.0))
        return pa.array(np.concatenate(out))

    return of(text)
