"""Spelling variants: words that differ in one letter, and the common form each stands for.

Candidates are generated, not compared: every word is edited in all ways, and
each edit is looked up in Bloom filters of the vocabulary, one for each word
length, that every task holds.  Edits that no filter knows, nearly all, end
there.  The others are joined with the vocabulary, which removes what the
filters let through by chance.

A filter is blocked: a word sets a few bits of one 64-bit block, so a look-up
reads one number.  All filters together take at most FILTER_BYTES; a larger
vocabulary only lets more edits through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import written
from tripmart.llm.words import mix

#: Words longer than this share a filter.
LONGEST = 40

#: The most that all filters take together, and the bits for each word below that.
FILTER_BYTES, BITS_PER_WORD = 64 << 20, 24

#: Blocks of a filter that are built, and sent to the driver, together.
CHUNK = 4096

#: Words whose edits one task looks up.
WORDS_PER_TASK = 20_000

_rng = np.random.default_rng(12)
_PLACES = _rng.integers(0, 64, (4096, 5)).astype(np.uint64)
#: The bits that a word sets in its block, by the last 12 bits of its hash.
_MASKS = np.bitwise_or.reduce(np.uint64(1) << _PLACES, axis=1)


def _letters(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _weights(n: int) -> np.ndarray:
    """A factor for each place of a word, the same for every length."""
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C13, dtype=np.uint64), dtype=np.uint64)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of one length and the code points of each, about a million at a time."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, (1 << 20) // max(length, 1))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            text = "".join(words.take(pa.array(part)).to_pylist())
            yield part, np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).reshape(len(part), length)


def _hashed(words: pa.Array) -> np.ndarray:
    out = np.empty(len(words), dtype=np.uint64)
    for rows, codes in _by_length(words):
        out[rows] = mix((_letters(codes) * _weights(codes.shape[1])).sum(axis=1, dtype=np.uint64))
    return out


def word_hash(word: Column | str) -> Column:
    """A 64-bit hash of a word's code points."""

    @F.arrow_udf("bigint")
    def of(words: pa.Array) -> pa.Array:
        return pa.array(_hashed(words).view(np.int64))

    return of(word)


def count_words(docs: DataFrame, text_column: str = "text", letters: str = "A-Za-zÀ-ÿ", shortest: int = 7) -> DataFrame:
    """The words of all texts and how often each occurs: ``word, n``.

    A word is an unbroken run of ``letters`` with at least ``shortest`` of them;
    A-Z count as a-z.  Null and empty texts have none.
    """
    words = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))).alias("word"))
    return words.groupBy(F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")).agg(F.count("*").alias("n"))


def _filters(words: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length, built in chunks that are spread over tasks."""
    scale = min(1.0, FILTER_BYTES * 4 / max(1, sum(sizes.values()) * BITS_PER_WORD))  # rounding up may double a filter
    bits = {length: max(0, int(np.ceil(np.log2(max(1.0, n * scale * BITS_PER_WORD / 64))))) for length, n in sizes.items()}

    def built(table: pa.Table) -> pa.Table:
        length, hashes = table["length"][0].as_py(), table["h"].to_numpy().view(np.uint64)
        blocks = np.zeros(min(CHUNK, 1 << bits[length]), dtype=np.uint64)
        at = _block(hashes, bits[length])
        np.bitwise_or.at(blocks, (at % np.uint64(CHUNK)).astype(np.int64), _MASKS[hashes & np.uint64(4095)])
        return pa.table({"length": [length], "chunk": [int(at[0]) // CHUNK], "blocks": [blocks.tobytes()]})

    rows = words.join(F.broadcast(words.sparkSession.createDataFrame(sorted(bits.items()), "length int, bits int")), "length")
    chunk = F.when(F.col("bits") > 12, F.expr("shiftrightunsigned(h, 76 - bits)")).otherwise(0)
    parts = rows.select("length", "h", chunk.alias("part")).groupBy("length", "part").applyInArrow(built, "length bigint, chunk bigint, blocks binary")
    filters = {length: np.zeros(1 << n, dtype=np.uint64) for length, n in bits.items()}
    for row in parts.toLocalIterator():
        found = np.frombuffer(row["blocks"], dtype=np.uint64)
        filters[row["length"]][row["chunk"] * CHUNK : row["chunk"] * CHUNK + len(found)] |= found
    return filters


def _block(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> np.uint64(64 - bits) if bits else np.zeros(len(hashes), dtype=np.uint64)


def _edits(codes: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all words with one letter replaced by a later one or left out: the new length, the row of each, and the hashes.

    The other edits lead back from the words found so, so each pair of near words is found once.
    """
    n, length = codes.shape
    letters, weights = _letters(codes), _weights(length)
    terms = letters * weights
    others = terms.sum(axis=1, dtype=np.uint64)[:, None] - terms
    for letter in alphabet:
        rows, places = np.nonzero(codes < letter)
        yield length, rows, mix(others[rows, places] + _letters(letter[None]) * weights[places])
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    moved = letters[:, 1:] * weights[:-1]
    after = np.concatenate([moved[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1], np.zeros((n, 1), dtype=np.uint64)], axis=1)
    first = np.concatenate([np.ones((n, 1), dtype=bool), codes[:, 1:] != codes[:, :-1]], axis=1)  # of equal letters in a row
    rows, places = np.nonzero(first)
    yield length - 1, rows, mix((before + after)[rows, places])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter inserted, deleted or replaced: ``a, n_a, b, n_b``, each pair once.

    ``words`` is a written table ``word, n, h, length`` of distinct words, as ``spelling_variants`` makes it.
    """
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}  # LONGEST rows at most
    found = words.select(F.explode(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in found), dtype=np.uint32)
    filters = words.sparkSession.sparkContext.broadcast(_filters(words, sizes))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["h"].to_numpy()
            for part, codes in _by_length(batch["word"]):
                for length, rows, hashes in _edits(codes, alphabet):
                    blocks = filters.value.get(min(length, LONGEST))
                    if blocks is None:
                        continue
                    masks = _MASKS[hashes & np.uint64(4095)]
                    hits = np.flatnonzero(blocks[_block(hashes, len(blocks).bit_length() - 1)] & masks == masks)
                    yield pa.RecordBatch.from_arrays([pa.array(own[part[rows[hits]]]), pa.array(hashes[hits].view(np.int64))], names=["from", "to"])

    tasks = 1 + sum(sizes.values()) // WORDS_PER_TASK
    pairs = written(words.select("word", "h").repartition(tasks, "h").mapInArrow(known, "from bigint, to bigint"), "edits")
    side = lambda x, h: words.select(F.col("h").alias(h), F.col("word").alias(x), F.col("n").alias(f"n_{x}"))
    exact = pairs.join(side("b", "to"), "to").join(side("a", "from"), "from")
    # Hashes may agree by chance, so the words themselves decide.
    return exact.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b")


def spelling_variants(counts: DataFrame, shortest: int = 7, rarest: int = 2, times: int = 10) -> DataFrame:
    """For every word its near words and the common form that it is a variant of.

    ``counts`` has the columns ``word, n``; rows of equal words are added up, null
    words ignored.  Words of fewer than ``shortest`` letters or ``rarest``
    occurrences are left out.  Returns ``word, form, root, n, n_near, form_n``.
    ``form`` is the most frequent of the ``n_near`` words that differ in one
    letter, the first in code-point order if several are, provided that it occurs
    ``times`` as often; else null.  ``root`` is reached by following forms.
    """
    words = counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).where((F.length("word") >= shortest) & (F.col("n") >= rarest))
    words = words.select("word", "n", word_hash("word").alias("h"), F.least(F.length("word"), F.lit(LONGEST)).alias("length"))
    words = written(words, "vocabulary")
    pairs = written(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a")).toDF("word", "n", "other", "n_other")
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_other")).alias("minus"), "other")).alias("best"))
    common = -F.col("best.minus") >= times * F.col("n")
    form = (F.when(common, value).alias(name) for name, value in (("form", F.col("best.other")), ("form_n", -F.col("best.minus"))))
    best = written(best.select("word", "n_near", *form), "forms")

    # A form is ``times`` as frequent as its variant, so no path of forms is long; each step doubles what is followed.
    forms = roots = best.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    found = words.select("word", "n").join(best, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")
