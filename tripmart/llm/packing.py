"""Pack tokenized documents into training sequences of one length.

All documents' tokens form one stream that is cut every ``length`` tokens, so
that only the last sequence can be short.  A first pass tokenizes each document
once and writes its ids with its place in its partition; the totals of the
partitions give every partition its place in the stream; a second pass cuts the
documents where sequences end.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import written
from tripmart.llm.tokens import SPLIT_PATTERN


@lru_cache(maxsize=2)
def _encoder(text: str) -> Callable[[str], np.ndarray]:
    """Text to token ids for the content of a tokenizer file with a byte-level BPE.

    Files whose merges stand in the order of their ids give the same ids through
    tiktoken, several times as fast.
    """
    model = json.loads(text)["model"]
    vocabulary, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    order = [vocabulary[a + b] for a, b in merges]
    if order != sorted(order):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(text)
        tokenizer.encode_special_tokens = True
        return lambda t: np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype=np.uint32)
    import tiktoken

    # Such files write each byte as a printable character: itself, or the next free one from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
    used = {a + b for a, b in merges} | {*byte_of}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token in used}
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda t: encoding.encode_to_numpy(t, disallowed_special=())


def _tokenize(tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, place = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [np.append(encode(t or ""), end).astype("<u4") for t in rows["text"].to_pylist()]
                lengths = [len(x) for x in ids]
                places = [*accumulate(lengths, initial=place)]
                narrow = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else None for x in ids]
                wide = [x.tobytes() if n is None else None for x, n in zip(ids, narrow, strict=True)]
                place = places.pop()
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array([part] * len(ids), pa.int32()), pa.array(places), pa.array(lengths), pa.array(narrow, pa.binary()), pa.array(wide, pa.binary())],
                    names=["id", "part", "place", "tokens", "narrow", "wide"],
                )

    return run


def _cut(offsets: dict[int, int], length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                parts, sizes = rows["part"].to_numpy(), rows["tokens"].to_numpy()
                begins = rows["place"].to_numpy() + np.array([offsets[p] for p in parts.tolist()], dtype=np.int64)
                pieces = (begins + sizes - 1) // length - begins // length + 1
                of = np.repeat(np.arange(len(sizes)), pieces)
                sequence = np.repeat(begins // length - np.cumsum(pieces) + pieces, pieces) + np.arange(len(of))
                first = np.maximum(sequence * length, begins[of])
                last = np.minimum((sequence + 1) * length, (begins + sizes)[of])
                ids = [
                    np.frombuffer(n, "<u2").astype("<u4") if n is not None else np.frombuffer(w, "<u4")
                    for n, w in zip(rows["narrow"].to_pylist(), rows["wide"].to_pylist(), strict=True)
                ]
                start = first - begins[of]
                cut = [ids[i][a : a + n].tobytes() for i, a, n in zip(of.tolist(), start.tolist(), (last - first).tolist(), strict=True)]
                arrays = (start, last - first, sizes[of], sequence, first - sequence * length)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"].take(pa.array(of)), *map(pa.array, arrays), pa.array(cut, pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return run


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = 1024, end: int = 0) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file, read on the calling machine.  Every row's ids are
    followed by the id ``end``; a null or empty text is that id alone.  Returns a
    row for each piece: ``id, start`` (the document's ids before it), ``length,
    doc_tokens, sequence_id, offset`` (its place in the sequence) and ``ids``
    (little-endian unsigned 32-bit).  A sequence has no gaps, and all but the
    last are full.  Rows that repeat an id are packed one by one; other columns
    are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tokens = written(
        rows.mapInArrow(_tokenize(content, end), f"id {kind}, part int, place bigint, tokens bigint, narrow binary, wide binary"), "tokens"
    )
    totals = sorted(tokens.groupBy("part").agg(F.sum("tokens")).collect())  # a row for each partition
    offsets = dict(zip([part for part, _ in totals], accumulate((n for _, n in totals), initial=0), strict=False))
    return tokens.mapInArrow(
        _cut(offsets, length), f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    )


def sequences(pieces: DataFrame, length: int = 1024, padding: int = 0) -> DataFrame:
    """The packed sequences, ``sequence_id, tokens, ids``: ids filled up to ``length`` with ``padding``; ``tokens`` counts the others."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(ordered, F.lit(b""), lambda all_, piece: F.concat(all_, piece["ids"]))
    rows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), ids.alias("ids"))
    return rows.withColumn("ids", F.rpad("ids", F.lit(4 * length), F.lit(padding.to_bytes(4, "little"))))
