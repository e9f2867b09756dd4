"""The whole pipeline on odd rows, archives compressed in other ways, languages without rules, and texts full of addresses."""

from __future__ import annotations

import gzip
import io
import os
import tempfile
import time

from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import personal_data, quality, warc
from tripmart.session import fresh_dir

#: Clean texts, made up for the test.
OTHER_LANGUAGES = {
    "ru": "Утром мы вышли из дома и пошли вдоль реки к старому мосту. Погода была тихая, и на воде почти не было волн. "
    "Сестра рассказывала о книге, которую она читала всю неделю, а я слушал и смотрел на лодки. Потом мы зашли в небольшую "
    "лавку, купили хлеб и сыр и вернулись домой, когда солнце уже стояло высоко над крышами города.",
    "pl": "Rano wyszliśmy z domu i poszliśmy wzdłuż rzeki do starego mostu. Pogoda była spokojna, a na wodzie prawie nie było fal. "
    "Siostra opowiadała o książce, którą czytała przez cały tydzień, a ja słuchałem i patrzyłem na łodzie. Potem weszliśmy do małego "
    "sklepu, kupiliśmy chleb i ser, i wróciliśmy do domu, gdy słońce stało już wysoko nad dachami miasta.",
    "zh": "早上我们离开家，沿着河走到那座旧桥。天气很平静，水面上几乎没有波浪。姐姐讲起她整个星期都在读的那本书，我一边听一边看着船。"
    "后来我们走进一家小店，买了面包和奶酪，等太阳高高地照在城市的屋顶上时才回家。",
    "ja": "朝、私たちは家を出て、川に沿って古い橋まで歩きました。天気は穏やかで、水面にはほとんど波がありませんでした。姉は一週間読んでいた本の話をし、"
    "私は聞きながら舟を眺めていました。それから小さな店に入り、パンとチーズを買って、太陽が町の屋根の上に高く昇ったころに帰りました。",
}


def test_clean_texts_of_other_languages_are_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    scorer = quality.train_on(docs)
    rows = spark.createDataFrame(list(OTHER_LANGUAGES.items()), "lang string, text string")
    scores = dict(rows.select("lang", quality.quality("text", scorer)).collect())
    assert min(scores.values()) >= 0.5, scores


def _archive(n: int) -> list[bytes]:
    """Records whose payloads hold what looks like the start of a record or of a gzip member."""
    out = []
    for i in range(n):
        block = f"page {i} WARC/1.1\r\nno head\r\n\r\n".encode() + warc.MAGIC + b"z" * (i * 37 % 900)
        head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:n:{i}>\r\nContent-Length: {len(block)}\r\n\r\n"
        out.append(head.encode() + block + b"\r\n\r\n")
    return out


def test_archives_compressed_by_record_as_a_whole_or_not(spark):
    records = _archive(60)
    files = {"plain.warc": b"".join(records), "whole.warc.gz": gzip.compress(b"".join(records)), "each.warc.gz": b"".join(map(gzip.compress, records))}
    folder = tempfile.mkdtemp(prefix="archives-")
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(data)
        for size in (97, 5000, 1 << 20):
            found = [r["record_id"] for at in range(0, len(data), size) for r in warc.records_in(io.BytesIO(data), len(data), at, min(len(data), at + size))]
            assert found == [f"urn:n:{i}" for i in range(60)], (name, size)
    archives = warc.archives_in(spark, f"file:{folder}")
    assert archives.count() == 3
    assert {r["count"] for r in warc.read_warc(archives, 3000).groupBy("record_id").count().collect()} == {3}
    damaged = files["each.warc.gz"][:300] + b"\0" * 40 + files["each.warc.gz"][340:]
    assert 55 <= len(list(warc.records_in(io.BytesIO(damaged), len(damaged), 0, len(damaged)))) < 60


def test_time_for_a_text_with_many_addresses(spark):
    """Made-up addresses; the time may not grow with their square."""
    seconds = []
    for n in (500, 4000, 16_000):
        rows = spark.createDataFrame([(" and ".join(f"name{i}@mail.example.org" for i in range(n)),)], "text string")
        start = time.monotonic()
        assert personal_data.find_personal_data(rows).select(F.size("personal_data")).first()[0] == n
        seconds.append(time.monotonic() - start)
    assert seconds[2] < 8 * seconds[1] + 2, seconds


def test_pipeline_on_odd_rows(spark, sf0001):
    """Null and repeated ids, null and empty texts, and copies, some under one id."""
    folder = fresh_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    clean = " ".join(f"the {w} of the house was {w}er than that of the garden" for w in ("old", "small", "tall", "cold", "dark", "kind", "long", "near"))
    odd = [(None, clean), (None, clean), (7, clean), (7, clean), (8, None), (8, ""), (None, None)]
    rows = spark.createDataFrame(odd, "doc_id bigint, text string").select(
        *(F.col(c) if c in ("doc_id", "text") else F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns)
    )
    docs.unionByName(rows).write.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept.columns == docs.columns
    assert kept.where(F.col("text") == clean).count() == 1
    assert kept.where("coalesce(text, '') = ''").count() == docs.where("coalesce(text, '') = ''").count() + 3
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
