"""Every corpus operator against a plain version of what it computes, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.llm import fingerprints, packing, personal_data, quality, tokens, toxicity, url_filter, warc
from tripmart.llm import near_duplicates as near_duplicates_module
from tripmart.llm import near_vectors as near_vectors_module
from tripmart.llm.components import components
from tripmart.llm.near_duplicates import BANDS, _bands, _distinct_sets, near_duplicates
from tripmart.llm.near_vectors import near_vectors
from tripmart.session import fresh_dir, written


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def smallest_reached(ids: list[int], linked) -> dict[int, int]:
    least = {i: i for i in ids}
    links = [(a, b) for a, b in itertools.combinations(ids, 2) if linked(a, b)]
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_stars_and_strings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (8, 9), (9, 8)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
    assert dict(components(spark.createDataFrame([("b", "a"), ("c", "b")], "x string, y string")).collect()) == dict.fromkeys("abc", "a")
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, texts, width):
    sets = [shingles(t, width) for t in texts]
    expected = smallest_reached(
        list(range(len(texts))), lambda a, b: bool(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    )
    found = near_duplicates(docs, width=width).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), c, c == i) for i, c in expected.items()
    }


def test_near_duplicates_that_only_link_over_others(spark):
    """Each text differs from the next in one word of twenty, so the ends of the chain are far apart."""
    rows = [(k, " ".join(f"w{i + 100 * (i < k)}" for i in range(40))) for k in range(12)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=2).collect()
    assert {r["component_id"] for r in found} == {0}
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_near_duplicates_among_half_similar_texts(spark):
    """For every table there is an earlier text that shares it with both copies, though only 15 of their 40 words."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    band = lambda kept, seed, i: _bands(_distinct_sets(pa.array([" ".join(kept)]), 1), seed)[0, i]
    deciding = {}
    for seed, i in itertools.product((1, 2), range(BANDS)):
        kept = words
        for w in words:
            fewer = [x for x in kept if x != w]
            kept = fewer if fewer and band(fewer, seed, i) == band(words, seed, i) else kept
        deciding[seed, i] = set(kept)
    texts = []
    for i, j in itertools.product(range(BANDS), repeat=2):
        needed = deciding[1, i] | deciding[2, j]
        texts.append(" ".join(sorted(needed) + rng.sample([w for w in words if w not in needed], 15 - len(needed))))
    texts += [" ".join(words), " ".join([*words, "x", "y"])]
    sets = [shingles(t, 1) for t in texts]
    expected = smallest_reached(list(range(len(texts))), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), width=1).collect()
    assert {r["id"]: r["component_id"] for r in found} == expected
    assert expected[len(texts) - 1] == len(texts) - 2


def test_pairs_grow_with_the_number_of_half_similar_texts(spark, monkeypatch):
    """Texts that share a passage, half of each, and nothing else: pairs compared stay in proportion to them."""
    rng, compared = random.Random(2), []
    write = near_duplicates_module.written

    def counted(df, name):
        found = write(df, name)
        compared.append(found.count() if name == "pairs" else 0)
        return found

    monkeypatch.setattr(near_duplicates_module, "written", counted)
    for n in (100, 400):
        rows = [(i, " ".join([f"w{k}" for k in range(60)] + [f"x{rng.random()}" for _ in range(60)])) for i in range(n)]
        rows.append((n, rows[7][1] + " more"))
        compared.append(-1)
        found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=1).collect()
        assert {r["id"]: r["component_id"] for r in found} == {i: i for i in range(n)} | {n: 7}
    split = compared.index(-1, 1)
    few, many = sum(compared[1:split]), sum(compared[split + 1 :])
    assert 0 < many < 8 * few


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    rows = [v.tolist() for v in base] + [(v + rng.normal(size=8) * 0.1).tolist() for v in base[:30]] + [base[0].tolist(), (base[1] * 3).tolist()]
    rows += [None, [], [0.0] * 8, [1.0] * 7, [math.nan] * 8, [None, *[1.0] * 7], [math.inf, *[1.0] * 7]]
    rows += [[1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [5.0, -1.0, 0.0]]  # of another length
    usable, short = range(92), len(rows) - 3
    x = np.array([rows[i] for i in usable])
    linked = x @ x.T >= 0.95 * np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    np.fill_diagonal(linked, False)
    least = smallest_reached(list(usable), lambda a, b: linked[a, b]) | {i: i for i in range(92, len(rows))} | {short + 1: short}
    found = near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (int(linked[i].sum()) if i < 92 else int(i in (short, short + 1)), c) for i, c in least.items()}
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_near_vectors_of_many_blocks_stay_where_they_are_stored(spark, monkeypatch):
    plans = {}

    def seen(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(near_vectors_module, "written", seen)
    monkeypatch.setattr(near_vectors_module, "INTERVAL", 16)
    monkeypatch.setattr(near_vectors_module, "BLOCK", 128)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 6)).astype(np.float32)
    x[0], x[1] = [0.0, *x[2][1:]], [-0.0, *x[2][1:]]  # equal vectors, but for the sign of a zero
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    least = smallest_reached(list(range(600)), lambda a, b: linked[a, b])
    found = near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (int(linked[i].sum()), least[i]) for i in range(600)}
    sent = re.search(r"MapInArrow run\((.*?)\)", plans["vector-links"])[1]
    assert "x_" in sent and "vectors" not in sent  # pairs of blocks carry no vectors


def test_fingerprints_estimate_and_merge(spark, docs, texts):
    made = docs.withColumn("f", fingerprints.fingerprint("text"))
    pairs = made.select("doc_id", "f").crossJoin(made.select(F.col("doc_id").alias("other"), F.col("f").alias("g")))
    found = pairs.select("doc_id", "other", fingerprints.resemblance("f", "g").alias("r"), fingerprints.containment("f", "g").alias("c")).collect()
    sets = [shingles(t, 5) for t in texts]
    for i, j, r, c in found:
        a, b = sets[i], sets[j]
        assert abs(r - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
        assert len(a) < 20 or abs(c - len(a & b) / len(a)) < 0.25
    counts = made.select("doc_id", fingerprints.distinct_shingles("f").alias("n")).collect()
    assert all(abs(r["n"] - len(sets[r["doc_id"]])) <= 0.4 * len(sets[r["doc_id"]]) for r in counts)
    merged = fingerprints.merge_fingerprints(made.withColumn("k", F.lit(None).cast("string")), "f", "k")
    assert abs(merged.select(fingerprints.distinct_shingles("fingerprint")).first()[0] / len(set().union(*sets)) - 1) < 0.4


def test_packing_is_gapless_and_keeps_every_id(docs, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs, path, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["id"], r["start"]))
    for i, text in enumerate(texts):
        own = [r for r in rows if r["id"] == i]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert [r["start"] for r in own] == list(itertools.accumulate((r["length"] for r in own[:-1]), initial=0))
    packed = packing.sequences(pieces, 64).orderBy("sequence_id").collect()
    assert [r["tokens"] for r in packed[:-1]] == [64] * (len(packed) - 1)
    assert all(len(r["ids"]) == 256 for r in packed)


def test_encoding_matches_the_library_and_decodes(spark, docs, texts, tokenizer_dir):
    import tiktoken

    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as file:
        content = file.read()
    library = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.parse_ranks(content), special_tokens={})
    rows = docs.select("doc_id", tokens.encode("text", content).alias("ids")).withColumn("back", tokens.decode("ids", content)).collect()
    for r in rows:
        assert r["ids"] == library.encode_ordinary(texts[r["doc_id"]] or "")
        assert r["back"] == (texts[r["doc_id"]] or "")
    every = [chr(c) for c in range(0x260)]
    assert all(tokens.split(t) == tokens._split_any(t) for c in every for t in [f"a{c}b {c} {c}{c}1{c}'s{c}  {c}\n"])
    stream, data = tokens.Utf8Stream(), "aé漢😀".encode()
    assert "".join(stream.push(data[i : i + 1]) for i in range(len(data))) + stream.close() == "aé漢😀"


def test_personal_data(spark):
    """All addresses and numbers are made up."""
    cases = {
        "write to a.b@x.example.org_c@y.example.com.": [("email", 9, 26), ("email", 26, 42)],
        "😀 999.1.1.1 and 10.0.0.255.7.7.7.7": [("ip", 16, 26), ("ip", 27, 34)],
        "4111 1111 1111 1111, 4111 1111 1111 1112, " + "1" * 5000: [("card", 0, 19)],
        "call +1 (555) 010-9999 or +12": [("phone", 5, 22)],
        "IBAN GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32": [("iban", 5, 32)],
        "ES91 2100 0418 4502 0005 1332 BIC": [("iban", 0, 29)],
        "ES9121000418450200051332 2024": [("iban", 0, 24)],
        "ES91 2100 0418 4502 0005 1332 GB82 WEST 1234 5698 7654 32": [("iban", 0, 29), ("iban", 30, 57)],
        "ssn 123-45-6789": [("national_id", 4, 15)],
        "part 123-45-6789": [],
        "a" * 50_000: [],
    }
    rows = [(t, 1) for t in [*cases, None, ""]]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "text string, personal_data int")).collect()
    assert {r["text"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"]] for r in found} == cases | {None: [], "": []}
    masked = personal_data.mask_personal_data(spark.createDataFrame([("x me@x.example.org y",), (None,)], "text string"))
    assert [r["text"] for r in masked.collect()] == ["x <EMAIL> y", None]


def test_warc_round_trip_with_any_ranges(spark):
    page = "<p>" + "long page " * 200
    rows = [(1, "http://a.example/ \r\nb", page), (2, None, page), (3, "http://c.example/", None), (4, "d", "short"), (5, "e", "short"), (6, "f", "\x1f\x8b\x08" * 500)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, digest string")
    archives = warc.write_warc(pages, fresh_dir(spark, "warc-test"))
    for size in (50, 333, 1 << 20):
        read = {r["record_id"]: r for r in warc.read_warc(archives, size).collect()}
        assert warc.read_warc(archives, size).count() == len(rows) == len(read)
        assert read["urn:page:1"]["refers_to"] == "urn:page:2" and read["urn:page:1"]["record_type"] == "revisit"
        assert read["urn:page:1"]["payload_bytes"] == len(page)
        assert all(read[f"urn:page:{i}"]["payload"] == (html or "").encode() for i, _, html in rows[1:])


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("ok.bad.example", "/x/", "allow")], "host string, path string, verdict string")
    urls = ["http://www.BAD.example/a?q", "https://ok.bad.example/x/1", "http://new.example/1", "http://new.example/2", "http://new.example/3", None, "no address"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id bigint, url string, html string")
    links = spark.createDataFrame([(urls[0], "http://mid.example/"), ("http://mid.example/", urls[2]), (urls[3], urls[0]), (urls[4], urls[1])], "a string, b string")
    found = {r["id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules, links).collect()}
    assert found[0] == ("www.bad.example", "bad.example/", "block") and found[1][1:] == ("ok.bad.example/x/", "allow")
    assert [found[i][2] for i in range(2, 7)] == ["block", "block", "allow", "allow", "allow"]
    # The blocked address is none of the pages.
    page = spark.createDataFrame([(1, "http://copy.example/x", '<link rel="canonical" href="http://www.bad.example/x">')], "page_id bigint, url string, html string")
    assert [r["verdict"] for r in url_filter.judge_urls(page, rules, url_filter.page_links(page)).collect()] == ["block"]
    html = """<link href="http://y.example/" rel="canonical"><meta http-equiv=refresh content="0; url=http://z.example/a">"""
    targets = url_filter.page_links(spark.createDataFrame([("http://x.example/?utm_source=a#b", html)], "url string, html string"))
    assert {r["b"] for r in targets.collect()} == {"//x.example", "//y.example", "//z.example/a"}


def test_relative_links_of_pages(spark):
    page = "https://x.example/en/old/page?q=1#top"
    cases = {
        "/en/page": "//x.example/en/page",
        "new?id=2": "//x.example/en/old/new?id=2",
        "../a/./b": "//x.example/en/a/b",
        "../../../../c": "//x.example/c",
        "//host.example/page": "//host.example/page",
        "?q=2": "//x.example/en/old/page?q=2",
        "/go?to=http://z.example/": "//x.example/go?to=http://z.example/",
        "http://y.example/d": "//y.example/d",
        "mailto:someone": None,
    }
    own = "//x.example/en/old/page?q=1"
    for form in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        rows = spark.createDataFrame([(page, form.format(t)) for t in cases], "url string, html string").coalesce(1)
        found = [x["b"] for x in url_filter.page_links(rows).collect()]
        assert found == [b for c in cases.values() for b in (own, c) if b]
    html = '<base href="/fr/"><link rel="canonical" href="e">'
    bare = spark.createDataFrame([("http://x.example", html), ("http://x.example", '<link rel="canonical" href="f">')], "url string, html string")
    assert {x["b"] for x in url_filter.page_links(bare).collect()} == {"//x.example", "//x.example/fr/e", "//x.example/f"}


@pytest.fixture(scope="session")
def labelled(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()


def test_toxicity_on_texts_not_learned_from(spark, labelled, docs):
    held_out = labelled["doc_id"] % 4 == 0
    network = toxicity.train(labelled.text[~held_out].tolist(), labelled.toxic[~held_out].to_numpy() == 1)
    scored = spark.createDataFrame(labelled[held_out][["text", "toxic"]]).select("toxic", toxicity.toxicity("text", network).alias("s")).toPandas()
    assert ((scored.s >= 0.5) == (scored.toxic == 1)).mean() > 0.9
    assert docs.select(toxicity.toxicity("text", network).alias("s")).where("s between 0 and 1").count() == docs.count()
    assert toxicity.train([], np.array([])).scores is not None


def test_quality_without_labels(spark, labelled, docs):
    rows = spark.createDataFrame(labelled[["doc_id", "text", "quality"]])
    scored = rows.select("quality", quality.quality("text", quality.train_on(rows)).alias("s")).toPandas()
    assert ((scored.s >= 0.5) == (scored.quality == 1)).mean() > 0.97
    assert docs.select(quality.quality("text", quality.train_on(docs)).alias("s")).where("s between 0 and 1").count() == docs.count()
    assert quality.train_on(docs.limit(0)).bias == 0
