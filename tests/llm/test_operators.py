"""Operators for training text on small made-up texts, against plain restatements of what they compute."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textsift.llm import decontaminate, fingerprints, languages, licenses, packing, pii, repeated_spans, simhash
from textsift.llm import token_counts, toxicity
from textsift.llm.common import read_bytes, tokenizer_path

SCHEMA = "doc_id BIGINT, text STRING, fingerprint STRING, length INT, word STRING"
words = random.Random(7)
VOCABULARY = ["".join(words.choices("abdeilmnorstu", k=words.randint(2, 8))) for _ in range(400)]


def made_up_text(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, long, repeated and nearly repeated texts."""
    base = made_up_text(300, 1)
    near = base.split()
    near[150] = "changed"
    return [None, "", " \n\t", "One", "Ωmega ＣＰＵ \u0000 <|endoftext|> é", base, base, " ".join(near), made_up_text(6000, 2)]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts with columns whose names operators use themselves, which they must ignore."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_hold_every_token_once_and_fill_sequences(spark, odd):
    import tokenizers

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_str(read_bytes(path).decode())
    rows = packing.pack_documents(odd, path, capacity=64).collect()
    for i, text in enumerate(odd_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for s in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own])
        assert ends[-1] <= 64 and [r.offset for r in own] == [0, *ends[:-1]]


def test_patterns_cover_the_demand_with_few_sequences():
    widths, demand = np.array([3, 5, 9]), np.array([40, 30, 20])
    plan = packing.plan_patterns(widths, demand, 12)
    assert (sum(times * pattern for times, pattern in plan) == demand).all()
    assert all(pattern @ widths <= 12 for _, pattern in plan)
    assert sum(times for times, _ in plan) <= np.ceil(widths @ demand / 12) + 3


def test_counts_come_from_the_cache_on_the_second_run(spark, odd, tmp_path):
    import sentencepiece

    path, cache = tokenizer_path("piece_bpe_32k.model"), str(tmp_path / "cache")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    want = [(i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(odd_texts())]
    for _ in range(2):
        assert sorted(map(tuple, token_counts.count_tokens(odd, path, cache).collect())) == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in odd_texts()})


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    centre = [rng.getrandbits(64) for _ in range(40)]
    marks = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centre for _ in range(12)}
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint BIGINT"), 2)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    root = {x: x for x in signed}
    for _ in signed:
        before = dict(root)
        for a in signed:
            root[a] = min(root[b] for b in signed if bin((a ^ b) & (2**64 - 1)).count("1") <= 2)
        if before == root:
            break
    assert {x: found.get(x, x) for x in signed} == root


def test_one_of_each_group_stays(spark, odd):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 5, 8} <= ids and not {1, 2, 6} & ids


def test_repeated_bytes_equal_a_comparison_of_all_strings(spark):
    passage = made_up_text(30, 5)
    texts = [None, "", "é" * 90, made_up_text(40, 6) + passage, passage + made_up_text(50, 7), made_up_text(60, 8), passage[:70]]
    data, n = [(t or "").encode() for t in texts], 64
    starts = [d[i : i + n] for d in data for i in range(len(d) - n + 1)]
    rows = repeated_spans.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), n)
    for r in rows.collect():
        d = data[r.doc_id]
        gone = {j for i in range(len(d) - n + 1) if starts.count(d[i : i + n]) > 1 for j in range(i, i + n)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_a_passage_in_many_surroundings_is_found_without_gathering_them(spark):
    passage, n, limit = made_up_text(40, 50), 64, 2000
    texts = [made_up_text(20, 100 + i) + passage[i % 9 :] + made_up_text(20, 200 + i) for i in range(40)]
    keyed = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "key STRING, text STRING")
    count = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    for r in repeated_spans.repeated_spans(keyed, n, shard_bytes=limit).collect():
        t = texts[int(r.key)]
        gone = {j for i in range(len(t) - n + 1) if count[t[i : i + n]] > 1 for j in range(i, i + n)}
        assert {j for s in r.spans for j in range(s.low, s.high)} == gone and len(gone) > 100

    contexts = repeated_spans._contexts(keyed, n, np.full(1 << (repeated_spans.FILTER_BITS - 6), -1))
    copies = contexts.groupBy("anchor", "digest").agg(F.max(F.octet_length("context")).alias("size"))
    small, large = repeated_spans._by_size(contexts, copies, limit)
    assert large.count() > 40
    assert all(r.n <= limit for r in small.groupBy("anchor").agg(F.sum(F.octet_length("context")).alias("n")).collect())


def test_copies_of_a_passage_are_not_moved_to_be_compared(spark):
    passage, n = made_up_text(40, 51), 64
    texts = [made_up_text(20, 300 + i % 2) + passage + made_up_text(20, 400 + i % 2) for i in range(60)]
    keyed = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "key STRING, text STRING")
    contexts = repeated_spans._contexts(keyed, n, np.full(1 << (repeated_spans.FILTER_BITS - 6), -1)).cache()
    copies = contexts.groupBy("anchor", "digest").agg(F.min(repeated_spans._row_number()).alias("number"))
    mixed = copies.groupBy("anchor").count().where("count > 1")
    wanted = copies.join(mixed, "anchor", "left_semi").count()
    few = repeated_spans._one_of_each(contexts, copies).join(mixed, "anchor", "left_semi")
    assert few.select("anchor", "digest").distinct().count() == wanted > 0
    assert few.count() < wanted + 5 < contexts.join(mixed, "anchor", "left_semi").count()


def test_leaks_are_found_after_words_were_replaced(spark, odd):
    item = made_up_text(40, 20)
    changed = item.split()
    changed[4] = changed[11] = changed[30] = "other"
    docs = spark.createDataFrame([(1, made_up_text(80, 21) + "\n" + " ".join(changed).upper()), (2, made_up_text(200, 22)), (3, None)], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id BIGINT, text STRING")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 9, 37 / 40, 80)]
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, items).collect()} == {2, 3}


def test_likeness_follows_the_share_of_common_shingles(spark):
    a, b = made_up_text(400, 30).split(), made_up_text(400, 31).split()
    rows = [(i, " ".join(a), " ".join(a[:cut] + b[cut:])) for i, cut in enumerate((0, 100, 200, 300, 400))]
    df = spark.createDataFrame([*rows, (5, None, "")], "i INT, a STRING, b STRING")
    marked = fingerprints.add_fingerprint(fingerprints.add_fingerprint(df, "a", "fa"), "b", "fb")
    got = {r.i: r.x for r in marked.select("i", fingerprints.likeness("fa", "fb").alias("x")).collect()}
    grams = lambda t: set(zip(*(t.split()[k:] for k in range(5))))
    for i, x, y in rows:
        assert abs(got[i] - len(grams(x) & grams(y)) / len(grams(x) | grams(y))) < 0.12
    assert got[4] == got[5] == 1


def test_surrogates_keep_format_identity_and_distinctness(spark):
    # made-up personal data
    text = "Mrs Anna wrote to jo.24@mail.example.com from 10.0.3.7, card 4111 1111 1111 1111, call +1 (337) 555-7349."
    docs = spark.createDataFrame([(1, text), (2, "again 4111111111111111"), (3, None), (4, "nothing here")], "doc_id INT, text STRING")
    out = {r.doc_id: r.text for r in pii.replace_personal_data(docs, b"k").collect()}
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d+", "9", t)))
    assert shape(out[1]) == shape(text) and set(re.findall(r"\S*\d\S*", text)) & set(out[1].split()) == {"+1"}
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", out[1])[0].replace(" ", "")
    assert out[2] == f"again {card}" and pii._luhn([int(c) for c in card]) == 0
    assert out[3] is None and out[4] == "nothing here"
    assert len({pii.surrogate("ip", f"10.0.{a}.{b}", b"k") for a in range(40) for b in range(50)}) == 2000
    assert pii.shared_surrogates(docs, b"k").count() == 0


@pytest.mark.parametrize("kind, entity", [
    # made-up personal data
    ("token", "0123456789ABCDEF" * 2), ("token", "0123456789abcdef" * 2),
    ("phone", "+14155550123"), ("phone", "+33 6 12 34 56 78"), ("phone", "06 12 34 56 78"), ("phone", "0612345678"),
    ("phone", "4155550123"), ("phone", "+1 (337) 555-7349"), ("phone", "612 34 56 78"), ("phone", "030 1234567"),
    ("name", "John Paul Smith"), ("name", "O'Brien"), ("name", "Anne-Marie Smith-Jones"), ("name", "J. R. Ewing"),
    ("name", "Ludwig van Beethoven"), ("name", "Émile Étienne Žižek"),
])
def test_personal_data_is_found_whole(kind, entity):
    before = "Mr. " if kind == "name" else "token = "
    for after in (" was here", ".", "", "'s" if kind == "name" else ","):
        found = [(m.lastgroup, m[0]) for m in pii._finder().finditer(before + entity + after)]
        assert found == [(kind, entity)]
    new = pii.surrogate(kind, entity, b"k")
    shape = lambda t: re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", t))
    assert new != entity and (kind == "token" or shape(new) == shape(entity))
    assert kind != "token" or new == (new.upper() if entity.isupper() else new.lower())
    assert kind != "token" or new.lower() == pii.surrogate(kind, entity.swapcase(), b"k").lower()


def test_a_surname_has_one_surrogate_with_and_without_first_names():
    # made-up names
    new = [pii.surrogate("name", x, b"k").split()[-1] for x in ("Smith", "John Smith", "J. P. Smith")]
    assert len(set(new)) == 1 and new[0] != "Smith"


def test_one_telephone_number_has_one_surrogate_however_it_is_grouped():
    # made-up telephone number
    digits = {re.sub(r"\D", "", pii.surrogate("phone", x, b"k")) for x in ("+33612345678", "+33 6 12 34 56 78", "+336.12.34.56.78")}
    assert len(digits) == 1 and digits.pop().startswith("33")
    assert not list(pii._finder().finditer("on 01.02.2024 10:30, at 1700000000, 3.4155550123 or 12 34 56"))
    found = [m[0] for m in pii._finder().finditer("+1 (826) 555-4081 190.137.223.204, +1 826 555 4081 20 times")]
    assert found == ["+1 (826) 555-4081", "190.137.223.204", "+1 826 555 4081"]


def test_toxicity_is_learnt_from_labels(spark):
    # made-up insults stand for the words that mark toxic texts
    insults = ["grumblor", "snotrick", "wexlump"]
    texts = [made_up_text(60, i) + (" " + " x ".join(random.Random(i).sample(insults, 2)) if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id BIGINT, toxic INT")
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity_score(model).alias("s")).collect()
    assert np.mean([(r.s >= 0.7) == (r.doc_id % 4 == 0) for r in scored]) > 0.95
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")).score(pa.array(["", None])).max() < 0.01


def test_insults_count_however_many_words_are_more_frequent(spark):
    # made-up insults, each rarer than 70,000 other words of the corpus
    insults = ["grumblor", "snotrick", "wexlump"]
    texts = [made_up_text(60, i) + (" " + " x ".join(random.Random(i).sample(insults, 2)) if i % 4 == 0 else "") for i in range(400)]
    others = spark.range(70_000).select((F.col("id") + 1000).alias("doc_id"), F.repeat(F.concat(F.hex(F.col("id") + 2**24), F.lit(" ")), 90).alias("text"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").union(others)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id BIGINT, toxic INT")
    scores = toxicity.fit_toxicity(docs, labels).score(pa.array(texts[300:]))
    assert np.mean([(s >= 0.7) == (i % 4 == 0) for i, s in enumerate(scores)]) > 0.95


def test_page_language_follows_text_and_host(spark):
    # two made-up languages with different letters
    text = lambda letters, i: " ".join("".join(random.Random(i * 50 + j).choices(letters, k=5)) for j in range(40))
    known = [(text("abcde", i), "xa") for i in range(30)] + [(text("vwxyz", i), "xv") for i in range(30)]
    model = languages.fit_letters(spark.createDataFrame(known, "text STRING, lang STRING"))
    page = lambda i, host, t: (i, f"http://{host}/p", f"<html><body><p>{t}</p></body></html>")
    pages = [page(i, "a.example.com", text("abcde", 100 + i)) for i in range(8)] + [page(8, "v.example.org", text("vwxyz", 200))]
    pages += [page(9, "a.example.com", ""), (10, None, None)]
    found = {r.page_id: r.language for r in languages.identify_languages(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING"), model).collect()}
    assert found == {**{i: "xa" for i in range(10)}, 8: "xv", 10: "xa"}


def test_standard_licence_texts_headers_and_tags_are_recognised():
    known = licenses.Templates([*licenses.TEMPLATES.items(), *licenses.standard_templates()], 0.7)
    license_of = lambda path, text: (licenses.notice_of(path, text, known) or (None,))[-1]
    texts = dict(licenses.standard_templates()[: len(list(licenses.resources("textsift.llm").joinpath("license_texts").iterdir()))])
    for name, text in texts.items():
        assert license_of("r/LICENSE", "Copyright 2020 Some Body\n\n" + text) == name
    header = [line.format("General", "3") for line in licenses.GNU_HEADER]
    wrapped = "\n".join(f"# {x}" for part in header for x in [*re.findall(r".{1,70}(?: |$)", part), ""])
    for text, name in (
        ("MIT License", "MIT"), ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL-3.0"), ("Apache License", "Apache-2.0"),
        ("// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"), ("# SPDX-License-Identifier: Zlib OR MIT", "Zlib OR MIT"),
        (wrapped + "\nimport os", "GPL-3.0"), ("/*\n" + texts["BSD-2-Clause"] + "*/\nint x;", "BSD-2-Clause"),
        ("Released under the MIT\nand more", "MIT"), ("the license plate", None), ("The general public", None), ("Apache", None), ("MIT", None),
    ):
        assert license_of("r/a.c", text) == name, text


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [
        ("r/LICENSE", "Text\nReleased under the MIT License."), ("r/a/b/x.py", "code"), ("r/a/COPYING", licenses.TEMPLATES["GPL-3.0"]),
        ("r/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("q/z.py", None), ("r/c/w.py", "the license plate"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path STRING, text STRING")).collect()
    assert {r.path: (r.license, r.declared_in) for r in found} == {
        "r/LICENSE": ("MIT", "r/LICENSE"), "r/a/b/x.py": ("GPL-3.0", "r/a"), "r/a/COPYING": ("GPL-3.0", "r/a/COPYING"),
        "r/y.py": ("Apache-2.0", "r/y.py"), "q/z.py": (None, None), "r/c/w.py": ("MIT", "r"),
    }


def test_empty_tables_give_empty_results(spark, nothing, tmp_path):
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    model = toxicity.fit_toxicity(nothing, labels)
    for result in (
        packing.pack_documents(nothing, tokenizer_path("word_bpe_49k.json")),
        token_counts.count_tokens(nothing, tokenizer_path("piece_bpe_32k.model"), str(tmp_path / "c")),
        simhash.near_duplicates(nothing),
        repeated_spans.remove_repeated(nothing),
        decontaminate.find_leaks(nothing, items),
        fingerprints.add_fingerprint(nothing, "text", "mark"),
        pii.replace_personal_data(nothing, b"k"),
        nothing.select(toxicity.toxicity_score(model)),
        licenses.scan_licenses(nothing.select(F.col("word").alias("path"), "text")),
        languages.identify_languages(nothing.selectExpr("doc_id AS page_id", "text AS url", "text AS html"), languages.fit_letters(nothing.selectExpr("text", "word AS lang"))),
    ):
        assert result.count() == 0
