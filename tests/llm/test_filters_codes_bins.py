"""The filter audit, vector codes, token ids and best-fit packing against plain restatements of what they compute."""

import random
import re
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from textsift.llm import best_fit, filter_audit, tokens, vector_codes
from textsift.llm.common import read_bytes, tokenizer_path

DOCS = "doc_id BIGINT, text STRING, source STRING, digest INT, n INT, part STRING, label INT"


def filtered_by_hand(docs, labels):
    """Every order of the filters applied one after another."""
    fails = {}
    for i, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in docs),
        }
    out, shapley = {}, defaultdict(int)
    for part in {s or "" for _, _, s in docs}:
        for order in permutations("ABCDE"):
            left = {i for i, d in enumerate(docs) if (d[2] or "") == part}
            everyone = set(left)
            for step, f in enumerate(order):
                gone = {i for i in left if fails[i][f]}
                redundant = {i for i in everyone - left if fails[i][f]}
                left -= gone
                shapley[part, f] += len(gone)
                lost = [sum(labels.get(docs[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                unique = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in everyone)
                out[part, "".join(order), step + 1] = [len(left), len(gone), len(redundant), unique, *lost]
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_the_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcDé", k=4))
    long = [" ".join(word() for _ in range(60)) for _ in range(4)]
    texts = [None, "", " \n\u000b ", "a b", "#", *long, long[0].upper(), long[1] + " $", "x " * 80, "Ａ b " * 60]
    docs = [(i, rng.choice(texts), rng.choice(["s", "s", "t", None, ""])) for i in range(120)]
    docs += [(3, long[2], "s"), (3, long[2], "s"), (None, long[2], "t"), (None, None, None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 120, 2)}
    got = filter_audit.audit_filters(
        spark.createDataFrame([(*d, 1, 2, "x", 3) for d in docs], DOCS),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id BIGINT, quality INT, toxic INT"),
    ).collect()
    assert {tuple(r) for r in got} == filtered_by_hand(docs, labels) and len(got) == 3 * 600


def coded_by_hand(rows, parts, entries, rounds):
    """Codes, errors and codebooks from comparing every part with every entry in Python integers."""
    rows = [(i, label, [int(np.floor(4096 * x)) for x in v]) for i, v, label in rows]
    k = len(rows[0][2]) // parts
    cut = lambda v: [v[p * k : p * k + k] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = list(zip(*(cut(v) for _, _, v in sorted(rows)[:entries])))
    nearest = lambda x, book: min(range(len(book)), key=lambda j: (apart(x, book[j]), j))
    for _ in range(rounds):
        moved = []
        for p, book in enumerate(books):
            own = defaultdict(list)
            for _, _, v in rows:
                own[nearest(cut(v)[p], book)].append(cut(v)[p])
            moved.append([[sum(c) // len(own[j]) for c in zip(*own[j])] if j in own else book[j] for j in range(len(book))])
        books = moved
    out = []
    for i, label, v in rows:
        codes = [nearest(x, book) for x, book in zip(cut(v), books)]
        out.append((i, bytes(codes).hex(), sum(apart(x, b[c]) for x, b, c in zip(cut(v), books, codes)), label))
    of_label = defaultdict(int)
    for *_, error, label in out:
        of_label[label] += error
    digest = vector_codes.digest_of([np.array(b) for b in books])
    return sorted((i, code, error, of_label[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("kind", ["spread", "clustered", "copies", "few"])
def test_vector_codes_equal_a_comparison_with_every_entry(spark, kind):
    rng = np.random.default_rng(3)
    n = 5 if kind == "few" else 300
    values = rng.normal(size=(n, 8))
    if kind == "clustered":
        values = np.repeat(rng.normal(size=(20, 8)), 15, axis=0) + rng.normal(size=(n, 8)) / 200
    if kind == "copies":
        values[: 2 * n // 3] = values[0]
    rows = [(i * 7 % 1000, v.astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(values)]
    odd = [(1001, None, 1), (1002, [0.1, None] * 4, 1), (1003, [float("nan")] * 8, 1), (1004, [float("-inf")] + [0.0] * 7, 1), (1005, [], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, code STRING")
    got = vector_codes.compress_vectors(df.repartition(3), parts=4, entries=6, rounds=4).collect()
    assert sorted(map(tuple, got)) == coded_by_hand(rows, 4, 6, 4)


def test_clusters_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(4)
    centres = rng.integers(-4000, 4000, (10, 4))
    points = np.repeat(centres, 200, axis=0) + rng.integers(-9, 9, (2000, 4))
    tree = vector_codes.build_tree(points)
    low, high, entry = vector_codes.assign(tree, centres)
    assert len(low) < 40 and (high - low).sum() == 2000
    for own, c in zip(map(slice, low, high), entry):
        assert (tree["order"][own] // 200 == c).all()


def odd_texts():
    """Made-up texts of spaces, letters, signs and special strings in any order, and some very long runs."""
    rng = random.Random(1)
    signs = ["a", "B", " ", " ", " ", "\n", "\t", "é", "Σ", "1", "'s", ".", ",", " ", "　", "\0", "word", "<|endoftext|>", "ß", "日本"]
    return ["", *("".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(1500)), " " * 300_000 + "x", "ab" * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    import tokenizers

    model = read_bytes(tokenizer_path(name)).decode()
    ids, counts = tokens.encoder(model)(pa.array(odd_texts()))
    tokenizer = tokenizers.Tokenizer.from_str(model)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in odd_texts()]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for w in want for i in w]


def test_best_fit_pieces_hold_every_token_once_and_only_long_documents_are_cut(spark):
    import tokenizers

    path, texts = tokenizer_path("byte_bpe_50k.json"), [None, *odd_texts()[:400], "many words " * 300]
    tokenizer = tokenizers.Tokenizer.from_str(read_bytes(path).decode())
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, length INT, shard STRING")
    rows = best_fit.pack_best_fit(docs, path, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64))) and all(r.length == 64 for r in own[1:])
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own])
        assert ends[-1] <= 64 and [r.offset for r in own] == [0, *ends[:-1]]
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_exchanges_empty_sequences_that_best_fit_leaves():
    for seed in range(5):
        lengths = np.random.default_rng(seed).integers(300, 1100, 3000)
        before = best_fit.best_fit(lengths, 2048)
        after = best_fit.empty_sequences(lengths, before, 2048)
        fill = np.bincount(after, lengths)
        assert fill.max() <= 2048 and len(set(after)) < len(set(before))
        assert (fill**2).sum() > (np.bincount(before, lengths) ** 2).sum()
    halves = best_fit.empty_sequences(np.array([6, 6, 5, 5, 4]), np.array([0, 1, 2, 3, 4]), 10)
    assert len(set(halves)) == 3


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    vectors = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    for result in (
        filter_audit.audit_filters(docs, labels),
        vector_codes.compress_vectors(vectors),
        best_fit.pack_best_fit(docs, tokenizer_path("byte_bpe_50k.json")),
    ):
        assert result.count() == 0
