"""Token ids of whole documents, cut into pieces: the common first step of packing.

Texts are encoded word by word: each distinct word of a step is encoded once,
all of them in one call, and the ids are then laid out by numpy. Nothing is
remembered between steps, so a task's memory depends on the step alone.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.common import in_steps, read_bytes, text_of

PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT"
BYTES_PER_STEP = 4 << 20  # text encoded at once within a task
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # byte-level tokenizers cut texts so
MARK = "\0"  # closes words whose tokenizer tells last letters from others
SIMPLE = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*$"  # words that text preparation only turns to lower case


def _tokenizer(model: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _merger(model: dict, split: str, closing: str = ""):
    """A tiktoken encoding with the merges of a byte-level tokenizer file, and the bytes of its tokens.

    Merges run in the order of ids, which is checked. A word end that the
    file writes as a suffix becomes the character ``MARK`` after the word.
    """
    import tiktoken

    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
    byte_of = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*seen}))}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    vocabulary = model["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
    ranks = {}
    for token, i in vocabulary.items():
        ends = bool(closing) and token.endswith(closing)
        if token not in special:
            letters = token[: -len(closing)] if ends else token
            ranks.setdefault(bytes(map(byte_of.__getitem__, letters)) + MARK.encode() * ends, i)
    return tiktoken.Encoding("words", pat_str=split, mergeable_ranks=ranks, special_tokens=special), ranks


def _lay_out(flat, sizes, codes):
    """The ids of all words ``codes``, word ``c`` having ``sizes[c]`` of the ids in ``flat``, and where each word ends."""
    lengths = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    first = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
    return flat[np.repeat(first, lengths) + np.arange(ends[-1])], ends


def _spaced_encoder(model: str):
    """For tokenizers whose words begin with the space before them; other white space is kept.

    A text may be cut before any space that no white space follows. Texts
    with other spaces are encoded whole.
    """
    import pyarrow.compute as pc

    whole = _tokenizer(model)
    merger, ranks = _merger(json.loads(model), SPLIT)
    opens = np.zeros(merger.n_vocab, bool)
    opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def ids_of(text):
        try:
            return merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a very long run of white space exceeds its stack
            return whole(text)

    def encode(texts):
        words = pc.split_pattern(texts, " ")
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = coded.dictionary.to_pylist()
        plain = np.array([bool(w) and not w[0].isspace() for w in distinct], bool)
        ids = ids_of("".join([" " + w for w, ok in zip(distinct, plain) if ok]))
        starts = np.flatnonzero(opens[ids])
        sizes = np.zeros(len(distinct) + len(texts), np.int64)
        sizes[np.flatnonzero(plain)] = np.diff(np.append(starts, len(ids)))

        first = offsets[:-1]
        odd = ~plain[codes]
        odd[first] = False
        odd = np.add.reduceat(odd, first) > 0 if len(first) else odd
        heads = [ids_of(texts[i].as_py() if odd[i] else distinct[codes[at]]) for i, at in enumerate(first)]
        sizes[len(distinct) :] = [len(h) for h in heads]
        nothing = len(sizes)  # the words of a text that its first word already stands for
        codes[np.repeat(odd, np.diff(offsets))] = nothing
        codes[first] = len(distinct) + np.arange(len(first))
        out, ends = _lay_out(np.concatenate([ids, *heads]), np.append(sizes, 0), codes)
        return out, np.diff(ends[offsets])

    return encode


def _closed_encoder(model: str):
    """For tokenizers that drop white space, ignore letter case and mark the ends of words.

    Words of Latin letters are encoded together; the others go through the
    tokenizer with its text preparation.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    spec = json.loads(model)
    whole = _tokenizer(model)
    merger, ranks = _merger(spec, f"[^{MARK}]+{MARK}", spec["model"]["end_of_word_suffix"])
    closes = np.zeros(merger.n_vocab, bool)
    closes[[i for token, i in ranks.items() if token.endswith(MARK.encode()) and len(token) > 1]] = True
    if whole("Aé bc?!").tolist() != merger.encode_ordinary(MARK.join(["aé", "bc", "?!", ""])):
        raise ValueError("the tokenizer must split at white space and punctuation and ignore letter case")

    def encode(texts):
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        simple = pc.match_substring_regex(coded.dictionary, SIMPLE)
        together = pc.utf8_lower(coded.dictionary.filter(simple))
        parts = 1 + pc.match_substring_regex(together, "[.,;:!?]$").to_numpy(zero_copy_only=False)
        together = pc.replace_substring_regex(together, "([.,;:!?]+)$", MARK + r"\1")
        ids = merger.encode_to_numpy("".join([w + MARK for w in together.to_pylist()]), allowed_special=set(), disallowed_special=())
        ends = np.append(0, np.flatnonzero(closes[ids]) + 1)[np.append(0, np.cumsum(parts))]
        simple = simple.to_numpy(zero_copy_only=False).astype(bool)
        others = [whole(w) for w in coded.dictionary.filter(pa.array(~simple)).to_pylist()]
        sizes = np.concatenate([np.diff(ends), np.array([len(x) for x in others], np.int64)])
        place = np.empty(len(simple), np.int64)
        place[np.flatnonzero(simple)] = np.arange(len(parts))
        place[np.flatnonzero(~simple)] = len(parts) + np.arange(len(others))
        codes = place[coded.indices.to_numpy(zero_copy_only=False)]
        out, ends = _lay_out(np.concatenate([ids, *others]), sizes, codes)
        return out, np.diff(ends[words.offsets.to_numpy() - words.offsets[0].as_py()])

    return encode


def encoder(model: str):
    """A function from an Arrow string array to its token ids and the number of ids per text.

    ``model`` is the content of a byte-level tokenizer file; the ids are those
    the ``tokenizers`` library gives without added tokens.
    """
    return (_closed_encoder if json.loads(model)["model"].get("end_of_word_suffix") else _spaced_encoder)(model)


def cut_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, short_first: bool = False
) -> DataFrame:
    """Token ids of every document, closed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids, doc_tokens``, with ``ids`` as
    little-endian unsigned 32-bit integers. All pieces are full but the last,
    or the first if ``short_first``. A null or empty text is the one id
    ``end_id``; repeated rows are cut each on their own; other columns are
    ignored.
    """
    model = read_bytes(tokenizer_file).decode()

    def run(batches):
        import pyarrow as pa

        encode = encoder(model)
        for batch in batches:
            for part in in_steps(batch, BYTES_PER_STEP):
                words, counts = encode(part.column("text"))
                totals = counts + 1
                ends = np.cumsum(totals)
                ids = np.full(ends[-1], end_id, "<u4")
                keep = np.ones(len(ids), bool)
                keep[ends - 1] = False
                ids[keep] = words
                pieces = -(-totals // capacity)
                doc = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                missing = (pieces * capacity - totals)[doc] if short_first else 0
                start = np.maximum(piece * capacity - missing, 0)
                length = np.minimum((piece + 1) * capacity - missing, totals[doc]) - start
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                data = pa.Array.from_buffers(
                    pa.binary(), len(doc), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data, pa.array(totals[doc])],
                    ["doc_id", "piece", "start", "length", "ids", "doc_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, PIECES_SCHEMA)
