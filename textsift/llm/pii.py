"""Replacing personal data by consistent surrogates.

Every e-mail address, telephone number, IP address, payment card number,
access token and titled person's name is replaced by one of the same kind,
format and script. The replacement is a keyed permutation of the values of
that format: one entity always gets the same surrogate, however it is spelled
and wherever it occurs, and two entities never share one. Without the key it
cannot be undone.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of

# Characters that may stand for each other: digits, and letters by script and sound.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäéèêëíìîïóòôöúùûü", "çñ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчш",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
HEXADECIMAL = {c: ("0123456789abcdef", i) for i, c in enumerate("0123456789abcdef")}

TITLES = ("Mr", "Mr.", "Mrs", "Mrs.", "Ms", "Ms.", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
UPPER = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
LETTERS = r"[^\W\d_]"
JOINED = rf"(?:['’-](?!s\b){LETTERS}+)"  # as in O'Brien and Smith-Jones, not the ending of Smith's
PARTICLES = "(?:(?:van|von|der|den|de|del|della|di|da|la|le|du|dos|bin|al|el|y|zu) )*"
NAME = (
    rf"(?:{UPPER}\.|{LETTERS}{{2,}}{JOINED}*|{LETTERS}{JOINED}+)"
    rf"(?: {PARTICLES}{UPPER}(?:\.(?= {UPPER})|{LETTERS}*{JOINED}*))*"
)
PHONES = (
    # with a country code, grouped in any way; where the length is fixed, a number after it stays apart
    r"(?<![\d+])\+(?:1(?:[ ./-]?\(?\d\)?){10}|3[34](?:[ ./-]?\(?\d\)?){9}|\d(?:[ ./-]?\(?\d\)?){6,14})(?!\.?\d)",
    r"(?<![\w.+-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})(?![\w-]|\.\d)",
    r"(?<![\w.+-])(?:[6-9]\d\d(?: \d\d){3}|[2-9]\d\d[2-9]\d{6})(?![\w-]|\.\d)",
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ ]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\d)",
)
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d+)"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "card": r"(?<![\d+-])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": "|".join(PHONES),
    "token": r"(?<=[\"'= :])[0-9a-fA-F]{32,64}(?![0-9A-Za-z])",
    "name": "(?:" + "|".join(rf"(?<=\b{re.escape(title)} )" for title in TITLES) + ")" + NAME,
}


def _permute(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed one-to-one map of the tuples with ``values[i] < sizes[i]``: a Feistel network on two halves."""
    middle = (len(values) + 1) // 2
    halves = []
    for part, radix in ((values[:middle], sizes[:middle]), (values[middle:], sizes[middle:])):
        number = 0
        for v, r in zip(part, radix):
            number = number * r + v
        halves.append(number)
    room = math.prod(sizes[:middle]), math.prod(sizes[middle:])
    for turn in range(6):
        i = turn % 2
        seen = f"{kind} {turn} {sizes} {halves[1 - i]}".encode()
        halves[i] = (halves[i] + int.from_bytes(hashlib.blake2b(seen, key=key).digest(), "big")) % room[i]
    out = []
    for number, radix in zip(halves, (sizes[:middle], sizes[middle:])):
        part = []
        for r in reversed(radix):
            number, v = divmod(number, r)
            part.append(v)
        out += reversed(part)
    return out


def _luhn(digits: list[int]) -> int:
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of one detected entity.

    Separators, letter case, a country code, the last two labels of a mail
    domain and a card number's checksum stay. So does the last letter of each
    part of a name, which marks gender in many languages, as does the title
    before it. A part has one surrogate whatever other parts stand with it.
    """
    if kind == "name" and " " in entity:
        return " ".join(surrogate(kind, part, key) for part in entity.split(" "))
    if kind == "ip":
        return ".".join(map(str, _permute([int(x) for x in entity.split(".")], [256] * 4, key, kind)))
    places = HEXADECIMAL if kind == "token" else PLACE
    first, last = 0, len(entity)
    if kind == "email":
        last = len(entity) - len(re.search(r"(?:[.@][^.@]*\.[^.@]*)$", entity)[0])
    elif kind == "phone" and entity.startswith("+"):
        first = re.match(COUNTRY_CODE, entity).end()
    elif kind == "name":
        last -= 1
    at = [i for i in range(first, last) if entity[i].lower() in places]
    if not at:
        return entity
    found = [places[entity[i].lower()] for i in at]
    values = [v for _, v in found]
    if kind == "card":
        new = _permute(values[:-1], [10] * (len(values) - 1), key, kind)
        new.append((_luhn(values) - _luhn([*new, 0])) % 10)
    else:
        new = _permute(values, [len(a) for a, _ in found], key, kind)
    out = list(entity)
    capitals = kind == "token" and entity.isupper()
    for i, (alphabet, _), v in zip(at, found, new):
        out[i] = alphabet[v].upper() if capitals or entity[i].isupper() else alphabet[v]
    return "".join(out)


def _finder():
    return re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))


def _may_hold_entities():
    """A quick test that every text or line with an entity passes."""
    sign = re.compile(r"[@\d]").search
    return lambda text: sign(text) or any(title in text for title in TITLES)


def without_personal_data(column: str, key: bytes):
    """The text column with surrogates in place of personal data; null stays null."""

    def run(texts):
        import pyarrow as pa

        finder, suspect, known = _finder(), _may_hold_entities(), {}

        def replace(match):
            entity = match.lastgroup, match[0]
            if entity not in known:
                known[entity] = surrogate(*entity, key)
            return known[entity]

        def clean(text):  # no entity spans lines
            if not text or not suspect(text):
                return text
            return "\n".join(finder.sub(replace, x) if suspect(x) else x for x in text.split("\n"))

        return pa.array(map(clean, texts.to_pylist()), pa.string())

    return F.arrow_udf(run, "string")(F.col(column))


def shared_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``kind, surrogate, entities``: surrogates that stand for more than one entity of ``docs``; none are expected.

    Entities that differ only in letter case or separators count as one.
    """

    def run(batches):
        import pyarrow as pa

        finder = _finder()
        for batch in batches:
            found = {(m.lastgroup, m[0]) for t in batch.column("text").to_pylist() if t for m in finder.finditer(t)}
            rows = [{"kind": k, "entity": e, "surrogate": surrogate(k, e, key)} for k, e in found]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.string()) for c in ("kind", "entity", "surrogate")]))

    plain = lambda c: F.when(F.col("kind").isin("card", "phone"), F.regexp_replace(c, r"\D", "")).otherwise(F.lower(c))
    found = docs.select("text").mapInArrow(run, "kind STRING, entity STRING, surrogate STRING")
    found = found.select("kind", plain("entity").alias("entity"), plain("surrogate").alias("surrogate")).distinct()
    return found.groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``; every row and other column stays as it is.

    Rows never move, so copies, hot sources and repeated ids make no difference.
    """
    return docs.withColumn("text", without_personal_data("text", key))


def new_key() -> bytes:
    """A random key. Whoever knows a key can undo its surrogates, so none is written down here."""
    return secrets.token_bytes(32)


def run_replace_personal_data(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document's text without personal data, and whether anything was replaced.

    Give the same ``key`` to get the same surrogates in several runs; without one a run has its own.
    """
    docs, key = documents_of(spark, data_dir), key or new_key()
    replaced = docs.select("doc_id", F.col("text").alias("before"), without_personal_data("text", key).alias("text"))
    return replaced.select("doc_id", "text", F.coalesce(F.col("text") != F.col("before"), F.lit(False)).alias("changed"))
