"""Column expressions for message text.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation and never moves rows
into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The half-width <-> full-width mapping: the ideographic space U+3000 pairs
# with the ASCII space, and U+FF01..U+FF5E pair with U+0021..U+007E, a fixed
# offset of 65248. Exactly these 95 characters convert; nothing else does.
WIDTH_OFFSET = 65248
FULL_WIDTH_CHARS = "　" + "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH_CHARS = " " + "".join(chr(c) for c in range(0x21, 0x7F))

# First tokens that the rule-based stand-in flag treats as a flagged line.
STAND_IN_FLAG_WORDS = ("ERROR", "FATAL")

# Tokens that the rule-based stand-in prediction treats as spam.
STAND_IN_SPAM_WORDS = ("win", "prize", "cash", "free")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Split on single spaces with the empty-token rules of Java's ``split(" ")``.

    Leading and inner empty tokens stay, trailing ones go; ``''`` gives
    ``['']``, text made only of spaces gives ``[]``; case, tabs and every
    other character are kept. Null gives null.
    """
    c = _col(text)
    trimmed = F.rtrim(c)  # rtrim removes U+0020 only, as Java's split does
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def join_tokens(tokens: Column | str, sep: str = " ") -> Column:
    """Join a token array; empty tokens stay as empty pieces."""
    return F.array_join(_col(tokens), sep)


def alert_line(tokens: Column | str) -> Column:
    """Render tokens as an alert line: ``[a, b, c]``."""
    return F.concat(F.lit("["), F.array_join(_col(tokens), ", "), F.lit("]"))


def to_half_width(text: Column | str) -> Column:
    """Full-width forms and U+3000 to their ASCII counterparts; all else unchanged."""
    return F.translate(_col(text), FULL_WIDTH_CHARS, HALF_WIDTH_CHARS)


def to_full_width(text: Column | str) -> Column:
    """ASCII U+0021..U+007E and the space to full-width forms; all else unchanged."""
    return F.translate(_col(text), HALF_WIDTH_CHARS, FULL_WIDTH_CHARS)


def first_token(text: Column | str) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(_col(text), " ", 1)


def stand_in_flag(text: Column | str) -> Column:
    """Rule-based flag: the first space-separated token is exactly ERROR or FATAL.

    Never null: null and empty lines are not flagged.
    """
    return F.coalesce(first_token(text).isin(*STAND_IN_FLAG_WORDS), F.lit(False))


def stand_in_spam(tokens: Column | str) -> Column:
    """Rule-based prediction: 'spam' when a token is exactly one of the spam words."""
    t = _col(tokens)
    hit = F.exists(t, lambda x: x.isin(*STAND_IN_SPAM_WORDS))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("spam")).otherwise(F.lit("ham"))


# --- labelled lines: "label TAB message [TAB ignored...]" -------------------


def is_well_formed(value: Column | str) -> Column:
    """A labelled line is well formed when a tab remains after trailing tabs go.

    That holds exactly when some tab is directly followed by a non-tab
    character. Null is not well formed.
    """
    return F.coalesce(_col(value).rlike("\t[^\t]"), F.lit(False))


def label_of(value: Column | str) -> Column:
    """Text before the first tab, kept as is."""
    return F.substring_index(_col(value), "\t", 1)


def message_of(value: Column | str) -> Column:
    """Text after the first tab, up to the next tab or the end."""
    v = _col(value)
    after = F.substring(v, F.instr(v, "\t") + 1, F.lit(2**31 - 1))
    return F.substring_index(after, "\t", 1)


# --- repeatable hashing ------------------------------------------------------


def md5_bucket(key: Column | str, modulus: int, seed: int | str = 1234) -> Column:
    """``int(first 8 hex digits of md5('<seed>:' + key), 16) mod modulus``.

    Depends only on the key, so it is independent of partitioning, row order
    and the engine that evaluates it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(modulus)).cast("int")


def held_out(value: Column | str, seed: int | str = 1234, test_from: int = 90) -> Column:
    """True for the held-out side of the hash split (bucket ``>= test_from`` of 100)."""
    return md5_bucket(value, 100, seed) >= F.lit(test_from)


# --- time --------------------------------------------------------------------


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC).

    Works on microseconds, so the result does not depend on the session
    time zone.
    """
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
