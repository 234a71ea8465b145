"""Column-level building blocks: tokenising, width conversion, parsing, hashing."""

from textsift.functions.text import (
    FULL_WIDTH_CHARS,
    HALF_WIDTH_CHARS,
    STAND_IN_FLAG_WORDS,
    STAND_IN_SPAM_WORDS,
    alert_line,
    first_token,
    floor_time,
    held_out,
    is_well_formed,
    join_tokens,
    label_of,
    md5_bucket,
    message_of,
    stand_in_flag,
    stand_in_spam,
    to_full_width,
    to_half_width,
    tokenize,
)

__all__ = [
    "FULL_WIDTH_CHARS",
    "HALF_WIDTH_CHARS",
    "STAND_IN_FLAG_WORDS",
    "STAND_IN_SPAM_WORDS",
    "alert_line",
    "first_token",
    "floor_time",
    "held_out",
    "is_well_formed",
    "join_tokens",
    "label_of",
    "md5_bucket",
    "message_of",
    "stand_in_flag",
    "stand_in_spam",
    "to_full_width",
    "tokenize",
]
