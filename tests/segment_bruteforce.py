"""A plain-Python statement of the segmentation rules, used to check the Spark jobs."""

import unicodedata

WHITE_SPACE = set("\t\n\x0b\x0c\r \x85\xa0     　") | {
    chr(c) for c in range(0x2000, 0x200B)
}


def is_han(ch):
    return "一" <= ch <= "鿿"


def is_letter_or_digit(ch):
    return unicodedata.category(ch)[0] in "LN"


def half_width(s):
    if s is None:
        return None
    out = []
    for ch in s:
        if ch == "　":
            out.append(" ")
        elif 0xFF01 <= ord(ch) <= 0xFF5E:
            out.append(chr(ord(ch) - 65248))
        else:
            out.append(ch)
    return "".join(out)


def segment(text, lexicon):
    if not text:
        return []
    words = {w for w in lexicon if w and all(is_han(c) for c in w)}
    longest = max((len(w) for w in words), default=1)
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch in WHITE_SPACE:
            i += 1
        elif is_han(ch):
            j = i
            while j < n and is_han(text[j]):
                j += 1
            while i < j:
                take = 1
                for ln in range(min(longest, j - i), 1, -1):
                    if text[i : i + ln] in words:
                        take = ln
                        break
                out.append(text[i : i + take])
                i += take
        elif is_letter_or_digit(ch):
            j = i
            while j < n and not is_han(text[j]) and is_letter_or_digit(text[j]):
                j += 1
            out.append(text[i:j])
            i = j
        else:
            out.append(ch)
            i += 1
    return out
