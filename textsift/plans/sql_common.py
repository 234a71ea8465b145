"""Shared fragments of the SQL restatements used to test the jobs.

The jobs themselves are DataFrame plans; these statements restate what each
job returns in plain SQL over the same tables (registered as views under
their table names), so a second engine can check the results.
"""

# Java-style split on single spaces: '' -> [''], all spaces -> [], trailing
# empty tokens dropped, leading and inner ones kept.
def sql_tokens(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN [''] "
        f"WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, ' '), ' ') END"
    )


# One row per line_id; re-sent copies are identical.
DISTINCT_LOG_LINES_SQL = "SELECT DISTINCT ON (line_id) * FROM log_lines"

# Well-formed labelled lines with their label and message text.
LABELLED_CORPUS_SQL = (
    "SELECT line_id, source_file, line_no, value, "
    "split_part(value, chr(9), 1) AS label, "
    "split_part(value, chr(9), 2) AS msg "
    "FROM labelled_lines WHERE regexp_matches(value, '\\t[^\\t]')"
)

# The hash split's bucket for a raw labelled line.
def sql_bucket(expr: str, modulus: int = 100) -> str:
    return f"(('0x' || substr(md5('1234:' || {expr}), 1, 8))::BIGINT % {modulus})"


# Unicode White_Space, for engines whose \s is ASCII only.
WHITE_SPACE_CLASS = "\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"


def segmented_words_sql(text_expr: str) -> str:
    """CTEs ending in ``words(line_id, words)``: the segmentation of ``text_expr`` over cn_texts.

    Han runs are cut by forward longest match against the lexicon (a walk
    over the positions, each step taking the longest entry that starts
    there, else one character); other letter/digit runs stay whole; other
    non-space characters are single words.
    """
    return f"""
src AS (SELECT line_id, {text_expr} AS t FROM cn_texts),
pieces AS (
  SELECT line_id, unnest(p) AS piece, generate_subscripts(p, 1) AS pi
  FROM (SELECT line_id, regexp_extract_all(t, '[一-鿿]+|[^一-鿿{WHITE_SPACE_CLASS}]+') AS p FROM src)
),
lex AS (SELECT DISTINCT word FROM lexicon WHERE regexp_full_match(word, '[一-鿿]{{2,}}')),
han AS (SELECT * FROM pieces WHERE regexp_full_match(piece, '[一-鿿]+')),
cands AS (
  SELECT h.line_id, h.pi, i AS pos, l AS len, substr(h.piece, i, l) AS cand
  FROM han h, range(1, length(h.piece) + 1) r(i), range(2, (SELECT coalesce(max(length(word)), 1) FROM lex) + 1) q(l)
  WHERE i + l - 1 <= length(h.piece)
),
longest AS (
  SELECT c.line_id, c.pi, c.pos, max(c.len) AS len FROM cands c JOIN lex ON lex.word = c.cand
  GROUP BY c.line_id, c.pi, c.pos
),
walk(line_id, pi, pos) AS (
  SELECT line_id, pi, 1 FROM han
  UNION ALL
  SELECT w.line_id, w.pi, w.pos + coalesce(g.len, 1)
  FROM walk w JOIN han h ON h.line_id = w.line_id AND h.pi = w.pi
  LEFT JOIN longest g ON g.line_id = w.line_id AND g.pi = w.pi AND g.pos = w.pos
  WHERE w.pos <= length(h.piece)
),
han_words AS (
  SELECT w.line_id, w.pi, w.pos AS sub, substr(h.piece, w.pos, coalesce(g.len, 1)) AS word
  FROM walk w JOIN han h ON h.line_id = w.line_id AND h.pi = w.pi
  LEFT JOIN longest g ON g.line_id = w.line_id AND g.pi = w.pi AND g.pos = w.pos
  WHERE w.pos <= length(h.piece)
),
other_words AS (
  SELECT line_id, pi, unnest(x) AS word, generate_subscripts(x, 1) AS sub
  FROM (SELECT line_id, pi, regexp_extract_all(piece, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]') AS x
        FROM pieces WHERE NOT regexp_full_match(piece, '[一-鿿]+'))
),
all_words AS (
  SELECT line_id, pi, sub, word FROM han_words UNION ALL SELECT line_id, pi, sub, word FROM other_words
),
words AS (
  SELECT s.line_id, coalesce(list(a.word ORDER BY a.pi, a.sub) FILTER (WHERE a.word IS NOT NULL), []::VARCHAR[]) AS words
  FROM src s LEFT JOIN all_words a ON a.line_id = s.line_id GROUP BY s.line_id
)"""


HALF_WIDTH_SQL_EXPR = (
    "translate(value, "
    "'　！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～', "
    "' !\"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\\]^_`abcdefghijklmnopqrstuvwxyz{|}~')"
)
