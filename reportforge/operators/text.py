"""Text profiling: opinion and part-of-speech lexicons, tokens, sentiment totals,
part-of-speech distribution and the word-length/palindrome profile.

Tokens are whitespace-separated pieces (space, tab, LF, CR, form feed) with case
and punctuation kept; length counts Unicode code points.

Plan notes for large corpora: tokenising is a narrow ``explode`` in the scan
stage.  Token occurrences are first counted per distinct token (partial
aggregation collapses frequent words on the map side), and only those counts
meet the lexicon, through a broadcast whose size is checked first.  Nothing
here runs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportforge.functions.text import is_palindrome, tokens
from reportforge.session import durable

# Raw word-list file names and the polarity each one carries.
POSITIVE_LIST = "positive-words.txt"
NEGATIVE_LIST = "negative-words.txt"
POS_LEXICON_LIST = "pos-lexicon.txt"

# Separator between a word and its part-of-speech codes in the lexicon file.
POS_SEPARATOR = "×"

# First part-of-speech code character and the part of speech it names.
POS_CODE_NAMES = {
    "N": "noun",
    "p": "plural",
    "h": "noun phrase",
    "V": "verb",
    "t": "verb",
    "i": "verb",
    "A": "adjective",
    "v": "adverb",
    "C": "conjunction",
    "P": "preposition",
    "!": "interjection",
    "r": "pronoun",
    "D": "definite article",
    "I": "indefinite article",
    "o": "nominative",
}

# Shortest word (code points) that the part-of-speech profile considers.
MIN_WORD_LENGTH = 5

# Key phrases: most words whose counts every task gets, and pairs scored first for each one wanted.
FREQUENT_WORDS = 100_000
TRIED_FIRST = 4


def polarity_lexicon(word_lists: DataFrame) -> DataFrame:
    """(word, polarity) from the raw positive and negative word lists.

    Lines are stripped of surrounding spaces, tabs and CR; blank lines and
    ``;`` comment lines are skipped.  A word in both lists is negative.
    """
    polarity = (
        F.when(F.col("list_name") == POSITIVE_LIST, F.lit("positive"))
        .when(F.col("list_name") == NEGATIVE_LIST, F.lit("negative"))
    )
    words = word_lists.filter(F.col("list_name").isin(POSITIVE_LIST, NEGATIVE_LIST)).select(
        F.regexp_replace("line", r"\A[ \t\r]+|[ \t\r]+\z", "").alias("word"),
        polarity.alias("polarity"),
    )
    words = words.filter((F.col("word") != "") & ~F.col("word").startswith(";"))
    # 'negative' sorts before 'positive', so the minimum prefers negative.
    return words.groupBy("word").agg(F.min("polarity").alias("polarity"))


def pos_lexicon(word_lists: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """(word, pos) from the raw part-of-speech lexicon lines ``word×codes``.

    One trailing CR is removed; the line is cut at its first ``×``; words shorter
    than ``min_len`` code points are dropped.  For a word listed on several lines
    the last line wins.  ``pos`` names the first code; no code or an unknown
    code leaves it NULL (untagged).
    """
    line = F.regexp_replace("line", r"\r\z", "")
    parsed = (
        word_lists.filter(F.col("list_name") == POS_LEXICON_LIST)
        .select("line_no", line.alias("_line"))
        .withColumn("_at", F.instr("_line", POS_SEPARATOR))
        .filter(F.col("_at") > 0)
        .select(
            "line_no",
            F.expr("substring(_line, 1, _at - 1)").alias("word"),
            F.expr("substring(_line, _at + 1)").alias("codes"),
        )
        .filter(F.length("word") >= min_len)
    )
    latest = parsed.groupBy("word").agg(F.max_by("codes", "line_no").alias("codes"))
    names = F.create_map(*[F.lit(x) for kv in POS_CODE_NAMES.items() for x in kv])
    return latest.select(
        "word", F.try_element_at(names, F.substring("codes", 1, 1)).alias("pos")
    )


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: file_name, line_no, 1-based position, token."""
    return lines.select(
        "file_name", "line_no", F.posexplode(tokens(F.col("line"))).alias("_pos", "token")
    ).select("file_name", "line_no", (F.col("_pos") + 1).cast("int").alias("position"), "token")


def key_phrases(lines: DataFrame, k: int = 50) -> DataFrame:
    """(first, second, n, score): the ``k`` pairs of neighbouring tokens that most exceed chance, ties by the two words.

    ``score`` is the log-likelihood ratio of the pair's counts against those of its
    words apart, rounded to 4 decimals.  Pairs are counted once and stored; the counts
    of their words are sums over these, so no occurrence is shuffled twice.

    The more often its words occur apart, the lower a pair scores.  So the counts of
    frequent words, which are few, rule out most pairs where they lie, and only the
    others meet the counts of all words.
    """

    def neighbours(t: Column) -> Column:
        pairs = F.size(t) - 1
        return F.when(pairs > 0, F.zip_with(F.slice(t, 1, pairs), F.slice(t, 2, pairs), lambda a, b: F.struct(a.alias("first"), b.alias("second"))))

    found = lines.select(tokens(F.col("line")).alias("t")).select(F.inline(neighbours(F.col("t"))))
    pairs = durable(found.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))
    begins = durable(pairs.groupBy("first").agg(F.sum("n").cast("double").alias("r")))
    ends = durable(pairs.groupBy("second").agg(F.sum("n").cast("double").alias("c")))
    total = F.lit(begins.agg(F.sum("r")).first()[0] or 1.0)
    n, r, c = F.col("n"), F.col("r"), F.col("c")

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (
        term(n, r * c / total)
        + term(r - n, r * (total - c) / total)
        + term(c - n, (total - r) * c / total)
        + term(total - r - c + n, (total - r) * (total - c) / total)
    )

    def best(some: DataFrame) -> DataFrame:
        scored = some.select("first", "second", "n").join(begins, "first").join(ends, "second").filter(n > r * c / total)
        rows = scored.select("first", "second", "n", F.round(score, 4).alias("score"))
        return rows.orderBy(F.col("score").desc(), "first", "second").limit(k)

    # No more than FREQUENT_WORDS words can have this share of all pairs.  Rarer ones count as if they stood in this pair only.
    share = total / FREQUENT_WORDS
    known = pairs.join(F.broadcast(begins.filter(r >= share)), "first", "left").join(F.broadcast(ends.filter(c >= share)), "second", "left")
    known = known.withColumns({"r": F.coalesce(r, n), "c": F.coalesce(c, n)}).filter(n > r * c / total)
    limits = known.select("first", "second", "n", score.alias("at_most"))
    reached = best(limits.orderBy(F.col("at_most").desc()).limit(TRIED_FIRST * k)).collect()
    # The margin of 1 is far above what rounding changes.
    least = (reached[-1]["score"] if 0 < k == len(reached) else 0.0) - 1
    # Stored, since Spark knows the size of stored rows and broadcasts them only if they are few.
    return best(durable(limits.filter(F.col("at_most") >= least)))


def token_counts(lines: DataFrame, min_len: int = 0) -> DataFrame:
    """Occurrences per distinct token (optionally only tokens of ``min_len`` code points or more)."""
    toks = lines.select(F.explode(tokens(F.col("line"))).alias("token"))
    if min_len > 0:
        toks = toks.filter(F.length("token") >= min_len)
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def tag_tokens(tokens_df: DataFrame, lexicon: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each token's lexicon entry (exact, case-sensitive match on ``token``).

    ``how='inner'`` keeps tagged tokens only; ``how='left'`` keeps every token
    with NULL lexicon columns when it is not listed.  The lexicon is broadcast
    after its size is checked.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unknown join mode {how!r}")
    return tokens_df.join(lexicon.withColumnRenamed("word", "token"), "token", how)


def sentiment_totals(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Corpus-wide positive and negative token occurrences; a polarity without hits has no row."""
    counts = token_counts(lines)
    hits = counts.join(
        lexicon.withColumnRenamed("word", "token"), "token", "inner"
    )
    return hits.groupBy("polarity").agg(F.sum("n").alias("n"))


def pos_distribution(lines: DataFrame, lexicon: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Token occurrences per (length, part of speech) for tagged tokens of ``min_len``+ code points."""
    counts = token_counts(lines, min_len)
    tagged = lexicon.filter(F.col("pos").isNotNull()).withColumnRenamed("word", "token")
    hits = counts.join(tagged, "token", "inner")
    return hits.groupBy(F.length("token").alias("length"), "pos").agg(F.sum("n").alias("n"))


def word_length_profile(lines: DataFrame, lexicon: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Per token length: tagged occurrences and palindromic occurrences (tagged or not)."""
    counts = token_counts(lines, min_len)
    tagged = lexicon.filter(F.col("pos").isNotNull()).select(
        F.col("word").alias("token"), F.lit(True).alias("_tagged")
    )
    marked = counts.join(tagged, "token", "left")
    profile = marked.groupBy(F.length("token").alias("length")).agg(
        F.sum(F.when(F.col("_tagged"), F.col("n")).otherwise(0)).alias("n_words"),
        F.sum(F.when(is_palindrome(F.col("token")), F.col("n")).otherwise(0)).alias("n_palindromes"),
    )
    return profile.filter((F.col("n_words") > 0) | (F.col("n_palindromes") > 0))


def untagged_tokens(lines: DataFrame, lexicon: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """(token, n): occurrences of each token of ``min_len``+ code points with no part of speech.

    A coverage audit of the lexicon: the frequent words it misses.  Token
    counts are combined map-side first, then anti-joined to the tagged words.
    """
    counts = token_counts(lines, min_len)
    tagged = lexicon.filter(F.col("pos").isNotNull()).select(F.col("word").alias("token"))
    return counts.join(tagged, "token", "left_anti").select("token", "n")


def file_profile(lines: DataFrame, polarity: DataFrame, pos: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """(file_name, tokens, positive, negative, tagged, palindromes): token occurrences per file.

    Every file with a line has a row, also one without tokens.  Palindromes have
    ``min_len`` code points or more and need no tag.
    """
    counts = (
        lines.select("file_name", F.explode_outer(tokens(F.col("line"))).alias("token"))
        .groupBy("file_name", "token")
        .agg(F.count("token").alias("n"))
    )
    marked = tag_tokens(tag_tokens(counts, polarity, "left"), pos, "left")

    def total(hit: Column) -> Column:
        return F.sum(F.when(hit, F.col("n")).otherwise(0))

    return marked.groupBy("file_name").agg(
        F.sum("n").alias("tokens"),
        total(F.col("polarity") == "positive").alias("positive"),
        total(F.col("polarity") == "negative").alias("negative"),
        total(F.col("pos").isNotNull()).alias("tagged"),
        total((F.length("token") >= min_len) & is_palindrome(F.col("token"))).alias("palindromes"),
    )


# Reference SQL (DuckDB dialect) over tables named corpus_lines and word_lists.
POLARITY_LEXICON_SQL = r"""
WITH w AS (
  SELECT regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS word,
         CASE list_name WHEN 'positive-words.txt' THEN 'positive' ELSE 'negative' END AS polarity
  FROM word_lists WHERE list_name IN ('positive-words.txt', 'negative-words.txt'))
SELECT word, MIN(polarity) AS polarity FROM w
WHERE word <> '' AND NOT starts_with(word, ';') GROUP BY word
"""

POS_LEXICON_SQL = r"""
WITH l AS (
  SELECT line_no, regexp_replace(line, '\r$', '') AS line FROM word_lists
  WHERE list_name = 'pos-lexicon.txt'),
p AS (
  SELECT line_no, substr(line, 1, strpos(line, '×') - 1) AS word,
         substr(line, strpos(line, '×') + 1) AS codes
  FROM l WHERE strpos(line, '×') > 0),
latest AS (SELECT word, arg_max(codes, line_no) AS codes FROM p WHERE length(word) >= 5 GROUP BY word)
SELECT word, CASE substr(codes, 1, 1)
  WHEN 'N' THEN 'noun' WHEN 'p' THEN 'plural' WHEN 'h' THEN 'noun phrase'
  WHEN 'V' THEN 'verb' WHEN 't' THEN 'verb' WHEN 'i' THEN 'verb'
  WHEN 'A' THEN 'adjective' WHEN 'v' THEN 'adverb' WHEN 'C' THEN 'conjunction'
  WHEN 'P' THEN 'preposition' WHEN '!' THEN 'interjection' WHEN 'r' THEN 'pronoun'
  WHEN 'D' THEN 'definite article' WHEN 'I' THEN 'indefinite article'
  WHEN 'o' THEN 'nominative' END AS pos
FROM latest
"""

KEY_PHRASES_SQL = r"""
WITH l AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM corpus_lines),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS w FROM l WHERE len(t) > 1),
o AS (SELECT w[1] AS first, w[2] AS second, COUNT(*)::DOUBLE AS n FROM p GROUP BY ALL),
m AS (SELECT *, SUM(n) OVER (PARTITION BY first) AS r, SUM(n) OVER (PARTITION BY second) AS c, SUM(n) OVER () AS total FROM o),
s AS (SELECT first, second, n, r * c / total AS expected,
        [[n, r * c / total], [r - n, r * (total - c) / total], [c - n, (total - r) * c / total],
         [total - r - c + n, (total - r) * (total - c) / total]] AS cells FROM m)
SELECT first, second, n::BIGINT AS n,
       round(2 * list_sum(list_transform(cells, lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)), 4) AS score
FROM s WHERE n > expected ORDER BY score DESC, first, second LIMIT 50
"""

CORPUS_TOKENS_SQL = r"""
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM corpus_lines) s
"""

_TOKENS_SQL = r"""
SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM corpus_lines
"""

SENTIMENT_TOTALS_SQL = f"""
WITH t AS ({_TOKENS_SQL}), lex AS ({POLARITY_LEXICON_SQL})
SELECT lex.polarity, COUNT(*) AS n FROM t JOIN lex ON t.token = lex.word GROUP BY lex.polarity
"""

POS_DISTRIBUTION_SQL = f"""
WITH t AS ({_TOKENS_SQL}), lex AS ({POS_LEXICON_SQL})
SELECT CAST(length(t.token) AS INTEGER) AS length, lex.pos, COUNT(*) AS n
FROM t JOIN lex ON t.token = lex.word
WHERE lex.pos IS NOT NULL AND length(t.token) >= 5
GROUP BY 1, 2
"""

WORD_LENGTH_PROFILE_SQL = f"""
WITH t AS ({_TOKENS_SQL}), lex AS ({POS_LEXICON_SQL}),
m AS (
  SELECT t.token, lex.pos IS NOT NULL AS tagged,
         t.token = array_to_string(list_reverse(string_split(t.token, '')), '') AS pal
  FROM t LEFT JOIN lex ON t.token = lex.word AND lex.pos IS NOT NULL
  WHERE length(t.token) >= 5)
SELECT CAST(length(token) AS INTEGER) AS length,
       CAST(SUM(CASE WHEN tagged THEN 1 ELSE 0 END) AS BIGINT) AS n_words,
       CAST(SUM(CASE WHEN pal THEN 1 ELSE 0 END) AS BIGINT) AS n_palindromes
FROM m GROUP BY 1
HAVING SUM(CASE WHEN tagged THEN 1 ELSE 0 END) > 0 OR SUM(CASE WHEN pal THEN 1 ELSE 0 END) > 0
"""

UNTAGGED_TOKENS_SQL = f"""
WITH t AS ({_TOKENS_SQL}), lex AS ({POS_LEXICON_SQL})
SELECT t.token, COUNT(*) AS n FROM t
WHERE length(t.token) >= 5
  AND NOT EXISTS (SELECT 1 FROM lex WHERE lex.word = t.token AND lex.pos IS NOT NULL)
GROUP BY t.token
"""
