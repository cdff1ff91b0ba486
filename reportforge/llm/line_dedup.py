"""Removal of lines that repeat, or nearly repeat, an earlier line of the corpus.

Lines are near if a few characters differ, or at most one word in ten.

Two lines of few words within ``k`` edits of each other agree on one of ``k + 1`` segments,
moved by at most ``k`` characters.  So every line is filed under its segments for
its own length, and looks for them at the places where a line up to ``k``
characters shorter could have them.

Lines with more words are filed under pairs of neighbouring words.  Pairs have a
fixed order, long words before short ones, since they are rare.  A line's keys are
its first pairs in that order, one more than the changes allowed can touch.  Of two
near lines one has keys that end earlier; a pair among them that no change touches
is also in the other line, and is a key there too.

Lines that meet under a key are compared by an edit distance that looks only at
the band around the diagonal; for words, each word counts as one character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportforge.llm.words import SPACE_RUN, stored, text_or_empty, with_value

# Edits (inserted, deleted or changed characters) by which lines may differ.
MAX_EDITS = 2
# Lines may also differ by one inserted, deleted or changed word for each so many words.
WORDS_PER_EDIT = 10
# Shorter lines, such as headings and answers, are alike by nature and go only if they are equal.
MIN_LINE_CHARS = 30
# Lines compared by one task at a time; larger groups are dealt out in blocks.
BLOCK_LINES = 500
HAS_WORD = r"[\p{L}\p{N}]"
# Scripts without spaces between words, from Thai to Han: each character counts as a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\x{20000}-\x{3FFFF}"


def line_words(line: Column) -> Column:
    """Words of ``line`` in order."""
    # Most lines have only single spaces, at which they are cut without a pattern.
    cut = F.when(
        line.rlike(rf"[\x09-\x0D{_UNSPACED}]"), F.split(line, rf"(?<=[{_UNSPACED}])[\x20\x09-\x0D]*|{SPACE_RUN}")
    ).otherwise(F.split(line, " "))
    return F.array_remove(cut, "")


def segment_keys(line: Column, edits: int = MAX_EDITS) -> Column:
    """Hashes under which ``line`` meets every line within ``edits`` edits.

    For each length that the shorter line may have, and each of its segments,
    only shifts are tried that leave enough edits for the parts on both sides.
    """
    size = F.length(line)
    keys = []
    for shorter in range(edits + 1):
        length = size - shorter
        cuts = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
        for i in range(edits + 1):
            low = max(-i, shorter - (edits - i))
            high = min(i, shorter + (edits - i))
            for shift in range(low, high + 1):
                segment = F.substring(line, cuts[i] + (shift + 1), cuts[i + 1] - cuts[i])
                keys.append(F.xxhash64(F.lit(i), length, segment))
    return F.array(*keys)


def pair_keys(words: Column, edits: int = MAX_EDITS) -> Column:
    """Pairs of neighbouring words under which a line meets every line near it, as hashes that order them.

    A changed word is in two pairs.  One character changes two neighbouring words at
    most, which are in three.
    """
    n = F.size(words)
    # The longer of two near lines may have a ninth more words.
    changed = F.floor(F.floor(n * WORDS_PER_EDIT / (WORDS_PER_EDIT - 1)) / WORDS_PER_EDIT)
    most = F.greatest(2 * changed, F.lit(3 * edits)).cast("int") + 1

    def pair(word: Column, i: Column) -> Column:
        following = F.get(words, i + 1)
        size = F.least(F.octet_length(word) + F.octet_length(following), F.lit(255)).cast("bigint")
        return F.xxhash64(word, following).bitwiseAND(F.lit(2**55 - 1)) - size * F.lit(2**55)

    return F.array_distinct(F.slice(F.sort_array(F.transform(F.slice(words, 1, F.greatest(n - 1, F.lit(0))), pair)), 1, most))


def _only_words_count(words: Column, edits: int) -> Column:
    """Whether a line has so many words that ``edits`` characters never change more than a tenth of them.

    One character changes two words at most, where it joins or parts them.
    """
    return F.size(words) >= 2 * edits * WORDS_PER_EDIT


def line_keys(line: Column, edits: int = MAX_EDITS) -> Column:
    """Hashes under which ``line`` meets every line that is near it."""

    none = F.array().cast("array<bigint>")
    # With fewer words, the edits may touch every pair.  An edit adds or takes away one word at most.
    enough = 3 * edits + 2

    def keys(words: Column) -> Column:
        n = F.size(words)
        segments = F.when(n < enough + edits, segment_keys(line, edits)).otherwise(none)
        return F.concat(segments, F.when(n >= min(enough, WORDS_PER_EDIT - 1), pair_keys(words, edits)).otherwise(none))

    return with_value(line_words(line), keys)


def word_marks(words: Column, seed: int) -> Column:
    """A string with one character for each word, chosen by its hash among the 45,056 from U+1000 on."""
    codes = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(F.lit(seed), w), F.lit(45056)) + 4096))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def word_parities(words: Column) -> Column:
    """256 bits in four longs, each telling whether an odd number of ``words`` has its hash.

    A word more or less changes one bit, so lines with many differing bits are told
    apart without their texts.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def parity(places: Column, part: int) -> Column:
        def flipped(bits: Column, place: Column) -> Column:
            # A long is shifted by the place within it.
            return bits.bitwiseXOR(F.call_function("shiftleft", one, place))

        return F.aggregate(F.filter(places, lambda p: F.shiftright(p, 6) == part), none, flipped)

    places = F.transform(words, lambda w: F.pmod(F.xxhash64(F.lit(2), w), F.lit(256)).cast("int"))
    return with_value(places, lambda p: F.struct(*[parity(p, i).alias(f"p{i}") for i in range(4)]))


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` of all lines."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _line_name() -> list[Column]:
    """Two hashes that together stand for the bytes of ``line``."""
    return [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]


def near_repeats(docs: DataFrame, firsts: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``h1, h2`` of the distinct lines that are near an earlier line.

    ``firsts(h1, h2, first)`` has the first place of each distinct line.
    """
    lines = corpus_lines(docs).filter(F.length("line") >= min_chars)
    keyed = lines.select(F.xxhash64("line").alias("h1"), F.explode(line_keys(F.col("line"), edits)).alias("key"))
    # Neighbours with the same key but another text: few lines have any.
    by_key = Window.partitionBy("key").orderBy("h1")
    before, after = F.lag("h1").over(by_key), F.lead("h1").over(by_key)
    met = keyed.select("h1", "key", before.alias("before"), after.alias("after")).filter(
        (F.col("before") != F.col("h1")) | (F.col("after") != F.col("h1"))
    )
    members = stored(met.select("h1", "key").distinct(), "line-keys")
    # The texts of those lines, from the document in which each occurs first.
    places = stored(firsts.join(members.select("h1").distinct(), "h1", "left_semi"), "line-places")
    wanted = places.groupBy(F.col("first.doc_id").alias("_doc")).agg(F.collect_list(F.struct("first.line_no", "h1", "h2")).alias("at"))
    found = (
        docs.join(wanted, F.col("doc_id") == F.col("_doc"))
        .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("at").alias("at"))
        .select("at.h1", "at.h2", F.struct("doc_id", "at.line_no").alias("first"), F.get("lines", F.col("at.line_no")).alias("line"))
    )

    def compared(words: Column) -> Column:
        # Two marks for each word, so that different words hardly ever count as equal.
        return F.struct(
            word_parities(words).alias("bits"),
            F.when(~_only_words_count(words, edits), F.col("line")).alias("line"),
            F.size(words).alias("n"),
            *[F.when(F.size(words) >= WORDS_PER_EDIT - 1, word_marks(words, i)).alias(f"marks{i}") for i in (0, 1)],
        )

    # Each word is hashed once, and its hash stands for it from here on.
    hashes = F.transform(line_words(F.col("line")), lambda w: F.xxhash64(w))
    texts = stored(
        found.select("h1", "h2", "first", with_value(hashes, compared).alias("as")).select("h1", "h2", "first", "as.*"),
        "line-texts",
    )
    # Near lines share many keys; of the keys under which the same lines meet, one is enough.
    groups = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor("h1").alias("s1"), F.bit_xor(F.xxhash64("h1")).alias("s2")
    )
    blocks = (
        groups.groupBy("size", "s1", "s2")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("size") / BLOCK_LINES).cast("int").alias("blocks"))
    )
    dealt = members.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("h1"), F.col("blocks")).cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "h1", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
    )
    # Most lines that meet are not near, and their words' parities show it: only the others' texts move.
    sketched = cells.join(texts.select("h1", "n", "bits"), "h1").groupBy("key", "a", "b")
    sketches = sketched.agg(F.collect_list(F.struct("h1", "n", "bits")).alias("lines"))

    def maybe_near(x: Column, y: Column) -> Column:
        # One character changes two words at most, and a changed word two bits.
        words = F.greatest(F.floor(F.greatest(x["n"], y["n"]) / WORDS_PER_EDIT), F.lit(2 * edits))
        differing = sum(F.bit_count(x["bits"][f"p{i}"].bitwiseXOR(y["bits"][f"p{i}"])) for i in range(4))
        return (x["h1"] != y["h1"]) & (F.abs(x["n"] - y["n"]) <= words) & (differing <= 2 * words)

    alike = F.filter("lines", lambda x: F.exists("lines", lambda y: maybe_near(x, y)))
    # Without the far lines, many keys are left with the same lines, which are compared once.
    meets = sketches.select(F.sort_array(F.transform(alike, lambda x: x["h1"])).alias("met")).filter(F.size("met") > 1).distinct()
    left = stored(meets.select(F.xxhash64("met").alias("cell"), F.explode("met").alias("h1")), "line-meets")
    together = (
        left.join(texts.drop("bits"), "h1")
        .groupBy("cell")
        .agg(F.collect_list(F.struct("first", "line", "n", "marks0", "marks1", "h1", "h2")).alias("lines"))
    )

    def few_characters(x: Column, y: Column) -> Column:
        close = F.abs(F.length(y["line"]) - F.length(x["line"])) <= edits
        return close & (F.levenshtein(x["line"], y["line"], edits) >= 0)

    def few_words(x: Column, y: Column) -> Column:
        most = F.floor(F.greatest(x["n"], y["n"]) / WORDS_PER_EDIT).cast("int")
        near = (most > 0) & (F.abs(x["n"] - y["n"]) <= most)
        for marks in ("marks0", "marks1"):
            near = near & (F.call_function("levenshtein", x[marks], y[marks], most) >= 0)
        return near

    def repeats_earlier(x: Column) -> Column:
        return F.exists("lines", lambda y: (y["first"] < x["first"]) & (few_words(x, y) | few_characters(x, y)))

    late = F.transform(F.filter("lines", repeats_earlier), lambda x: F.struct(x["h1"].alias("h1"), x["h2"].alias("h2")))
    return together.select(F.explode(late).alias("line")).select("line.h1", "line.h2").distinct()


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``doc_id, dropped`` with the numbers of the lines to drop, for documents that have any."""
    # Equal lines go at any length; blank ones and short rules or brackets say nothing and stay.
    telling = corpus_lines(docs).filter((F.length("line") >= min_chars) | F.col("line").rlike(HAS_WORD))
    lines = stored(telling.select("doc_id", "line_no", *_line_name()), "line-names")
    firsts = stored(
        lines.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n")),
        "line-firsts",
    )
    near = stored(near_repeats(docs, firsts.drop("n"), edits, min_chars), "line-repeats").withColumn("near", F.lit(True))
    # Only lines that occur again or resemble an earlier one can be dropped.
    judged = firsts.join(near, ["h1", "h2"], "left").filter((F.col("n") > 1) | F.col("near"))
    place = F.struct("doc_id", "line_no")
    late = lines.join(judged, ["h1", "h2"]).filter(F.col("near").isNotNull() | (place != F.col("first")))
    return stored(late.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped")), "line-drops")


def _without_repeats(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Replace ``text`` of ``docs`` by what is left of it, and add ``n_lines`` and ``dropped_lines``."""
    dropped = repeated_lines(docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text"), edits, min_chars)
    none = F.array().cast("array<int>")
    marked = docs.join(dropped, "doc_id", "left").withColumn("dropped_lines", F.sort_array(F.coalesce("dropped", none)))
    lines = F.split(text_or_empty("text"), "\n")
    left = with_value(F.col("dropped_lines"), lambda d: F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(d, i)), "\n"))
    return marked.withColumn("n_lines", F.size(lines)).withColumn("text", left).drop("dropped")


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Drop lines of ``docs(doc_id, text)`` that occur earlier in the corpus; one row per input row.

    A line goes if an earlier one, by ``doc_id`` and line number, is equal or near:
    at most ``edits`` characters are inserted, deleted or changed, or at most one
    word for each ten of the longer line.  Lines under ``min_chars`` code points go
    only if they are equal, and stay if they have no letter or digit.
    Returns ``doc_id, text`` (what is left), ``n_lines`` and ``dropped_lines``
    (numbers from 0).  A null text is empty.  Rows with the same id count as one
    document and rows without an id are left as they are.  Other columns are
    ignored; an empty table gives an empty result.
    """
    left = _without_repeats(docs.select("doc_id", "text"), edits, min_chars)
    return left.select("doc_id", "text", "n_lines", "dropped_lines")


def documents_without_repeats(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``docs`` with all its columns, its texts without the lines that :func:`drop_repeated_lines` drops.

    Documents that lose lines and have no word left are removed, since all they
    said is in earlier ones.
    """
    others = [F.col(c) for c in docs.columns if c != "text"]
    left = _without_repeats(docs.select("doc_id", "text", F.struct(*others).alias("_row")), edits, min_chars)
    emptied = (F.size("dropped_lines") > 0) & ~F.col("text").rlike(HAS_WORD)
    return left.filter(~emptied).select("_row.*", "text").select(docs.columns)
