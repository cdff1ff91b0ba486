"""Chat transcripts as training examples with one trainable reply each.

Every assistant turn becomes its own example: all turns before it are context
and only its text is under the loss mask.  A transcript that does not end with
an assistant turn gives one more example that holds all its turns and trains
nothing, so no turn is lost.

A turn is written as ``<|im_start|>role LF text<|im_end|> LF``.  Inside roles
and texts every ``<|`` gains a caret (``<^|``), and one that already has carets
gains one more, so control strings never occur in content and the original is
always recoverable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Stands for a line break inside a role, because a line break ends the role.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    """Rewrite every ``<|`` (with any carets between) so that it holds one caret more."""
    return F.regexp_replace(text, r"<(\^*)\|", r"<$1^|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\^*)\^\|", r"<$1|")


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """Expand ``turns(conv_id, turn, role, text)`` into training examples.

    Returns ``conv_id, example`` (0-based, in turn order), ``n_turns`` (turns in
    the example), ``text``, ``loss_start`` and ``loss_length`` (the trainable
    code points of ``text``, as a 0-based offset and a length) and ``is_last``
    (the example that holds all turns).  Null roles and texts count as empty.
    Turns with the same number are ordered by role, then text; repeated rows
    are kept.  Rows with a null ``conv_id`` form one transcript.  Other columns
    are ignored; an empty table gives no examples.

    One transcript must fit in memory, since its last example contains all of it.
    """
    said = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    talks = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def head(t: Column) -> Column:
        return F.concat(F.lit(TURN_START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))

    parts = talks.select(
        "conv_id",
        F.transform(
            "said",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"), head(t).alias("head"), escape(t["text"]).alias("body")
            ),
        ).alias("parts"),
    )
    n = F.size("parts")
    last = F.transform(F.sequence(F.lit(1), n), lambda i: i)
    ends = F.filter(last, lambda i: F.element_at("parts", i)["reply"] | (i == n))
    examples = parts.select("conv_id", "parts", F.posexplode(ends).alias("example", "end"))
    # Turns before the last one of the example, then the last one itself.
    context = F.array_join(
        F.transform(
            F.slice("parts", F.lit(1), F.col("end") - 1),
            lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END)),
        ),
        "",
    )
    final = F.element_at("parts", F.col("end"))
    return (
        examples.select(
            "conv_id",
            "example",
            F.col("end").alias("n_turns"),
            F.concat(context, final["head"]).alias("before"),
            final["body"].alias("body"),
            final["reply"].alias("reply"),
            (F.col("end") == n).alias("is_last"),
        )
        .select(
            "conv_id",
            "example",
            "n_turns",
            F.concat("before", "body", F.lit(TURN_END)).alias("text"),
            F.length("before").alias("loss_start"),
            F.when(F.col("reply"), F.length("body")).otherwise(0).alias("loss_length"),
            "is_last",
        )
    )


def trainable_text(text: Column, start: Column, length: Column) -> Column:
    """The reply under the loss mask, unescaped."""
    return unescape(F.substring(text, start + 1, length))


def read_turns(text: Column) -> Column:
    """Parse a formatted example back into an array of ``(role, text)``."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), F.lit(2), F.greatest(F.size(F.split(text, r"<\|im_start\|>")) - 1, F.lit(0)))

    def parse(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(1), cut - 1)
        body = F.substring(piece, cut + 1, F.length(piece) - cut - F.lit(len(TURN_END)))
        return F.struct(
            unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text")
        )

    return F.transform(pieces, parse)


def transcript_digests(examples: DataFrame) -> DataFrame:
    """One row per transcript, computed only from its formatted examples.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, LF, text, LF per turn),
    ``loss_chars, loss_sha256`` (of all trainable text in order) and
    ``formatted_chars`` (code points of all its examples).
    """
    per_example = examples.select(
        "conv_id",
        F.length("text").cast("long").alias("chars"),
        F.struct("example", trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("t")).alias("loss"),
        F.when(F.col("is_last"), F.col("text")).alias("whole"),
    )
    joined = per_example.groupBy("conv_id").agg(
        F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["t"]), "").alias("loss"),
        F.max("whole").alias("whole"),
    )
    turns = joined.withColumn("turns", read_turns(F.col("whole")))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
