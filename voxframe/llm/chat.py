"""Chat training examples, one for every assistant reply.

A conversation is written as marked turns. Each assistant turn becomes an example
that ends with it: the turns before are its context, and only its own text is
trained on. Control strings inside texts are escaped, so that no text can pose as
a mark, and :func:`read_turns` gives every text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Begin and end of a turn. These and the marks of other common templates never
#: appear in an escaped text.
BEGIN, END = "<s>", "</s>"
CONTROL = r"(</?s>|\[/?INST\]|<\|)"
ASSISTANT = "assistant"


def escape(text: Column | str) -> Column:
    """Double every backslash, then put one after the first character of each control string."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"(?=" + CONTROL + r")(.)", r"$2\\")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _role(role: Column) -> Column:
    """A role is followed by the first line end, so its own ones are escaped too."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\\n"))


def chat_examples(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text", reply: str = ASSISTANT) -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 0), ``formatted``, and the
    trained span ``loss_start`` to ``loss_end`` in its code points.

    Turns go by ``turn``, then role and text; repeated rows are repeated turns and
    null texts and roles are empty. Turns after the last reply form a closing
    example with an empty span, so no turn is lost. All turns without a
    conversation id belong to one conversation.
    """
    mark = F.concat(F.lit(BEGIN), _role(F.col(role)), F.lit("\n"))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
        mark.alias("mark"), escape(text).alias("body")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.get("turns", i - 1)["role"] == reply) | (i == last))
    written = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("upto")),
                                       lambda t: F.concat(t["mark"], t["body"], F.lit(END))), "")
    final = F.get("turns", F.col("upto") - 1)
    return (whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "upto"))
            .select("conv_id", "example", written.alias("formatted"), final["role"].alias("role"),
                    F.length(final["body"]).alias("body"))
            .withColumn("loss_end", F.length("formatted") - len(END))
            .select("conv_id", "example", "formatted",
                    (F.col("loss_end") - F.when(F.col("role") == reply, F.col("body")).otherwise(0)).alias("loss_start"),
                    "loss_end"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted example: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    header = r"(?s)^<s>((?:\\.|[^\\\n])*)\n(.*)$"
    return F.transform(parts, lambda p: F.struct(unescape(F.regexp_extract(p, header, 1)).alias("role"),
                                                 unescape(F.regexp_extract(p, header, 2)).alias("text")))


def trained_text(formatted: str = "formatted", start: str = "loss_start", end: str = "loss_end") -> Column:
    return unescape(F.substring(formatted, F.col(start) + 1, F.col(end) - F.col(start)))


def describe_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them: the number
    of turns and a digest of roles and texts, the trained text's length and digest,
    and the length of the longest example."""
    read = examples.select("conv_id", "example", "formatted", trained_text().alias("trained"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "")
        .alias("trained"))
    return (whole.withColumn("turns", read_turns("formatted"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
