"""Chat formatting: one training example for each assistant reply, with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
#: Opening character and rest of the strings that chat templates treat as control: <|...|>, <s>, </s>, [INST], [/INST].
OPENING, REST = r"([<\[])", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings by a backslash after their first character, one more where some already stand there."""
    return F.regexp_replace(text, OPENING + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + REST, "$1$2$3")


def _formatted(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("<|line|>"))
    return F.concat(F.lit(TURN), role, F.lit("\n"), escape(turn["text"]), F.lit(END))


def expand(conversations: DataFrame, trainable: str = "assistant") -> DataFrame:
    """Explode each ``trainable`` turn into an example: all turns up to it, with only its own text under the loss mask.

    Takes rows of (conv_id, turn, role, text); a null role or text counts as empty, turns with equal numbers follow by role and text. Returns
    conv_id, example (place of the last turn it holds, from 0), formatted, and loss_start and loss_end (code points, end exclusive). If a
    conversation doesn't end with a reply, a last example without a loss mask holds all of its turns. So every turn can be
    read back from the last example. Repeated rows are turns of their own; a null conv_id is a conversation too.

    An example is made from its conversation's turns only when its row is written, so memory grows with the
    conversation, not with the square of its length. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = turns.select("conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"), F.transform("turns", _formatted).alias("parts"))
    examples = parts.select("conv_id", "parts", F.posexplode("roles").alias("example", "role")).where(
        (F.col("role") == trainable) | (F.col("example") == F.size("parts") - 1))
    learnt = F.col("role") == trainable
    last = F.element_at("parts", F.col("example") + 1)
    body = F.length(last) - F.locate("\n", last) - len(END)
    end = F.length("formatted") - len(END)
    return (examples.withColumn("formatted", F.array_join(F.slice("parts", F.lit(1), F.col("example") + 1), ""))
            .select("conv_id", "example", "formatted", F.when(learnt, end - body).otherwise(0).alias("loss_start"), F.when(learnt, end).otherwise(0).alias("loss_end")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.split(formatted, END.replace("|", r"\|"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1).substr(F.lit(len(TURN) + 1), F.length(p)), F.lit("<|line|>"), F.lit("\n"))).alias("role"),
        unescape(p.substr(F.locate("\n", p) + 1, F.length(p))).alias("text")))


def digest(examples: DataFrame) -> DataFrame:
    """Read the examples back and describe each conversation: its turns, the text under the loss masks and the formatted size."""
    masked = unescape(F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.withColumn("masked", masked).groupBy("conv_id").agg(
        read_turns(F.max_by("formatted", "example")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "masked"))), lambda x: x["masked"]), "").alias("learnt"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
