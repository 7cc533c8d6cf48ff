"""Training examples that show a dialogue from the side of each participant.

A dialogue of several speakers has as many examples as speakers. In each, one of
them is the assistant, whose words are learned; the others are users with their
names, whose words are context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.llm.texts import running_total
from tribo.sources.tables import load

# A message is its header, its text and the end mark. Texts cannot contain a mark: their "<|" becomes "< |".
ASSISTANT, USER, SYSTEM, END = "<|assistant|>", "<|user {}|>", "<|system|>", "<|end|>"
NARRATOR = "system"
NAMELESS = "unknown"
# A longer dialogue gives an example for each stretch of so many turns, so that no example grows with the dialogue.
STRETCH = 256
# Later stretches begin with the instructions so far and so many of the last turns before them, as context.
CONTEXT = 16


def header(speaker: Column, assistant: Column) -> Column:
    before, after = USER.split("{}")
    return (
        F.when(speaker == NARRATOR, F.lit(SYSTEM))
        .when(speaker == assistant, F.lit(ASSISTANT))
        .otherwise(F.concat(F.lit(before), speaker, F.lit(after)))
    )


def earlier_turns(said: DataFrame) -> DataFrame:
    """What a stretch must know of those before it: conv_id, stretch, ``context``. Only dialogues with later stretches have rows."""
    longer = said.where("stretch <> 0").select("conv_id").distinct()
    parts = gather(said.join(longer, "conv_id", "left_semi"))
    last = lambda turns: F.slice(turns, F.greatest(F.size(turns) - CONTEXT + 1, F.lit(1)), F.lit(CONTEXT))
    narrow = parts.select("conv_id", "stretch", F.filter("turns", lambda m: m["speaker"] == NARRATOR).alias("told"), last(F.col("turns")).alias("last"))
    line = Window.partitionBy("conv_id").orderBy("stretch")
    told = F.flatten(F.collect_list("told").over(line.rowsBetween(Window.unboundedPreceding, -1)))
    recent = F.flatten(F.collect_list("last").over(line.rowsBetween(-CONTEXT, -1)))  # each stretch has a turn at least
    found = narrow.select("conv_id", "stretch", told.alias("told"), recent.alias("recent"))
    return found.select("conv_id", "stretch", F.sort_array(F.array_union("told", last(F.col("recent")))).alias("context"))


def gather(said: DataFrame) -> DataFrame:
    """The turns of each stretch in order: conv_id, stretch, ``turns``."""
    return said.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))


def rotate(turns: DataFrame, stretch: int | None = STRETCH) -> DataFrame:
    """One example per dialogue, stretch and speaker: conv_id, stretch, speaker, n_turns, text, ``learned``.

    ``turns`` has conv_id, turn, role (the speaker) and text. ``learned`` holds
    start and end (exclusive) of what the speaker says, end marks included, in
    characters of the example. Instructions (``system``) belong to nobody, and
    a dialogue of instructions alone gives no example. A later stretch begins with
    earlier turns as context, which is not learned again nor counted in n_turns.
    Without a ``stretch`` every example shows its whole dialogue, however long.

    Repeated rows count once; turns with the same number are ordered by speaker
    and text. A null turn comes first, a null text is empty, a null role is a
    speaker called ``unknown``. Rows without a conv_id belong to no dialogue
    and are left out. Other columns are ignored.
    """
    plain = lambda column: F.replace(column, F.lit("<|"), F.lit("< |"))
    said = (
        turns.where("conv_id IS NOT NULL")
        .select(
            "conv_id",
            (F.floor(F.coalesce("turn", F.lit(0)) / stretch) if stretch else F.lit(0).cast("long")).alias("stretch"),
            "turn",
            plain(F.coalesce("role", F.lit(NAMELESS))).alias("speaker"),
            plain(F.coalesce("text", F.lit(""))).alias("text"),
        )
    )
    dialogues, nothing = gather(said), F.slice("turns", 1, 0)
    if stretch:
        dialogues = dialogues.join(earlier_turns(said), ["conv_id", "stretch"], "left").withColumn("context", F.coalesce("context", nothing))
    else:
        dialogues = dialogues.withColumn("context", nothing)
    speakers = F.array_remove(F.array_distinct("turns.speaker"), NARRATOR)
    sides = dialogues.withColumn("speaker", F.explode(speakers))
    messages = F.transform(F.concat("context", "turns"), lambda m: F.concat(header(m["speaker"], F.col("speaker")), m["text"], F.lit(END)))
    ends = running_total(F.transform("messages", lambda m: F.length(m)))
    learned = F.zip_with(
        "turns",
        F.slice("ends", F.size("context") + 1, F.size("turns")),
        lambda m, end: F.when(
            m["speaker"] == F.col("speaker"), F.struct((end - F.length(m["text"]) - len(END)).alias("start"), end.alias("end"))
        ),
    )
    return (
        sides.withColumn("messages", messages)
        .withColumn("ends", ends)
        .select(
            "conv_id",
            "stretch",
            "speaker",
            F.size("turns").alias("n_turns"),
            F.array_join("messages", "").alias("text"),
            F.filter(learned, lambda span: span.isNotNull()).alias("learned"),
        )
    )


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every whole conversation, however long, from the side of each of its speakers."""
    return rotate(load(spark, root, "conversations"), stretch=None)
