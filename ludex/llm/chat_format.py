"""Chat training texts from every speaker's perspective.

For each participant of a conversation the dialogue is rendered with that
speaker as the assistant and all others as named users.  ``train_spans`` marks
the assistant's words in the rendered text, the only ones a model should learn.

Long conversations are rendered in parts of 64 turns, spread over tasks, whose
texts are then joined: every row holds a whole dialogue.

Defined cases: system messages stay system messages and aren't a perspective;
blanks and marks in a speaker's name are written as in addresses (%20), so that
different speakers keep different names; a null speaker is called unknown, and
one who has that name unknown%; "<|" inside a message becomes "< |"; null texts are empty messages; repeated rows
count once; of several messages with one turn number the order is by speaker
and text; a conversation without participants gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.tables import read_corpus, text_column

PART_TURNS = 64
SYSTEM = "system"
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"


def speaker_name(role: Column) -> Column:
    """A name without blanks or marks for each speaker, different for different ones."""
    name = role
    for sign in "% \t\n\v\f\r<|>":  # the escape sign first
        name = F.replace(name, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    return F.when(role.isNull(), "unknown").when(role == "unknown", "unknown%").otherwise(name)


def _render(messages: Column) -> Column:
    """Text and spans of messages (role, name, text, learn)."""
    def add(done: Column, m: Column) -> Column:
        name = F.when(m["name"].isNull(), "").otherwise(F.concat(F.lit(" name="), m["name"]))
        head = F.concat(done["text"], F.lit(_OPEN), m["role"], name, F.lit("\n"))
        start = F.char_length(head)
        span = F.array(F.struct(start.alias("start"), (start + F.char_length(m["text"])).alias("end")))
        return F.struct(F.concat(head, m["text"], F.lit(_CLOSE)).alias("text"),
                        F.when(m["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(messages, nothing, add)


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation and perspective of ``turns`` (conv_id, turn, role, text)."""
    # marks inside a message would end it early or forge a speaker
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         speaker_name(F.col("role").cast("string")).alias("speaker"),
                         F.replace(text_column(), F.lit("<|"), F.lit("< |")).alias("text"))
    parts = (clean.groupBy("conv_id", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).alias("part"))
             .agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns")))
    speakers = clean.where(F.col("speaker") != SYSTEM).select(
        F.col("conv_id").alias("of_conversation"), F.col("speaker").alias("perspective")).distinct()

    def seen_by(t: Column) -> Column:
        own, system = t["speaker"] == F.col("perspective"), t["speaker"] == SYSTEM
        return F.struct(F.when(system, SYSTEM).when(own, "assistant").otherwise("user").alias("role"),
                        F.when(~own & ~system, t["speaker"]).alias("name"), t["text"].alias("text"), own.alias("learn"))

    rendered = (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of_conversation")))
                .select("conv_id", "perspective", "part", F.transform("turns", seen_by).alias("messages"))
                .withColumn("rendered", _render(F.col("messages")))
                .select("conv_id", "perspective", "part", F.size("messages").alias("n_messages"), "rendered.*"))
    earlier = Window.partitionBy("conv_id", "perspective").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.char_length("text")).over(earlier), F.lit(0)).cast("int")

    def moved(span: Column) -> Column:
        return F.struct((span["start"] + F.col("before")).alias("start"), (span["end"] + F.col("before")).alias("end"))

    return (rendered.withColumn("before", before).withColumn("spans", F.transform("spans", moved))
            .groupBy("conv_id", "perspective")
            .agg(F.sum("n_messages").cast("int").alias("n_messages"),
                 F.array_sort(F.collect_list(F.struct("part", "text", "spans"))).alias("parts"))
            .select("conv_id", "perspective", "n_messages", F.array_join("parts.text", "").alias("text"),
                    F.flatten("parts.spans").alias("train_spans")))


def rotate_perspectives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from every participant's perspective."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))
