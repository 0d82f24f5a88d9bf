"""Training texts from dialogues, one from the view of each participant.

A dialogue of several people teaches a model each of their parts: for every
participant it is written out with that speaker as the assistant and the others
as named users, and only the speaker's own turns are trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Speakers that set the scene and don't take part.
NARRATOR = "system"
UNNAMED = "unknown"


def clean(text: Column) -> Column:
    """``text`` in which nothing can pass for a turn's mark."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def rendered(turn: Column, speaker: Column) -> Column:
    """One turn from the view of ``speaker``: its opening, its text, and whether it is trained."""
    opening = (F.when(turn["speaker"] == NARRATOR, F.lit("system"))
               .when(turn["speaker"] == speaker, F.lit("assistant"))
               .otherwise(F.concat(F.lit("user name="), turn["speaker"])))
    return F.struct(F.concat(F.lit(START), opening, F.lit("\n")).alias("opening"),
                    F.concat(turn["text"], F.lit(END)).alias("text"), (turn["speaker"] == speaker).alias("trained"))


def rotate_speakers(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Every dialogue from the view of each participant.

    Takes ``conv_id, turn, text`` and the column named by ``speaker``.  One row per
    dialogue and participant: ``conv_id, speaker, text, trained, turns``, however
    long the dialogue is.  ``trained`` lists the spans (start, end) in code points
    of the speaker's own words and the mark that ends them.

    System turns stay as they are and have no view of their own.  Repeated
    rows count once.  Turns of one number follow each other by speaker and
    text; those without a number come first.  A null text is empty, a null speaker
    is called "unknown", and rows without ``conv_id`` belong to no dialogue.
    """
    said = (turns.where("conv_id is not null")
            .select("conv_id", F.col("turn").cast("bigint").alias("turn"), clean(F.coalesce(F.col(speaker), F.lit(UNNAMED))).alias("speaker"),
                    clean(F.col("text")).alias("text")).distinct())
    views = said.where(F.col("speaker") != NARRATOR).select("conv_id", F.col("speaker").alias("view")).distinct()
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("said"))
    pieces = whole.join(views, "conv_id").select(
        "conv_id", F.col("view").alias("speaker"), F.size("said").alias("turns"),
        F.transform("said", lambda t: rendered(t, F.col("view"))).alias("pieces"))

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["opening"])
        end = start + F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.concat(done["spans"], F.when(piece["trained"], span).otherwise(none)).alias("spans"))

    return pieces.select(
        "conv_id", "speaker",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step,
                    lambda done: done["spans"]).alias("trained"), "turns")
