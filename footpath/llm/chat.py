"""Chat dialogues from every participant's point of view.

For each participant the dialogue is rendered once with that speaker as the
assistant and everybody else as a named user; only the assistant's words are
training targets.  A dialogue stays a sequence of rows, one for each turn, so
one of any length is never gathered in one place: a perspective's text is its
rows' texts in the order of ``turn`` and ``copy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN = "unknown"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """Render each turn for every participant of its conversation.

    Returns (conv_id, perspective, turn, copy, role, name, rendered,
    target_start, target_length).  ``rendered`` is the turn between chat
    markers; the target is the part of it, in characters from 0, that the
    assistant is trained on, of length 0 in other speakers' turns.  The system
    is no participant and keeps its role.  A null speaker is called
    ``unknown``, a null text is empty, and markers inside a text lose their bars,
    so that no text can end its own turn.  Equal turns are all kept and
    told apart by ``copy``; a conversation without participants has no
    perspectives.
    """
    said = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(speaker), F.lit(UNKNOWN)).alias("speaker"), said.alias("said"))
    # Equal rows are counted before they are moved, and written out again at the end.
    rows = rows.groupBy("conv_id", "turn", "speaker", "said").agg(F.count("*").alias("copies"))
    participants = rows.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("own"), F.col("speaker").alias("perspective")).distinct()
    rotated = rows.join(participants, F.col("conv_id").eqNullSafe(F.col("own")))

    target = F.col("speaker") == F.col("perspective")
    role = F.when(target, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    name = F.when(role == "user", F.regexp_replace("speaker", r"[\s<>|]+", "_"))
    head = F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    return rotated.select(
        "conv_id",
        "perspective",
        "turn",
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
        role.alias("role"),
        name.alias("name"),
        F.concat(head, "said", F.lit(END + "\n")).alias("rendered"),
        F.length(head).alias("target_start"),
        F.when(target, F.length("said") + len(END)).otherwise(0).alias("target_length"),
    )
