"""Training dialogues from every participant's point of view.

For each speaker of a conversation the dialogue is rendered once with that speaker as the assistant
and everybody else as named users. Only the assistant's own words are to be learned, so each
rendering comes with the spans of text that count for the loss.

A conversation may be of any length. Its turns are numbered by a distributed sort and rendered in
parts of a fixed number of turns, so no task ever holds a whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.numbering import number_rows

_END = "<|end|>\n"


def _header(role: Column, speaker: Column) -> Column:
    """What stands before a turn: who speaks, as seen by ``speaker``."""
    return (
        F.when(role == speaker, F.lit("<|assistant|>\n"))
        .when(role == "system", F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), F.coalesce(role, F.lit("unknown")), F.lit("|>\n")))
    )


def rotate_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """``(conv_id, speaker, part, first_turn, n_turns, rendered, learned)`` from ``(conv_id, turn, role, text)``.

    There is a row for every speaker and every ``part_turns`` turns; a conversation's parts in order
    make up its dialogue. ``learned`` lists the spans of ``rendered`` that hold the speaker's words and
    the end mark after them, as start and length in code points from 0.

    ``system`` turns stand as they are in every rendering and have no perspective of their own. Turns
    are ordered by ``turn`` (null first), then role and text, and repeated rows are kept. A null role
    is a user named ``unknown`` without a perspective, a null text is empty, and rows with a null
    ``conv_id`` are one conversation. A conversation without speakers gives no rows.
    """
    rows = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    numbered = number_rows(rows, ["turn", "role", "text"], ["conv_id"])
    said = F.struct("i", "role", "text")
    parts = numbered.groupBy("conv_id", (F.col("i") / part_turns).cast("long").alias("part")).agg(
        F.array_sort(F.collect_list(said)).alias("said")
    )
    speakers = numbered.where("role != 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker"))
    seen = parts.join(speakers.distinct(), F.col("conv_id").eqNullSafe(F.col("of")))

    text = F.transform("said", lambda t: F.concat(_header(t["role"], F.col("speaker")), t["text"], F.lit(_END)))
    placed = seen.withColumn("pieces", text).withColumn(
        "ends",
        F.aggregate(
            "pieces",
            F.array(F.lit(0)),
            lambda ends, piece: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(piece))),
        ),
    )
    # an assistant's turn is learned from behind its header to its end
    before = len("<|assistant|>\n")
    spans = F.transform(
        "said",
        lambda t, k: F.when(
            t["role"] == F.col("speaker"),
            F.struct(
                (F.get("ends", k) + before).alias("start"),
                (F.get("ends", k + 1) - F.get("ends", k) - before).alias("length"),
            ),
        ),
    )
    return placed.select(
        "conv_id",
        "speaker",
        "part",
        F.get("said", F.lit(0))["i"].alias("first_turn"),
        F.size("said").alias("n_turns"),
        F.array_join("pieces", "").alias("rendered"),
        F.filter(spans, lambda s: s.isNotNull()).alias("learned"),
    )
