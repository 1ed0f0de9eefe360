"""Training views of dialogues from the perspective of every participant.

For each speaker the dialogue is rendered with that speaker as the assistant and all
others as named users. The loss mask covers exactly what the speaker says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS_PER_VIEW = 256
SYSTEM = "system"


def _render(turn: str, speaker: str) -> str:
    """SQL for the pieces of one turn: its header, its text and its end."""
    return f"""struct(
        concat('<|im_start|>', CASE WHEN {turn}.role = {speaker} THEN 'assistant'
                                    WHEN {turn}.role = '{SYSTEM}' THEN '{SYSTEM}'
                                    ELSE concat('user name=', {turn}.role) END, '\\n') AS head,
        {turn}.text AS body,
        '<|im_end|>\\n' AS tail,
        {turn}.role = {speaker} AS own)"""


def speaker_views(turns: DataFrame, turns_per_view: int = TURNS_PER_VIEW, conv_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each dialogue part and speaker: ``text`` and ``loss_spans``.

    Columns: the dialogue's id, ``part``, ``speaker``, ``n_turns``, ``text`` and
    ``loss_spans``, an array of (start, end) in code points, end exclusive, that covers
    the speaker's own messages. A dialogue is cut into parts of ``turns_per_view`` turn
    numbers, so no task gathers all of its turns. Each part has a view for every speaker of
    the dialogue and opens with the system messages of the parts before it, which
    ``n_turns`` leaves out.

    Rows repeated exactly count once. Turns with equal numbers follow by role and text,
    turns without a number come first in part 0. A null role is the speaker
    ``unknown``, a null text is empty. The system message keeps its role in every view
    and has no view of its own. Markers inside a text or role get a space, so that no message
    can end its own turn.
    """
    clean = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.replace(F.coalesce(F.col(role_col), F.lit("unknown")), F.lit("<|im_"), F.lit("<| im_")).alias("role"),
        F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("text"),
        F.coalesce(F.floor(F.col(turn_col) / turns_per_view), F.lit(0)).alias("part"))
    parts = clean.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    system = F.when(F.col("role") == SYSTEM, F.struct("part", "turn", "role", "text"))
    dialogues = clean.groupBy(F.col("conv_id").alias("_conv_id")).agg(
        F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"),
        F.array_sort(F.collect_set(system)).alias("system"))
    views = parts.join(dialogues, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).select(
        "conv_id", "part", F.explode("speakers").alias("speaker"), "turns",
        F.expr("concat(transform(filter(system, s -> s.part < part), s -> struct(s.turn, s.role, s.text)), turns)").alias("shown"))
    views = views.withColumn("pieces", F.expr(f"transform(shown, t -> {_render('t', 'speaker')})"))
    spans = F.expr("""
        aggregate(pieces, struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
            (done, p) -> struct(
                done.at + length(p.head) + length(p.body) + length(p.tail) AS at,
                CASE WHEN p.own THEN array_append(done.spans, struct(
                         done.at + length(p.head) AS start, done.at + length(p.head) + length(p.body) AS end))
                     ELSE done.spans END AS spans),
            done -> done.spans)""")
    text = F.expr("array_join(transform(pieces, p -> concat(p.head, p.body, p.tail)), '')")
    return views.select("conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
                        text.alias("text"), spans.alias("loss_spans"))
