"""Training dialogues from every participant's point of view.

A dialogue between several people holds one training example for each of them: that person
speaks as the assistant, everyone else is a named user, and only the assistant's words count
for the loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers that make one part of a dialogue, so that no dialogue must fit in one row.
PART_TURNS = 512
#: Parts that a task holds as Python objects at once.
ROWS_AT_ONCE = 64

RENDERED = ("conv_id long, participant string, part long, n_turns long, repeated long, text string, "
            "loss_spans array<struct<start: long, length: long>>")


def render(turns: list[dict], participant: str, instructions: tuple[str, ...]) -> tuple[str, list[dict]]:
    """The dialogue as text, and where in it (in code points) ``participant``'s words stand."""
    text, spans, at = [], [], 0
    for turn in turns:
        speaks = turn["speaker"] == participant
        kind = "system" if turn["speaker"] in instructions else "assistant" if speaks else f"user name={turn['speaker']}"
        head, body = f"<|{kind}|>\n", f"{turn['text'] or ''}<|end|>\n"
        if speaks:
            spans.append({"start": at + len(head), "length": len(body) - 1})
        at += len(head) + len(body)
        text += [head, body]
    return "".join(text), spans


def rotate_perspectives(turns: DataFrame, instructions: tuple[str, ...] = ("system",), part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, participant and part of the dialogue.

    Columns: conv_id, participant, part, n_turns, repeated, text, loss_spans (start and length
    in ``text``, in code points, of what the participant says, each with its end mark). Speakers
    in ``instructions`` give the frame: they appear as the system and never as a participant.

    A part has ``part_turns`` turn numbers. Each later part opens with the dialogue's first
    system turn again, which fills its first ``repeated`` code points. Without these, the parts
    of a participant join to the whole dialogue, in order. A participant who is silent in a part
    has no loss spans there.

    Turns go by number; equal numbers go by speaker and text, and turns without a number come
    in a part of their own at the end. A null speaker is the participant ``unknown``, a null
    text is an empty turn, repeated rows are repeated turns, and turns without a conv_id make
    one dialogue.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), "text",
                        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2 ** 62)).alias("part"),
                        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conv"))
    people = said.filter(~F.col("speaker").isin(*instructions)).select("_conv", F.col("speaker").alias("participant")) \
        .distinct()
    # Only dialogues with a part other than the first number's can need their first system turn again.
    long = said.filter("part != 0").select("_conv").distinct()
    frames = said.filter(F.col("speaker").isin(*instructions)).join(long, "_conv", "left_semi") \
        .groupBy("_conv").agg(F.min(F.struct("part", "turn", "speaker", "text")).alias("frame"))
    parts = said.groupBy("_conv", "conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows = []
            for row in batch.to_pylist():
                frame = [row["frame"]] if row["frame"] and row["frame"]["part"] < row["part"] else []
                text, spans = render(frame + row["turns"], row["participant"], instructions)
                rows.append({"conv_id": row["conv_id"], "participant": row["participant"], "part": row["part"],
                             "n_turns": len(row["turns"]), "repeated": len(render(frame, "", instructions)[0]),
                             "text": text, "loss_spans": spans})
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("participant", pa.string()), ("part", pa.int64()), ("n_turns", pa.int64()),
                ("repeated", pa.int64()), ("text", pa.string()), ("loss_spans", pa.list_(span))]))

    return parts.join(people.join(frames, "_conv", "left"), "_conv") \
        .select("conv_id", "participant", "part", "turns", "frame").mapInArrow(rendered, RENDERED)
