"""Parse raw transcripts with any speaker marker style into role-labelled turns, and render them as ChatML."""

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from wickyard.llm.batches import slice_batches
from wickyard.llm.expressions import let, prefix_scan
from wickyard.llm.speaker_model import (
    COUNTS_SHAPE,
    SpeakerModel,
    count_events,
    parse_lines,
)
from wickyard.session import ship_task_code

# The ChatML control tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def fit_speaker_model(labelled_df: DataFrame) -> SpeakerModel:
    """Fit the model on all rows of `transcript` and `openings`, an array of each turn's first `line` and `role`.

    Line numbers are zero-based. Nulls and unknown roles are ignored, and empty input returns the prior model.
    """
    ship_task_code()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTS_SHAPE, np.int64)
        for batch in slice_batches(batches, "transcript"):
            for row in batch.to_pylist():
                role_by_start_line = {
                    turn["line"]: turn["role"] for turn in row["openings"] if turn
                }
                count_events(parse_lines(row["transcript"]), role_by_start_line, counts)
        yield pa.record_batch({"cell": np.arange(counts.size), "n": counts.ravel()})

    counts_df = (
        labelled_df.select("transcript", "openings")
        .dropna()
        .mapInArrow(count_partition, "cell bigint, n bigint")
    )
    counts = np.zeros(COUNTS_SHAPE)
    for flat_idx, total in counts_df.groupBy("cell").sum("n").collect():
        counts.flat[flat_idx] = total
    return SpeakerModel(counts)


def format_transcripts(
    transcripts: DataFrame, model: SpeakerModel | None = None
) -> DataFrame:
    """Parse each full `transcript` into `turns` and add the columns from `render_turns`, without a shuffle.

    A null or blank transcript has no turns, and one without markers gets the model's most likely parse.
    Rows are parsed independently, so duplicates give identical results and other columns may be null.
    Existing columns with the output names are overwritten.
    """
    ship_task_code()
    model = model or SpeakerModel()

    @arrow_udf("array<struct<role:string,text:string>>")
    def parse_turns(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(
            (model.turns(text.as_py() or "") for text in texts),
            pa.list_(turn_type),
            size=len(texts),
        )

    return render_turns(
        transcripts.withColumn("turns", parse_turns(col("transcript").cast("string")))
    )


def render_turns(chats: DataFrame) -> DataFrame:
    """Add `chat`, the `turns` rendered as ChatML, and `loss_spans`, the ranges that count towards training loss.

    Each span covers an assistant message and its end token, as `start` and exclusive `end` in code points.
    Control tokens inside messages are escaped to prevent turn injection.
    """

    def render_header(turn: Column) -> Column:
        return concat_ws("", lit(TURN_START), turn["role"], lit("\n"))

    def render_turn(turn: Column) -> Column:
        escaped_text = regexp_replace(
            turn["text"], r"<\|(?=im_(?:start|end)\|>)", "< |"
        )
        return concat_ws("", render_header(turn), escaped_text, lit(f"{TURN_END}\n"))

    def build_loss_spans(offsets: Column) -> Column:
        def build_assistant_span(turn: Column, i: Column) -> Column:
            bounds = (offsets[i] + length(render_header(turn))).alias("start"), (
                offsets[i + 1] - 1
            ).alias("end")
            return when(turn["role"] == "assistant", struct(*bounds))

        return array_compact(transform("turns", build_assistant_span))

    offsets = prefix_scan(
        transform("turns", lambda turn: length(render_turn(turn))), operator.add
    )
    chat = array_join(transform("turns", render_turn), "")
    return chats.withColumns(
        {"chat": chat, "loss_spans": let(offsets, build_loss_spans)}
    )
