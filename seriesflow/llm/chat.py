"""Convert multi-party conversations into one training example per participant."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesflow.llm.batches import SLICE_BYTES, slice_by_size
from seriesflow.llm.columns import WHITESPACE, sanitize_text
from seriesflow.llm.vocabulary import Encoder, Texts, Vocabulary
from seriesflow.operators.series import order_series
from seriesflow.operators.skew import Lookup
from seriesflow.workspace import materialize

# ChatML special tokens that delimit a message. They use the first two ids after the vocabulary.
START, END = "<|im_start|>", "<|im_end|>"

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_EXAMPLE_SCHEMA = (
    "part bigint, participant string, n_turns int, text string, "
    "loss_spans array<struct<start int, end int>>, input_ids array<int>, loss_mask array<boolean>, "
    "repeated_chars int, repeated_tokens int"
)


def rotate_perspectives(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    max_turns: int = 512,
    id_col: str = "conv_id",
    order_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Other participants become named users, and ``system`` turns are unchanged. Returns the
    conversation id along with:

    - ``part``: the zero-based part index. Conversations longer than ``max_turns`` are split into
      parts to bound task memory without dropping turns.
    - ``participant``: every speaker in the conversation gets a row for every part. Parts in which
      they do not speak are fully masked from the loss.
    - ``text`` and ``loss_spans``: the rendered text and the code point ranges of the participant's
      messages, including their end tokens.
    - ``input_ids`` and ``loss_mask``: special tokens have dedicated ids, so the same characters
      inside a message cannot be mistaken for one.
    - ``repeated_chars`` and ``repeated_tokens``: the length of the system prompt prepended to later
      parts. Strip this prefix and concatenate a participant's parts to get the full conversation.

    Turns are sorted by ``order_col`` (nulls first), then by speaker and text. Duplicate rows are
    kept. Null or blank speakers become ``unknown``, null text is treated as empty, and turns with
    a null conversation id are dropped.
    """
    speaker = btrim(sanitize_text(speaker_col), lit(WHITESPACE))
    normalized_df = turns_df.select(
        col(id_col).alias("conversation"),
        col(order_col).alias("turn"),
        when(speaker == "", UNKNOWN_SPEAKER).otherwise(speaker).alias("speaker"),
        sanitize_text(text_col).alias("text"),
    )
    message_cols = ["speaker", "text"]
    parts_df = (
        order_series(
            normalized_df, ["conversation"], ["turn", *message_cols], keep=message_cols
        )
        .rows()
        .groupBy("conversation", expr(f"(pos - 1) div {max_turns} AS part"))
        .agg(
            sort_array(collect_list(struct("pos", *message_cols))).alias("turns"),
            F.sum(octet_length("text") + len(START + END)).alias("n_bytes"),
        )
    )
    parts_df = Lookup(
        _summarize_long_conversations(normalized_df, max_turns), ["conversation"]
    ).join(parts_df, "left")
    repeated_prompt_expr = (
        f"slice(prompt, 1, CAST(least(size(prompt), part * {max_turns}) AS int))"
    )
    prompt_bytes_expr = (
        "aggregate(prompt, 0L, (total, said) -> total + octet_length(said.text))"
    )
    parts_df = parts_df.withColumn("prompt", expr(repeated_prompt_expr))
    parts_df = parts_df.withColumn(
        "n_bytes", expr(f"n_bytes + zeroifnull({prompt_bytes_expr})")
    )
    schema = StructType(
        [parts_df.schema["conversation"], *StructType.fromDDL(_EXAMPLE_SCHEMA)]
    )
    examples_df = parts_df.mapInArrow(
        partial(_render_batches, vocabulary, to_arrow_schema(schema)), schema
    )
    return examples_df.withColumnRenamed("conversation", id_col)


def _summarize_long_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Return the ``participants`` and system ``prompt`` of conversations exceeding ``max_turns``."""
    is_participant = col("speaker") != SYSTEM
    sort_key = struct("turn", "speaker")
    long_conversations_df = materialize(
        turns_df.groupBy("conversation")
        .agg(
            count("*").alias("length"),
            collect_set(when(is_participant, col("speaker"))).alias("participants"),
            F.min(when(is_participant, sort_key)).alias("first_spoken"),
        )
        .where(col("length") > max_turns)
    )
    prompts_df = (
        Lookup(
            long_conversations_df.select("conversation", "first_spoken"),
            ["conversation"],
        )
        .join(turns_df.where(~is_participant))
        .where(sort_key < col("first_spoken"))
        .groupBy("conversation")
        .agg(
            sort_array(collect_list(struct("turn", "speaker", "text"))).alias("prompt")
        )
    )
    participants_df = long_conversations_df.select("conversation", "participants")
    return materialize(participants_df.join(prompts_df, "conversation", "left"))


def _render_batches(
    vocabulary: Vocabulary, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, buffer, buffered_chars = None, [], 0
    for batch in batches:
        encoder = encoder or vocabulary.encoder(plain=True)
        for row_slice in slice_by_size(batch["n_bytes"].to_numpy(), SLICE_BYTES):
            for example in _build_examples(batch[row_slice].to_pylist(), encoder):
                buffer.append(example)
                buffered_chars += len(example["text"])
                if buffered_chars > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _build_examples(parts: list[dict], encoder: Encoder) -> Iterator[dict]:
    """Yield one example per part and participant, tokenizing each distinct message only once."""
    parts = [part | {"turns": (part["prompt"] or []) + part["turns"]} for part in parts]
    turns = list(chain.from_iterable(part["turns"] for part in parts))
    headers = {
        _format_role_header(turn["speaker"], is_assistant)
        for turn in turns
        for is_assistant in (False, True)
    }
    texts = list({"\n", *headers, *(turn["text"] for turn in turns)})
    ids, offsets = encoder.encode(Texts(pa.array(texts)))
    ids_by_text = dict(zip(texts, np.split(ids, offsets[1:-1])))
    start_ids, end_ids = np.array([[encoder.size], [encoder.size + 1]], np.int32)

    for part in parts:
        speakers = part["participants"] or {
            turn["speaker"] for turn in part["turns"]
        } - {SYSTEM}
        for participant in sorted(speakers):
            segments, loss_spans, text_length = [], [], 0
            for turn in part["turns"]:
                is_assistant, content = turn["speaker"] == participant, turn["text"]
                header = _format_role_header(turn["speaker"], is_assistant)
                segments += [
                    (START, start_ids, False),
                    (header, ids_by_text[header], False),
                    (content, ids_by_text[content], is_assistant),
                    (END, end_ids, is_assistant),
                    ("\n", ids_by_text["\n"], False),
                ]
                content_start = text_length + len(START + header)
                text_length = content_start + len(content) + len(END) + 1
                if is_assistant:
                    loss_spans.append({"start": content_start, "end": text_length - 1})
            strings, tokens, loss_flags = zip(*segments)
            num_prompt_segments = (
                len(segments) // len(part["turns"]) * len(part["prompt"] or [])
            )
            yield part | {
                "participant": participant,
                "n_turns": len(part["turns"]),
                "text": "".join(strings),
                "loss_spans": loss_spans,
                "input_ids": np.concatenate(tokens),
                "loss_mask": np.repeat(loss_flags, list(map(len, tokens))),
                "repeated_chars": sum(map(len, strings[:num_prompt_segments])),
                "repeated_tokens": sum(map(len, tokens[:num_prompt_segments])),
            }


def _format_role_header(speaker: str, is_assistant: bool) -> str:
    if is_assistant:
        return "assistant\n"
    return (
        "system\n"
        if speaker == SYSTEM
        else f"user name={re.sub(r'[^\w.-]', '_', speaker)}\n"
    )
