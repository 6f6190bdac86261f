"""Format conversations as training text with loss spans, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidytally.llm.chat_templates import ChatTemplate
from tidytally.operators.skew.windows import SlicedWindow, running_sum, group_aggregate

# Delimits every role and text unambiguously so that ``parse_turns`` can recover them.
INSTRUCTION_TEMPLATE = ChatTemplate(
    """
    {{- bos_token }}
    {%- for message in messages %}
        {%- if message.role == 'user' %}
            {{- '[INST]' + message.content + '[/INST]' }}
        {%- elif message.role == 'assistant' -%}
            [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
        {%- else -%}
            [ROLE]{{ message.role }}[/ROLE]{{ message.content }}{{ eos_token }}
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}[REPLY]{% endif -%}
    """,
    controls=["<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]"],
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)
_INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[REPLY\](?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>",
    re.DOTALL,
)

_PARTS_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, part, text, loss_spans``.

    Each conversation is split into zero-indexed parts of ``part_turns`` turns, so it need not fit in a single task.
    Concatenating the parts in order gives the full text. ``loss_spans`` are the ``[start, end)`` code point ranges
    within a part's text that the template's generation blocks produced.

    Rows are ordered by ``turn`` with nulls last, breaking ties by role, text prefix and text hash. Every row counts
    as a turn, including duplicates. Null roles and texts become empty strings, texts are never truncated, and rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    normalized = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    # Slice boundaries for long conversations are broadcast, so keep the full text out of the sort key.
    normalized = normalized.withColumns(
        {"opening": substring("text", 1, 64), "text_hash": xxhash64("text")}
    )
    window = SlicedWindow.fit(
        normalized, ["conv_id"], ["unnumbered", "turn", "role", "opening", "text_hash"]
    )
    window_aggs = {
        "number": running_sum("copies"),
        "n_turns": group_aggregate(F.sum, "copies"),
    }
    numbered = window.unfold_copies(
        window.apply(window.fold_copies(normalized), window_aggs), "number"
    )
    parts = numbered.groupBy(
        "conv_id", floor((col("number") - 1) / part_turns).alias("part"), "n_turns"
    ).agg(sort_array(collect_list(struct("number", "role", "text"))).alias("turns"))
    return _map_rows(parts, partial(_render_parts, template), _PARTS_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a conversation or part rendered with ``INSTRUCTION_TEMPLATE`` into ``(role, text)`` pairs."""
    unescape = INSTRUCTION_TEMPLATE.escaper.unescape
    return [
        (
            match.lastgroup if match["role"] is None else unescape(match["role"]),
            unescape(match[match.lastgroup]),
        )
        for match in _INSTRUCTION_TURN_PATTERN.finditer(text)
    ]


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse and checksum ``INSTRUCTION_TEMPLATE`` output to verify that nothing was lost, injected or wrongly masked.

    Returns one row per conversation with ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and
    text; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``.
    Hashing is sequential, so one task streams all parts of a conversation, keeping only a few in memory at a time.
    """
    return _map_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_parts,
        _DIGESTS_SCHEMA,
    )


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, materializing rows as Python objects in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for rows in batched(
            transform(row for chunk in chunks for row in chunk.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _render_parts(template: ChatTemplate, parts: Iterator[dict]) -> Iterator[dict]:
    for part in parts:
        turns = [(turn["role"], turn["text"]) for turn in part["turns"]]
        text, loss_spans = template.render(
            turns, part["turns"][0]["number"] - 1, part["n_turns"]
        )
        yield {
            "conv_id": part["conv_id"],
            "part": part["part"],
            "text": text,
            "loss_spans": loss_spans,
        }


def _digest_parts(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            row["formatted_chars"] += len(part["text"])
            for role, text in parse_turns(part["text"]):
                row["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = INSTRUCTION_TEMPLATE.escaper.unescape(
                    part["text"][span["start"] : span["end"]]
                )
                row["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
