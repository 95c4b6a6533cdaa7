"""Render canonical turns as training text with a loss mask, and parse that text back losslessly."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    length,
    lit,
    width_bucket,
    xxhash64,
)

from lurescan.functions.text import null_to_empty
from lurescan.llm.spans import SPAN_ARRAY_TYPE
from lurescan.llm.storing import join_materialized, materialize
from lurescan.llm.words import rebatch_by_text_bytes

PART_CHARS = 1 << 20
_PARTS_PER_SECTION = 8
_PARTS_SCHEMA = f"conv_id long, section array<long>, part long, text string, loss_spans {SPAN_ARRAY_TYPE}"
_BATCH_BYTES = 2 << 20
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens for chat text: a start token, an opening and closing pair per known role, and three fallbacks.

    For other roles, the fallbacks go before the role name, before the text and after it. Role names and texts are
    escaped by doubling backslashes and inserting a backslash after the first character of each control token. Content
    then cannot be mistaken for a token, provided no token contains a backslash or has any token's first character
    past its own first position.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_roles: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    learned_role: str = "assistant"

    def __post_init__(self):
        openers = [self.other_roles[0], *(opener for opener, _ in self.roles.values())]
        reserved_chars = {token[:1] for token in self.controls} | {_ESCAPE}
        is_malformed = any(
            len(token) < 2 or _ESCAPE in token or reserved_chars & set(token[1:])
            for token in self.controls
        )
        has_prefix_conflict = any(
            token != other and other.startswith(token)
            for token in self.controls
            for other in self.controls
        )
        if is_malformed or has_prefix_conflict or len(set(openers)) < len(openers):
            raise ValueError(
                "these control strings could not be told apart from texts or from each other"
            )

    @cached_property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other_roles,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    @cached_property
    def _any_control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    def escape(self, text: str) -> str:
        escaped = text.replace(_ESCAPE, 2 * _ESCAPE)
        return self._any_control.sub(
            lambda match: match[0][0] + _ESCAPE + match[0][1:], escaped
        )

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def markers(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix that wrap a role's text."""
        before_name, before_text, after_text = self.other_roles
        return self.roles.get(role) or (
            before_name + self.escape(role) + before_text,
            after_text,
        )

    def parse(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted conversation."""
        role_by_opener = {opener: role for role, (opener, _) in self.roles.items()}
        segments = iter(self._any_control.split(text.removeprefix(self.begin))[1:])
        for opener in segments:
            if opener in role_by_opener:
                role = role_by_opener[opener]
            else:
                role, _ = self.unescape(next(segments)), next(segments)
            body, _, _ = next(segments), next(segments), next(segments)
            yield role, self.unescape(body)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render the output of ``normalize_turns`` as ``conv_id, section, part, text, loss_spans, is_divided`` rows.

    ``loss_spans`` are the half-open code point ranges of the escaped texts of ``learned_role``. Turns are sorted by
    ``turn``, nulls last, then by role and text. Duplicate turns are kept, and null ids form one conversation.
    Placeholder rows with a null role are skipped.

    To bound memory use, a new ``part`` starts after the turn that reaches ``part_chars``. A conversation's parts are
    consecutive within one partition, unless it is long enough to be split (``is_divided``) into sections by record and
    turn number range, which are rendered by separate tasks. Sort by ``section`` and ``part`` to reassemble it.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES)
            for row in zip(*batch.to_pydict().values())
        )
        buffer, size = [], 0
        for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
            for part, (text, spans) in enumerate(
                _render_parts((turn[2:] for turn in section_rows), template, part_chars)
            ):
                buffer.append((*section_key, part, text, spans))
                if (size := size + len(text)) >= _BATCH_BYTES:
                    yield _to_record_batch(buffer)
                    buffer, size = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    def format_sections(df: DataFrame, section: Column) -> DataFrame:
        partitioned = df.withColumn("section", section.cast("array<long>")).repartition(
            "conv_id", "section"
        )
        ordered = partitioned.sortWithinPartitions(
            "conv_id", "record", asc_nulls_last("turn"), "role", "text"
        )
        return ordered.select("conv_id", "section", "role", "text").mapInArrow(
            render_batches, _PARTS_SCHEMA
        )

    # Use the id's hash as the join key: it is never null, so rows with a null id still match.
    turns = turns.filter("role IS NOT NULL").select(
        "conv_id",
        xxhash64("conv_id").alias("key"),
        "record",
        "turn",
        "role",
        null_to_empty("text").alias("text"),
    )
    long_conversations = _find_long_conversations(
        turns, template, _PARTS_PER_SECTION * part_chars
    )
    turn_bucket = coalesce(
        width_bucket("turn", "first", "end", "sections"), col("sections") + 2
    )
    undivided = format_sections(
        join_materialized(turns, long_conversations, ["key"], "left_anti"), array()
    )
    divided = format_sections(
        join_materialized(turns, long_conversations, ["key"], "inner"),
        array("record", turn_bucket),
    )
    return undivided.withColumn("is_divided", lit(False)).union(
        divided.withColumn("is_divided", lit(True))
    )


def _find_long_conversations(
    turns: DataFrame, template: ChatTemplate, section_chars: int
) -> DataFrame:
    """Return the ``key`` and half-open turn number range of each conversation that needs multiple ``sections``."""
    turn_chars = length("text") + sum(map(len, template.other_roles))
    conversation_stats = turns.groupBy("key").agg(
        ceil(F.sum(turn_chars) / section_chars).alias("sections"),
        F.min("turn").cast("double").alias("first"),
        (F.max("turn").cast("double") + 1).alias("end"),
    )
    return materialize(
        conversation_stats.filter("sections > 1"), "long-conversations"
    ).rows


def _render_parts(
    turns: Iterable[tuple[str, str]], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[str, list]]:
    rendered_turns = []
    spans = []
    size = len(template.begin)
    for role, text in turns:
        (prefix, suffix), body = template.markers(role), template.escape(text)
        if role == template.learned_role:
            spans.append((size + len(prefix), size + len(prefix) + len(body)))
        rendered_turns.append(prefix + body + suffix)
        if (size := size + len(rendered_turns[-1])) >= part_chars:
            yield template.begin + "".join(rendered_turns), spans
            rendered_turns = []
            spans = []
            size = len(template.begin)
    if rendered_turns:
        yield template.begin + "".join(rendered_turns), spans


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    key_fields = {
        "conv_id": pa.int64(),
        "section": pa.list_(pa.int64()),
        "part": pa.int64(),
    }
    return pa.record_batch(
        list(map(list, zip(*rows))),
        pa.schema({**key_fields, "text": pa.string(), "loss_spans": spans_type}),
    )
