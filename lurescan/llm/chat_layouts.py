"""Normalize chat records into canonical turns, detecting each layout from a fingerprint of its nested field paths.

Layouts are declarative: each lists its required paths and how they map to turns. Paths are written as
``messages[].content``. The layout is selected once per fingerprint and cached for all records with that schema.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from lurescan.functions.text import null_to_empty, quoted
from lurescan.llm.words import rebatch_by_text_bytes

TURNS_SCHEMA = "conv_id long, fingerprint string, layout string, record long, turn long, role string, text string"
_TURN_TYPES = (
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.string(),
)
_BATCH_BYTES = 2 << 20
_MOST_REMEMBERED = 10_000


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for one turn, or for one turn per element of the list ``each``, with paths relative to the element.

    The role is the constant ``role``, or the value at ``role_path``. Non-empty values at the ``text`` paths are joined
    by blank lines. An ``optional`` turn has no required paths and is skipped if it has no text.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    each: str | None = None
    optional: bool = False

    def paths(self, needed_only: bool) -> set[str]:
        """Return the turn's field paths relative to the record root. Only the first of the text paths is required."""
        if needed_only and self.optional:
            return set()
        relative_paths = filter(
            None, [self.role_path, *(self.text[:1] if needed_only else self.text)]
        )
        return {
            f"{self.each}[].{path}" if self.each else path for path in relative_paths
        }


@dataclass(frozen=True)
class Layout:
    """Ordered turn specs. If ``position`` is set, each record is a single turn whose number is read from that path."""

    name: str
    turns: tuple[TurnSpec, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)
    position: str | None = None

    def paths(self, needed_only: bool) -> set[str]:
        return {path for spec in self.turns for path in spec.paths(needed_only)} | set(
            filter(None, [self.position])
        )


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)


def _single_exchange_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(prompt_paths, "user"),
            TurnSpec((response_path,), "assistant"),
        ),
    )


# Common layouts of public chat and instruction datasets.
LAYOUTS = (
    Layout("turn_rows", (TurnSpec(("text",), role_path="role"),), position="turn"),
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            TurnSpec(("content", "content[].text"), role_path="role", each="messages"),
        ),
    ),
    Layout(
        "speaker_list",
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations")),
        role_names={"human": "user", "gpt": "assistant"},
    ),
    _single_exchange_layout("instruction_output", ("instruction", "input"), "output"),
    _single_exchange_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _single_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _single_exchange_layout("prompt_response", ("prompt",), "response"),
    _single_exchange_layout("question_answer", ("question",), "answer"),
)


def normalize_turns(
    records: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Convert records with a ``conv_id`` to ``TURNS_SCHEMA`` rows, parsing ``json_column`` or else the whole row.

    Among the layouts whose required paths are present, the one covering the most non-null paths is used, with ties
    going to the first. Extra fields are ignored. Null roles and texts become empty, and non-integer turn numbers
    become null. A record with no turns (malformed, empty or of unknown layout) produces one row with a null ``role``,
    so it is not silently dropped. ``record`` distinguishes different conversations that share an id.
    """
    as_json = (
        col(quoted(json_column))
        if json_column
        else to_json(struct("*"), {"ignoreNullFields": "false"})
    )

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        layout_cache = {}
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            rows, layout_cache = [], (
                layout_cache if len(layout_cache) < _MOST_REMEMBERED else {}
            )
            for conv_id, text in zip(*batch.to_pydict().values()):
                record, paths = _parse_record(text)
                fingerprint = compute_schema_fingerprint(paths)
                if fingerprint not in layout_cache:
                    layout_cache[fingerprint] = choose_layout(paths, layouts)
                layout = layout_cache[fingerprint]
                record_hash = (
                    0
                    if layout and layout.position
                    else xxhash.xxh3_64_intdigest(text.encode()) >> 1
                )
                turns = (list(_extract_turns(record, layout)) if layout else []) or [
                    (None, None, None)
                ]
                rows += [
                    (conv_id, fingerprint, layout and layout.name, record_hash, *turn)
                    for turn in turns
                ]
            columns = [
                pa.array(column, arrow_type)
                for column, arrow_type in zip(zip(*rows), _TURN_TYPES)
            ]
            yield pa.record_batch(
                columns, [column.split()[0] for column in TURNS_SCHEMA.split(", ")]
            )

    return records.select(
        col("conv_id").cast("long"), null_to_empty(as_json).alias("text")
    ).mapInArrow(normalize_batches, TURNS_SCHEMA)


def collect_field_paths(value: object, prefix: str = "") -> dict[str, bool]:
    """Map each nested field path of a JSON value to whether it has any non-null value."""
    paths = {}
    if isinstance(value, dict):
        for name, child in value.items():
            path = f"{prefix}.{name}" if prefix else name
            paths |= {path: child is not None} | collect_field_paths(child, path)
    elif isinstance(value, list):
        for element in value:
            for path, has_value in collect_field_paths(element, f"{prefix}[]").items():
                paths[path] = has_value or paths.get(path, False)
    return paths


def compute_schema_fingerprint(paths: Mapping[str, bool]) -> str:
    """Hash the output of ``collect_field_paths``. The result is independent of field order and list lengths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(paths, sort_keys=True).encode())


def choose_layout(
    paths: Mapping[str, bool], layouts: Sequence[Layout] = LAYOUTS
) -> Layout | None:
    """Return the best matching layout for the output of ``collect_field_paths``, or None if no layout matches."""
    candidates = [
        layout for layout in layouts if layout.paths(needed_only=True) <= paths.keys()
    ]
    non_null_paths = {path for path, has_value in paths.items() if has_value}
    return max(
        candidates,
        key=lambda layout: len(layout.paths(needed_only=False) & non_null_paths),
        default=None,
    )


def _parse_record(text: str) -> tuple[object, dict[str, bool]]:
    try:
        record = json.loads(text)
        return record, collect_field_paths(record)
    except (ValueError, RecursionError):
        return None, {}


def _extract_turns(
    record: dict, layout: Layout
) -> Iterator[tuple[int | None, str, str]]:
    turn_number = 0
    if layout.position:
        turn_number = next(
            (
                value
                for value in _get_path_values(record, layout.position)
                if _is_long(value)
            ),
            None,
        )
    for spec in layout.turns:
        for source in (
            _get_path_values(record, f"{spec.each}[]") if spec.each else [record]
        ):
            role = spec.role or "".join(_get_path_strings(source, spec.role_path))
            text = "\n\n".join(
                part
                for path in spec.text
                for part in _get_path_strings(source, path)
                if part
            )
            if text or not spec.optional:
                yield turn_number, layout.role_names.get(role, role), text
                turn_number = turn_number if layout.position else turn_number + 1


def _is_long(value: object) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def _get_path_values(root: object, path: str) -> list:
    values = [root]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _get_path_strings(root: object, path: str) -> Iterator[str]:
    """Yield the strings, numbers and booleans at a path as text. Unpaired surrogates, which JSON allows, become '?'."""
    for value in _get_path_values(root, path):
        if isinstance(value, str):
            yield value.encode(errors="replace").decode()
        elif isinstance(value, int | float):
            yield json.dumps(value)
