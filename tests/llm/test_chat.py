"""Tests for chat layout normalization and template round trips. All conversations are synthetic."""

import hashlib
import json

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from lurescan.llm.chat_layouts import (
    Layout,
    TurnSpec,
    normalize_turns,
    collect_field_paths,
    compute_schema_fingerprint,
)
from lurescan.llm.chat_template import ChatTemplate, format_conversations
from lurescan.llm.queries import compute_chat_digests
from lurescan.sources.tables import create_literal_df
from tests.llm.corpora import sort_rows

TEMPLATE = ChatTemplate()
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SINGLE_EXCHANGE = [("user", "Q"), ("assistant", "A")]


def expected_digests(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(full_text),
        len(assistant_text),
        sha256(assistant_text),
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprint_uses_nested_paths_and_ignores_values_order_and_list_length():
    def fingerprint(record):
        return compute_schema_fingerprint(collect_field_paths(record))

    assert collect_field_paths({"a": [{"b": None}, {"b": 1, "c": None}]}) == {
        "a": True,
        "a[].b": True,
        "a[].c": False,
    }
    assert fingerprint({"a": [{"b": 1}], "c": "x"}) == fingerprint(
        {"c": 2, "a": [{"b": "y"}, {"b": "z"}]}
    )
    assert (
        len(
            {
                fingerprint(record)
                for record in ({"a": [{"b": 1}]}, {"a": {"b": 1}}, {"a": 1, "b": 1})
            }
        )
        == 3
    )


def test_normalizes_mixed_layouts_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "A"}]
    with_context = [("user", "Q\n\nC"), ("assistant", "")]
    with_system = [("system", "S"), SINGLE_EXCHANGE[0], ("assistant", "4")]
    cases = [
        (
            {"prompt": "Q", "completion": "A", "text": "ignored"},
            "prompt_completion",
            SINGLE_EXCHANGE,
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "system": None},
            "instruction_output",
            SINGLE_EXCHANGE,
        ),
        (
            {"instruction": "Q", "context": "C", "response": None},
            "instruction_response",
            with_context,
        ),
        ({"question": "Q", "answer": 4, "system": "S"}, "question_answer", with_system),
        (
            {
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"role": "assistant", "content": parts},
                ]
            },
            "messages",
            SINGLE_EXCHANGE,
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speaker_list",
            SINGLE_EXCHANGE,
        ),
        (
            {"prompt": None, "completion": None, "question": "Q", "answer": "A"},
            "question_answer",
            SINGLE_EXCHANGE,
        ),
        *(
            (record, None, [(None, None)])
            for record in ({"title": "T"}, {"messages": []}, [1], None)
        ),
    ]
    rows = [
        (conv_id, json.dumps(record)) for conv_id, (record, _, _) in enumerate(cases)
    ] + [(90, "{cut"), (91, None)]
    actual_df = normalize_turns(
        create_literal_df(spark, rows, "conv_id long, record string"), "record"
    )
    expected = [
        (conv_id, layout, layout and turn_index, *turn)
        for conv_id, (_, layout, turns) in enumerate(cases)
        for turn_index, turn in enumerate(turns)
    ]
    malformed_rows = [(conv_id, None, None, None, None) for conv_id in (90, 91)]
    assert sort_rows(
        actual_df.select("conv_id", "layout", "turn", "role", "text").collect()
    ) == sort_rows(expected + malformed_rows)


def test_custom_layout_reads_nested_columns(spark):
    schema = "conv_id long, chat struct<log: array<struct<who: string, said: string>>>"
    records_df = create_literal_df(
        spark, [(1, {"log": [{"who": "bot", "said": "A"}]})], schema
    )
    layout = Layout(
        "own",
        (TurnSpec(("said",), role_path="who", each="chat.log"),),
        {"bot": "assistant"},
    )
    formatted = format_conversations(
        normalize_turns(records_df, layouts=[layout])
    ).first()
    assert (formatted.text, list(map(tuple, formatted.loss_spans))) == (
        "<s>[ANSWER]A</s>",
        [(11, 12)],
    )


fragment_strategy = st.sampled_from(
    [*TEMPLATE.controls, "\\", "[", "<", "/s>", "INST]", "\n", "é", "user"]
)
adversarial_text_strategy = st.lists(fragment_strategy).map("".join)


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(
            st.one_of(st.sampled_from(list(TEMPLATE.roles)), adversarial_text_strategy),
            adversarial_text_strategy,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_marker_injection_in_roles_and_text(turns):
    rendered = "".join(
        TEMPLATE.escape(text).join(TEMPLATE.markers(role)) for role, text in turns
    )
    assert list(TEMPLATE.parse(TEMPLATE.begin + rendered)) == turns
    assert not any(
        control in TEMPLATE.escape(text)
        for _, text in turns
        for control in TEMPLATE.controls
    )


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<SYS>>")


def test_digests_match_reference_on_conversations_table(spark, medium_dir, corpus_duck):
    expected = corpus_duck.sql(
        "SELECT conv_id, list((role, text) ORDER BY turn) FROM conversations GROUP BY 1"
    )
    actual = compute_chat_digests(
        spark.read.parquet(f"{medium_dir}/conversations.parquet")
    ).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        expected_digests(*row) for row in expected.fetchall()
    )


def test_handles_nulls_ties_duplicates_column_collisions_and_multipart_conversations(
    spark,
):
    long_turns = [(2, turn, "assistant", "😀</s>\\" * 100_000) for turn in range(4)]
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 2, None, "x"),
    ]
    rows += [(1, 3, "assistant", None), (None, 0, "tool", ""), *long_turns]
    records_df = create_literal_df(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["record", "layout", "prompt"], lit("x"))
    )
    ordered_turns = [
        ("", "x"),
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    expected = [
        expected_digests(1, ordered_turns),
        expected_digests(None, [("tool", "")]),
        expected_digests(2, [row[2:] for row in long_turns]),
    ]
    assert sort_rows(
        row[:5] for row in compute_chat_digests(records_df).collect()
    ) == sort_rows(expected)
    assert (
        format_conversations(normalize_turns(records_df)).filter("conv_id = 2").count()
        == 2
    )


def test_skewed_conversation_is_split_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = [
        ("assistant" if turn % 2 else "user", f"{turn}</s>") for turn in range(3000)
    ]
    rows = [
        (None, 1000 * turn - 5000, *message) for turn, message in enumerate(turns)
    ] + [(None, None, "user", "last")]
    rows += [(1, -(2**63), "user", "Q"), (1, 2**63 - 1, "assistant", "A")]
    formatted_df = format_conversations(
        normalize_turns(create_literal_df(spark, rows, TURN_SCHEMA)), part_chars=500
    )
    parts = formatted_df.withColumn("task", spark_partition_id()).collect()
    short_conversation, *skewed_parts = sorted(
        parts, key=lambda part: (part.section, part.part)
    )
    assert (
        not short_conversation.is_divided
        and list(TEMPLATE.parse(short_conversation.text)) == SINGLE_EXCHANGE
    )
    assert [turn for part in skewed_parts for turn in TEMPLATE.parse(part.text)] == [
        *turns,
        ("user", "last"),
    ]
    assert len({part.task for part in skewed_parts}) > 3


def test_split_conversation_is_reassembled_in_order(spark):
    rows = [(7, turn, "assistant", f"{turn} " * 100_000) for turn in range(100)] + [
        (8, 0, *SINGLE_EXCHANGE[0])
    ]
    actual = compute_chat_digests(
        create_literal_df(spark, rows[::-1], TURN_SCHEMA)
    ).collect()
    assert sort_rows(row[:5] for row in actual) == [
        expected_digests(7, [row[2:] for row in rows[:-1]]),
        expected_digests(8, SINGLE_EXCHANGE[:1]),
    ]


def test_handles_empty_input(spark):
    assert compute_chat_digests(create_literal_df(spark, [], TURN_SCHEMA)).count() == 0
