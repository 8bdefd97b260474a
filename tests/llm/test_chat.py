"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random

import pytest

from gridhouse.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    TurnList,
    normalize_turns,
    split_by_length,
    turns_from_rows,
    count_unmapped_schemas,
)
from gridhouse.llm.chat_template import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    parse_formatted_chats,
)
from tests.support import make_df, get_physical_plan, collect_rows

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
CONTENT_PARTS = [
    {"type": "text", "text": "H"},
    {"type": "image"},
    {"type": "text", "text": "i"},
]
PLAIN_ANSWER = {"role": "assistant", "content": "Hello"}
BRACKETED_TEMPLATE = ChatTemplate("[INST]", "::\n", "[/INST]", reserved=("</s>",))
RECORDS = [
    (
        {"completion": "Hello", "prompt": "Hi", "meta": {"prompt": 1}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {
            "system": "Be brief",
            "instruction": "Add",
            "input": 12,
            "output": "3",
            "prompt": None,
        },
        "instruction_output",
        [("system", "Be brief"), ("user", "Add\n\n12"), ("assistant", "3")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "tool", "content": None}, {}]},
        "messages",
        [("tool", ""), ("", "")],
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}, PLAIN_ANSWER]},
        "message_parts",
        EXCHANGE,
    ),
    ({"messages": []}, "messages", []),
    ({"messages": "no list"}, "messages", None),
    ({"prompt": "Hi"}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    df = make_df(spark, "conv_id bigint, record string", enumerate(texts))
    return df.selectExpr("*", "1 AS root", "2 AS turns")


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_layout_is_detected_from_schema_fingerprint(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), "{broken", "", None]
    normalized_df = normalize_turns(records(spark, texts))
    actual = [
        (layout, to_role_text_pairs(turns))
        for _, _, _, layout, turns in collect_rows(normalized_df)
    ]
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    )
    assert collect_rows(normalize_turns(records(spark, []))) == []


def test_unmapped_schema_is_reported_and_parsed_with_custom_layout(spark):
    record = {"log": {"lines": [{"by": {"id": "user"}, "said": "Hi"}]}}
    nested_df = records(spark, [json.dumps(record)] * 2)
    ((paths, count, example_id),) = collect_rows(
        count_unmapped_schemas(normalize_turns(nested_df))
    )
    assert "log.lines[].by.id" in paths and (count, example_id) == (2, 0)

    layout = Layout("log", ("log.lines",), (TurnList("log.lines", "by.id", "said"),))
    normalized_rows = collect_rows(
        normalize_turns(nested_df, [*LAYOUTS, layout]), "conv_id", "turns"
    )
    assert [to_role_text_pairs(turns) for _, turns in normalized_rows] == [
        EXCHANGE[:1]
    ] * 2


def test_turns_from_rows_has_deterministic_order(spark):
    rows = [(1, None, "user", "z"), (1, 2, None, None), (1, 1, "user", "b")]
    rows += [(1, 1, "user", "a")] * 2
    df = make_df(spark, "conv_id bigint, turn int, role string, text string", rows)
    ((_, turns),) = collect_rows(turns_from_rows(df))
    assert to_role_text_pairs(turns) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "z"),
    ]


def test_long_conversation_is_chunked_without_losing_turns(spark):
    df = spark.range(1050).selectExpr(
        "1 AS conv_id", "id AS turn", "'a' AS role", "'b' AS text"
    )
    chunks_df = parse_formatted_chats(format_chats(turns_from_rows(df, part_turns=500)))
    assert collect_rows(chunks_df, "conv_id.part", "size(turns)") == [
        (0, 500),
        (1, 500),
        (2, 50),
    ]


def test_split_by_length_separates_only_long_conversations(spark):
    turn_counts = {1: 3, 2: 4, None: 5}
    rows = [
        (conv_id, 0, None, None, "x")
        for conv_id, count in turn_counts.items()
        for _ in range(count)
    ]
    df = make_df(
        spark,
        "conv_id bigint, turn int, role string, text string, id_hash string",
        rows,
    )
    short_df, long_df = split_by_length(df, most_turns=3)
    assert collect_rows(short_df) == [(1, 0, None, None)] * 3
    assert collect_rows(long_df, "conv_id") == [(None,)] * 5 + [(2,)] * 4
    assert [
        collect_rows(split_df) for split_df in split_by_length(df.filter("false"))
    ] == [[], []]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, BRACKETED_TEMPLATE])
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"<|>[\\\n😀\ufeff$1", "end|>", "text"]

    def make_random_turn():
        role = rng.choice(["user", "assistant", "assistant", template.closing])
        return role, "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [make_random_turn() for _ in range(turn_count)]
        for turn_count in [*range(9)] * 20 + [20_000]
    ]
    chats.append([("assistant", "long " * 400_000)])
    rows = [*enumerate(chats), (-1, None)]
    df = spark.createDataFrame(rows, f"conv_id int, turns {TURNS_TYPE}")
    formatted_df = format_chats(df.repartition(2), template)
    null_chat_row, *parsed_rows = collect_rows(
        parse_formatted_chats(formatted_df, template)
    )

    assert null_chat_row == (-1, "", [], "") and "Python" not in get_physical_plan(
        parse_formatted_chats(formatted_df, template)
    )
    for chat, (_, text, turns, loss_text) in zip(chats, parsed_rows, strict=True):
        assert to_role_text_pairs(turns) == chat
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert text.count(template.closing) == len(chat) and "</s>" not in text


def test_spans_are_code_point_offsets_into_formatted_text(spark):
    rows = [(1, [("user", "😀"), ("assistant", "a</s>"), (None, None)])]
    df = spark.createDataFrame(rows, f"conv_id int, turns {TURNS_TYPE}")
    ((_, text, (span,)),) = collect_rows(format_chats(df))
    assert text.startswith("<|turn|>user<|text|>😀<|end|><|turn|>assistant<|text|>")
    assert text[span["start"] : span["end"]] == r"a<\/s>"


def test_template_rejects_control_strings_too_short_to_escape():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(separator="\n")
