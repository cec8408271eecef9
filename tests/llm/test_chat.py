"""Tests for chat formatting, using synthetic conversations."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.chat import (
    digest_conversations,
    format_conversations,
    compute_round_trip_digests,
    text_parts,
)
from farelake.llm.chat_template import (
    PART_TYPE,
    TURN_END,
    MediaCosts,
    PartVisitor,
    parse_turns,
    format_turn_header,
)
from farelake.sources.workspace import create_local_dataframe
from tests.support import collect_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<",
    "|",
    ">",
    "\\",
    "\n",
    "é",
    "<|end|>\n",
    "<|turn|>",
    "<|body|>",
    "<|image|>",
    "</s>",
    "[INST]",
    "end",
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(text_strategy, st.lists(text_strategy, max_size=3)), max_size=4)
)
def test_arbitrary_turns_round_trip_without_control_token_injection(turns):
    formatted = ""
    for role, texts in turns:
        visitor = PartVisitor(MediaCosts())
        visitor.visit({"type": "text", "text": text} for text in texts)
        assert not any(
            control_token in visitor.content
            for control_token in ("<|", "</s>", "[INST]")
        )
        formatted += format_turn_header(role) + visitor.content + TURN_END
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_media_parts_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "🙂 <|image|>"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "image", "width": -1},
        {"type": "video", "uri": "leap.mp4"},
    ]
    assistant_parts = [
        {"type": "document", "uri": "care.pdf", "pages": 2},
        {"text": "Read this."},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = create_local_dataframe(
        spark, rows, f"conv_id bigint, turn int, role string, parts array<{PART_TYPE}>"
    )
    (row,) = format_conversations(turns_df).collect()
    assert [
        (attachment.type, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("image", "cat.png", 6),
        ("audio", "purr.wav", 51),
        ("image", None, 256),
        ("video", "leap.mp4", 256),
        ("document", "care.pdf", 2048),
    ]
    placeholders = [
        row.text[attachment.position :].partition("|>")[0]
        for attachment in row.attachments
    ]
    assert placeholders == [
        "<|image",
        "<|audio",
        "<|image",
        "<|attachment",
        "<|document",
    ]
    assert (row.text.count("<|image|>"), row.attachment_tokens) == (2, 2617)
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "<|document|>Read this."
    ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "\\</s>" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", long_text),
        (1, 0, None, None),
        *[(1, 2, "assistant", "twice")] * 2,
        (None, 0, "assistant", ""),
    ]
    turns_df = create_local_dataframe(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS parts", "3 AS content", "4 AS piece"
    )
    expected_transcript = f"\n\nassistant\n{long_text}\nuser\nb\nassistant\ntwice\nassistant\ntwice\nuser\nlast\n"
    digests_df = compute_round_trip_digests(turns_df, text_parts())
    assert collect_sorted_tuples(digests_df.drop("formatted_chars")) == [
        (None, 1, sha256_hex("assistant\n\n"), 0, sha256_hex("")),
        (
            1,
            6,
            sha256_hex(expected_transcript),
            len(long_text) + 10,
            sha256_hex(long_text + "twicetwice"),
        ),
    ]


def test_long_conversation_is_split_across_tasks_and_rows_and_preserves_order(spark):
    turns_df = spark.range(3000).selectExpr(
        "7L AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    chunks_df = format_conversations(turns_df, text_parts(), piece_chars=500)
    segment_ids, lengths = zip(
        *collect_sorted_tuples(chunks_df.selectExpr("stretch", "length(text)"))
    )
    assert set(segment_ids) == {0, 1, 2} and max(lengths) < 550
    (digest,) = collect_sorted_tuples(digest_conversations(chunks_df.repartition(5)))
    assert [digest] == collect_sorted_tuples(
        compute_round_trip_digests(turns_df, text_parts())
    )
    assert sha256_hex("".join(map(str, range(3000)))) in digest


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_sorted_tuples(
            digest_conversations(
                format_conversations(
                    create_local_dataframe(spark, [], TURN_SCHEMA), text_parts()
                )
            )
        )
        == []
    )
