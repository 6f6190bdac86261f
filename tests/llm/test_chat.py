"""Tests for the chat template compiler and conversation formatting. All turns defined here are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import in_order, collect_sorted_rows, table
from tidytally.llm.chat import (
    INSTRUCTION_TEMPLATE,
    digest_conversations,
    format_conversations,
    parse_turns,
)
from tidytally.llm.chat_syntax import Node
from tidytally.llm.chat_templates import ChatTemplate, Escaper
from tidytally.sources.tables import read_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]"]
FRAGMENTS = [*CONTROL_TOKENS, "\\", "\\.", ".", "<", "/s>", "[", "INST]", "\n", "é"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
DIALOGUE = [("system", " Be brief "), ("user", "Hi"), ("assistant", "Hello <s>")]


def compute_expected_digests(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 7 % 4 + 10 - 1 }} {{ 1 ~ 2 }} {{ none }}{# note #}", "12 12 "),
        (
            "{{ 'a' if not 1 > 2 and (false or 2 in [1, 2]) else 'b' }}{{ 'c' if 1 not in [1] }}",
            "a",
        ),
        ("a  {{- ' }} \\n' | trim | upper -}}  b", "a}}b"),
        (
            "{% for m in messages %}{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}{% endfor %}",
            "1/3,2/3,3/3",
        ),
        (
            "{% for m in messages %}{% set r = m['role'] | capitalize %}{{ r + ':' }}{% endfor %}",
            "System:User:Assistant:",
        ),
        (
            "{% for m in messages %}{{ '<s>' + m.content | trim }}{% endfor %}",
            "<s>Be brief<s>Hi<s>Hello <\\.s>",
        ),
        (
            "{% for m in messages %}{% if loop.first %}a{% elif loop.last %}c{% else %}b{% endif %}{% endfor %}",
            "abc",
        ),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert ChatTemplate(source, CONTROL_TOKENS).render(DIALOGUE)[0] == expected


def test_constant_folding_produces_single_text_node():
    source = "{{ bos + 'x' | upper }}{% if width > 2 %} wide{% else %}{{ unknown }}{% endif %}{{ ' ' ~ width % 2 }}"
    assert ChatTemplate(source, [], {"bos": "<s>", "width": 3}).tree.children == (
        Node("text", "<s>X wide 1"),
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{% for m in messages %}{{ m.content.__class__ }}{% endfor %}",
        "{{ open('secret') }}",
        "{{ 'a' | attr('x') }}",
        "{% import os %}",
        "{{ 'a' * 1000000 }}",
        "{{ messages }}",
        "{% for a in messages %}{% for b in messages %}{% endfor %}{% endfor %}",
        "{% if true %}",
        "{% endif %}",
        "{{ 'open",
        "{{ " + "(" * 500 + " }}",
    ],
)
def test_rejects_unsafe_or_malformed_templates(source):
    with pytest.raises(ValueError, match="template"):
        ChatTemplate(source, CONTROL_TOKENS)


def test_filters_cannot_reconstruct_control_tokens():
    template = ChatTemplate(
        "{% for m in messages %}{{ m.role }}{{ m.content | lower }}{% endfor %}",
        CONTROL_TOKENS,
    )
    assert "</s>" not in template.render([("</", "S> </S>")])[0]


@given(ADVERSARIAL_TEXTS)
def test_escaping_is_reversible_and_leaves_no_control_tokens(text):
    escaper = Escaper(CONTROL_TOKENS)
    assert escaper.unescape(escaper.escape(text)) == text
    assert not any(token in escaper.escape(text) for token in CONTROL_TOKENS)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system", "other"])
            | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
@settings(deadline=None)
def test_adversarial_turns_round_trip_and_loss_spans_cover_only_assistant_text(turns):
    text, spans = INSTRUCTION_TEMPLATE.render(turns)
    assert parse_turns(text) == turns
    target_texts = [
        INSTRUCTION_TEMPLATE.escaper.unescape(text[start:end]) for start, end in spans
    ]
    assert target_texts == [
        content for role, content in turns if role == "assistant" and content
    ]


def test_concatenated_parts_match_full_rendering(spark, as_if_large):
    source = "<{% for m in messages %}{{ loop.index0 }}{{ m.content }}{% endfor %}{{ '>' if add_generation_prompt }}"
    template = ChatTemplate(source, [], {"add_generation_prompt": True})
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, turn, "user", "ab"[turn % 2]) for turn in range(100)]
    )
    parts = (
        format_conversations(turns_df, template, part_turns=7).orderBy("part").collect()
    )
    assert [part.part for part in parts] == list(range(15))
    assert (
        "".join(part.text for part in parts)
        == "<" + "".join(f"{n}{'ab'[n % 2]}" for n in range(100)) + ">"
    )


@pytest.mark.parametrize("large", [False, True])
def test_edge_case_conversations_round_trip(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 1, None, "</s>"),
        (None, 0, "assistant", ""),
    ]
    rows += [
        (2, 5, "assistant", "b"),
        (2, 5, "assistant", "a"),
        (3, 0, "assistant", "[INST]\\" * 50_000),
    ]
    rows += [(4, 0, "assistant", "again")] * 60
    turns_df = table(spark, TURNS_SCHEMA, rows).withColumns(
        {name: lit("extra") for name in ("number", "part", "copies")}
    )
    digests_df = digest_conversations(format_conversations(turns_df, part_turns=2))
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == in_order(
        compute_expected_digests(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, larger_sample_dir):
    turns_df = read_table(spark, larger_sample_dir, "conversations")
    digests_df = digest_conversations(format_conversations(turns_df))
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == in_order(
        compute_expected_digests(turns_df.collect())
    )


@pytest.mark.parametrize(
    "grown", ["(x ~ x)|trim", "[x, x]", "[x] ~ ''", "x + x if x else x"]
)
def test_rejects_exponential_variable_growth_at_compile_time(grown):
    with pytest.raises(ValueError, match="joins more than"):
        ChatTemplate(
            "{% set x = 'ab' %}" + f"{{% set x = {grown} %}}" * 40 + "{{ x }}", []
        )


def test_allows_linear_variable_growth():
    template = ChatTemplate(
        "{% set x = 'a' %}" + "{% set x = x ~ 'b' if x else x %}" * 40 + "{{ x }}", []
    )
    assert template.render([]) == ("a" + "b" * 40, [])
