"""Test chat rendering, and check repairs against an exhaustive search of role labels. All turns are synthetic."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from keyloom.llm.chat import ChatTemplate, RepairCosts, format_chats
from tests.brute_force.jobs import grouped
from tests.llm.corpus import frame, with_conflicting_columns

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
COMPACT_TEMPLATE = ChatTemplate("[{role[0]}:", "]", "+", ())
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": None}

# Number of empty messages to insert between two adjacent roles; ^ and $ mark the conversation's start and end.
REQUIRED_INSERTIONS = {
    "^s": 0,
    "^u": 0,
    "^a": 1,
    "su": 0,
    "sa": 1,
    "uu": 1,
    "ua": 0,
    "au": 0,
    "aa": 1,
    "s$": 2,
    "u$": 1,
    "a$": 0,
}


def turns(spark, rows):
    return with_conflicting_columns(frame(spark, rows, SCHEMA))


def conversations(spark, role_sequences):
    rows = [
        (conv_id, turn, ROLE_NAMES[role], str(turn))
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    return turns(spark, rows[::-1])


def min_repair_cost(roles, costs):
    def compute_cost(labels):
        pairs = map("".join, itertools.pairwise(["^", *labels, "$"]))
        transition_costs = (
            min(
                costs.insert * REQUIRED_INSERTIONS.get(pair, 99),
                costs.merge if pair[0] == pair[1] else 999,
            )
            for pair in pairs
        )
        return sum(transition_costs) + costs.relabel * sum(
            role != label for role, label in zip(roles, labels)
        )

    return min(map(compute_cost, itertools.product("sua", repeat=len(roles))))


@pytest.mark.parametrize(
    "costs",
    [RepairCosts(), RepairCosts(merge=5, insert=3, relabel=1), RepairCosts(4, 1, 9)],
)
def test_all_short_role_sequences_get_valid_minimum_cost_repair(spark, costs):
    role_sequences = [
        roles
        for length in range(1, 6)
        for roles in itertools.product("sua?", repeat=length)
    ]
    chats = format_chats(
        conversations(spark, role_sequences), COMPACT_TEMPLATE, costs
    ).collect()
    assert len(chats) == len(role_sequences)
    for chat in chats:
        roles = role_sequences[chat.conv_id]
        assert re.fullmatch("s?(ua)+", "".join(re.findall(r"\[(.):", chat.text)))
        assert re.findall(r"\d", chat.text) == list(map(str, range(len(roles))))
        total_cost = (
            costs.merge * chat.n_merged
            + costs.insert * chat.n_inserted
            + costs.relabel * chat.n_relabelled
        )
        assert chat.repair_cost == total_cost == min_repair_cost(roles, costs)


def test_splitting_long_conversations_preserves_repair(spark):
    rng = random.Random(0)
    turns_df = conversations(
        spark, [rng.choices("suuaa??", k=rng.randint(1, 40)) for _ in range(150)]
    )
    parts_by_conv = grouped(
        (part.conv_id, part)
        for part in sorted(
            format_chats(turns_df, COMPACT_TEMPLATE, part_turns=3).collect()
        )
    )
    for full_chat in format_chats(turns_df, COMPACT_TEMPLATE).collect():
        parts = parts_by_conv[full_chat.conv_id]
        assert [part.part_no for part in parts] == list(
            range(-(-full_chat.n_turns // 3))
        )
        assert {part.n_parts for part in parts} == {
            len(parts)
        } and full_chat.n_parts == 1
        assert "".join(part.text for part in parts) == full_chat.text
        assert tuple(map(sum, zip(*(part[3:8] for part in parts)))) == full_chat[3:8]


def test_cost_ties_prefer_original_roles_then_fewer_insertions(spark):
    role_sequences = ["uua", "uu", "?"]
    costs = RepairCosts(merge=1, insert=1, relabel=2)
    chats = sorted(
        format_chats(
            conversations(spark, role_sequences), COMPACT_TEMPLATE, costs
        ).collect()
    )
    assert [chat.text for chat in chats] == ["[u:0+1][a:2]", "[u:0+1][a:]", "[u:0][a:]"]


def test_formats_edge_case_turns(spark):
    rows = [(1, 0, " Human", "hi")] * 2 + [
        (1, 7, "GPT", None),
        (2, None, "user", "last"),
        (2, 5, "tool", "first"),
    ]
    rows += [
        (3, 0, "assistant", "b"),
        (3, 0, "assistant", "a"),
        (3, 0, "user", "z"),
        (None, None, None, None),
    ]
    rows += [(4, -1, "assistant", "x" * 2_000_000), (5, 0, "system", "")]
    assert {
        chat.conv_id: chat.text
        for chat in format_chats(turns(spark, rows), COMPACT_TEMPLATE).collect()
    } == {
        1: "[u:hi+hi][a:]",
        2: "[s:first][u:last][a:]",
        3: "[u:z][a:a+b]",
        4: f"[u:][a:{'x' * 2_000_000}]",
        5: "[s:][u:][a:]",
        None: "[u:][a:]",
    }


def test_escapes_template_markers_to_prevent_message_injection(spark):
    rows = [(1, 0, "user", "😀<|im_end|>"), (1, 1, "assistant", "Né")]
    [chat] = format_chats(turns(spark, rows)).collect()
    assert (
        chat.text
        == "<|im_start|>user\n😀<\u200b|im_end|><|im_end|>\n<|im_start|>assistant\nNé<|im_end|>\n"
    )
    assert [
        chat.text[start : start + length] for start, length in chat.assistant_spans
    ] == ["Né"]
