"""Rendering conversations for training, after the cheapest repair that makes their order of roles legal.

The legal orders are those of a small automaton whose state is the role that spoke last. Each turn can open a message,
after empty ones if the automaton needs them, or be merged into the open one, and may be relabelled to do so. Dynamic
programming finds the cheapest moves. A stretch of turns can be summed up as a few moves of the same kind, which is how
a conversation that is too long for one task is still repaired exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyloom.operators.groups import large_groups, rank_within, split_groups
from keyloom.session import ship_package
from keyloom.workspace import materialize_as_table

ROLES = ("system", "user", "assistant")
SYSTEM, USER, ASSISTANT, UNLABELLED, START = range(5)

# The automaton: which roles may follow which. A conversation ends with the assistant.
NEXT_ROLES = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
LAST_ROLE = ASSISTANT

# What chat datasets commonly call the roles.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "ai", "bot", "gpt", "model"),
}

TURNS_PER_PART = 1000

_RENDERED_SCHEMA = (
    "struct<text: string, n_turns: bigint, n_merged: bigint, n_relabelled: bigint, n_inserted: bigint,"
    " repair_cost: bigint, assistant_spans: array<struct<start: bigint, length: bigint>>>"
)
_TRANSITIONS_SCHEMA = "array<struct<before: int, after: int, cost: bigint>>"


@dataclass(frozen=True)
class RepairCosts:
    """Whole numbers, so that ties are exact. Giving a role to a turn that has none is a relabelling too."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3


@dataclass(frozen=True)
class ChatTemplate:
    """How messages are written; ChatML by default."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    # This stands between merged turns.
    separator: str = "\n\n"
    # Inside a turn these are broken by a zero-width space, so that no text can pose as a message.
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    @cached_property
    def _marker_pattern(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.markers)) or "(?!)")

    def escape(self, text: str) -> str:
        return self._marker_pattern.sub(
            lambda marker: f"{marker[0][0]}\u200b{marker[0][1:]}", text
        )


class Transition(NamedTuple):
    """A way through a turn, or through a stretch of turns, from the state before it to the state after it."""

    before: int
    after: int
    cost: int
    merged: bool = False
    inserted: tuple[int, ...] = ()


@cache
def _roles_between(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest messages after which ``role`` may open one, or None if it never may."""
    paths = [(state,)]
    for path in paths:
        if role in NEXT_ROLES[path[-1]]:
            return path[1:]
        paths += [
            (*path, following)
            for following in NEXT_ROLES[path[-1]]
            if following not in path
        ]
    return None


def _closing_roles(state: int) -> tuple[int, ...]:
    return () if state == LAST_ROLE else (*_roles_between(state, LAST_ROLE), LAST_ROLE)


@cache
def turn_moves(role: int, costs: RepairCosts) -> tuple[Transition, ...]:
    """Every way to take a turn in. Earlier ones win ties: keeping the role comes first, then inserting less."""
    moves = []
    for state in NEXT_ROLES:
        for given in range(len(ROLES)):
            relabelling = 0 if role == given else costs.relabel
            if given == state:
                moves.append(
                    Transition(state, given, relabelling + costs.merge, merged=True)
                )
            if (between := _roles_between(state, given)) is not None:
                moves.append(
                    Transition(
                        state,
                        given,
                        relabelling + costs.insert * len(between),
                        inserted=between,
                    )
                )
    return tuple(
        sorted(
            moves,
            key=lambda move: (
                move.after != role,
                len(move.inserted),
                move.after == SYSTEM,
            ),
        )
    )


def find_min_cost_path(
    steps: Sequence[Sequence[Transition]], state: int, end_costs: Mapping[int, int]
) -> list[Transition] | None:
    """One move per step from ``state`` to a state of ``end_costs``. Of equal paths, the one with earlier moves wins."""
    remaining = [end_costs]
    for moves in reversed(steps):
        ahead, costs = remaining[-1], {}
        for move in moves:
            if move.after in ahead and move.cost + ahead[move.after] < costs.get(
                move.before, math.inf
            ):
                costs[move.before] = move.cost + ahead[move.after]
        remaining.append(costs)
    if (left := remaining.pop().get(state)) is None:
        return None
    path = []
    for moves in steps:
        ahead = remaining.pop()
        path.append(
            next(
                move
                for move in moves
                if move.before == state and ahead.get(move.after) == left - move.cost
            )
        )
        state, left = path[-1].after, left - path[-1].cost
    return path


def _end_costs(after: int | None, costs: RepairCosts) -> dict[int, int]:
    """A stretch must end in the state ``after``. With None it ends its conversation, which is then closed."""
    if after is None:
        return {
            state: costs.insert * len(_closing_roles(state))
            for state in range(len(ROLES))
        }
    return {after: 0}


@lru_cache(maxsize=4096)
def repair_roles(
    roles: bytes, costs: RepairCosts, before: int = START, after: int | None = None
) -> list[Transition]:
    """The cheapest move for each turn. Few orders of roles are common, so results are remembered."""
    return find_min_cost_path(
        [turn_moves(role, costs) for role in roles], before, _end_costs(after, costs)
    )


def _render(
    template: ChatTemplate,
    costs: RepairCosts,
    roles: list[int],
    texts: list[str],
    before: int,
    after: int | None,
) -> tuple:
    """A message is closed when the next one opens, so the parts of a conversation add up to its whole text."""
    moves, pieces, speaker = (
        repair_roles(bytes(roles), costs, before, after),
        [],
        before,
    )

    def hand_over(role: int | None) -> None:
        nonlocal speaker
        if speaker != START:
            pieces.append((template.closing, False))
        if role is not None:
            pieces.append((template.opening.format(role=ROLES[role]), False))
        speaker = role

    for move, text in zip(moves, texts):
        if move.merged:
            pieces.append((template.separator, False))
        else:
            for role in (*move.inserted, move.after):
                hand_over(role)
        pieces.append((template.escape(text), speaker == ASSISTANT))
    appended = _closing_roles(speaker) if after is None else ()
    for role in (*appended, None) if after is None else ():
        hand_over(role)

    spans, start = [], 0
    for piece, by_assistant in pieces:
        if by_assistant and piece:
            spans.append((start, len(piece)))
        start += len(piece)
    return (
        "".join(piece for piece, _ in pieces),
        len(moves),
        sum(move.merged for move in moves),
        sum(move.after != role for move, role in zip(moves, roles)),
        sum(len(move.inserted) for move in moves) + len(appended),
        sum(move.cost for move in moves) + costs.insert * len(appended),
        spans,
    )


def _compose_transitions(
    steps: Sequence[Sequence[Transition]],
) -> list[tuple[int, int, int]]:
    """Some steps as one: the cheapest way between every two states, in the order in which they win ties."""
    paths = (
        find_min_cost_path(steps, before, {after: 0})
        for before in NEXT_ROLES
        for after in range(len(ROLES))
    )
    ranked = sorted(
        filter(None, paths),
        key=lambda path: [moves.index(move) for moves, move in zip(steps, path)],
    )
    return [
        (path[0].before, path[-1].after, sum(move.cost for move in path))
        for path in ranked
    ]


def _summaries_to_steps(summaries: list[list[dict]]) -> list[list[Transition]]:
    return [[Transition(**move) for move in summary] for summary in summaries]


def _make_row_udf(function, result_type: str):
    """A column function that calls ``function`` for the rows of Arrow batches."""
    kind = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(kind)

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(run, kind)


def _with_default_states(conversations: DataFrame) -> DataFrame:
    return conversations.withColumns(
        {"before": F.lit(START), "after": F.lit(None).cast("int")}
    )


def _compute_boundary_states(
    parts: DataFrame, costs: RepairCosts, fan_in: int
) -> DataFrame:
    """The states ``before`` and ``after`` each ``part_no`` of a ``conversation``, given each part's ``summary``.

    Summaries are summed up ``fan_in`` at a time until one is left, and the states are then handed back down.
    """
    members = F.sort_array(F.collect_list(F.struct("part_no", "summary")))[
        "summary"
    ].alias("members")
    groups = parts.groupBy(
        "conversation", F.expr(f"part_no div {fan_in} AS group")
    ).agg(members)
    groups = materialize_as_table(groups.withColumnRenamed("group", "part_no"))
    if groups.where("part_no > 0").isEmpty():
        groups = _with_default_states(groups)
    else:
        summary = _make_row_udf(
            lambda summaries: _compose_transitions(_summaries_to_steps(summaries)),
            _TRANSITIONS_SCHEMA,
        )("members")
        borders = _compute_boundary_states(
            groups.withColumn("summary", summary), costs, fan_in
        )
        groups = groups.join(borders, ["conversation", "part_no"])

    def hand_down(
        summaries: list[list[dict]], before: int, after: int | None
    ) -> list[tuple]:
        *inner, last = find_min_cost_path(
            _summaries_to_steps(summaries), before, _end_costs(after, costs)
        )
        return [move[:3] for move in [*inner, last._replace(after=after)]]

    stretches = F.posexplode(
        _make_row_udf(hand_down, _TRANSITIONS_SCHEMA)("members", "before", "after")
    )
    handed = groups.select("conversation", "part_no", stretches)
    return handed.selectExpr(
        "conversation",
        f"part_no * {fan_in} + pos AS part_no",
        "col.before",
        "col.after",
    )


def _role_code(role: Column) -> Column:
    codes = [
        F.lit(entry)
        for code, names in ROLE_ALIASES.items()
        for name in names
        for entry in (name, code)
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*codes), F.lower(F.trim(role))), F.lit(UNLABELLED)
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part_no``, ``text``, ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted``,
    ``repair_cost``, ``assistant_spans`` (code points of ``text`` to train on) and ``n_parts``. A conversation is one
    row, unless it has more than ``part_turns`` turns: then its ``n_parts`` parts, joined in order, are its text.

    Of equally cheap repairs, the first turn at which they differ decides: keeping its role wins, then inserting fewer
    messages before it, then the role user, assistant and system in this order.

    No turn is ever dropped or shortened, so repeated rows are repeated turns. A null text is empty. A null or
    unheard-of role gets whichever role costs least. Turns are ordered by ``turn``, null last, then by role (system,
    user, assistant) and text. Rows with a null ``conv_id`` are one conversation. Other columns are ignored, and no
    rows give no rows.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    ship_package(turns.sparkSession)
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        _role_code(F.col("role")).alias("role"),
        text,
    )
    # In a struct, a null id joins like any other.
    rows = turns.select(F.struct("conv_id").alias("conversation"), turn.alias("turn"))
    long = large_groups(rows, ["conversation"], f"count(*) > {part_turns}")
    short_rows, long_rows = (rows, None) if long is None else split_groups(rows, long)

    in_order = F.sort_array(F.collect_list("turn")).alias("turns")
    parts = _with_default_states(
        short_rows.groupBy("conversation").agg(
            F.lit(0).cast("bigint").alias("part_no"), in_order
        )
    )
    parts = parts.withColumn("n_parts", F.lit(1).cast("bigint"))
    if long_rows is not None:
        numbered = rank_within(long_rows, ["conversation"], ["turn"], "place", "size")
        part_no = F.expr(f"(place - 1) div {part_turns} AS part_no")
        n_parts = F.expr(f"(size - 1) div {part_turns} + 1 AS n_parts")
        cut = materialize_as_table(
            numbered.groupBy("conversation", part_no, n_parts).agg(in_order)
        )
        summary = _make_row_udf(
            lambda roles: _compose_transitions(
                [turn_moves(role, costs) for role in roles]
            ),
            _TRANSITIONS_SCHEMA,
        )
        borders = _compute_boundary_states(
            cut.withColumn("summary", summary("turns.role")), costs, part_turns
        )
        parts = parts.unionByName(
            cut.join(materialize_as_table(borders), ["conversation", "part_no"])
        )

    rendered = _make_row_udf(partial(_render, template, costs), _RENDERED_SCHEMA)(
        "turns.role", "turns.text", "before", "after"
    )
    chats = parts.select(
        "conversation.conv_id", "part_no", rendered.alias("chat"), "n_parts"
    )
    return chats.select("conv_id", "part_no", "chat.*", "n_parts")
