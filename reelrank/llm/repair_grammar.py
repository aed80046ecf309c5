"""Minimum-cost repair of a conversation's role sequence, using weighted CYK parsing.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. The grammar
is in Chomsky normal form. Each nonterminal represents the spans that, once repaired, move the conversation from one
state to another. Terminal rules keep a turn, reassign its role or delete it, binary rules concatenate adjacent spans,
and every cell is closed under the insertion of empty turns on either side.

A cell stores the minimum ``(cost, audit)`` per nonterminal, where the audit is the sequence of one-letter edit codes.
Audits with the same span and cost are never prefixes of each other, so concatenating minimal repairs stays minimal.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

# Terminals. A turn is encoded as its role's initial or OTHER_ROLE (uppercase if truncated), or as UNUSABLE.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "-"

# Maximum number of adjacent spans per chart.
CHART_WIDTH = 8

# Each state is named after the latest turn's role. A valid conversation ends in the start or assistant state.
_START = "^"
_TRANSITIONS = {(_START, "s"), (_START, "u"), ("s", "u"), ("u", "a"), ("a", "u")}
VALID_ROLE_PAIRS = sorted(
    source + target for source, target in _TRANSITIONS if source != _START
)
_REACHABLE_STATES = {_START: "^sua", "s": "sua", "u": "ua", "a": "ua"}
_NONTERMINALS = [
    (source, target)
    for source, targets in _REACHABLE_STATES.items()
    for target in targets
]
_ACCEPTING_NONTERMINALS = [
    _NONTERMINALS.index((_START, target)) for target in (_START, "a")
]
# For each nonterminal, the right-hand sides of its binary rules, as pairs of nonterminal indices.
_PRODUCTIONS = [
    [
        (_NONTERMINALS.index((source, middle)), _NONTERMINALS.index((middle, target)))
        for middle in _REACHABLE_STATES[source]
        if target in _REACHABLE_STATES[middle]
    ]
    for source, target in _NONTERMINALS
]

_MAX_CACHED_SPANS = 20_000

Repair = tuple[float, str]
Cell = Sequence[Repair]

_IMPOSSIBLE: Repair = (float("inf"), "")


def _combine_splits(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Compute a span's cell from the left and right cells at each split point."""
    cell = [_IMPOSSIBLE] * len(_NONTERMINALS)
    for left, right in splits:
        for parent_idx, rules in enumerate(_PRODUCTIONS):
            for left_idx, right_idx in rules:
                cost = left[left_idx][0] + right[right_idx][0]
                if cost <= cell[parent_idx][0]:
                    cell[parent_idx] = min(
                        cell[parent_idx],
                        (cost, left[left_idx][1] + right[right_idx][1]),
                    )
    return cell


def _build_insertion_cell() -> Cell:
    """Build the cell for the empty span, whose repairs consist only of insertions."""
    insertion = (EDIT_COSTS[INSERT], INSERT)
    cell = [
        (
            (0, "")
            if source == target
            else (
                insertion
                if (source, target) in _TRANSITIONS and target != "s"
                else _IMPOSSIBLE
            )
        )
        for source, target in _NONTERMINALS
    ]
    while (next_cell := _combine_splits([(cell, cell)])) != cell:
        cell = next_cell
    return cell


def _build_terminal_cell(terminal: str) -> Cell:
    """Build the cell for one turn. It is closed under insertion, so all cells combined from such cells are too."""

    def get_repair(source: str, target: str) -> Repair:
        if source == target:
            return EDIT_COSTS[DELETE], DELETE
        edit = KEEP if terminal.lower() == target else REROLE
        if (
            terminal == UNUSABLE
            or (source, target) not in _TRANSITIONS
            or (edit, target) == (REROLE, "s")
        ):
            return _IMPOSSIBLE
        return EDIT_COSTS[edit] + TRUNCATION_COST * terminal.isupper(), edit

    insertions = _build_insertion_cell()
    return _combine_splits(
        [
            (
                _combine_splits(
                    [(insertions, [get_repair(*pair) for pair in _NONTERMINALS])]
                ),
                insertions,
            )
        ]
    )


class ChartParser:
    """Per-task CYK parser. Cells are cached by span content, so recurring turn sequences are parsed only once."""

    def __init__(self) -> None:
        roles = ROLE_INITIALS + OTHER_ROLE
        self._terminals = {
            terminal: _build_terminal_cell(terminal)
            for terminal in roles + roles.upper() + UNUSABLE
        }
        self._chart: dict[tuple[str, ...], Cell] = {}

    def parse(self, spans: Sequence[str]) -> Cell:
        """Return the cell covering the adjacent ``spans``, each of which is a terminal or a JSON-encoded cell.

        Long inputs are parsed hierarchically in chunks of ``CHART_WIDTH``. This is exact: a repaired conversation is
        in some state at every chunk boundary, so the grammar has a derivation that splits there.
        """
        while len(spans) > CHART_WIDTH:
            chunks = (
                spans[start : start + CHART_WIDTH]
                for start in range(0, len(spans), CHART_WIDTH)
            )
            spans = [json.dumps(self._fill_chart(tuple(chunk))) for chunk in chunks]
        return self._fill_chart(tuple(spans))

    def _fill_chart(self, spans: tuple[str, ...]) -> Cell:
        if len(self._chart) > _MAX_CACHED_SPANS:
            self._chart.clear()
        chart = self._chart if spans[0] in self._terminals else {}
        if spans in chart:
            return chart[spans]
        for span in spans:
            chart[(span,)] = self._terminals.get(span) or list(
                map(tuple, json.loads(span))
            )
        for length in range(2, len(spans) + 1):
            for start in range(len(spans) - length + 1):
                if (key := spans[start : start + length]) not in chart:
                    chart[key] = _combine_splits(
                        (chart[key[:split]], chart[key[split:]])
                        for split in range(1, length)
                    )
        return chart[spans]


def best_repair(cell: Cell) -> Repair:
    """Return the minimum-cost repair that makes the span of ``cell`` a valid conversation."""
    return min(cell[nonterminal] for nonterminal in _ACCEPTING_NONTERMINALS)
