"""Find the minimum-cost edits that make roles alternate in a short segment of turns, using banded alignment.

A conversation is well formed if its role initials match ``(s?(ua)+)?``, which accepts at most one string per length.
The turns are aligned with each target (Wagner and Fischer, 1974) in ascending order of its cost lower bound. The best
cost so far prunes target lengths and narrows the diagonal band for the next alignment (Ukkonen, 1985).

Turns are encoded as a *shape* string with one character each: ``-`` for a forced deletion, otherwise ``s``, ``u``,
``a`` or ``x`` (any other role), in upper case if truncated. ``^`` and ``$`` mark the conversation's start and end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

from tilewise.runtime import register_pickle_by_value

# Edit costs. Keeping a turn is free, but a truncated turn incurs a penalty whether it is kept or its role is changed.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# A state is the role initial of the last repaired turn, or empty before the first turn.
_STATES = ("", "s", "u", "a")
_FINAL_STATES = ("", "a")

register_pickle_by_value(__name__)


def repair_options(shape: str) -> list[tuple[str, str, int, str, str]]:
    """Return the best ``(entry, exit, cost, edit_script, target)`` for each pair of states, sorted by edit script.

    An edit script has one initial per operation: Delete, Insert, Keep or Rerole. Cost ties are broken by the
    lexicographically smallest script. A complete conversation has exactly one option.
    """
    is_last = shape.endswith("$")
    turns = shape.strip("^$")
    usable_turns = turns.replace("-", "")
    cached_align = lru_cache(
        lambda targets: _find_best_alignment(usable_turns, targets, is_last)
    )
    options = []
    for entry_state in _STATES[:1] if shape.startswith("^") else _STATES:
        targets = _candidate_targets(entry_state, usable_turns)
        for exit_states in [_FINAL_STATES] if is_last else zip(_STATES):
            if alignment := cached_align(
                tuple(
                    target
                    for target in targets
                    if (entry_state + target)[-1:] in exit_states
                )
            ):
                cost, edit_script, target = alignment
                cost += DELETE * turns.count("-")
                options.append(
                    (
                        entry_state,
                        (entry_state + target)[-1:],
                        cost,
                        _with_forced_deletions(edit_script, turns),
                        target,
                    )
                )
    return sorted(options, key=lambda option: option[3])


def chain_options(
    runs: Sequence[Sequence[tuple[str, str, int]]],
) -> list[tuple[str, str, int, list[int]]]:
    """Return the best ``(entry, exit, cost, path)`` per state pair across consecutive segments, sorted by path.

    A path lists the option index chosen for each segment. Only the last segment may end with an insertion, so a
    segment's edit scripts are prefix-free and paths sort in the same order as the concatenated scripts.
    """
    best_paths = {(entry_state, entry_state): (0, b"") for entry_state, _, _ in runs[0]}
    for options in runs:
        next_paths = {}
        for (start_state, state), (path_cost, path) in best_paths.items():
            for option_index, (entry_state, exit_state, cost) in enumerate(options):
                if entry_state == state:
                    candidate = (path_cost + cost, path + bytes([option_index]))
                    next_paths[start_state, exit_state] = min(
                        candidate, next_paths.get((start_state, exit_state), candidate)
                    )
        best_paths = next_paths
    return sorted(
        ((*states, cost, list(path)) for states, (cost, path) in best_paths.items()),
        key=lambda option: option[3],
    )


def _candidate_targets(entry_state: str, turns: str) -> list[str]:
    """Return the candidate role sequences that can follow ``entry_state``.

    Their length is bounded because two consecutive insertions are only optimal after a lone system turn.
    """
    max_length = 2 * len(turns) + 2
    sequences = [("au" if entry_state == "u" else "ua") * max_length]
    if not entry_state and "s" in turns.lower():
        sequences.append("s" + sequences[0])
    return [
        "",
        *(
            sequence[:length]
            for sequence in sequences
            for length in range(1, max_length + 1)
        ),
    ]


def _find_best_alignment(
    turns: str, targets: Sequence[str], is_last: bool
) -> tuple[int, str, str] | None:
    """Return the minimum ``(cost, edit_script, target)``, or ``None`` if no target is reachable."""
    num_truncated = sum(map(str.isupper, turns))

    def cost_lower_bound(target: str) -> int:
        return _length_lower_bound(turns, target) + TRUNCATED * max(
            num_truncated - max(len(turns) - len(target), 0), 0
        )

    # Initial upper bound: deleting all but two turns and inserting two around them reaches any reachable state.
    best_cost = DELETE * len(turns) + 2 * (INSERT + REROLE + TRUNCATED)
    best = None
    for target in sorted(targets, key=cost_lower_bound):
        if cost_lower_bound(target) > best_cost:
            break
        table = _build_banded_cost_table(turns, target, best_cost, is_last)
        if table[0][0] <= best_cost:
            candidate = (table[0][0], _backtrace(table, turns, target), target)
            best_cost = table[0][0]
            best = min(candidate, best or candidate)
    return best


def _length_lower_bound(turns: str, target: str) -> int:
    return max(DELETE * (len(turns) - len(target)), INSERT * (len(target) - len(turns)))


def _substitution_costs(turn: str) -> dict[str, float]:
    """Return the cost of aligning a turn with each role. Other roles cannot be changed to the system role."""
    penalty = TRUNCATED * turn.isupper()
    return {
        "s": math.inf,
        "u": REROLE + penalty,
        "a": REROLE + penalty,
        turn.lower(): penalty,
    }


def _build_banded_cost_table(
    turns: str, target: str, max_cost: int, is_last: bool
) -> list[list[float]]:
    """Compute ``table[i][j]``, the edit cost from ``turns[i:]`` to ``target[j:]``, on paths within ``max_cost``."""
    target_len = len(target)
    length_diff = len(target) - len(turns)
    # Each diagonal outside the band between the start and end cells requires one more deletion and insertion.
    slack = (max_cost - _length_lower_bound(turns, target)) // (DELETE + INSERT)
    min_diagonal = min(length_diff, 0) - slack
    max_diagonal = max(length_diff, 0) + slack
    insert_costs = [math.inf if role == "s" else INSERT for role in target]

    row = [math.inf] * target_len + [0]
    for j in reversed(range(target_len if is_last else 0)):
        row[j] = insert_costs[j] + row[j + 1]
    table = [row]
    for i in reversed(range(len(turns))):
        next_row = row
        row = [math.inf] * target_len + [row[target_len] + DELETE]
        match_costs = _substitution_costs(turns[i])
        for j in range(
            min(i + max_diagonal, target_len - 1), max(i + min_diagonal, 0) - 1, -1
        ):
            row[j] = min(
                DELETE + next_row[j],
                insert_costs[j] + row[j + 1],
                match_costs[target[j]] + next_row[j + 1],
            )
        table.append(row)
    return table[::-1]


def _backtrace(table: list[list[float]], turns: str, target: str) -> str:
    """Return the lexicographically smallest minimum-cost edit script."""
    edit_script, i, j = "", 0, 0
    while i < len(turns) or j < len(target):
        if i < len(turns) and table[i][j] == DELETE + table[i + 1][j]:
            edit_script, i = edit_script + "D", i + 1
        elif target[j] != "s" and table[i][j] == INSERT + table[i][j + 1]:
            edit_script, j = edit_script + "I", j + 1
        else:
            edit_script = edit_script + ("K" if turns[i].lower() == target[j] else "R")
            i = i + 1
            j = j + 1
    return edit_script


def _with_forced_deletions(edit_script: str, turns: str) -> str:
    """Add forced deletions to the edit script, each before any insertion at the same position."""
    deletions = iter("".join("D" if turn == "-" else " " for turn in turns).split(" "))
    return next(deletions) + "".join(
        edit if edit == "I" else edit + next(deletions) for edit in edit_script
    )
