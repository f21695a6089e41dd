"""Test conversation repair against a brute-force search that uses no targets, bands or pieces. Turns are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import collect_multiset
from tilewise.llm import conversations
from tilewise.llm.alignment import chain_options, repair_options
from tilewise.llm.conversations import repair_conversations, repaired_turns, summarize
from tilewise.llm.tables import SCHEMAS
from tilewise.runtime import create_small_dataframe

ROLES = {"u": "user", "a": "assistant"}


def brute_force_min_edits(shape: str) -> tuple[int, str, str]:
    """Return ``(cost, audit, initials)`` for the minimum-cost edit script, breaking ties lexicographically."""
    heap, visited = [(0, "", "", 0)], {}
    while True:
        cost, audit, initials, position = heapq.heappop(heap)
        if position == len(shape) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, initials
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or visited.setdefault((position, initials[-1:]), audit) != audit
        ):
            continue
        edits = [(5, "I", role, 0) for role in "ua"]
        for turn in shape[position : position + 1]:
            edits.append((2, "D", "", 1))
            if turn != "-":
                penalty = 5 * turn.isupper()
                edits += [
                    (penalty, "K", turn.lower(), 1),
                    *((penalty + 1, "R", role, 1) for role in "ua"),
                ]
        for edit_cost, opcode, role, step in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + opcode, initials + role, position + step),
            )


def reference_summary(turns: list[tuple]) -> tuple:
    """Compute the expected counts, audit and digest from one conversation's ``(turn, role, text)`` rows."""
    filled = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]
    messages = [
        row[1:]
        for row in sorted(
            filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    defect_counts, shape = Counter(), ""
    for index, (role, text) in enumerate(messages):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not stripped or (role, text) in messages[:index]:
            defect_counts["duplicate" if stripped else "blank"] += 1
            shape += "-"
        else:
            defect_counts["truncated"] += stripped[-1] not in ".!?"
            shape += initial if stripped[-1] in ".!?" else initial.upper()
    cost, audit, initials = brute_force_min_edits(shape)
    message_iter, lines = iter(messages), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit != "D":
            lines.append(
                f"{role if edit == 'K' else ROLES[initials[len(lines)]]}:{text}"
            )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    return (
        gaps if gaps < 2**63 else None,
        *(defect_counts[name] for name in ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def assert_summaries_match_reference(spark, rows):
    turns_by_conv = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conv[conv_id].append(turn)
    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"]),
        "talk",
        "piece",
        "length",
        "cost",
    )
    expected = Counter(
        (conv_id, *reference_summary(turns)) for conv_id, turns in turns_by_conv.items()
    )
    assert collect_multiset(summarize(repair_conversations(turns_df))) == expected


def make_noisy_turns(conv_id: int | None, length: int) -> list[tuple]:
    rng = random.Random(length * 1000 + (conv_id or 0))
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn + 1, None]),
            rng.choice(
                [("user", "assistant")[turn % 2]] * 12
                + ["system", "user", "usher", "Tool", "", None]
            ),
            rng.choice(
                [f"Turn {turn}."] * 8
                + [f"Cut {turn}", "Again!", "Really? \t\x0b\n", "No.\xa0", " ", None]
            ),
        )
        for turn in range(length)
    ]


def test_short_shape_repairs_match_brute_force():
    shapes = [product("suaxU-", repeat=size) for size in range(5)]
    shapes += [product("sSuA", repeat=5), product("ua", repeat=8)]
    for shape in ("".join(letters) for group in shapes for letters in group):
        (option,) = repair_options(f"^{shape}$")
        assert option[2:] == brute_force_min_edits(shape), shape


def test_chained_piece_repairs_match_full_repair():
    rng = random.Random(1)
    for _ in range(1500):
        pieces = [
            "".join(rng.choices("uuuaaasSxUA--", k=rng.randint(1, 4)))
            for _ in range(rng.randint(2, 4))
        ]
        options = [repair_options(piece) for piece in f"^{' '.join(pieces)}$".split()]
        cost, path = min(
            chain[2:]
            for chain in chain_options(
                [[option[:3] for option in piece] for piece in options]
            )
        )
        audit = "".join(piece[choice][3] for piece, choice in zip(options, path))
        assert (cost, audit) == brute_force_min_edits("".join(pieces))[:2], pieces


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello!"),
        (1, 1, "user", "Hello!"),
        (1, 2, "user", "Hello to you."),
        (1, 5, "user", "And then"),
    ]
    (repair,) = repair_conversations(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"])
    ).collect()
    assert repair[:-1] == (1, 0, True, 2, 0, 1, 1, 3, 5, "KKDRD")
    assert repair.repaired == [
        (0, "system", "Be brief."),
        (1, "user", "Hello!"),
        (2, "assistant", "Hello to you."),
    ]


def test_sample_and_edge_case_conversations_match_reference(spark, medium_tables):
    noisy = [row for i in range(150) for row in make_noisy_turns(-1 - i, 1 + i % 12)]
    edge_cases = [
        (None, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extreme = [
        (2**40, -(2**63), "user", "First."),
        (2**40, 2**63 - 1, "assistant", "Last."),
    ]
    assert_summaries_match_reference(
        spark,
        [
            *read_table_rows(medium_tables, "conversations"),
            *noisy,
            *noisy[::9],
            *edge_cases,
            *extreme,
        ],
    )


def test_long_conversations_are_repaired_in_pieces(spark, monkeypatch, each_join):
    monkeypatch.setattr(conversations, "PIECE_TURNS", 3)
    monkeypatch.setattr(conversations, "CHAINED_AT_ONCE", 12)
    noisy = [row for length in range(1, 40) for row in make_noisy_turns(length, length)]
    assert_summaries_match_reference(
        spark, [*noisy, *make_noisy_turns(None, 400), *[(99, 1, "user", "Same.")] * 50]
    )


def test_pieces_do_not_exceed_turn_limit(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for turn in range(3000)
    ]
    pieces = (
        repair_conversations(
            create_small_dataframe(spark, rows, SCHEMAS["conversations"])
        )
        .orderBy("piece")
        .collect()
    )
    assert max(len(piece.repaired) for piece in pieces) == conversations.PIECE_TURNS
    assert [(1, *message) for piece in pieces for message in piece.repaired] == rows


def test_repaired_turns_are_numbered_without_gaps_across_pieces(spark):
    turns_by_conv = {
        conv_id: make_noisy_turns(conv_id, length)
        for conv_id, length in [(None, 300), (1, 150), (2, 9), (3, 1)]
    }
    turns_df = create_small_dataframe(
        spark,
        [row for turns in turns_by_conv.values() for row in turns],
        SCHEMAS["conversations"],
    )
    repaired_rows = (
        repaired_turns(repair_conversations(turns_df)).orderBy("turn").collect()
    )
    for conv_id, turns in turns_by_conv.items():
        messages = [message for message in repaired_rows if message.conv_id == conv_id]
        assert [message.turn for message in messages] == list(range(len(messages)))
        assert {(message.original_turn, message.text) for message in messages} <= {
            (None, ""),
            *(row[1::2] for row in turns),
        }
        lines = "\n".join(f"{message.role}:{message.text}" for message in messages)
        assert (
            sha256(lines.encode()).hexdigest()
            == reference_summary([row[1:] for row in turns])[-1]
        )


def test_handles_empty_input(spark):
    assert_summaries_match_reference(spark, [])
    assert repaired_turns(
        repair_conversations(
            create_small_dataframe(spark, [], SCHEMAS["conversations"])
        )
    ).isEmpty()
