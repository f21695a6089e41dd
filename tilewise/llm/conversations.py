"""Repair conversations so that roles alternate: an optional system turn, then pairs of user and assistant turns.

Spark sorts the turns, detects faults and applies the edits. Only a conversation's shape, one character per turn, is
sent to Python for :mod:`tilewise.llm.alignment`, and each task caches alignments by shape.

Long conversations are split into pieces. Each piece is aligned for every possible entry state, and a tree reduction
over those options selects the globally optimal repair. The result matches aligning the whole conversation at once,
without any task holding more than a piece.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.llm.alignment import chain_options, repair_options
from tilewise.llm.batches import apply_sliced_udf
from tilewise.operators.balanced_join import left_join_lookup, balanced_join
from tilewise.operators.ordering import with_running_aggregates
from tilewise.runtime import (
    repartition_across_cores,
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# Turns per piece. Only conversations with more than twice this many turns are split.
PIECE_TURNS = 32

# Fan-in of the tree reduction: the number of pieces whose options are chained together at each level.
CHAINED_AT_ONCE = 256

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_REMEMBERED_SHAPES = 50_000
_ORDER = ("turn", "role", "text")
_PIECE = ["talk", "piece"]
_STEP = [("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64())]

register_pickle_by_value(__name__)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows and return ``(conv_id, piece, is_whole, *COUNTS, audit, repaired)``.

    The output has one row per conversation, or one per piece for long conversations. To combine pieces, sum their
    counts and concatenate ``audit`` and ``repaired`` in order. Only a turn's first matching fault is counted:
    ``blank``, ``duplicate`` of an earlier role and text, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``.
    ``gaps`` counts missing turn numbers and is null on bigint overflow. ``illegal`` counts invalid role transitions
    between adjacent turns; roles are compared by their first letter.

    ``audit`` is the minimum-cost edit script, with ties broken lexicographically; see :mod:`tilewise.llm.alignment`
    for the costs. Blank and duplicate turns are always deleted. Inserted turns have a null number and empty text.

    Turns are sorted by number, nulls first, then by role and text. A null role or text is treated as a single space,
    and rows with a null id form one conversation. Repeated rows count as duplicates. Text is never truncated, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    rows = turns.selectExpr(
        "struct(conv_id) AS talk",
        "bigint(turn) AS turn",
        *(f"coalesce(string({name}), ' ') AS {name}" for name in ("role", "text")),
    )
    long_convs = aggregate(rows.groupBy("talk"), "count(*) AS length").filter(
        f"length > {2 * PIECE_TURNS}"
    )
    long_convs, metrics = checkpoint_with_metrics(long_convs, longest="max(length)")
    if not metrics.rows:
        return _repair_whole(rows)
    short_repairs = _repair_whole(
        balanced_join(rows, long_convs, ["talk"], metrics.bytes, how="left_anti")
    )
    return short_repairs.union(
        _repair_in_pieces(
            balanced_join(rows, long_convs, ["talk"], metrics.bytes), metrics.longest
        )
    )


def summarize(repairs: DataFrame) -> DataFrame:
    """Return ``(conv_id, *COUNTS, audit, repaired_sha256)`` for each conversation from :func:`repair_conversations`.

    The digest covers the repaired turns, formatted as ``role:text`` and joined by newlines. SHA-256 is sequential, so
    this is the only step that streams a long conversation's pieces through one task. Only their audits are buffered.
    """
    lines_sql = r"array_join(transform(repaired, said -> concat(said.role, ':', said.text)), '\n')"
    whole_summaries = repairs.filter("is_whole").selectExpr(
        "conv_id", *COUNTS, "audit", f"sha2({lines_sql}, 256) AS repaired_sha256"
    )
    pieces = repairs.filter("NOT is_whole").selectExpr(
        "conv_id", "piece", *COUNTS, "audit", f"binary({lines_sql}) AS lines"
    )
    sorted_pieces = pieces.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    return whole_summaries.union(
        sorted_pieces.mapInArrow(_digest_pieces, whole_summaries.schema.toNullable())
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into ``(conv_id, turn, role, text, original_turn)`` rows.

    Turns are renumbered consecutively from 0. Inserted turns have empty text and a null ``original_turn``.
    Conversations with no remaining turns produce no rows. Numbering of long conversations is distributed across tasks.
    """
    pieces = checkpoint(repairs.select("conv_id", "piece", "is_whole", "repaired"))
    running_totals = with_running_aggregates(
        pieces.filter("NOT is_whole"),
        ["conv_id"],
        ["piece"],
        so_far=("sum", "size(repaired)"),
    )
    with_offsets = (
        pieces.filter("is_whole")
        .selectExpr("conv_id", "0L AS first", "repaired")
        .union(
            running_totals.selectExpr("conv_id", "so_far - size(repaired)", "repaired")
        )
    )
    return with_offsets.selectExpr(
        "conv_id", "first", "posexplode(repaired) AS (place, said)"
    ).selectExpr(
        "conv_id",
        "first + place AS turn",
        "said.role",
        "said.text",
        "said.turn AS original_turn",
    )


def _repair_whole(rows: DataFrame) -> DataFrame:
    conversations = aggregate(
        rows.groupBy("talk"),
        f"sort_array(collect_list(struct({', '.join(_ORDER)}))) AS turns",
    )
    pieces = conversations.selectExpr(
        "*", "transform(turns, said -> struct(said.role, said.text)) AS contents"
    ).selectExpr(
        "talk",
        "0L AS piece",
        "true AS is_last",
        "turns",
        "transform(contents, (content, i) -> array_position(contents, content) <= i) AS seen",
        "CAST(NULL AS struct<turn: bigint, role: string>) AS before",
    )
    return _apply_edits(
        _with_repair_options(_with_alignment_shape(pieces)).selectExpr(
            "*", "options[0] AS best"
        ),
        is_whole=True,
    )


def _repair_in_pieces(rows: DataFrame, longest: int) -> DataFrame:
    numbered = checkpoint(
        with_running_aggregates(rows, ["talk"], _ORDER, number=("sum", "1")).selectExpr(
            "*",
            f"(number - 1) DIV {PIECE_TURNS} AS piece",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    dedup_keys = ["talk", "role", "digest"]
    duplicates = aggregate(
        numbered.groupBy(*dedup_keys), "min(number) AS first", "count(*) AS times"
    ).filter("times > 1")
    grouped_turns = aggregate(
        left_join_lookup(numbered, duplicates, dedup_keys).groupBy(*_PIECE),
        "bool_or(number = length) AS is_last",
        f"sort_array(collect_list(struct({', '.join(_ORDER)}))) AS turns",
        "sort_array(collect_list(struct(number, coalesce(number > first, false) AS seen))).seen AS seen",
    )
    boundary_turns = numbered.filter(f"number % {PIECE_TURNS} = 0").selectExpr(
        "talk", "piece + 1 AS piece", "struct(turn, role) AS before"
    )
    pieces = checkpoint(
        _with_alignment_shape(
            grouped_turns.join(boundary_turns.hint("merge"), _PIECE, "left")
        )
    )
    options = checkpoint(
        _with_repair_options(
            repartition_across_cores(pieces.select(*_PIECE, "shape"), *_PIECE)
        )
    )
    best_options = _select_best_options(options, math.ceil(longest / PIECE_TURNS))
    return _apply_edits(pieces.join(best_options.hint("merge"), _PIECE), is_whole=False)


def _with_alignment_shape(pieces: DataFrame) -> DataFrame:
    """Add the per-turn ``faults`` array and the ``shape`` string used as alignment input."""
    trimmed_sql = (
        r"transform(turns, said -> trim(TRAILING ' \t\n\u000B\u000C\r' FROM said.text))"
    )
    is_complete_sql = " OR ".join(
        f"endswith(text, '{terminator}')" for terminator in ".!?"
    )
    fault_sql = f"""CASE WHEN text = '' THEN 'blank' WHEN again THEN 'duplicate'
                     WHEN NOT ({is_complete_sql}) THEN 'truncated' END"""
    role_code_sql = "IF(left(said.role, 1) IN ('s', 'u', 'a'), left(said.role, 1), 'x')"
    turn_code_sql = f"CASE WHEN fault IS NULL THEN {role_code_sql} WHEN fault = 'truncated' THEN upper({role_code_sql}) ELSE '-' END"
    shape_sql = (
        f"array_join(zip_with(turns, faults, (said, fault) -> {turn_code_sql}), '')"
    )
    with_faults = pieces.selectExpr(
        "*", f"zip_with({trimmed_sql}, seen, (text, again) -> {fault_sql}) AS faults"
    )
    return with_faults.selectExpr(
        "*",
        f"concat(IF(piece = 0, '^', ''), {shape_sql}, IF(is_last, '$', '')) AS shape",
    )


def _with_repair_options(pieces: DataFrame) -> DataFrame:
    return_type = "array<struct<entry: string, exit: string, cost: bigint, audit: string, target: string>>"
    return pieces.withColumn(
        "options", apply_sliced_udf(_align_shapes, return_type, "shape")
    )


def _select_best_options(pieces: DataFrame, most: int) -> DataFrame:
    """Select each piece's globally optimal option as ``best``. ``most`` is the maximum pieces per conversation."""
    if most == 1:
        argmin_sql = "array_position(options.cost, array_min(options.cost)) - 1"
        return pieces.selectExpr(*_PIECE, f"options[int({argmin_sql})] AS best")
    steps_sql = "transform(options, way -> struct(way.entry, way.exit, way.cost))"
    runs = aggregate(
        pieces.selectExpr(
            "talk", f"piece DIV {CHAINED_AT_ONCE} AS run", "piece", "options"
        ).groupBy("talk", "run"),
        f"sort_array(collect_list(struct(piece, {steps_sql} AS steps))).steps AS members",
    )
    return_type = (
        "array<struct<entry: string, exit: string, cost: bigint, path: array<int>>>"
    )
    chained = runs.select(
        "talk",
        "run",
        apply_sliced_udf(
            _chain_run_options, return_type, "members", 16 * CHAINED_AT_ONCE
        ),
    )
    paths = _select_best_options(
        checkpoint(chained.toDF(*_PIECE, "options")), math.ceil(most / CHAINED_AT_ONCE)
    )
    choices = paths.selectExpr(
        *_PIECE, "posexplode(best.path) AS (member, choice)"
    ).selectExpr("talk", f"piece * {CHAINED_AT_ONCE} + member AS piece", "choice")
    return pieces.join(choices.hint("merge"), _PIECE).selectExpr(
        *_PIECE, "options[choice] AS best"
    )


def _apply_edits(pieces: DataFrame, is_whole: bool) -> DataFrame:
    """Count each piece's faults and apply the edit script of its ``best`` option."""

    def count_prior_edits_sql(excluded_edit: str) -> str:
        return f"length(replace(left(best.audit, i), '{excluded_edit}'))"

    source_sql = f"turns[{count_prior_edits_sql('I')}]"
    role_sql = f"IF(substring(best.target, {count_prior_edits_sql('D')} + 1, 1) = 'u', 'user', 'assistant')"
    edited_turn_sql = f"""CASE edit WHEN 'K' THEN {source_sql}
                            WHEN 'R' THEN struct({source_sql}.turn AS turn, {role_sql} AS role, {source_sql}.text AS text)
                            WHEN 'I' THEN struct(bigint(NULL) AS turn, {role_sql} AS role, '' AS text) END"""
    transition_sql = (
        "concat(left(IF(i = 0, before.role, turns[i - 1].role), 1), left(said.role, 1))"
    )
    gap_count_sql = "CAST(array_max(numbers) AS decimal(20)) - array_min(numbers) + 1 - size(numbers)"
    turn_numbers_sql = "array_distinct(array_compact(concat(array(before.turn), turns.turn))) AS numbers"
    return pieces.selectExpr("*", turn_numbers_sql).selectExpr(
        "talk.conv_id",
        "piece",
        f"{is_whole} AS is_whole",
        f"try_cast(coalesce({gap_count_sql}, 0) AS bigint) AS gaps",
        *(
            f"bigint(size(filter(faults, fault -> fault = '{name}'))) AS {name}"
            for name in COUNTS[1:4]
        ),
        f"bigint(size(filter(turns, (said, i) -> {transition_sql} NOT IN ('su', 'ua', 'au')))) AS illegal",
        "best.cost",
        "best.audit",
        f"array_compact(transform(split(best.audit, ''), (edit, i) -> {edited_turn_sql})) AS repaired",
    )


def _align_shapes(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_repair_options = lru_cache(_REMEMBERED_SHAPES)(repair_options)
    arrow_type = pa.list_(
        pa.struct([*_STEP, ("audit", pa.string()), ("target", pa.string())])
    )
    for shapes in slices:
        encoded_shapes = shapes.dictionary_encode()
        yield pa.array(
            map(cached_repair_options, encoded_shapes.dictionary.to_pylist()),
            arrow_type,
        ).take(encoded_shapes.indices)


def _chain_run_options(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    arrow_type = pa.list_(pa.struct([*_STEP, ("path", pa.list_(pa.int32()))]))
    for runs in slices:
        run_options = (
            [[tuple(option.values()) for option in piece] for piece in run]
            for run in runs.to_pylist()
        )
        yield pa.array(map(chain_options, run_options), arrow_type)


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    for conv_id, pieces in groupby(rows, key=lambda row: row["conv_id"][0]):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNTS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for (piece,) in map(pa.RecordBatch.to_pylist, pieces):
            for name in COUNTS:
                totals[name] += math.inf if piece[name] is None else piece[name]
            audits.append(piece["audit"])
            if piece["lines"]:
                digest.update(separator + piece["lines"])
                separator = b"\n"
        count_columns = {
            name: pa.array([total if total < 2**63 else None], pa.int64())
            for name, total in totals.items()
        }
        string_columns = {
            "audit": ["".join(audits)],
            "repaired_sha256": [digest.hexdigest()],
        }
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), **count_columns, **string_columns}
        )
