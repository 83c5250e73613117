"""Repair chat transcripts so that each is an optional system turn followed by user/assistant pairs.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Roles are matched by their first letter.
A row's fault is the first match among ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier row
in the conversation) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always
deleted. The remaining edits minimize total cost, with ties broken by the lexicographic order of their edit codes.

Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and rows with
a null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.

Conversations are processed in parts with a bounded number of rows. Nearly all fit in one part, and their text is
shuffled once. The parts of longer conversations are distributed across tasks, and their boundary states are resolved
from fixed-size summaries. Both paths produce the same edits.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxmill.llm import edit_search as search
from voxmill.llm.edit_search import (
    BLANK,
    DELETE,
    DONE,
    DUPLICATE,
    EMPTY,
    INSERT,
    KEEP,
    TRUNCATED,
    EditCosts,
    Move,
)
from voxmill.operators.rows import with_row_number
from voxmill.scratch import materialize
from voxmill.tasks import Record, flat_map_records, extend_schema, map_records

COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

_MAX_BROADCAST_IDS = 10_000
_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SORT_COLUMNS = ["turn", "role", "text"]
_ITEM_COLUMNS = [*_SORT_COLUMNS, "is_repeat"]
_POSITION_COLUMNS = ["key", "position"]
_EDIT_SCHEMA = "edit string, turn long, old_role string, role string, text string, fault string, cost long"
_STEP_SCHEMA = "step array<array<struct<label: string, cost: long, state: int>>>"
_REPORT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "audit string",
        "repaired_sha256 string",
    ]
)


def _detect_fault(row: Record) -> str | None:
    last_char = row["text"].rstrip(_WHITESPACE)[-1:]
    if not last_char:
        return BLANK
    if row["is_repeat"]:
        return DUPLICATE
    return None if last_char in ".!?" else TRUNCATED


def _build_outline(part: Record) -> search.Outline:
    return tuple((row["role"][:1], _detect_fault(row)) for row in part["items"])


def _iter_single_part_conversations(ordered_rows: Iterable[Record]) -> Iterator[Record]:
    """Yield each short conversation as a single part, with duplicate rows flagged."""
    for key, rows in groupby(ordered_rows, itemgetter("key")):
        items, first_seen = list(rows), {}
        for row in items:
            row["is_repeat"] = (
                first_seen.setdefault((row["role"], row["text"]), row) is not row
            )
        yield {
            "key": key,
            "position": 0,
            "items": items,
            "ends": True,
            "entry": EMPTY,
            "goal": DONE,
        }


def _partition_by_conversation(df: DataFrame) -> DataFrame:
    return df.repartition("key").sortWithinPartitions("key.conv_id", *_SORT_COLUMNS)


def _schema_with_key(df: DataFrame, fields: str) -> StructType:
    return extend_schema(df.select("key").schema, fields)


def _build_report(edits: Iterable[Record]) -> Record:
    counts = Counter(dict.fromkeys(COUNT_COLUMNS, 0))
    audit = bytearray()
    digest = hashlib.sha256()
    previous, separator = None, ""
    for edit in edits:
        audit += edit["edit"].encode()
        counts["cost"] += edit["cost"]
        if edit["edit"] != DELETE:
            digest.update(f"{separator}{edit['role']}:{edit['text']}".encode())
            separator = "\n"
        if edit["edit"] != INSERT:
            counts[edit["fault"]] += 1
            if previous:
                counts["illegal"] += (
                    previous["old_role"][:1] + edit["old_role"][:1]
                    not in _VALID_ROLE_TRANSITIONS
                )
                counts["gaps"] += (
                    0
                    if previous["turn"] is None
                    else max(edit["turn"] - previous["turn"] - 1, 0)
                )
            previous = edit
    return {**counts, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def _iter_reports(parts: Iterable[Record]) -> Iterator[Record]:
    for key, conversation_parts in groupby(parts, itemgetter("key")):
        yield {"key": key} | _build_report(
            edit for part in conversation_parts for edit in part["edits"]
        )


@dataclass(frozen=True)
class RepairPlan:
    """The sorted rows of short conversations, the parts of long ones, and the function that adds edits to a part."""

    whole: DataFrame
    split: DataFrame
    edit: Callable[[Record], Record]

    def _edited(
        self,
        df: DataFrame,
        to_parts: Callable[[Iterable[Record]], Iterable[Record]] = iter,
    ) -> DataFrame:
        add_edits = self.edit
        schema = _schema_with_key(
            df, f"position long, edits array<struct<{_EDIT_SCHEMA}>>"
        )
        return map_records(
            df, lambda records: map(add_edits, to_parts(records)), schema
        )

    def edits(self) -> DataFrame:
        """Return one row per edit. Sort by ``part`` and ``place`` to get conversation order.

        Each row has the ``edit`` code (the initial of Keep, Rerole, Delete or Insert), its ``cost``, and the resulting
        ``role`` and ``text``. Except for insertions, it also has the source row's ``turn``, ``old_role`` and ``fault``.
        """
        parts = (
            self._edited(self.whole, _iter_single_part_conversations)
            .union(self._edited(self.split))
            .toDF("key", "part", "edits")
        )
        exploded_df = parts.select(
            "key.conv_id", "part", F.posexplode("edits").alias("place", "edit")
        )
        return exploded_df.select("conv_id", "part", "place", "edit.*")

    def turns(self) -> DataFrame:
        """Return the repaired turns' ``role`` and ``text``. Sort by ``part`` and ``place`` for conversation order."""
        return (
            self.edits()
            .filter(F.col("edit") != DELETE)
            .select("conv_id", "part", "place", "role", "text")
        )

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, or per distinct ``conv_id`` in ``expected_df``, with zeros for missing ones.

        The report counts ``gaps`` in the turn numbers, rows with each fault, and ``illegal`` role transitions.
        ``audit`` concatenates the edit codes, and ``repaired_sha256`` hashes the repaired ``role:text`` lines. Hashing
        is sequential, so a single task streams through each conversation, holding one part in memory at a time.
        """
        add_edits = self.edit
        schema = _schema_with_key(self.whole, _REPORT_SCHEMA)
        sorted_parts_df = (
            self._edited(self.split)
            .repartition("key")
            .sortWithinPartitions(*_POSITION_COLUMNS)
        )
        reports_df = map_records(
            self.whole,
            lambda rows: _iter_reports(
                map(add_edits, _iter_single_part_conversations(rows))
            ),
            schema,
        )
        reports_df = reports_df.union(
            map_records(sorted_parts_df, _iter_reports, schema)
        )
        if expected_df is not None:
            defaults = {
                name: F.coalesce(name, F.lit(value))
                for name, value in _build_report([]).items()
            }
            keys_df = expected_df.select(F.struct("conv_id").alias("key")).distinct()
            reports_df = keys_df.join(reports_df, "key", "left").withColumns(defaults)
        return reports_df.select("key.conv_id", *reports_df.columns[1:])


@dataclass(frozen=True)
class ConversationRepairer:
    """Plans minimum-cost repairs. ``part_rows`` limits the rows held by each search and does not affect results."""

    costs: EditCosts = EditCosts()
    part_rows: int = 64

    def __post_init__(self):
        if min(self.costs) < 1 or self.part_rows < 2:
            raise ValueError(
                "the costs must be positive, and a part must hold at least two rows"
            )

    def repair(self, turns_df: DataFrame) -> RepairPlan:
        def clean_string(name: str) -> Column:
            return F.make_valid_utf8(
                F.coalesce(F.col(name).cast("string"), F.lit(""))
            ).alias(name)

        # Wrap the id in a struct to make the join key null-safe.
        keyed_df = turns_df.select(
            F.struct("conv_id").alias("key"),
            F.col("turn").cast("long"),
            *map(clean_string, _SORT_COLUMNS[1:]),
        )
        counts_df = keyed_df.groupBy("key").agg(F.count("*").alias("n_rows"))
        long_keys_df = materialize(
            counts_df.filter(F.col("n_rows") > self.part_rows), "long-conversations"
        )
        max_rows = long_keys_df.agg(F.max("n_rows")).first()[0]
        if max_rows is None:
            placeholder_cols = {
                "position": F.lit(0).cast("long"),
                "is_repeat": F.lit(False),
                "ends": F.lit(True),
            }
            empty_parts_df = self._parts(
                keyed_df.limit(0).withColumns(placeholder_cols), *_ITEM_COLUMNS
            )
            return RepairPlan(
                _partition_by_conversation(keyed_df),
                self._framed(empty_parts_df, n_parts=1),
                self._edit,
            )
        # Remove the longest conversations with a broadcast anti join before any shuffle by id, to avoid skew.
        hot_keys_df = F.broadcast(
            long_keys_df.orderBy(F.desc("n_rows")).limit(_MAX_BROADCAST_IDS)
        )
        short_df = _partition_by_conversation(
            keyed_df.join(hot_keys_df, "key", "left_anti").join(
                long_keys_df, "key", "left_anti"
            )
        )
        return RepairPlan(
            short_df,
            self._in_parts(keyed_df.join(long_keys_df, "key"), max_rows),
            self._edit,
        )

    def _in_parts(self, df: DataFrame, max_rows: int) -> DataFrame:
        # Use the source partition id as a tie-breaker, so identical rows are also spread across partitions.
        salted_df = df.withColumn("origin", F.spark_partition_id())
        numbered_df = with_row_number(
            salted_df, ["key"], [*_SORT_COLUMNS, "origin"], "number"
        )
        numbered_df = materialize(
            numbered_df.withColumn("position", F.col("number") - 1), "numbered-turns"
        )
        first_seen_df = numbered_df.groupBy("key", "role", F.sha2("text", 256)).agg(
            F.min("position").alias("position")
        )
        joined_df = numbered_df.join(
            first_seen_df.select(*_POSITION_COLUMNS, F.lit(True).alias("is_first")),
            _POSITION_COLUMNS,
            "left",
        )
        flagged_df = joined_df.withColumns(
            {
                "is_repeat": F.isnull("is_first"),
                "ends": F.col("number") == F.col("n_rows"),
            }
        )
        return self._framed(
            self._parts(flagged_df, *_ITEM_COLUMNS), -(-max_rows // self.part_rows)
        )

    def _parts(self, items_df: DataFrame, *fields: str) -> DataFrame:
        """Group consecutive rows or summaries into a part's ``items``. ``ends`` flags a conversation's last part."""
        sorted_items = F.sort_array(
            F.collect_list(F.struct("position", *fields))
        ).alias("items")
        parts = items_df.groupBy(
            "key", F.expr(f"position div {self.part_rows}").alias("part")
        )
        return parts.agg(sorted_items, F.max("ends").alias("ends")).withColumnRenamed(
            "part", "position"
        )

    def _steps(self, part: Record) -> list[search.Step]:
        if "step" in part["items"][0]:
            return [
                [[Move(**move) for move in moves] for moves in item["step"]]
                for item in part["items"]
            ]
        return search.build_outline_steps(
            _build_outline(part), part["ends"], self.costs
        )

    def _framed(self, parts: DataFrame, n_parts: int) -> DataFrame:
        """Add each part's entry and exit states on the minimum-cost path. A conversation has at most ``n_parts``.

        Each part is summarized as one step. These steps form a much shorter sequence, which is solved recursively.
        """
        if n_parts == 1:
            return parts.withColumns({"entry": F.lit(EMPTY), "goal": F.lit(DONE)})

        def summarize_part(part: Record) -> list[Record]:
            merged = search.merge_steps(
                self._steps(part), [DONE] if part["ends"] else range(DONE)
            )
            return [{"step": [[move._asdict() for move in moves] for moves in merged]}]

        def resolve_boundary_states(group: Record) -> Iterator[Record]:
            path = search.find_min_cost_path(
                self._steps(group), group["entry"], group["goal"]
            )
            states = [group["entry"], *(move.state for move in path)]
            for item, entry, goal in zip(group["items"], states, states[1:]):
                yield {"position": item["position"], "entry": entry, "goal": goal}

        parts = materialize(parts, "conversation-parts")
        summaries_df = flat_map_records(
            parts,
            summarize_part,
            _schema_with_key(parts, f"position long, ends boolean, {_STEP_SCHEMA}"),
        )
        groups_df = self._framed(
            self._parts(summaries_df, "step"), -(-n_parts // self.part_rows)
        )
        boundaries_df = flat_map_records(
            groups_df,
            resolve_boundary_states,
            _schema_with_key(parts, "position long, entry int, goal int"),
        )
        return parts.join(boundaries_df, _POSITION_COLUMNS)

    def _edit(self, part: Record) -> Record:
        edits = []
        outline = _build_outline(part)
        state = part["entry"]
        rows = (
            row | {"fault": fault} for row, (_, fault) in zip(part["items"], outline)
        )
        for move in search.cheapest_edits(
            outline, part["ends"], state, part["goal"], self.costs
        ):
            if move.label:
                row = {"role": None, "text": ""} if move.label == INSERT else next(rows)
                role = (
                    row["role"]
                    if move.label in (KEEP, DELETE)
                    else search.expected_role(state)
                )
                edits.append(
                    row
                    | {
                        "edit": move.label,
                        "old_role": row["role"],
                        "role": role,
                        "cost": move.cost,
                    }
                )
            state = move.state
        return part | {"edits": edits}
