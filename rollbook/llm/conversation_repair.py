"""Detect faults in conversations and repair their structure with minimum-cost edits.

Spark classifies the turns and applies the edits. The edit search in ``edit_trails`` receives one
letter per turn and no text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from rollbook.llm.edit_trails import (
    END_STATE,
    OTHER,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    Transition,
    find_min_cost_edits,
    find_min_cost_paths,
    apply_edits,
)
from rollbook.llm.turns import (
    ASSISTANT,
    PART_TURNS,
    PART_COLUMNS,
    USER,
    collect_turns,
    summarize_parts,
)
from rollbook.operators.grouping import aggregate_by_key
from rollbook.scratch import materialize

DEFAULT_COSTS = EditCosts()

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_PLAN_SCHEMA = "struct<cost long, audit string, survivors array<struct<index int, is_user boolean>>>"
_TRANSITIONS_SCHEMA = "array<struct<source int, target int, cost long, symbol int>>"
_ROUTE_SCHEMA = "conv_id long, part long, entry long, exit long"
_SHAPE_CACHE_SIZE = 1 << 12


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user/assistant pairs.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``; roles are matched by first letter.
    Each turn gets the first fault that applies: ``blank``, ``duplicate`` (same role and text as an
    earlier turn) or ``truncated`` (does not end in one of ``.!?``). Blank and duplicate turns are
    always deleted. Other turns are kept (K), assigned a new role (R) or deleted (D), and empty
    turns can be inserted (I). The minimum-cost edit sequence is chosen, with ties broken by the
    ASCII order of the edit codes. It may delete every turn.

    Returns, per conversation, the counts of each fault, of ``gaps`` in the turn numbers and of
    ``illegal`` adjacent role pairs, plus the ``cost``, the edit codes as ``audit``, and the
    repaired ``turns``. A conversation with more than ``part_turns`` turns spans several rows,
    numbered by ``part`` out of ``parts``, which combine to exactly the unsplit result.

    Texts are checked in full, regardless of length. A null role or text is treated as empty. Null
    turn numbers sort first and create no gaps, ties are ordered by role and text, and a repeated
    row counts as a duplicate. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    if min(costs) < 0 or costs.insert < 1:
        raise ValueError("No cost may be negative, and an insert must cost something.")
    unsplit_df, split_df = collect_turns(conversations, part_turns)
    boundary_states = {"entry": lit(START), "exit": lit(END_STATE)}
    classified_df = _judge(unsplit_df, before=None, seen=None).withColumns(
        boundary_states
    )
    if split_df is not None:
        classified_df = classified_df.unionByName(
            _solve_split_conversations(split_df, costs, run_parts=max(part_turns, 2))
        )

    def build_turn(planned_turn: Column) -> Column:
        original = get("turns", planned_turn["index"])
        role = when(planned_turn["is_user"], USER).when(
            ~planned_turn["is_user"], ASSISTANT
        )
        text = coalesce(original["text"], lit(""))
        return struct(
            role.otherwise(original["role"]).alias("role"), text.alias("text")
        )

    plan = _apply_cached_udf(
        partial(_plan_repair, costs=costs), _PLAN_SCHEMA, "kinds", "entry", "exit"
    )
    return classified_df.withColumn("plan", plan).select(
        *PART_COLUMNS,
        *("gaps", *FAULTS, "illegal", "plan.cost", "plan.audit"),
        transform("plan.survivors", build_turn).alias("turns"),
    )


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode repaired conversations into ``conv_id``, 0-based ``turn``, ``role`` and ``text``."""
    keyed_df = repaired_df.select(
        struct("conv_id", "part").alias("key"), "parts", "turns"
    )
    sizes_df = keyed_df.where(col("parts") > 1).select(
        "key", size("turns").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("key.conv_id").orderBy("key.part")
    )
    offsets_df = sizes_df.select("key", (running_total - col("size")).alias("offset"))
    exploded_df = keyed_df.join(offsets_df, "key", "left").select(
        "key", "offset", posexplode("turns")
    )
    turn_number = zeroifnull("offset") + col("pos")
    return exploded_df.select("key.conv_id", turn_number.alias("turn"), "col.*")


def build_repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return one row per conversation: counts, audit and a SHA-256 of its ``role:text`` lines."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    parts_df = repaired_df.select(
        *PART_COLUMNS, *COUNT_COLUMNS, "audit", array_join(lines, "\n").alias("lines")
    )
    summary_df = summarize_parts(parts_df, hashed={"lines": "\n"})
    return summary_df.withColumnRenamed("lines", "repaired_sha256")


def _judge(
    parts_df: DataFrame, before: Column | None, seen: Column | None
) -> DataFrame:
    """Count the faults in each part and encode its turns as a ``kinds`` string.

    ``before`` is the last turn of the previous part, and ``seen`` holds the indexes of turns that
    duplicate a turn from an earlier part.
    """

    def detect_fault(signature: Column, index: Column) -> Column:
        is_duplicate = array_position("said", signature) <= index
        if seen is not None:
            is_duplicate |= array_contains(seen, index)
        is_truncated = ~signature["last"].isin(*_SENTENCE_TERMINATORS)
        return (
            when(signature["last"] == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(is_truncated, TRUNCATED)
        )

    def encode_kind(turn: Column, fault: Column) -> Column:
        letter = when(_role_initial(turn).isin(*"sua"), _role_initial(turn)).otherwise(
            OTHER
        )
        usable_kind = when(fault.isNull(), letter).when(
            fault == TRUNCATED, upper(letter)
        )
        return usable_kind.otherwise(UNUSABLE)

    def sum_over_adjacent_turns(count_fn: Callable[[Column, Column], Column]) -> Column:
        def count_at(turn: Column, index: Column) -> Column:
            count = when(index > 0, count_fn(get("turns", index - 1), turn))
            return (
                count
                if before is None
                else count.when(before.isNotNull(), count_fn(before, turn))
            )

        zero = lit(0).cast("long")
        return aggregate(
            transform("turns", count_at), zero, lambda acc, n: acc + zeroifnull(n)
        )

    def count_gaps(previous: Column, current: Column) -> Column:
        return greatest(current["turn"] - previous["turn"] - 1, lit(0))

    def flag_illegal_transition(previous: Column, current: Column) -> Column:
        return (
            ~concat(_role_initial(previous), _role_initial(current)).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).cast("long")

    def count_faults(name: str) -> Column:
        return (
            size(F.filter("faults", lambda fault: fault == name))
            .cast("long")
            .alias(name)
        )

    return (
        parts_df.withColumn("said", transform("turns", _turn_signature))
        .withColumn("faults", transform("said", detect_fault))
        .select(
            *PART_COLUMNS,
            "turns",
            sum_over_adjacent_turns(count_gaps).alias("gaps"),
            *map(count_faults, FAULTS),
            sum_over_adjacent_turns(flag_illegal_transition).alias("illegal"),
            array_join(zip_with("turns", "faults", encode_kind), "").alias("kinds"),
        )
    )


def _turn_signature(turn: Column) -> Column:
    """Return a turn's deduplication key (text, role) and ``last`` non-whitespace character."""
    last_char = right(rtrim(turn["text"], lit(_WHITESPACE)), lit(1))
    return struct(
        last_char.alias("last"), turn["text"].alias("text"), turn["role"].alias("role")
    )


def _role_initial(turn: Column) -> Column:
    return substring(turn["role"], 1, 1)


def _solve_split_conversations(
    parts_df: DataFrame, costs: EditCosts, run_parts: int
) -> DataFrame:
    """Classify split conversations' turns and choose each part's ``entry`` and ``exit`` state.

    Parts are solved in parallel for every entry state. The same dynamic program then runs over the
    per-part results, with each audit string represented by its rank.
    """
    key = struct("conv_id", "part").alias("key")
    digests = transform(
        "turns", lambda turn: sha2(to_json(turn.dropFields("turn")), 256)
    )
    digests_df = (
        parts_df.select(key, posexplode(digests).alias("index", "digest"))
        .groupBy("key", struct("key.conv_id", "digest").alias("said"))
        .agg(F.min("index").alias("index"))
    )
    occurrences_df = digests_df.join(
        aggregate_by_key(digests_df, "said", first=F.min("key.part")), "said"
    )
    duplicates_df = aggregate_by_key(
        occurrences_df.where("key.part > first"), "key", seen=collect_list("index")
    )
    previous_turns_df = parts_df.select(
        struct("conv_id", (col("part") + 1).alias("part")).alias("key"),
        element_at("turns", -1).dropFields("text").alias("before"),
    )
    enriched_df = (
        parts_df.select("*", key)
        .join(duplicates_df, "key", "left")
        .join(previous_turns_df, "key", "left")
    )
    classified_df = materialize(
        _judge(enriched_df, col("before"), col("seen")).select("*", key)
    )

    is_last = col("part") == col("parts") - 1
    transitions = _apply_cached_udf(
        partial(_compute_part_transitions, costs=costs),
        _TRANSITIONS_SCHEMA,
        "kinds",
        is_last,
    )
    transitions_df = classified_df.select("conv_id", "part", transitions.alias("moves"))
    routes_df = _select_routes(
        transitions_df, classified_df.agg(F.max("parts")).first()[0], run_parts
    )
    return classified_df.join(routes_df, "key").drop("key")


def _select_routes(
    transitions_df: DataFrame, max_parts: int, run_parts: int
) -> DataFrame:
    """Return each part's ``key`` with the ``entry`` and ``exit`` chosen from its ``moves``.

    Each task processes one *run* of at most ``run_parts`` consecutive parts. If there are several
    runs, each is merged into a single part whose entry and exit are chosen recursively.
    """
    runs_df = transitions_df.withColumn("run", floor(col("part") / run_parts))
    if max_parts <= run_parts:
        runs_df = runs_df.withColumns({"entry": lit(START), "exit": lit(END_STATE)})
    else:
        runs_df = materialize(runs_df)
        arrow_schema = to_arrow_schema(transitions_df.schema.toNullable())

        def merge(run: pa.Table) -> pa.Table:
            return pa.Table.from_pylist([_merge_run(run)], arrow_schema)

        merged_df = runs_df.groupBy("conv_id", "run").applyInArrow(
            merge, transitions_df.schema.toNullable()
        )
        run_routes_df = _select_routes(merged_df, -(-max_parts // run_parts), run_parts)
        run_key = struct("conv_id", col("run").alias("part"))
        runs_df = runs_df.withColumn("key", run_key).join(
            materialize(run_routes_df), "key"
        )
    routes_df = runs_df.groupBy("conv_id", "run").applyInArrow(
        _route_run, _ROUTE_SCHEMA
    )
    return routes_df.select(struct("conv_id", "part").alias("key"), "entry", "exit")


def _apply_cached_udf(
    function: Callable[..., object], return_ddl: str, *arguments: Column | str
) -> Column:
    """Apply ``function`` per row in an Arrow UDF, memoized since conversation structures repeat."""
    spark_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_fn = lru_cache(_SHAPE_CACHE_SIZE)(function)
        for batch in batches:
            yield pa.array(
                map(cached_fn, *(field.to_pylist() for field in batch.flatten())),
                arrow_type,
            )

    return arrow_udf(apply, spark_type)(struct(*arguments))


def _plan_repair(
    kinds: str, entry: int, end: int, costs: EditCosts
) -> tuple[int, str, list[tuple]]:
    cost, audit = find_min_cost_edits(kinds, entry, end == END_STATE, costs)[end]
    return cost, audit, list(apply_edits(kinds, entry, audit))


def _compute_part_transitions(
    kinds: str, last: bool, costs: EditCosts
) -> list[Transition]:
    candidates = sorted(
        (audit, entry, end, cost)
        for entry in STATES
        for end, (cost, audit) in find_min_cost_edits(kinds, entry, last, costs).items()
    )
    return [
        Transition(entry, end, cost, rank)
        for rank, (_, entry, end, cost) in enumerate(candidates)
    ]


def _steps(run: pa.Table) -> list[list[Transition]]:
    return [
        [Transition(**fields) for fields in transitions.as_py()]
        for transitions in run.sort_by("part")["moves"]
    ]


def _merge_run(run: pa.Table) -> dict:
    steps = _steps(run)
    candidates = sorted(
        (path.symbols(), entry, end, cost)
        for entry in STATES
        for end, (cost, path) in find_min_cost_paths(steps, entry).items()
    )
    transitions = [
        Transition(entry, end, cost, rank)
        for rank, (_, entry, end, cost) in enumerate(candidates)
    ]
    return {
        "conv_id": run["conv_id"][0].as_py(),
        "part": run["run"][0].as_py(),
        "moves": transitions,
    }


def _route_run(run: pa.Table) -> pa.Table:
    steps = _steps(run)
    _, path = find_min_cost_paths(steps, run["entry"][0].as_py())[
        run["exit"][0].as_py()
    ]
    selected = [
        transitions[rank]
        for transitions, rank in zip(steps, path.symbols(), strict=True)
    ]
    boundary_states = {
        "entry": [t.source for t in selected],
        "exit": [t.target for t in selected],
    }
    return pa.table(
        {"conv_id": run["conv_id"], "part": run["part"].sort(), **boundary_states}
    )
