"""Deduplicate and reorder rows by sequence number so each is applied once and in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.operators.grouping import anti_join
from rollbook.scratch import materialize
from rollbook.sources.catalog import Catalog
from rollbook.sources.runs import Run

# Name of the report that records every row a stream has received.
RECEIVED = "received"

# Metadata keys in a stream version's notes: the batch id, the highest sequence number received, the
# sequence number up to which all rows are applied, and the parent version, if any.
BATCH = "batch"
HIGHEST_RECEIVED = "highest_received"
RELEASED = "released"
BUILT_ON = "built_on"


def deduplicate_batch(
    run: Run, batch: DataFrame, seq_col: str, identity: str | None = None
) -> DataFrame:
    """Return a batch's new rows, deduplicated. Record all its distinct rows in ``received``.

    A row is a duplicate if its ``seq_col`` value was seen in an earlier batch. Where sequence
    numbers can be reused, the ``identity`` column is compared instead.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task and keep every
    sequence number in state indefinitely. Here duplicates are combined before the shuffle. Sequence
    numbers mostly increase, so the history is read only if the batch overlaps it, and then only
    from the batch's minimum onward, which lets Parquet skip nearly all of it.
    """
    observation = Observation()
    bounds = F.min(seq_col).alias("lowest"), F.max(seq_col).alias("highest")
    rows = run.keep(RECEIVED, batch.distinct().observe(observation, *bounds))
    min_seq = observation.get.get("lowest")
    max_seq = observation.get.get("highest")
    if min_seq is None:
        return rows
    prev_max_seq = run.notes.get(HIGHEST_RECEIVED, min_seq - 1)
    run.notes[HIGHEST_RECEIVED] = max(prev_max_seq, max_seq)
    if min_seq > prev_max_seq:
        return rows
    history = run.base.report(RECEIVED).filter(col(seq_col) >= min_seq)
    return materialize(anti_join(rows, history, identity or seq_col))


def release_in_order(
    run: Run, batch: DataFrame, seq_col: str, window: int, start: Catalog
) -> DataFrame:
    """Pass a batch through a reorder buffer and return the rows that are ready to apply.

    Sequence numbers have gaps, so a missing one may or may not still arrive. A row is therefore
    buffered until a number at least ``window`` higher arrives, or until no earlier number is
    missing. The buffer consists of the rows in ``received`` above the ``released`` offset.

    If a late row arrives at or below that offset, ``run`` rolls back to the last version that had
    not reached it, no further than ``start``, and all rows since are released again. The tables
    thus always match a single batch of all released rows, and a wide enough window keeps every
    outcome final.
    """
    prev_max_seq = run.notes.get(HIGHEST_RECEIVED)
    prev_released_seq = run.notes.get(RELEASED)
    pending = deduplicate_batch(run, batch, seq_col)
    if HIGHEST_RECEIVED not in run.notes:
        return pending
    batch_id = run.notes[BATCH]
    max_seq = run.notes[HIGHEST_RECEIVED]

    cutoff = max_seq - window
    if prev_max_seq is not None:
        history = run.base.report(RECEIVED)
        cutoff = max(cutoff, prev_released_seq)
        (min_late_seq,) = (
            pending.filter(col(seq_col) <= prev_released_seq)
            .agg(F.min(seq_col))
            .first()
        )
        if min_late_seq is not None:
            _roll_back_before(run, min_late_seq, start)
        if RELEASED in run.notes:
            history = history.filter(col(seq_col) > run.notes[RELEASED])
        if run.notes.get(RELEASED) != prev_max_seq:
            pending = materialize(pending.unionByName(history.distinct()))
    if cutoff < max_seq:
        cutoff = _find_last_consecutive(pending, seq_col, cutoff)

    base_folders = run.base.folders if run.continues else None
    run.notes.update(
        {
            BATCH: batch_id,
            HIGHEST_RECEIVED: max_seq,
            RELEASED: cutoff,
            BUILT_ON: base_folders,
        }
    )
    return pending.filter(col(seq_col) <= cutoff)


def has_overdue_rows(version: Catalog, window: int) -> bool:
    """Return whether a stream version has buffered rows that this ``window`` would release."""
    notes = version.manifest["notes"]
    return RELEASED in notes and notes[RELEASED] < notes[HIGHEST_RECEIVED] - window


def _roll_back_before(run: Run, seq: int, start: Catalog) -> None:
    while run.notes.get(RELEASED, seq - 1) >= seq:
        base_folders = run.notes[BUILT_ON]
        run.build_on(
            Catalog(run.spark, base_folders or start.folders),
            continues=bool(base_folders),
        )


def _find_last_consecutive(rows: DataFrame, seq_col: str, start_seq: int) -> int:
    """Return the last consecutive number after ``start_seq`` in ``rows``, or ``start_seq`` if none."""
    later_seqs = rows.filter(col(seq_col) > start_seq).select(seq_col)
    candidates = later_seqs.union(
        rows.sparkSession.range(start_seq, start_seq + 1, numPartitions=1)
    )
    predecessors = later_seqs.select((col(seq_col) - 1).alias(seq_col))
    return (
        candidates.join(predecessors, seq_col, "left_anti")
        .agg(F.min(seq_col))
        .first()[0]
    )
