"""Python kernels that each process a bounded chunk of data prepared by Spark.

This module imports only constants from the package and is pickled by value with each task, so
executors need NumPy, pandas and Arrow but not the library itself.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from rollbook.statuses import APPLIED, DUPLICATE_ID, DUPLICATE_NAME, NOT_FOUND

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute connected components ``(node, component)`` from a small graph's edges ``(a, b)``."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def leave_block(links: pa.Table) -> pa.Table:
    """Find each node's nearest ancestor outside the block, as ``(node, root, depth)``."""
    links = links.sort_by("node")
    nodes = links["node"].to_numpy()
    root = links["parent"].to_numpy().copy()
    depth = np.ones_like(nodes)
    while True:
        root_index = np.searchsorted(nodes, root).clip(max=len(nodes) - 1)
        in_block = nodes[root_index] == root
        if not in_block.any():
            return pa.table({"node": nodes, "root": root, "depth": depth})
        depth[in_block] += depth[root_index[in_block]]
        root[in_block] = root[root_index[in_block]]


class _Row(NamedTuple):
    label: str | None
    expires: int | None
    cargo: object


class _UniqueKeyState:
    """Tracks the ids and labels in use while one slice's statements are applied."""

    def __init__(self) -> None:
        self._rows: dict[int, _Row] = {}
        self._holders: defaultdict[str | None, int] = defaultdict(int)

    def open_with(self, key: int | None, row: _Row, row_count: int) -> None:
        """Record initial state: the row at ``key``, or its label's row count if ``key`` is None."""
        if key is None:
            self._holders[row.label] = row_count
        elif row_count:
            self._rows[key] = row

    def attempt(
        self, seq: int, old_id: int | None, new_id: int | None, new_row: _Row
    ) -> tuple[str, object]:
        """Try to remove ``old_id`` and write ``new_id``. Return the verdict and the row payload."""
        old_row = self._row(old_id, seq)
        if old_id is not None and not old_row:
            return NOT_FOUND, None
        if new_id != old_id and self._row(new_id, seq):
            return DUPLICATE_ID, None
        own_label_count = 1 if old_row and old_row.label == new_row.label else 0
        if new_row.label is not None and self._holders[new_row.label] > own_label_count:
            return DUPLICATE_NAME, None

        if old_row:
            del self._rows[old_id]
            self._holders[old_row.label] -= 1
            new_row = _Row(new_row.label, new_row.expires, old_row.cargo)
        if new_id is not None:
            self._rows[new_id] = new_row
            self._holders[new_row.label] += 1
        return APPLIED, new_row.cargo

    def _row(self, key: int | None, seq: int) -> _Row | None:
        row = self._rows.get(key)
        return row if row and (row.expires is None or row.expires > seq) else None


def decide_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply statements sequentially to populate ``verdict`` and the ``cargo`` payload.

    Input must be sorted by ``(cluster, slice)``. Each slice starts with its initial state rows,
    which have a null ``seq`` and are excluded from the output.
    """
    current_slice, state = None, _UniqueKeyState()
    for batch in batches:
        slice_keys = zip(*_columns_to_lists(batch, "cluster", "slice"), strict=True)
        rows = map(_Row, *_columns_to_lists(batch, *_Row._fields))
        value_lists = _columns_to_lists(batch, "seq", "old_id", "new_id", "holders")
        verdicts, payloads = [], []
        for slice_key, row, seq, old_id, new_id, row_count in zip(
            slice_keys, rows, *value_lists, strict=True
        ):
            if slice_key != current_slice:
                current_slice = slice_key
                state = _UniqueKeyState()
            if seq is None:
                state.open_with(new_id, row, row_count)
                continue
            verdict, payload = state.attempt(seq, old_id, new_id, row)
            verdicts.append(verdict)
            payloads.append(payload)
        statements = batch.filter(batch["seq"].is_valid())
        columns = dict(zip(batch.schema.names, statements.columns, strict=True))
        yield pa.record_batch(
            {**columns, "verdict": verdicts, "cargo": payloads}, batch.schema
        )


def _columns_to_lists(batch: pa.RecordBatch, *names: str) -> list[list]:
    """Convert columns to lists via pandas, which is several times faster than ``to_pylist``."""
    return [batch[name].to_pandas(integer_object_nulls=True).tolist() for name in names]
