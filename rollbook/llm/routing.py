"""Let every node send packed items to every other, without a message for each pair of nodes.

Node numbers are written in a base of at most ``fan_out``. In each hop, an item moves to the node
that has one more digit of its destination, so no node sends more than ``fan_out`` messages. The
digit that the item leaves behind takes the place of the one that it used up. When it arrives, the
number that it carries has therefore become that of its origin, and can address an answer.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import to_binary_array, changes, flatten_bytes

MESSAGE_SCHEMA = "node long, peers binary, tags binary, values binary"


class RoutedItems(NamedTuple):
    """Unsigned 32-bit numbers: the node that each item goes to or came from, and its content."""

    peers: np.ndarray
    tags: np.ndarray
    values: np.ndarray


def unpack_messages(messages: pa.Table) -> RoutedItems:
    """The items of all messages, end to end."""
    return RoutedItems(
        *(flatten_bytes(messages[name])[0].view("<u4") for name in RoutedItems._fields)
    )


class ButterflyRouter:
    """The routes between ``nodes`` nodes, which are numbered from 0."""

    def __init__(self, nodes: int, fan_out: int) -> None:
        if not 2 <= fan_out < 1 << 16:
            raise ValueError("fan_out must be from 2 to 65535.")
        self.hops = next(hops for hops in count(1) if fan_out**hops >= nodes)
        self.base = next(base for base in count(1) if base**self.hops >= nodes)

    def send(self, node: int, items: RoutedItems, hop: int = 0) -> pa.Table:
        """The messages with which the items leave ``node``. This runs inside a task."""
        weight = self.base**hop
        digits = (items.peers // weight % self.base).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        move = (digits[order].astype(np.int64) - node // weight % self.base) * weight
        bounds = np.append(np.flatnonzero(changes(move)), len(move))
        moved = RoutedItems(
            items.peers[order] - move, items.tags[order], items.values[order]
        )
        packed = [to_binary_array(column.astype("<u4"), bounds) for column in moved]
        return pa.table(
            [node + move[bounds[:-1]], *packed], ["node", *RoutedItems._fields]
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Pass on what the nodes have sent, until each ``node`` is the items' destination."""
        for hop in range(1, self.hops):
            messages = self._relay(messages, hop)
        return messages

    def _relay(self, messages: DataFrame, hop: int) -> DataFrame:
        def forward(received: pa.Table) -> pa.Table:
            return self.send(
                received["node"][0].as_py(), unpack_messages(received), hop
            )

        return messages.groupBy("node").applyInArrow(forward, MESSAGE_SCHEMA)
