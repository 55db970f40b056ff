"""Statements chained by id or name dependencies must resolve correctly in few passes."""

import random

import pytest
from pyspark.sql.functions import lit

from rollbook.operators import contention
from rollbook.operators.queues import reject_blocked_chains
from rollbook.plans.groups import apply_group_requests
from rollbook.session import TASK_ROWS_KEY
from tests import serial
from tests.datasets import group_request, read_tables
from tests.support import assert_rows, make_df, rows, session_with

SLICE, SLICES = 200, 32

# Row 0 is never modified, so the first statement in either chain is rejected.
QUEUES = {
    "ids shift down": lambda key: ("UPDATE", key, f"n{key}", key - 1),
    "names are handed on": lambda key: ("UPDATE", key, f"N{key - 1}"),
}


@pytest.fixture
def passes_for(spark, make_source, monkeypatch):
    """Return a helper that checks group requests against serial execution and counts passes."""
    calls, original_decide = [], contention._decide
    monkeypatch.setattr(
        contention, "_decide", lambda *args: calls.append(1) or original_decide(*args)
    )

    def count_passes(requests):
        source = make_source(
            study_groups=[(key, f"n{key}", key) for key in range(SLICES * SLICE)],
            group_requests=[
                group_request(n, *request) for n, request in enumerate(requests)
            ],
        )
        groups_df = apply_group_requests(
            session_with(spark, {TASK_ROWS_KEY: SLICE - 1}), source
        )
        assert_rows(groups_df, serial.apply_group_requests(read_tables(source)))
        # Exclude the call that handles clusters small enough for a single task.
        return len(calls) - 1

    return count_passes


@pytest.mark.parametrize("queue", QUEUES)
def test_blocked_chain_takes_two_passes_regardless_of_length(passes_for, queue):
    assert passes_for(map(QUEUES[queue], range(1, SLICES * SLICE))) == 2


RETRIES = {
    "at once": lambda requests: [request for request in requests for _ in range(3)],
    "as a whole": lambda requests: requests * 3,
}


@pytest.mark.parametrize(("queue", "retries"), [*zip(QUEUES, RETRIES, strict=True)])
def test_blocked_chain_is_detected_despite_retries_with_new_request_numbers(
    passes_for, queue, retries
):
    assert passes_for(RETRIES[retries]([*map(QUEUES[queue], range(1, 4 * SLICE))])) == 2


def test_chained_updates_apply_until_blocked_by_insert(passes_for):
    requests = [("DELETE", 0), *map(QUEUES["ids shift down"], range(1, 8 * SLICE))]
    requests.insert(501, ("INSERT", 500, "Newcomer"))
    assert passes_for(requests) == 2


def try_apply_statement(table, old_id, new_id, label):
    """Try to apply one statement to an id-to-label dict and return whether it succeeded."""
    other_rows = {key: row_label for key, row_label in table.items() if key != old_id}
    if (
        old_id not in (None, *table)
        or new_id in other_rows
        or label in other_rows.values()
    ):
        return False
    table.pop(old_id, None)
    table.update({} if new_id is None else {new_id: label})
    return True


@pytest.mark.parametrize("retries", [0, 24])
def test_reject_blocked_chains_has_no_false_positives(spark, retries):
    rng = random.Random(4)
    statements = []
    balances = []
    failed_seqs = set()
    for cluster in range(400):
        ids, labels = range(10 * cluster, 10 * cluster + 7), [
            f"{cluster}{x}" for x in "abcdefg"
        ]
        table = {key: rng.choice(labels) for key in rng.sample(ids, 5)}
        balances += [(key, label, None) for key, label in table.items()]
        requests = []
        for _ in range(12):
            old_id, new_id, label = rng.choice(ids), rng.choice(ids), rng.choice(labels)
            candidates = [
                (old_id, new_id, label),
                (old_id, old_id, label),
                (None, new_id, label),
                (old_id, None, None),
            ]
            requests.append(rng.choice(candidates))
        for _ in range(retries):
            original_index = rng.randrange(len(requests))
            requests.insert(
                original_index + rng.randint(1, 4), requests[original_index]
            )
        for request in requests:
            statements.append((cluster, 1, len(statements), *request))
            if not try_apply_statement(table, *request):
                failed_seqs.add(statements[-1][2:3])

    schema = "cluster long, slice int, seq long, old_id long, new_id long, label string"
    statements_df = make_df(spark, schema, statements)
    balances_df = make_df(spark, "new_id long, label string, expires long", balances)
    predicted_df = reject_blocked_chains(
        statements_df, balances_df, statements_df.withColumn("verdict", lit("applied"))
    )
    rejected_seqs = set(rows(predicted_df.filter("verdict = 'refused'"), "seq"))
    assert rejected_seqs <= failed_seqs and len(rejected_seqs) > len(failed_seqs) / 3
