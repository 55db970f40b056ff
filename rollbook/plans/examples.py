"""Example calls to the jobs that require a timestamp or a list of statements.

Each is designed for the sample registry, leaves its source unchanged and writes to a new scratch
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import changelog, conditional, undo
from rollbook.plans.moments import (
    LATER_RESTORE_POINT,
    MASS_DELETE_AT,
    MASS_UPDATE_AT,
    RESTORE_POINT,
)
from rollbook.sources.catalog import Source

_MARK_SHORT_NAMES = {
    "table": "students",
    "where": "octet_length(name) <= 12",
    "set": {"name": "name || ' Updated'"},
}

# The first statement fails if it matches an orphan, so it is retried after orphans are reassigned.
CLEANUP_STATEMENTS = (
    _MARK_SHORT_NAMES,
    {
        "table": "students",
        "where": "NOT EXISTS (SELECT 1 FROM study_groups g WHERE g.id = group_id AND c_val >= 3)",
        "set": {"group_id": "SELECT min(id) FROM study_groups"},
    },
    _MARK_SHORT_NAMES,
    {
        "table": "study_groups",
        "where": "endswith(name, ' ')",
        "set": {"name": "rtrim(name)"},
    },
    {"table": "study_groups", "where": "c_val = 0", "set": {"name": "'#' || id"}},
)

PURGE_STATEMENTS = (
    {
        "table": "students",
        "where": "NOT EXISTS (SELECT 1 FROM student_roster r WHERE r.id = students.id)",
    },
    {"table": "study_groups", "where": "c_val <= 0"},
)


def trim_after_restore(spark: SparkSession, source: Source) -> DataFrame:
    """Trim the log as if a restore had been run on 9 March 2025."""
    return changelog.trim_log(spark, source, call_time=LATER_RESTORE_POINT)


def compact_old_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compact the log up to the restore point of 8 February 2025."""
    return changelog.compact_log(spark, source, cutoff=RESTORE_POINT)


def reinstate_february_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Restore the students removed by the bulk DELETE of 8 February 2025."""
    return undo.reinstate_mass_deleted(spark, source, moment=MASS_DELETE_AT)


def revert_december_update(spark: SparkSession, source: Source) -> DataFrame:
    """Revert the bulk UPDATE of 2 December 2024."""
    return undo.revert_mass_update(spark, source, moment=MASS_UPDATE_AT)


def tidy_names_and_small_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Suffix short names, reassign students from small or missing groups, and rename groups."""
    return conditional.update_registry_where(
        spark, source, statements=CLEANUP_STATEMENTS
    )


def purge_unlisted_students(spark: SparkSession, source: Source) -> DataFrame:
    """Delete students missing from the roster, then groups whose counter is zero or negative."""
    return conditional.delete_registry_where(spark, source, statements=PURGE_STATEMENTS)
