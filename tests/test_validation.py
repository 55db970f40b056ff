"""Tests for schema conformance, individual constraint checks and end-to-end insert validation."""

from decimal import Decimal

from rollbook.operators import validate
from rollbook.operators.load import validated_load
from rollbook.operators.schema import apply_defaults, conform_schema
from rollbook.spec import INITIAL_VALUE, UNIQUE_KEY, TableSpec
from rollbook.tables import GROUPS, STUDENTS, VALUES
from tests.support import assert_rows, make_df, rows

NAMED_ROW_SCHEMA = "n bigint, id bigint, name string"


def test_conform_schema_orders_casts_and_fills_columns(spark):
    conformed_df = conform_schema(
        make_df(spark, "note string, val string", [("x", "1.5")]), VALUES
    )
    assert conformed_df.dtypes == list(VALUES.columns.items())
    assert_rows(conformed_df, [(None, Decimal("1.5"))])


def test_defaults_apply_only_to_omitted_columns(spark):
    defaults = {"c_val": 0}
    assert_rows(apply_defaults(make_df(spark, "id int", [(1,)]), defaults), [(1, 0)])
    assert_rows(
        apply_defaults(make_df(spark, "c_val int", [(None,)]), defaults), [(None,)]
    )
    mixed_df = make_df(
        spark, "c_val int, c_val_given boolean", [(None, True), (7, False), (7, True)]
    )
    assert_rows(
        apply_defaults(mixed_df, defaults), [(None, True), (0, False), (7, True)]
    )


def test_not_null_check_rejects_null_and_empty_string_but_allows_spaces(spark):
    df = make_df(spark, NAMED_ROW_SCHEMA, [(1, None, ""), (2, 0, " "), (3, 1, None)])
    violations_df = validate.check_not_null(df, ["id", "name"])
    assert_rows(
        rows(violations_df, "n", "column_name"), [(1, "id"), (1, "name"), (3, "name")]
    )


def test_max_length_is_measured_in_bytes(spark):
    df = make_df(
        spark, "name string", [("Александра1",), ("Александра",), ("x" * 20,), (None,)]
    )
    violations_df = validate.check_max_length(df, {"name": 20})
    assert_rows(rows(violations_df, "name", "rule"), [("Александра1", "max_length")])


def test_allowed_values_match_exactly(spark):
    df = make_df(
        spark, "action string", [("INSERT",), ("insert",), ("INSERT ",), (None,)]
    )
    violations_df = validate.check_allowed_values(df, "action", ["INSERT"])
    assert_rows(rows(violations_df, "action"), [("insert",), ("INSERT ",)])


def test_violation_includes_error_code_and_message(spark):
    df = make_df(spark, "c_val bigint", [(0,), (100,), (None,)])
    violations_df = validate.check_initial_value(
        df, "c_val", refusal=GROUPS.refusal(INITIAL_VALUE)
    )
    assert_rows(
        violations_df,
        [(100, "c_val", "initial_value", -20002, "c_val must be 0 upon insertion")],
    )


def test_primary_key_check_flags_all_duplicate_and_null_keys(spark):
    df = make_df(
        spark, "n int, id bigint", [(1, 0), (2, 0), (3, 5), (4, None), (5, None)]
    )
    assert_rows(
        rows(validate.check_primary_key(df, "id"), "n", "rule", "occurrences"),
        [(n, "duplicate_key", 2) for n in (1, 2)]
        + [(n, "null_key", None) for n in (4, 5)],
    )


def test_null_foreign_key_is_reported_as_orphan(spark):
    child_df = make_df(spark, "id int, owner int", [(1, 1), (2, 9), (3, None)])
    orphans_df = validate.check_foreign_key(
        child_df, make_df(spark, "id int", [(1,), (2,)]), "owner"
    )
    assert_rows(rows(orphans_df, "id"), [(2,), (3,)])


def test_unique_key_is_checked_against_existing_and_earlier_batch_rows(spark):
    batch_df = make_df(
        spark, "n int, id int", [(1, 1), (3, 2), (2, 2), (4, None), (5, None)]
    )
    existing_df = make_df(spark, "id int", [(1,)])
    conflicts_df = validate.check_unique_key(
        batch_df, existing_df, "id", "n", STUDENTS.refusal(UNIQUE_KEY)
    )
    assert_rows(
        rows(conflicts_df, "n", "message"),
        [(1, "Student ID must be unique 1"), (3, "Student ID must be unique 2")],
    )


def test_unique_name_check_allows_case_only_rename(spark):
    existing_df = make_df(spark, "id bigint, name string", [(1, "Ёж"), (2, "Oak")])
    batch_df = make_df(
        spark,
        NAMED_ROW_SCHEMA,
        [(1, 1, "ЁЖ"), (2, 2, "ёж"), (3, 2, "Elm"), (4, 1, "ELM")],
    )
    rename_conflicts_df = validate.check_unique_name(
        batch_df, existing_df, "name", "n", key="id"
    )
    assert_rows(
        rows(rename_conflicts_df, "n", "clash", "other_id"),
        [(2, "stored", 1), (4, "batch", 2)],
    )
    insert_conflicts_df = validate.check_unique_name(batch_df, existing_df, "name", "n")
    assert_rows(
        rows(insert_conflicts_df, "n", "clash"),
        [(1, "stored"), (2, "stored"), (4, "batch")],
    )


def test_row_rejected_on_one_unique_column_does_not_reserve_the_other(spark):
    # Each row shares its ID or name with the previous row, so every second row is accepted.
    batch = [(n, n // 2, f"g{(n + 1) // 2}") for n in range(200)]
    result = validated_load(
        make_df(spark, GROUPS.schema, []),
        make_df(spark, NAMED_ROW_SCHEMA, batch),
        GROUPS,
        "n",
    )
    assert_rows(rows(result.accepted, "n", "c_val"), [(n, 0) for n in range(0, 200, 2)])
    assert_rows(rows(result.rejected, "status"), [("duplicate_id",)] * 100)


def test_rejected_row_consumes_generated_id_but_does_not_reserve_explicit_id(spark):
    batch = [
        (1, None, "Ana", 404),
        (2, None, "Ben", 1),
        (3, 9, "Cy", 404),
        (4, 9, "Dee", 1),
    ]
    result = validated_load(
        make_df(spark, STUDENTS.schema, []),
        make_df(spark, f"{NAMED_ROW_SCHEMA}, group_id bigint", batch),
        STUDENTS,
        "n",
        start=5,
        parent=make_df(spark, "id bigint", [(1,)]),
    )
    assert_rows(rows(result.accepted, "id", "name"), [(6, "Ben"), (9, "Dee")])
    assert result.next_start == 7


def test_validated_load_supports_custom_table_spec(spark):
    spec = TableSpec(
        name="rooms",
        columns={"room_no": "bigint", "label": "string", "wing": "string"},
        key="room_no",
        defaults={"wing": "east"},
        unique_name="label",
    )
    existing_df = make_df(spark, spec.schema, [(1, "Lab", "west")])
    batch_df = make_df(
        spark,
        "line int, label string",
        [(1, "Gym"), (2, "LAB"), (3, "Aula"), (4, None)],
    )
    result = validated_load(existing_df, batch_df, spec, "line")
    assert_rows(
        rows(result.accepted, *spec.columns), [(3, "Aula", "east"), (4, None, "east")]
    )
    assert_rows(
        rows(result.rejected, "status"), [("duplicate_id",), ("duplicate_name",)]
    )
