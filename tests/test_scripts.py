"""Tests that SQL scripts import the expected rows regardless of file split boundaries."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.plans.scripts import export_registry_script, import_insert_script
from rollbook.sources import runs, scripts
from rollbook.sources.catalog import Catalog
from rollbook.sources.script_splits import cut
from rollbook.steps.bookkeeping import union_keyed_tables
from rollbook.tables import GROUPS, STUDENTS, VALUES
from tests.support import (
    Stopped,
    assert_rows,
    explain_plan,
    rows,
    session_with,
    stop_at_commit,
)

# Synthetic names that resemble SQL syntax.
NAMES = [
    "",
    " ",
    "'",
    "''",
    "NULL",
    "a;b",
    "-- c",
    "/* d",
    "*/",
    "\\",
    "\\'",
    "e\r\nf\r",
    "Ё, (み)",
]
NAMES += [
    "');\nINSERT INTO MyTable (id, val) VALUES (666, 6);\n--",
    "long\n;" * 400,
    "'" * 9_000,
]


def session_with_split_size(spark, split_bytes):
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 5,
    }
    return session_with(spark, conf)


def split_statements_by_char(text):
    statements, start, end_token, pos = [], 0, None, 0
    while pos < len(text):
        if end_token:
            step = len(end_token) if text.startswith(end_token, pos) else 0
            end_token, pos = None if step else end_token, pos + (step or 1)
            continue
        token = next(
            (marker for marker in ("'", "--", "/*") if text.startswith(marker, pos)),
            text[pos],
        )
        end_token, pos = {"'": "'", "--": "\n", "/*": "*/"}.get(token), pos + len(token)
        if token == ";":
            statements = [*statements, text[start:pos]]
            start = pos
    return [*statements, text[start:]]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text("a;'-/*", max_size=8), max_size=8))
def test_line_based_splitting_matches_character_based_splitting(lines):
    state, statements = 0, [""]
    for line in lines:
        fragments, state = cut(f"{line}\n".encode(), state)
        statements[-1:] = [
            statements[-1] + fragments[0].decode(),
            *map(bytes.decode, fragments[1:]),
        ]
    assert statements == split_statements_by_char(
        "".join(f"{line}\n" for line in lines)
    )


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_export_import_round_trip(spark, make_source, tmp_path, split_bytes):
    source = make_source(
        students=[(key, name, 2**63 - 1 - key) for key, name in enumerate(NAMES)],
        study_groups=[
            (-(2**63) + key, name, key - 1) for key, name in enumerate(NAMES)
        ],
        mytable=[
            (1, None),
            (2, Decimal("-0.5")),
            (3, Decimal("9999999999999999.99")),
            (4, 100),
        ],
    )
    export_registry_script(spark, source, f"{tmp_path}/dump")
    script_dir = Catalog(spark, f"{tmp_path}/dump").folder("script")
    loaded_df = import_insert_script(
        session_with_split_size(spark, split_bytes), script_dir, f"{tmp_path}/loaded"
    )
    assert rows(loaded_df) == rows(union_keyed_tables(Catalog(spark, source)))
    assert Catalog(spark, f"{tmp_path}/loaded").report("quarantine").isEmpty()


HAND_WRITTEN_SCRIPT = """\ufeff-- Seed data; it's made up.\r
insert into GROUPS (Name, ID) values ('Oak', 1);;  INSERT INTO groups VALUES (2, 'Elm', 3.0);

/* INSERT INTO groups (id, name) VALUES (3, 'Ash');
   isn't wanted */
INSERT INTO students (name, -- who's this?
    group_id) VALUES ('Ana' /* ; */, '2');
INSERT INTO study_groups (c_val, id) VALUES (null, +4);
INSERT INTO MYTABLE(val,id)VALUES(.500,1)"""

# Intentionally invalid statements, mapped to their expected quarantine status.
REFUSED_STATEMENTS = {
    b"SELECT * FROM groups;": "not_an_insert",
    b"INSERT INTO rooms (id) VALUES (1);": "unknown_table",
    b"INSERT INTO mytable (id) VALUES (1), (2);": "malformed",
    b"INSERT INTO mytable (id) VALUES (1 + 1);": "malformed",
    b"INSERT INTO mytable (id, id) VALUES (1, 2);": "bad_columns",
    b"INSERT INTO mytable (id, size) VALUES (1, 2);": "bad_columns",
    b"INSERT INTO mytable VALUES (1);": "bad_columns",
    b"INSERT INTO mytable VALUES (1, 0.125);": "bad_value",
    b"INSERT INTO mytable VALUES (1.5, 1);": "bad_value",
    b"INSERT INTO mytable VALUES (9223372036854775808, 1);": "bad_value",
    b"INSERT INTO mytable VALUES (1, 'many');": "bad_value",
    b"INSERT INTO groups VALUES (1, '\xff', 0);": "bad_encoding",
    b"INSERT INTO groups VALUES (1, 'never closed, 0);": "malformed",
}


def test_hand_written_scripts_load_exactly_once_after_failure(
    spark, tmp_path, target, monkeypatch
):
    (tmp_path / "scripts/more").mkdir(parents=True)
    (tmp_path / "scripts/seed.sql").write_text(HAND_WRITTEN_SCRIPT)
    (tmp_path / "scripts/more/bad.sql").write_bytes(b"\n".join(REFUSED_STATEMENTS))
    stop_at_commit(monkeypatch, target)
    with pytest.raises(Stopped):
        import_insert_script(spark, f"{tmp_path}/scripts", target)
    for _ in range(2):
        import_insert_script(spark, f"{tmp_path}/scripts", target)

    version = Catalog(spark, target)
    assert_rows(version.read(GROUPS), [(1, "Oak", 0), (2, "Elm", 3), (4, None, None)])
    assert_rows(version.read(STUDENTS), [(None, "Ana", 2)])
    assert_rows(version.read(VALUES), [(1, Decimal("0.5"))])
    rejected = [
        (text.decode(errors="replace"), status)
        for text, status in REFUSED_STATEMENTS.items()
    ]
    assert_rows(rows(version.report("quarantine"), "statement", "status"), rejected)


def test_table_and_quarantine_writes_do_not_repeat_casts(
    spark, tmp_path, target, monkeypatch
):
    (tmp_path / "scripts").mkdir()
    (tmp_path / "scripts/seed.sql").write_text(HAND_WRITTEN_SCRIPT)
    written_dfs, original_write = [], runs.write_table

    def record_write(df, *args, **kwargs):
        written_dfs.append(df)
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(runs, "write_table", record_write)
    import_insert_script(spark, f"{tmp_path}/scripts", target)
    assert len(written_dfs) == 4
    for plan in (explain_plan(df, "simple") for df in written_dfs):
        assert plan.count("FileScan") == 1 and "try_cast" not in plan


# Synthetic script that intentionally includes duplicate, null and invalid rows.
EDGE_CASE_SCRIPT = """INSERT INTO students VALUES (1, '', NULL); INSERT INTO mytable VALUES (NULL, NULL);
INSERT INTO students VALUES (1, '', NULL); /* a */ -- b's
 /**/ ; INSERT INTO groups VALUES (1, NULL, 0.5); INSERT INTO groups VALUES (1, NULL, 0.5);
/* c */ ''; INSERT INTO groups (id) VALUES (1); /* never closed;"""


def test_import_handles_duplicates_nulls_and_empty_statements(spark, tmp_path, target):
    (tmp_path / "scripts").mkdir()
    for name, text in {
        "odd": EDGE_CASE_SCRIPT,
        "empty": "",
        "comments": "-- d;\n" * 20_000,
    }.items():
        (tmp_path / f"scripts/{name}.sql").write_text(text)
    import_insert_script(spark, f"{tmp_path}/scripts", target)

    version = Catalog(spark, target)
    assert_rows(version.read(STUDENTS), [(1, "", None)] * 2)
    assert_rows(version.read(GROUPS), [(1, None, 0)])
    assert_rows(version.read(VALUES), [(None, None)])
    rejected = [("INSERT INTO groups VALUES (1, NULL, 0.5);", "bad_value")] * 2
    rejected += [
        ("/* c */ '';", "not_an_insert"),
        ("/* never closed;", "not_an_insert"),
    ]
    quarantine_df = version.report("quarantine")
    assert_rows(rows(quarantine_df, "statement", "status"), rejected)
    assert all(file.endswith("/odd.sql") for (file,) in rows(quarantine_df, "file"))


def test_unterminated_string_is_not_collected_into_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scripts, "MAX_STATEMENT_BYTES", 500)
    (tmp_path / "runaway.sql").write_text("COMMIT;'" + "COMMIT;\n" * 500)
    statements = scripts.read_statements(
        session_with_split_size(spark, 200), [str(tmp_path)]
    ).collect()
    assert [row.text for row in statements if not row.too_long] == [b"COMMIT;"]
    assert sum(len(row.text) for row in statements) == 8 * 501
    assert max(len(row.text) for row in statements) < 250
