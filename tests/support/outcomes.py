"""Assertions that compare a change job's outcomes and published tables to the reference model."""

from tallybank.schema import TABLES
from tallybank.session import map_concurrently
from tests.support.banks import to_multiset, read_rows
from tests.support.one_by_one import INSERT_TABLE_BY_KIND


def assert_same_outcomes(result_df, expected):
    """Assert that ``result_df`` has one row per expected outcome, equal on all of its columns."""
    columns = result_df.columns
    actual_rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["seq"])
    expected_rows = sorted(
        ({name: row[name] for name in columns} for row in expected),
        key=lambda row: row["seq"],
    )
    assert len(actual_rows) == len(expected_rows)
    assert [
        pair for pair in zip(actual_rows, expected_rows) if pair[0] != pair[1]
    ] == []


def assert_same_tables(snapshot, model, input_dir):
    """Assert that all published tables match the model.

    New IDs must be strictly increasing and greater than all existing IDs in their table.
    """
    accepted_rows = (
        snapshot.outcomes().where("accepted").select("seq", "kind", "new_id").collect()
    )
    for kind, name in INSERT_TABLE_BY_KIND.items():
        new_ids = [row.new_id for row in sorted(accepted_rows) if row.kind == kind]
        assert new_ids == sorted(set(new_ids))
        if new_ids:
            assert all(
                row[TABLES[name].key] < new_ids[0] for row in read_rows(input_dir, name)
            )

    id_by_placeholder = {("new", row.seq): row.new_id for row in accepted_rows}
    published = map_concurrently(
        snapshot.spark, lambda name: snapshot.read(name).toArrow(), TABLES
    )
    for name, table in TABLES.items():
        rows = model.tables[name].items()
        expected = to_multiset(
            row | {table.key: id_by_placeholder.get(row_id, row_id)}
            for row_id, row in rows
        )
        actual = to_multiset(published[name].to_pylist())
        assert (name, actual - expected, expected - actual) == (name, {}, {})
