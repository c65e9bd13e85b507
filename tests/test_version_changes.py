"""Changes between versions of published tables."""

from __future__ import annotations

from estrela import jobs
from estrela.plans import version_changes
from tests.builders import rows_of

COLUMNS = "a bigint, b string, n bigint, text string"


def test_changes_by_hand_and_their_application(spark):
    old = spark.createDataFrame([(1, "x", 1, None), (1, "y", 2, "t"), (2, "x", 3, "t"), (3, "z", None, None)], COLUMNS)
    new = spark.createDataFrame([(1, "x", 1, None), (1, "y", None, "u"), (2, "x", 3, None), (4, "w", 5, "v")], COLUMNS)
    changes = version_changes.table_changes(old, new, ["b", "a"])
    assert rows_of(changes.select("row_key", "change", "changed_columns")) == [
        ("w/4", "inserted", None),
        ("x/2", "changed", "text"),
        ("y/1", "changed", "n,text"),
        ("z/3", "deleted", None),
    ]
    assert rows_of(version_changes.apply_changes(old, changes, ["b", "a"])) == rows_of(new)
    assert version_changes.table_changes(new, new, ["b", "a"]).isEmpty()


def test_changes_lead_from_one_published_version_to_the_next(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    old, new = jobs._published(spark, tables_dir, jobs.REFRESH_CUTOFF), jobs._published(spark, tables_dir)
    for name, keys in jobs.PUBLISHED_KEYS.items():
        changes = version_changes.table_changes(old[name], new[name], keys)
        assert rows_of(version_changes.apply_changes(old[name], changes, keys)) == rows_of(new[name]), name
    assert jobs.published_version_changes(spark, tables_dir).columns == ["table_name", "row_key", "change", "changed_columns"]


def test_versions_are_matched_by_plain_keys(spark):
    schema = "a long, b string, n long"
    old = spark.createDataFrame([(1, None, 1), (2, "x", 2)], schema)
    new = spark.createDataFrame([(1, None, 5), (3, "x", 2)], schema)
    changes = version_changes.table_changes(old, new, ["a", "b"])
    found = {(row.row_key, row.change, row.changed_columns) for row in changes.collect()}
    assert found == {("1", "changed", "n"), ("2/x", "deleted", None), ("3/x", "inserted", None)}
    plan = changes._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("key#" in line for line in joins), plan
