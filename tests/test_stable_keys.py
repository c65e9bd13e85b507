"""Ids of dimension labels over several loads, on small made-up documents."""

from __future__ import annotations

import datetime as dt

from estrela.plans import stable_keys
from tests.builders import make_fines, rows_of


def load(spark, month, *labels):
    rows = [
        (f"{month}-{i}", "janeiro", "2021", "AA", label, "s", "1", "P", "R", dt.datetime(2021, month, 3 + i))
        for i, label in enumerate(labels)
    ]
    return make_fines(spark, rows)


def offences(spark, state):
    found = stable_keys.read_members(spark, state).where("dimension = 'dim_descricao_multas'")
    return {r["label"]: (r["id"], r["valid_from"].month, r["last_exported_at"].month) for r in found.collect()}


def test_ids_survive_later_repeated_and_late_loads(spark, tmp_path):
    state = str(tmp_path)
    stable_keys.add_load(spark, state, load(spark, 3, "m", "b", None, "b"))
    assert offences(spark, state) == {"b": (1, 3, 3), "m": (2, 3, 3)}
    newer = load(spark, 5, "a", "é", "m", "Z")
    stable_keys.add_load(spark, state, newer)
    expected = {"b": (1, 3, 3), "m": (2, 3, 5), "Z": (3, 5, 5), "a": (4, 5, 5), "é": (5, 5, 5)}
    assert offences(spark, state) == expected
    stable_keys.add_load(spark, state, newer)
    assert offences(spark, state) == expected
    stable_keys.add_load(spark, state, load(spark, 1, "A", "b"))
    assert offences(spark, state) == {**expected, "A": (6, 1, 1)}


def test_months_may_come_together(spark, tmp_path):
    months = [load(spark, 1, "m"), load(spark, 2, "c", "b"), load(spark, 3, "a", "m", None)]
    one, all_at_once = str(tmp_path / "one"), str(tmp_path / "all")
    for month in months:
        stable_keys.add_load(spark, one, month)
    stable_keys.add_load(spark, all_at_once, months[0].union(months[1]).union(months[2]))
    assert rows_of(stable_keys.read_members(spark, one)) == rows_of(stable_keys.read_members(spark, all_at_once))
