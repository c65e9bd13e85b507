"""Every query against its DuckDB reference SQL over whole generated table sets.

Rows are compared as multisets of Python values (floats to 9 decimals).  The
``odd`` set carries NULLs, repeated rows and repeated keys.  Approximate
queries are checked against the exact answer within their stated tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from estrela import jobs
from estrela.plans import reference_sql

SETS = ["sf0.01", "odd"]
RAW_TABLES = ["municipalities", "covid_cases", "fine_documents"]


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def multiset(rows):
    return sorted((tuple(canonical(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module")
def duck_for(data_root):
    connections = {}

    def get(name):
        if name not in connections:
            con = duckdb.connect()
            for table in RAW_TABLES:
                path = data_root / name / f"{table}.parquet"
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
            connections[name] = con
        return connections[name]

    yield get
    for con in connections.values():
        con.close()


@pytest.mark.slow
@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("query", sorted(reference_sql.all_queries()))
def test_query_matches_reference_sql(spark, data_root, duck_for, query, data_set):
    result = getattr(jobs, query)(spark, str(data_root / data_set))
    con = duck_for(data_set)
    reference = con.execute(reference_sql.load(query))
    ref_columns = [d[0] for d in reference.description]
    assert result.columns == ref_columns
    assert multiset(result.collect()) == multiset(reference.fetchall())


@pytest.mark.slow
@pytest.mark.parametrize("data_set", SETS)
def test_distinct_cities_within_tolerance(spark, data_root, duck_for, data_set):
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in duck_for(data_set).execute(reference_sql.load("covid_distinct_cities_exact")).fetchall()
    }
    approx = {(r[0], r[1], r[2]): r[3] for r in jobs.covid_distinct_cities_approx(spark, str(data_root / data_set)).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(approx[key] - n) <= allowed, key


@pytest.mark.slow
@pytest.mark.parametrize("data_set", SETS)
def test_distinct_cities_of_periods_within_tolerance(spark, data_root, duck_for, data_set):
    reference = reference_sql.load("covid_distinct_cities_any_period_exact")
    exact = {r[:3]: r[3] for r in duck_for(data_set).execute(reference).fetchall()}
    found = jobs.covid_distinct_cities_any_period(spark, str(data_root / data_set)).collect()
    assert len(found) == len(exact)
    for state, first, last, approx in found:
        n = exact[state, first, last]
        assert abs(approx - n) <= (1 if n < 20 else 0.05 * n), (state, first, last)


@pytest.mark.slow
@pytest.mark.parametrize("data_set", SETS)
def test_daily_deaths_quantiles_within_rank_tolerance(spark, data_root, duck_for, data_set):
    con = duck_for(data_set)
    current = reference_sql.load("covid_current_reports")
    values = {}
    for state, deaths in con.execute(
        f"SELECT state, new_deaths FROM ({current}) WHERE new_deaths IS NOT NULL AND state IS NOT NULL"
    ).fetchall():
        values.setdefault(state, []).append(deaths)
    got = {r["state"]: r for r in jobs.covid_daily_deaths_quantiles_approx(spark, str(data_root / data_set)).collect()}
    assert got.keys() == values.keys()
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state]["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = vals[max(0, target - 1 - slack)], vals[min(n - 1, target - 1 + slack)]
            assert lo <= got[state][col] <= hi, (state, col)


@pytest.mark.slow
@pytest.mark.parametrize("data_set", SETS)
def test_heavy_stations_report_every_heavy_and_no_light_station(spark, data_root, duck_for, data_set):
    con = duck_for(data_set)
    valid = reference_sql.load("fines_clean").replace(
        "SELECT _id, mes, ano, uf, descricao_infracao, escopo_autuacao, quantidade FROM fines_valid",
        "SELECT posto, sum(quantidade) AS q FROM fines_valid WHERE posto IS NOT NULL GROUP BY posto",
    )
    exact = {p: int(q) for p, q in con.execute(valid).fetchall()}
    total = sum(exact.values())
    got = {r["posto"]: r["quantity_approx"] for r in jobs.fines_heavy_stations_approx(spark, str(data_root / data_set)).collect()}
    for posto, q in exact.items():
        share = q / total
        if share >= 0.01:
            assert posto in got
        if share < 0.009:
            assert posto not in got
    for posto, q in got.items():
        assert abs(q - exact[posto]) <= 0.001 * total
