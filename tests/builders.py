"""Builders for small raw tables with the declared source schemas."""

from __future__ import annotations

import datetime as dt

from estrela.sources import tables


def municipality(city_id, name, state_id=None, sigla=None, state_name=None, micro_id=None, meso_id=None):
    """A nested municipality record; without ``state_id`` its micro-region is NULL."""
    if state_id is None:
        return (city_id, name, None)
    uf = (state_id, sigla, state_name, (1, "RG", "Região"))
    meso = (meso_id or state_id * 100 + 1, f"Meso {state_id}", uf)
    micro = (micro_id or state_id * 1000 + 1, f"Micro {state_id}", meso)
    return (city_id, name, micro)


def make_municipalities(spark, rows):
    return spark.createDataFrame(rows, tables.MUNICIPALITIES)


def make_covid(spark, rows):
    """Rows of (row_id, date, city text or bytes, code, state, confirmed, deaths[, population, loaded_at])."""
    out = []
    for r in rows:
        row_id, date, city, code, state, confirmed, deaths = r[:7]
        population = r[7] if len(r) > 7 else None
        loaded = r[8] if len(r) > 8 else dt.datetime.combine(date, dt.time()) + dt.timedelta(days=1, seconds=row_id)
        raw = city.encode("utf-8") if isinstance(city, str) else city
        out.append((row_id, date, bytearray(raw) if raw is not None else None, code, state, confirmed, deaths, population, loaded))
    return spark.createDataFrame(out, tables.COVID_CASES)


def make_fines(spark, rows):
    """Rows of (_id, mes, ano, uf, offence, scope, quantity[, posto, rodovia, exported_at])."""
    out = []
    first_seen: dict[str, int] = {}
    for r in rows:
        _id, mes, ano, uf, offence, scope, qty = r[:7]
        posto = r[7] if len(r) > 7 else "P1"
        rodovia = r[8] if len(r) > 8 else "R1"
        # Copies of a document share its export time, as repeated exports do.
        order = first_seen.setdefault(_id, len(first_seen))
        exported = r[9] if len(r) > 9 else dt.datetime(2023, 1, 1) + dt.timedelta(minutes=order)
        out.append((_id, mes, ano, uf, offence, scope, qty, posto, rodovia, exported))
    return spark.createDataFrame(out, tables.FINE_DOCUMENTS)


def rows_of(df, order_by=None):
    """Collected rows as tuples, sorted for order-free comparison."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=repr) if order_by is None else rows
