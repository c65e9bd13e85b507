"""Keep each city's day-over-day change in deaths up to date from a stream of reports.

A report changes its own day, and also the change of the city's next reported day.  So every
city keeps its current reports as state: at most one entry for each day of the calendar.
A late or revised report finds its neighbours there, and only the days whose
figures it touches are written again.  The table is each day's row from its latest batch.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from estrela.sources.tables import COVID_CASES
from estrela.streaming.sinks import read_batches, stream_source, write_batch

CHANGE_SCHEMA = "city_ibge_code bigint, date date, new_deaths bigint, change bigint"
_DAYS = "city_ibge_code bigint, day int, new_deaths bigint, change bigint"
#: Days since 1970 in order, and of each day's current report: load time, row id and deaths.
_STATE = "days array<int>, loaded array<bigint>, row_ids array<bigint>, deaths array<bigint>"


def _winners(frames: Iterable[pd.DataFrame]) -> dict[int, tuple[int, int, int | None]]:
    """The report of each day that was loaded last, as (load time, row id, deaths)."""
    found: dict[int, tuple[int, int, int | None]] = {}
    for frame in frames:
        last = frame.sort_values(["day", "loaded_at", "row_id"]).drop_duplicates("day", keep="last")
        loaded = last["loaded_at"].astype("datetime64[us]").astype("int64")
        for day, time, row_id, deaths, missing in zip(
            last["day"].tolist(), loaded.tolist(), last["row_id"].tolist(), last["deaths"].tolist(), last["missing"].tolist()
        ):
            if day not in found or (time, row_id) > found[day][:2]:
                found[day] = (time, row_id, None if missing else deaths)
    return found


def _update_city(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new reports of one city and return the days whose figures they touch."""
    current: dict[int, tuple[int, int, int | None]] = {}
    if state.exists:
        days, *reports = state.get
        current = dict(zip(days, zip(*reports)))
    order = sorted(current)
    newer = {day: r for day, r in _winners(frames).items() if day not in current or r[:2] > current[day][:2]}
    if not newer:
        return
    for day in newer.keys() - current.keys():
        insort(order, day)
    current.update(newer)
    state.update((order, *(list(column) for column in zip(*(current[day] for day in order)))))

    touched = set()
    for day in newer:
        at = bisect_left(order, day)
        touched.update(order[at : at + 2])
    rows = []
    for day in sorted(touched):
        at, deaths = bisect_left(order, day), current[day][2]
        before = current[order[at - 1]][2] if at else None
        rows.append((key[0], day, deaths, deaths if deaths is None or before is None else deaths - before))
    yield pd.DataFrame(rows, columns=["city_ibge_code", "day", "new_deaths", "change"]).astype(
        {"new_deaths": "Int64", "change": "Int64"}
    )


def start(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the changes of reports from ``source_path`` at ``output_dir``.

    Reports without a city code are left out.
    """
    reports = stream_source(spark, source_path, COVID_CASES, max_files_per_trigger)
    changes = (
        reports.where("city_ibge_code IS NOT NULL AND date IS NOT NULL")
        .select(
            "city_ibge_code",
            F.unix_date("date").alias("day"),
            "loaded_at",
            "row_id",
            # Numbers and their absence travel apart, since pandas would turn both into floats.
            F.coalesce("new_deaths", F.lit(0)).alias("deaths"),
            F.col("new_deaths").isNull().alias("missing"),
        )
        .groupBy("city_ibge_code")
        .applyInPandasWithState(_update_city, _DAYS, _STATE, "update", GroupStateTimeout.NoTimeout)
        .select("city_ibge_code", F.date_from_unix_date("day").alias("date"), "new_deaths", "change")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Deaths and their change from the city's previous reported day, per city and day."""
    latest = F.max_by(F.struct("new_deaths", "change"), "batch").alias("row")
    return (
        read_batches(spark, output_dir, CHANGE_SCHEMA)
        .groupBy("city_ibge_code", "date")
        .agg(latest)
        .select("city_ibge_code", "date", "row.*")
    )
