"""Jobs that keep tables up to date with the feeds. Each takes ``folder``, where its
table lasts and a later session goes on with it (default: a new one in the shared folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrosense.jobs.harvest import FEEDS, table_stream
from metrosense.operators.store import load_run
from metrosense.plans import live
from metrosense.schemas import TRAFFIC_PAYLOADS
from metrosense.session import new_run_dir
from metrosense.sources.tables import read_table
from metrosense.streaming.harvest import start_batches


def current_traffic_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest known state of every freeway segment, for a live traffic map. The
    collections are read as a stream, and the states can be read after every micro-batch."""
    folder = folder or new_run_dir(spark, "current-traffic")
    table = live.traffic_states(spark, f"{folder}/states")
    stream = table_stream(spark, base_dir, "traffic_payloads", TRAFFIC_PAYLOADS, max_files_per_trigger)
    start_batches(stream, lambda batch, number: live.update_traffic_states(table, batch, str(number), f"{folder}/rejects"),
                  f"{folder}/checkpoint").awaitTermination()
    return table.current().select(*live.STATE_COLUMNS)


def weather_store_merge(spark: SparkSession, base_dir: str, folder: str | None = None, run: str = "1") -> DataFrame:
    """The weather store with late corrections: the latest fetched version of an
    observation replaces the stored one. ``run`` names this merge."""
    folder = folder or new_run_dir(spark, "weather-merge")
    table = live.corrected_weather(spark, f"{folder}/store")
    payloads, lines, docs = (read_table(spark, base_dir, t) for t in ("weather_payloads", "station_lines", "weather_docs"))
    live.merge_weather(table, payloads, lines, docs, run, f"{folder}/rejects")
    return live.weather_with_changes(table)


def station_hour_totals(spark: SparkSession, base_dir: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly totals per weather station and air site, kept up to date as payloads
    land, so that the summary of any period needs no scan of the stores."""
    folder = folder or new_run_dir(spark, "hour-totals")
    table = live.hour_totals(spark, f"{folder}/totals")
    for name, totals_of in (("weather", live.weather_totals), ("air", live.air_totals)):
        feed = FEEDS[name]
        store, plan = feed.open_store(spark, base_dir, f"{folder}/{name}"), feed.plan_for(spark, base_dir)
        live.add_totals(table, totals_of(store.base), f"{name} stored before")

        def load(batch: DataFrame, number: int) -> None:
            load_run(batch, plan, store, feed.date_of, f"{folder}/{name}/rejects", str(number))
            live.add_totals(table, totals_of(store.appended(str(number))), f"{name} {number}")

        stream = table_stream(spark, base_dir, feed.payloads, feed.payload_schema, max_files_per_trigger)
        start_batches(stream, load, f"{folder}/{name}/checkpoint").awaitTermination()
    return table.current()
