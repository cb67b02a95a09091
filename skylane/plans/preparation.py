"""The preparation job: clean raw flights and attach their origin airports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skylane.operators import cleaning, joins, quality
from skylane.sources.store import TableStore

PREPARED_TABLE = "prepared_flights"
NULL_PROFILE_TABLE = "flight_null_profile"


def prepare_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Deduplicate, apply calendar bounds, fill missing arrival delay, join origins.

    The order matters: repeats are removed before the fill, so two rows that
    differ only by a NULL against a 0 arrival delay both survive and then look
    alike. Delays that arrive as text or doubles are first converted to int
    (truncating), so the fill and the means work on whole minutes.
    """
    typed = flights
    if dict(flights.dtypes).get("arr_delay") != "int" or dict(flights.dtypes).get("dep_delay") != "int":
        typed = cleaning.cast_delays(flights)
    return (
        typed.transform(cleaning.drop_duplicates)
        .transform(cleaning.filter_calendar_bounds)
        .transform(cleaning.fill_missing_delay, ["arr_delay"], 0)
        .transform(joins.join_airports, airports, "origin")
    )


def run_preparation(flights: DataFrame, airports: DataFrame, store: TableStore) -> DataFrame:
    """Profile the raw flights, then write the cleaned table, replacing any earlier one.

    Both tables go to new versions committed only when fully written, so a rerun
    after a stop leaves the same table. Returns the stored prepared table, read
    back so that later steps start from the written files, not the lineage.
    """
    store.replace(quality.column_profile(flights), NULL_PROFILE_TABLE)
    store.replace(prepare_flights(flights, airports), PREPARED_TABLE)
    return store.read(PREPARED_TABLE)
