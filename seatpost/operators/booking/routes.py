"""Multi-leg itinerary search."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
)

from seatpost.functions.fares import MONEY_TYPE, is_bookable
from seatpost.functions.times import to_micros
from seatpost.operators.booking.lookups import SEARCH_KEY
from seatpost.operators.keyed import fan_out_join, lookup_join, union_by_name
from seatpost.operators.ordered import with_running_totals, running_count, running_min
from seatpost.sources.workspace import checkpointed


def find_one_stop_connections(
    searches: DataFrame,
    flights: DataFrame,
    min_layover: timedelta,
    max_layover: timedelta,
) -> DataFrame:
    """Find one-stop itineraries for each searched route and day with no bookable direct flight.

    Returns the itinerary count and the cheapest itinerary. Joining arrivals to departures would
    explode at hub airports, so the pairs are never materialized. Instead, time is bucketed into
    blocks the size of the layover window. Each window then spans the tail of one block and the
    head of the next, so a running count and minimum from each end of a block cover all windows.
    """
    bookable = flights.where(is_bookable() & (col("origin") != col("destination")))
    block_size = to_micros(max_layover - min_layover) + 1

    arrival_micros = unix_micros("arrival_time")
    earliest = arrival_micros + to_micros(min_layover)
    latest = arrival_micros + to_micros(max_layover)
    arrivals = _first_legs(searches, bookable).select(
        *SEARCH_KEY,
        "via",
        "id",
        "price",
        _explode_sweep_positions(
            _block_start(earliest, block_size),
            earliest,
            _block_start(earliest, block_size) + block_size,
            latest,
        ),
    )
    departure_micros = unix_micros("departure_time")
    departures = bookable.select(
        col("origin").alias("via"),
        "destination",
        "id",
        struct("price", "id").alias("offer"),
        _explode_sweep_positions(
            _block_start(departure_micros, block_size),
            departure_micros,
            _block_start(departure_micros, block_size),
            departure_micros,
        ),
    )
    is_arrival = col("offer").isNull()
    running_stats = with_running_totals(
        union_by_name(arrivals, departures),
        ["via", "destination", "block", "end"],
        ["depth", is_arrival.cast("int"), "id"],
        trips=running_count(~is_arrival),
        onward=running_min("offer"),
    )
    itinerary = struct(
        (col("price").cast(MONEY_TYPE) + col("onward.price")).alias("total_price"),
        col("id").alias("first_flight_id"),
        col("onward.id").alias("second_flight_id"),
        "via",
    )
    return (
        running_stats.where(is_arrival & (col("trips") > 0))
        .groupBy(SEARCH_KEY)
        .agg(F.sum("trips").alias("trips"), F.min(itinerary).alias("best"))
        .select(
            *SEARCH_KEY,
            "trips",
            "best.via",
            "best.first_flight_id",
            "best.second_flight_id",
            "best.total_price",
        )
    )


def _first_legs(searches: DataFrame, bookable: DataFrame) -> DataFrame:
    """Return each flight to a ``via`` airport, once per unserved ``destination`` it may reach."""
    unserved = (
        searches.select(SEARCH_KEY)
        .dropna()
        .where(col("origin") != col("destination"))
        .distinct()
        .join(bookable.select(SEARCH_KEY).distinct(), SEARCH_KEY, "left_anti")
    )
    outbound_key = ["origin", "departure_date", "via"]
    legs = bookable.withColumnRenamed("destination", "via")
    onward_routes = bookable.select(
        col("origin").alias("via"), "destination"
    ).distinct()
    itineraries = fan_out_join(
        unserved, legs.select(outbound_key).distinct(), outbound_key[:2], "destination"
    )
    itineraries = lookup_join(
        itineraries, onward_routes, ["via", "destination"], "left_semi"
    )
    return fan_out_join(legs, itineraries, outbound_key, spread_by="id")


def _block_start(epoch_micros: Column, block_size: int) -> Column:
    return epoch_micros - pmod(epoch_micros, lit(block_size))


def _explode_sweep_positions(
    tail_block: Column, window_start: Column, head_block: Column, window_end: Column
) -> Column:
    """Emit two rows of sort keys, for the backward (tail) and forward (head) block scans."""
    positions = [
        struct(block.alias("block"), lit(side).alias("end"), sort_key.alias("depth"))
        for block, side, sort_key in [
            (tail_block, "tail", -window_start),
            (head_block, "head", window_end),
        ]
    ]
    return inline(array(positions))


def find_reachable_airports(flights: DataFrame, start: str | None = None) -> DataFrame:
    """Find airports reachable on bookable flights from ``start`` (default: the busiest origin).

    A breadth-first search finds the fewest ``legs`` to each airport and the lowest ``fare`` for
    that number of legs.
    """
    routes = checkpointed(
        flights.where(is_bookable())
        .groupBy(col("origin").alias("airport"), "destination")
        .agg(F.min("price").alias("price"), count("*").alias("flights"))
    )
    origins = routes.groupBy("airport").agg(F.sum("flights").alias("flights"))
    if start is not None:
        origins = origins.where(col("airport") == start)
    start_airport = origins.orderBy(desc("flights"), "airport").limit(1)
    visited = frontier = checkpointed(
        start_airport.select(
            "airport", lit(0).alias("legs"), lit(0).cast(MONEY_TYPE).alias("fare")
        )
    )
    while not frontier.isEmpty():
        frontier = checkpointed(
            lookup_join(routes, frontier, ["airport"], "inner")
            .groupBy(
                col("destination").alias("airport"), (col("legs") + 1).alias("legs")
            )
            .agg(F.min(col("fare") + col("price")).alias("fare"))
            .join(visited, "airport", "left_anti")
        )
        visited = visited.union(frontier)
    return visited
