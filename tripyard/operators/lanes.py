"""Time-based trip matching that avoids enumerating pairs, however many trips share a minute.

Both functions take trips with ``id``, ``lane`` and ``micros`` columns. Two trips match if they
share a lane (a cluster of nearby routes) and are at most ``seconds`` apart.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tripyard.functions.clock import SECOND
from tripyard.functions.keys import floor_div
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import with_running_totals
from tripyard.sources.scratch import materialize_with_metrics

_SLOT_KEY = ("lane", "width", "slot")


def build_lane_edges(trips: DataFrame, seconds: int) -> DataFrame:
    """Build about one edge ``a``-``b`` per trip, preserving the match graph's connected components.

    All trips in a period of length ``seconds`` match, so each is linked to the period's minimum id.
    Two periods are linked if the last trip of one matches the first trip of the next.
    """
    max_gap = seconds * SECOND
    bucketed = trips.withColumn("period", floor_div(col("micros"), max_gap + 1))
    bounds = F.min("micros").alias("first"), F.max("micros").alias("last")
    periods = materialize_with_metrics(
        bucketed.groupBy("lane", "period").agg(F.min("id").alias("a"), *bounds)
    )
    intra_edges = lookup_join(bucketed, periods, ["lane", "period"]).select(
        "a", col("id").alias("b")
    )
    window = Window.partitionBy("lane").orderBy("period")
    matches_next = lead("first").over(window) - col("last") <= max_gap
    inter_edges = periods.rows.select(
        "a", when(matches_next, lead("a").over(window)).alias("b")
    )
    return intra_edges.unionByName(inter_edges.dropna())


def count_lane_matches(trips: DataFrame, seconds: int) -> DataFrame:
    """Return partial counts of each trip's lower-id ``matches`` and their minimum ``match_id``.

    As in a segment tree, time is divided into slots of 1, 2, 4, ... ticks. Each trip is indexed in
    one slot per width, and its match window decomposes into at most two query slots per width. For
    each query slot, the indexed trips with a lower id are counted.
    """
    micros = col("micros")
    tick_micros = SECOND if trips.where(micros % SECOND != 0).isEmpty() else 1
    max_gap = seconds * SECOND // tick_micros
    quantized = trips.withColumn("at", floor_div(micros, tick_micros))
    widths = explode(sequence(lit(0), lit(max_gap.bit_length())))
    entries = (
        quantized.withColumn("width", widths)
        .select("id", "lane", "width", inline(_time_slots(max_gap)))
        .where(isnotnull("slot"))
    )
    is_indexed = col("is_filed")
    min_ids = materialize_with_metrics(
        entries.where(is_indexed).groupBy(*_SLOT_KEY).agg(F.min("id").alias("match_id"))
    )
    weights = {"matches": is_indexed.cast("int")}
    counted = with_running_totals(entries, _SLOT_KEY, ["id", "is_filed"], weights)
    matched = counted.where(~is_indexed & (col("matches") > 0))
    return lookup_join(matched, min_ids, _SLOT_KEY, census=entries).select(
        "id", "match_id", "matches"
    )


def _time_slots(max_gap: int) -> Column:
    """Return a trip's index slot and the query slots at both ends of its match window.

    Slots are ``2 ** width`` ticks wide. A query slot is null if its parent slot lies entirely
    within the window, because a larger width covers it.
    """

    def slot_at(offset: int) -> Column:
        return call_function("shiftright", col("at") + offset, col("width"))

    start = slot_at(-max_gap - 1) + 1
    stop = slot_at(max_gap + 1)
    slots = [
        (slot_at(0), True),
        (when((start < stop) & (start % 2 != 0), start), False),
        (when((start < stop) & (stop % 2 != 0), stop - 1), False),
    ]
    return array(
        *(
            struct(slot.alias("slot"), lit(is_indexed).alias("is_filed"))
            for slot, is_indexed in slots
        )
    )
