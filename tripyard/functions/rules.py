"""Validation rules for raw input records, expressed as conditions on their five string fields.

A condition is true when its rule is violated, and false or null otherwise.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    length,
    octet_length,
    when,
)

from tripyard.functions.clock import parse_time
from tripyard.functions.keys import any_null
from tripyard.functions.points import is_valid_point, split_point
from tripyard.schemas import COORDINATES, RECORD_FIELDS

# Maximum lengths of the warehouse's string columns, in Unicode code points.
REGION_WIDTH = 10
TEXT_WIDTH = 100
WIDTHS = {
    "region": REGION_WIDTH,
    **dict.fromkeys(("datasource", *COORDINATES), TEXT_WIDTH),
}

Rules = Mapping[str, Column]


def time_rules() -> Rules:
    """Return the only rule applied during cleaning: non-null timestamps must be parseable."""
    return {"bad_time": isnotnull("datetime") & parse_time("datetime").isNull()}


def load_rules() -> Rules:
    """Return the rejection rules for the trip warehouse, which stores each point in two columns."""
    return _table_rules(
        _has_overlong_coordinate("origin_coord")
        | _has_overlong_coordinate("destination_coord")
    )


def unsplit_rules() -> Rules:
    """Return the rejection rules for a table that stores each point in one column."""
    max_point_length = greatest(length("origin_coord"), length("destination_coord"))
    return _table_rules(max_point_length > TEXT_WIDTH)


def width_rules(columns: Collection[str]) -> Rules:
    """Return maximum-length rules on cleaned rows for the given columns listed in ``WIDTHS``."""
    # Checking the byte length is free and avoids counting characters for nearly every value.
    return {
        f"long_{name}": expr(
            f"octet_length({name}) > {width} AND length({name}) > {width}"
        )
        for name, width in WIDTHS.items()
        if name in columns
    }


def warning_rules() -> Rules:
    """Return the data quality rules whose violations are reported but do not block a load."""
    return {
        "missing_value": any_null(RECORD_FIELDS),
        "odd_origin": ~is_valid_point(col("origin_coord")),
        "odd_destination": ~is_valid_point(col("destination_coord")),
    }


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a record violates, or null if all pass."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def _table_rules(is_point_too_long: Column) -> Rules:
    return {
        **time_rules(),
        "long_region": length("region") > REGION_WIDTH,
        "long_datasource": length("datasource") > TEXT_WIDTH,
        "long_point": is_point_too_long,
    }


def _has_overlong_coordinate(name: str) -> Column:
    x, y = split_point(col(name))
    # The byte length check short-circuits, so nearly all points skip the split.
    return (octet_length(name) > TEXT_WIDTH) & (
        greatest(length(x), length(y)) > TEXT_WIDTH
    )
