"""Date range joins and full outer joins of count tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, datediff, explode, sequence, to_date

from cardscope.functions.columns import ColumnOrName, not_null
from cardscope.functions.dates import day_bucket
from cardscope.operators.skew import salted_join
from cardscope.storage.scratch import materialize


def days_after(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def join_within_days(
    anchors: DataFrame,
    events: DataFrame,
    join_key: str,
    anchor_time: str,
    event_time: str,
    days: int,
) -> DataFrame:
    """Left join each anchor to events with the same key dated 0 through `days` days after it.

    Adds `day_number`. An unmatched anchor appears once, with null event columns. The two sides
    must not share column names other than `join_key`.

    Dates are bucketed by the length of the range, so each anchor is compared with at most two
    buckets of events. Matches come from an inner join, which allows hot keys in the events to be
    salted, and are materialized so that finding unmatched anchors does not reshuffle the events.
    """
    anchor_date = to_date(anchor_time)
    buckets = sequence(
        day_bucket(anchor_date, days + 1),
        day_bucket(date_add(anchor_date, days), days + 1),
    )
    candidates = salted_join(
        events.filter(not_null(join_key, event_time)).withColumn(
            "_block", day_bucket(event_time, days + 1)
        ),
        anchors.filter(not_null(join_key, anchor_time)).withColumn(
            "_block", explode(buckets)
        ),
        [join_key, "_block"],
    )
    event_columns = [column for column in events.columns if column != join_key]
    pairs = materialize(
        candidates.select(
            *anchors.columns,
            *event_columns,
            days_after(anchor_time, event_time).alias("day_number")
        ).filter(col("day_number").between(0, days)),
        "pairs",
    )

    dated_anchors = anchors.withColumn("_day", anchor_date)
    matched_keys = pairs.select(join_key, anchor_date.alias("_day")).distinct()
    unmatched = salted_join(
        dated_anchors, matched_keys, [join_key, "_day"], "left_anti"
    )
    return pairs.unionByName(unmatched.drop("_day"), allowMissingColumns=True)


def align_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two count tables, filling missing counts with 0.

    Null keys never match, so rows with a null key remain separate.
    """
    count_columns = [
        column for column in (*left.columns, *right.columns) if column not in keys
    ]
    return left.join(right, list(keys), "full").fillna(0, count_columns)
