"""Exports for downstream tools: approved purchases partitioned by month, and marts as JSON records."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, from_json, lit

from cardscope.functions.dates import month_key
from cardscope.operators.filters import approved_purchases
from cardscope.periods import ReportWindow, month_end, month_start
from cardscope.storage.store import Store, Table, Update

EXTRACT = "approved_purchases"
RECORDS = "records"


def extract_approved_purchases(
    purchases: DataFrame, window: ReportWindow, store: Store
) -> None:
    """Overwrite only the month partitions of the extract that overlap the window.

    Months are always extracted in full, and a month with no remaining purchases is cleared. Each
    task writes the rows it scanned, which avoids a shuffle and stragglers from skewed months.
    """
    full_month_window = ReportWindow(month_start(window.start), month_end(window.end))
    approved_df = approved_purchases(purchases, full_month_window).select(
        month_key("op_at").alias("month"),
        "account_id",
        "site",
        "card_type",
        "amount_usd",
        "op_at",
    )
    with store.update() as txn:
        stale_partitions = store.table(EXTRACT, like=approved_df).only(
            window.month_keys
        )
        txn.replace(stale_partitions, approved_df, partition_by="month", gather=False)


def write_records(txn: Update, df: DataFrame) -> int:
    """Overwrite the export as UTF-8 JSON Lines and return the row count.

    Null fields are included, numbers are unquoted and accented characters are not escaped.
    """
    observation = Observation()
    txn.overwrite(
        RECORDS, df.observe(observation, count(lit(1)).alias("rows")), format="json"
    )
    return observation.get["rows"]


def read_records(export: Table) -> DataFrame:
    """Parse a JSON export using its schema, keeping each raw line in the `record` column."""
    lines = export.spark.read.text(export.paths).toDF("record")
    parsed = from_json("record", export.schema, {"mode": "FAILFAST"})
    return lines.select(parsed.alias("row"), "record").select("row.*", "record")
