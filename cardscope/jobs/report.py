"""Build the report for one slice from the published marts, without reading any source tables."""

from pyspark.sql import DataFrame, SparkSession

from cardscope.jobs.refresh import read_published_marts
from cardscope.operators.filters import Slice
from cardscope.plans.reports import full_report
from cardscope.storage.store import Store


def publish_report(
    spark: SparkSession, mart_dir: str, report_slice: Slice, out_dir: str
) -> DataFrame:
    """Publish the "report" table to `out_dir`, then read it back.

    Raises `FailedMartError` if a mart's refresh failed, leaving the last successful report in place.
    """
    report = full_report(
        read_published_marts(spark, mart_dir, strict=True), report_slice
    )
    return Store(spark, out_dir).publish("report", report)
