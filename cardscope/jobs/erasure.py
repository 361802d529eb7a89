"""Enforces a retention period on a stored copy of the proposals."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from cardscope.functions.columns import not_null
from cardscope.functions.dates import is_on_or_after
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.operators.skew import HotKeys, salted_join
from cardscope.plans.marts import SITE_KEY, aggregate_by_month
from cardscope.storage.folders import Folder
from cardscope.storage.scratch import materialize
from cardscope.storage.store import Store

log = logging.getLogger(__name__)

PROPOSALS = "proposals"
RECORD = "erasure_record"


class ErasableProposalStore:
    """A stored copy of the proposals that supports erasing prospects past the retention period.

    Erasure commits the retained rows and then deletes the superseded files written by this instance.
    Files from earlier runs are never deleted; `leftovers` lists them for the directory's owner to clean up.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self._written: set[str] = set()

    def fill(self, proposals: DataFrame) -> None:
        """Write the initial copy unless one exists, since reloading it would restore erased rows."""
        if PROPOSALS not in self.store.table_names:
            with self.store.update() as txn:
                self._written.update(txn.overwrite(PROPOSALS, proposals).pieces)

    def erase(self, cardholders: DataFrame, cutoff: date) -> None:
        """Erase all proposals of non-cardholders whose latest dated proposal precedes the cutoff.

        Rows with a null customer ID are retained, as are customers with no dated proposal. Erasure
        counts are appended to the audit table, which contains no customer identifiers.
        """
        proposals = self.store.read(PROPOSALS)
        join_keys = ["customer_id"]
        last_activity = (
            proposals.filter(not_null(*join_keys))
            .groupBy(*join_keys)
            .agg(F.max("created_at").alias("last_at"))
        )
        inactive_ids = last_activity.filter(~is_on_or_after("last_at", cutoff)).select(
            *join_keys
        )
        # The expired IDs are also personal data, so they are never written to a table.
        expired_ids = inactive_ids.join(
            cardholders.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        hot_keys = HotKeys(proposals, join_keys)
        count_exprs = [
            count("*").alias("erased_rows"),
            count_distinct(*join_keys).alias("erased_customers"),
        ]
        erased_counts = aggregate_by_month(
            salted_join(proposals, expired_ids, join_keys, "left_semi", hot_keys),
            "created_at",
            ["site"],
            *count_exprs,
        )
        erased_counts = materialize(
            erased_counts.withColumn("cutoff", lit(cutoff)), "erased"
        )
        if RECORD not in self.store.table_names or not erased_counts.isEmpty():
            with self.store.update() as txn:
                retained_table = txn.overwrite(
                    PROPOSALS,
                    salted_join(
                        proposals, expired_ids, join_keys, "left_anti", hot_keys
                    ),
                )
                txn.append(RECORD, erased_counts)
            self._written.update(retained_table.pieces)

        superseded_paths = self._written - set(self.store.table(PROPOSALS).pieces)
        for path in superseded_paths:
            Folder(self.store.spark, f"{self.store.path}/{PROPOSALS}").remove(path)
        self._written -= superseded_paths
        if unreferenced_paths := self.leftovers():
            log.warning(
                "files of an earlier run may still hold erased rows; remove %s",
                ", ".join(unreferenced_paths),
            )

    def leftovers(self) -> list[str]:
        """List paths that the current version does not reference but that may still contain erased rows."""
        return self.store.unused_paths(keep_versions=1)

    def summary(self, cutoff: date) -> DataFrame:
        """Return erasure counts for the given cutoff and currently retained row counts, by month and site."""
        retained_counts = aggregate_by_month(
            self.store.read(PROPOSALS),
            "created_at",
            ["site"],
            count("*").alias("kept_rows"),
        )
        erased_counts = self.store.read(RECORD).filter(col("cutoff") == lit(cutoff))
        return sum_by_keys(
            union_by_name(erased_counts, retained_counts),
            SITE_KEY,
            ["erased_rows", "kept_rows", "erased_customers"],
        )
