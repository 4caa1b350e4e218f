"""A snapshot maintained from a CDC log that may contain late, out-of-order or duplicate events."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col, columns
from shopmirror.operators.changelog import get_latest_states
from shopmirror.storage.snapshots import Snapshot
from shopmirror.storage.workspace import materialized


class Replica:
    """A merge-on-read replica of a table with a unique key, tracking ``last_change_id`` per row.

    Each batch appends only its latest row per key to a change table, so writes are bounded by the
    batch size. ``rows`` resolves each key by highest change ID, and ``fold`` compacts the result into
    the snapshot. Tombstones stay in the change table so an older change can't restore a deleted key.
    """

    def __init__(self, snapshot: Snapshot, key: str):
        self.snapshot = snapshot
        self._recent = Snapshot(snapshot.spark, f"{snapshot.path}/_recent")
        self._key = key

    def seed(self, df: DataFrame) -> "Replica":
        """Initialize the replica from ``df`` if it doesn't exist."""
        if not self.snapshot.exists():
            self.snapshot.create(
                df.withColumn("last_change_id", F.lit(None).cast("long"))
            )
        if not self._recent.exists():
            self._recent.create(self._folded().limit(0))
        return self

    def rows(self) -> DataFrame:
        """Return the current rows, reflecting all applied batches."""
        return _drop_tombstones(self._resolve(self._folded(), self._recent.read()))

    def apply(
        self,
        changes_df: DataFrame,
        before_write: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Apply a batch of changes. Stale and duplicate changes have no effect.

        ``before_write`` receives the before and after images of the affected rows, to keep a derived
        table in sync. If the job fails between it and the write, the retry passes it the same rows.
        """
        if before_write is None:
            return self._append(self._newest_rows(changes_df))
        with materialized(self._newest_rows(changes_df)) as batch_df:
            stored_df = self._folded().unionByName(self._recent.read())
            with materialized(
                self._newest(stored_df.join(batch_df, self._key, "left_semi"))
            ) as before_df:
                before_write(
                    _drop_tombstones(before_df),
                    _drop_tombstones(self._newest(before_df.unionByName(batch_df))),
                )
            self._append(batch_df)

    def fold(self) -> DataFrame:
        """Compact pending changes into the snapshot for external readers, and read it back."""
        changes_version = self._recent.settle()
        if not changes_version.properties.get("pending"):
            return self.snapshot.read()
        compacted_df = self.snapshot.replace(self.rows())
        tombstones_df = self._newest(self._recent.read(changes_version)).filter(
            "_deleted"
        )
        self._recent.revise(
            changes_version, tombstones_df, properties={"pending": False}
        )
        return compacted_df

    def _append(self, df: DataFrame) -> None:
        changes_version = self._recent.settle()
        self._recent.revise(
            changes_version, df, partitions=[], properties={"pending": True}
        )

    def _folded(self) -> DataFrame:
        return self.snapshot.read().withColumn("_deleted", F.lit(False))

    def _resolve(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(quoted_col(self._key)).distinct()
        candidates_df = base_df.join(
            changed_keys_df, self._key, "left_semi"
        ).unionByName(changes_df)
        merged_df = base_df.join(changed_keys_df, self._key, "left_anti").unionByName(
            self._newest(candidates_df)
        )
        return merged_df.select(columns(base_df.columns))

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. In a struct, a null change ID ranks lowest, not ignored."""
        latest_row = F.max_by(F.struct(columns(df.columns)), F.struct("last_change_id"))
        return (
            df.groupBy(quoted_col(self._key))
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    def _newest_rows(self, changes_df: DataFrame) -> DataFrame:
        target_df = self.snapshot.read().drop("last_change_id")
        data_cols = [
            quoted_col(name) if name == self._key else F.col("state")[name].alias(name)
            for name in target_df.columns
        ]
        return get_latest_states(changes_df, target_df, [self._key]).select(
            *data_cols,
            F.col("change_id").alias("last_change_id"),
            F.col("state").isNull().alias("_deleted"),
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_deleted")).drop("_deleted")
