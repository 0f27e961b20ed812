"""Gold tables kept current by an incremental keyed merge.

Open-source Spark has no ``MERGE`` for Parquet tables and a streaming frame
rejects the ranking needed for "latest row per key", so each micro-batch is
merged in ``foreachBatch``:

1. the batch's keys tell the buckets it touches, and whether the table outgrows them;
2. those buckets of the newest version are read in place, merged with the batch's
   latest row per key and written anew. All other buckets keep their files;
3. the new version is recorded, with the micro-batch's id, in one manifest file,
   and the gold view is pointed at it (see ``tierline.sources.versions``).

A replayed micro-batch (for instance after a crash between the write and the
checkpoint commit) is known by its id and changes nothing; a crash before the
manifest simply redoes the batch from the same version. Readers always see one
complete version. Because the reduction is associative, commutative and
idempotent, gold equals the same rule applied once to all rows, whatever the
batching, order or replays.

A rebuild starts a new epoch with a fresh checkpoint, so the stream re-reads every
silver row exactly once. Readers keep the table from before it until that stream
has come to its end, also when it stops on the way and a later run finishes it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.operators.changes import compare_states
from tierline.operators.upsert import latest_by_key, merge_latest
from tierline.sources.files import COMPRESSION
from tierline.sources.folders import children, exists, join_path, own, read_text, write_text
from tierline.sources.versions import Version, VersionedTable, bucket_of
from tierline.streaming.layers import point_table, run_to_end

#: Rows that a bucket should hold. Each bucket costs a task, a folder and a catalog entry at every merge.
BUCKET_ROWS = 50_000
FEWEST_BUCKETS = 8


@dataclass(frozen=True)
class Merge:
    """How a batch of changes is folded into the rows that gold holds.

    ``reduce`` shrinks a batch to what the fold needs, keeping the keys;
    ``fold(current, changes)`` returns the new rows of the touched buckets. Gold has
    the source's columns unless a ``schema`` is given.
    """

    reduce: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame, DataFrame], DataFrame]
    schema: StructType | None = None


def keep_latest(keys: Sequence[str], sequence: str, tie_breakers: Sequence[str] = ()) -> Merge:
    """One row for each key: the latest by ``sequence``."""
    return Merge(
        lambda batch: latest_by_key(batch, keys, sequence, tie_breakers),
        lambda current, changes: merge_latest(current, changes, keys, sequence, tie_breakers, one_per_key=True),
    )


@dataclass(frozen=True)
class GoldTarget:
    """A gold table: catalog name, storage path, keys and checkpoint root.

    An epoch has ``buckets`` buckets. By default their number follows the table's rows,
    up to ``spark.sql.shuffle.partitions``: a merge that finds twice as many needed
    rewrites the table into them. With a ``change_log`` (the name of a table) every
    merge also stores the rows that it changed there.
    """

    name: str
    path: str
    keys: tuple[str, ...]
    checkpoint_root: str
    buckets: int | None = None
    change_log: str | None = None

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.name, self.path)

    def checkpoint(self, epoch: int) -> str:
        return join_path(self.checkpoint_root, f"epoch-{epoch}")

    def start_new_epoch(self, spark: SparkSession) -> None:
        """The next run merges the whole source again, into a table of its own."""
        newest = self.table.newest(spark)
        if newest is not None:
            self.table.commit(spark, replace(
                newest, number=newest.number + 1, parts={}, buckets=self.buckets or newest.buckets,
                epoch=newest.epoch + 1, batch=None, visible=False))

    def declare(self, spark: SparkSession, schema: StructType) -> Version:
        """Register the view and return the version to merge into; before any data it is empty."""
        current, newest = self.table.declare(spark), self.table.newest(spark)
        if newest is not None and (newest.parts or newest.schema == schema.json()):
            return newest
        return self.table.commit(spark, Version(
            number=newest.number + 1 if newest else 1,
            schema=schema.json(),
            keys=tuple(self.keys),
            buckets=self.buckets or buckets_for(spark, 0),
            epoch=newest.epoch if newest else 0,
            visible=current is None or newest.visible,
        ))

    def merge(self, changes: DataFrame, how: Merge, batch_id: int | None = None) -> Version | None:
        """Fold a frame of changes into the table.

        With the id of a micro-batch that is already merged, nothing happens.
        """
        spark = changes.sparkSession
        base = self.table.newest(spark)
        if batch_id is not None and base.batch is not None and batch_id <= base.batch:
            return None
        # Only the keys are read to find the buckets; at most one short row for each.
        keys = F.xxhash64(*[F.col(f"`{k}`") for k in base.keys])
        found = changes.groupBy(bucket_of(base.keys, base.buckets).alias("b")).agg(F.approx_count_distinct(keys).alias("keys")).collect()
        touched, stored = sorted(r.b for r in found), base
        if not touched:
            return None
        if self.buckets is None:
            needed = buckets_for(spark, max(base.rows, sum(r["keys"] for r in found)))
            if needed > base.buckets and (not base.parts or needed >= 2 * base.buckets or needed == buckets_for(spark)):
                base, touched = replace(base, buckets=needed, parts={}), range(needed)
        # As many partitions as buckets, so that the stored side isn't shuffled unless it gets more
        # buckets. Where that is the number of shuffle partitions, the reduced rows aren't shuffled again either.
        keyed = how.reduce(changes).repartition(base.buckets, *[F.col(f"`{k}`") for k in base.keys])
        merged = how.fold(self.table.read(spark, stored, touched if base is stored else None), keyed)
        version = self.table.write_buckets(merged, base, touched)
        return self.table.commit(spark, replace(version, batch=base.batch if batch_id is None else batch_id))

    # -- change log ---------------------------------------------------------
    def _last_refresh(self, spark: SparkSession) -> tuple[int, int]:
        """The last refresh that came to its end, and the version it left."""
        folder = join_path(self.path, "refreshes")
        done = [int(n) for n in children(spark, folder) if not n.startswith(".")]
        return (max(done), int(read_text(spark, join_path(folder, str(max(done)))))) if done else (0, 0)

    def log_folder(self, epoch: int) -> str:
        return join_path(self.path, "changes", f"epoch-{epoch}")

    def open_log(self, spark: SparkSession, epoch: int, schema: StructType) -> DataFrame:
        """The change log: refresh, version, change and the row. A rebuild starts it anew."""
        folder = self.log_folder(epoch)
        if not exists(spark, folder):
            own(folder)
        log = StructType.fromDDL("refresh int, version bigint, change string")
        point_table(spark, self.change_log, folder, StructType([*log.fields, *schema.fields]))
        return spark.read.table(self.change_log)

    def log_changes(self, spark: SparkSession, version: Version) -> None:
        """Append what ``version`` changed for readers to the log, once.

        Only buckets with new files are compared, and read in place. A replay finds
        the version's mark, or its rows if the process ended before the mark.
        """
        mark = join_path(self.path, "logged", str(version.number))
        if not version.visible or exists(spark, mark):
            return
        after = self.table.read(spark, version)
        log = self.open_log(spark, version.epoch, after.schema)
        if log.where(F.col("version") == version.number).isEmpty():
            before = self.table.current(spark, before=version.number)
            if before is not None and before.epoch != version.epoch:
                before = None
            changes = version_changes(spark, self.table, before, version).where("change != 'unchanged'")
            refresh = self._last_refresh(spark)[0] + 1
            changes.select(
                F.lit(refresh).alias("refresh"), F.lit(version.number).cast("long").alias("version"), "change", *after.columns,
            ).write.mode("append").parquet(self.log_folder(version.epoch), compression=COMPRESSION)
            spark.catalog.refreshTable(self.change_log)
        write_text(spark, mark, "")

    def finish(self, spark: SparkSession) -> None:
        """Show a rebuilt table that readers could not see so far, and end the refresh in the log."""
        newest = self.table.newest(spark)
        if not newest.visible:
            newest = self.table.commit(spark, replace(newest, number=newest.number + 1, visible=True))
        if self.change_log:
            self.log_changes(spark, newest)
            refresh, version = self._last_refresh(spark)
            if version < newest.number:
                write_text(spark, join_path(self.path, "refreshes", str(refresh + 1)), str(newest.number))


def buckets_for(spark: SparkSession, rows: int | None = None) -> int:
    """Buckets for a table of so many rows, or the most that any table gets."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return most if rows is None else min(most, max(FEWEST_BUCKETS, -(-rows // BUCKET_ROWS)))


def version_changes(spark: SparkSession, table: VersionedTable, before: Version | None, after: Version) -> DataFrame:
    """``change`` and the row for every key in a bucket whose files differ between two versions."""
    new = after.changed_buckets(before)
    if before is None:
        rows = table.read(spark, after, new)
        return compare_states(rows.limit(0), rows, after.keys)
    if before.buckets != after.buckets:
        return compare_states(table.read(spark, before), table.read(spark, after), after.keys)
    return compare_states(table.read(spark, before, new), table.read(spark, after, new), after.keys)


def upsert_stream(spark: SparkSession, source: DataFrame, target: GoldTarget, how: Merge) -> None:
    """Merge everything new in a streaming ``source`` into ``target``.

    A rebuilt target is shown once the whole source has been merged.
    """
    base = target.declare(spark, source.schema if how.schema is None else how.schema)
    if target.change_log:
        target.log_changes(spark, base)  # in case the last process ended before it could

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = target.merge(batch, how, batch_id)
        if version is not None and target.change_log:
            target.log_changes(batch.sparkSession, version)

    run_to_end(
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", target.checkpoint(base.epoch))
        .trigger(availableNow=True).start()
    )
    target.finish(spark)
