"""Tables kept as a chain of versions, each a list of Parquet folders.

A refresh writes new folders and then one small manifest file that names every
folder of the new version, so a refresh that fails leaves the table as it was,
for this process and for later ones. The table's catalog name is a view on the
newest version; changing it over is a single catalog update.

A version may be split into buckets by its keys. Each bucket is a partition with
a folder of its own, so a version that changes few buckets shares the folders of
all others with the version before it. Versions are registered as Parquet tables
partitioned by bucket and bucketed by the keys: joins on the keys read them in
place, without a shuffle, and a filter on the bucket reads only those folders.

Storage under the table's path::

    manifest/<number>.json      one for each version
    data/<write>/_bucket=<n>/   what one write stored (data/<write>/ without buckets)
    readers/<number>-<id>       one for each reader that holds a version
"""

from __future__ import annotations

import json
import time
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.sources.files import COMPRESSION
from tierline.sources.folders import children, join_path, own, read_text, remove_own, write_text

BUCKET = "_bucket"
#: Bucket number of a table that has none.
WHOLE = -1
_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class Part:
    """A bucket's folder, the version that wrote it, its rows and those with a first key."""

    folder: str
    version: int
    rows: int | None = None
    ids: int | None = None


@dataclass(frozen=True)
class Version:
    """One state of a table.

    ``epoch`` counts rebuilds, ``batch`` is the last micro-batch merged in this epoch.
    A version that isn't ``visible`` belongs to a rebuild that readers don't see yet.
    ``sources`` names the versions of other tables that it was made from.
    """

    number: int
    schema: str
    parts: dict[int, Part] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    buckets: int = 0
    epoch: int = 0
    batch: int | None = None
    visible: bool = True
    sources: dict[str, int] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.parts.values())

    @property
    def ids(self) -> int:
        return sum(p.ids for p in self.parts.values())

    def folders(self) -> set[str]:
        return {p.folder for p in self.parts.values()}

    def changed_buckets(self, before: "Version | None") -> list[int]:
        """Buckets whose files are not those of ``before``."""
        old = {} if before is None else before.parts
        return sorted(b for b in {*self.parts, *old} if self.parts.get(b) is None or old.get(b) is None
                      or self.parts[b].folder != old[b].folder)


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket that a row's keys put it in, the same as Spark's own bucketing."""
    return F.pmod(F.hash(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class VersionedTable:
    """A table under a catalog name, stored under ``path``. One writer at a time."""

    name: str
    path: str

    # -- manifests --------------------------------------------------------
    def _manifest(self, number: int) -> str:
        return join_path(self.path, "manifest", f"{number:010d}.json")

    def numbers(self, spark: SparkSession) -> list[int]:
        names = children(spark, join_path(self.path, "manifest"))
        return [int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith(".")]

    def version(self, spark: SparkSession, number: int) -> Version:
        stored = json.loads(read_text(spark, self._manifest(number)))
        parts = {int(b): Part(**p) for b, p in stored.pop("parts").items()}
        return Version(**{**stored, "parts": parts, "keys": tuple(stored["keys"])})

    def newest(self, spark: SparkSession) -> Version | None:
        """The last version written, whether readers see it or not."""
        numbers = self.numbers(spark)
        return self.version(spark, numbers[-1]) if numbers else None

    def current(self, spark: SparkSession, before: int | None = None) -> Version | None:
        """The version that readers see, or saw before the one of a given number."""
        for number in reversed([n for n in self.numbers(spark) if before is None or n < before]):
            version = self.version(spark, number)
            if version.visible:
                return version
        return None

    def commit(self, spark: SparkSession, version: Version) -> Version:
        """Store a version whose folders are complete, and show it if it is visible."""
        write_text(spark, self._manifest(version.number), json.dumps(asdict(version)))
        if version.visible:
            self.show(spark, version)
        return version

    # -- catalog ----------------------------------------------------------
    def _catalog_name(self, number: int) -> str:
        """Name of a version's table; no two storage paths ever share one."""
        return f"{self.name}__{zlib.crc32(self.path.encode()):08x}_v{number}"

    def register(self, spark: SparkSession, version: Version) -> str:
        """Catalog table of a version, made from its manifest if missing."""
        table = self._catalog_name(version.number)
        if spark.catalog.tableExists(table):
            return table
        fields = StructType.fromJson(json.loads(version.schema)).fields
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields)
        if not version.buckets:
            location = _quoted(version.parts[WHOLE].folder)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {location}")
            return table
        keys = ", ".join(f"`{k}`" for k in version.keys)
        spark.sql(
            f"CREATE TABLE {table} ({columns}, {BUCKET} int) USING parquet PARTITIONED BY ({BUCKET}) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {version.buckets} BUCKETS "
            f"LOCATION {_quoted(join_path(self.path, 'data'))}"
        )
        parts = [f"PARTITION ({BUCKET}={b}) LOCATION {_quoted(p.folder)}" for b, p in sorted(version.parts.items())]
        for i in range(0, len(parts), _PARTITIONS_PER_STATEMENT):
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts[i:i + _PARTITIONS_PER_STATEMENT])}")
        return table

    def show(self, spark: SparkSession, version: Version) -> None:
        """Point the table's name at a version."""
        names = [f.name for f in StructType.fromJson(json.loads(version.schema)).fields]
        columns = ", ".join(f"`{n.replace('`', '``')}`" for n in names)
        query = f"SELECT {columns} FROM {self.register(spark, version)}"
        # CREATE OR REPLACE would drop the view first and let a concurrent
        # reader find no table at all.
        verb = "ALTER" if spark.catalog.tableExists(self.name) else "CREATE"
        spark.sql(f"{verb} VIEW {self.name} AS {query}")

    def declare(self, spark: SparkSession) -> Version | None:
        """Show the current version, as a new process with an empty catalog must."""
        version = self.current(spark)
        if version is not None:
            self.show(spark, version)
        return version

    def read(self, spark: SparkSession, version: Version, buckets: Sequence[int] | None = None) -> DataFrame:
        """A version's rows, or those of some of its buckets."""
        df = spark.read.table(self.register(spark, version))
        if buckets is not None and len(buckets) < version.buckets:
            df = df.where(F.col(BUCKET).isin(*buckets) if buckets else F.lit(False))
        return df.drop(BUCKET) if version.buckets else df

    # -- writing ----------------------------------------------------------
    def _new_folder(self) -> str:
        return own(join_path(self.path, "data", uuid.uuid4().hex[:12]))

    def replace(self, df: DataFrame, sources: dict[str, int] | None = None) -> Version:
        """Store ``df`` as a new version without buckets."""
        spark = df.sparkSession
        self.declare(spark)
        folder = self._new_folder()
        try:
            df.write.parquet(folder, compression=COMPRESSION)
        except BaseException:
            remove_own(spark, folder)
            raise
        last = self.numbers(spark)
        number = last[-1] + 1 if last else 1
        return self.commit(spark, Version(number, df.schema.json(), {WHOLE: Part(folder, number)}, sources=sources or {}))

    def write_buckets(self, df: DataFrame, base: Version, buckets: Sequence[int]) -> Version:
        """``base`` with the given buckets replaced by the rows of ``df``; not yet committed.

        The rows of each bucket are counted once, as they are written.
        """
        spark, number = df.sparkSession, base.number + 1
        folder = self._new_folder()
        draft = f"{self.name}__w{folder.rsplit('/', 1)[-1]}"
        try:
            (
                df.withColumn(BUCKET, bucket_of(base.keys, base.buckets)).write.format("parquet").partitionBy(BUCKET)
                .option("path", folder).option("compression", COMPRESSION).bucketBy(base.buckets, *base.keys).sortBy(*base.keys).saveAsTable(draft)
            )
            # One short row for each bucket.
            counts = spark.read.table(draft).groupBy(BUCKET).agg(
                F.count(F.lit(1)).alias("rows"), F.count(F.col(f"`{base.keys[0]}`")).alias("ids")).collect()
        except BaseException:
            remove_own(spark, folder)
            raise
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {draft}")
        parts = {b: p for b, p in base.parts.items() if b not in set(buckets)}
        parts |= {r[BUCKET]: Part(join_path(folder, f"{BUCKET}={r[BUCKET]}"), number, r["rows"], r["ids"]) for r in counts}
        return replace(base, number=number, parts=parts)

    # -- readers and expiry -----------------------------------------------
    def _held(self, spark: SparkSession) -> set[int]:
        """Versions held by readers whose time has not run out."""
        folder, held = join_path(self.path, "readers"), set()
        for name in children(spark, folder):
            if not name.startswith("."):
                try:
                    until = float(read_text(spark, join_path(folder, name)))
                except Exception:
                    if name in children(spark, folder):
                        raise
                    continue  # its reader has just ended
                if until > time.time():
                    held.add(int(name.split("-")[0]))
        return held

    @contextmanager
    def hold(self, spark: SparkSession, hours: float = 24) -> Iterator[DataFrame]:
        """The current version's rows, kept from expiry until the block ends (or the hours have passed)."""
        while True:
            version = self.current(spark)
            note = join_path(self.path, "readers", f"{version.number}-{uuid.uuid4().hex[:8]}")
            write_text(spark, note, str(time.time() + hours * 3600))
            if version.number in self.numbers(spark):
                break
            remove_own(spark, note)  # expired in the meantime; take the next one
        try:
            yield self.read(spark, version)
        finally:
            remove_own(spark, note)

    def unused_folders(self, spark: SparkSession, kept: Sequence[Version]) -> list[str]:
        """Stored data folders that none of the ``kept`` versions needs."""
        needed = set().union(*(v.folders() for v in kept))
        root, unused = join_path(self.path, "data"), []
        for write in children(spark, root):
            folder = join_path(root, write)
            buckets = [join_path(folder, n) for n in children(spark, folder) if n.startswith(f"{BUCKET}=")]
            if needed.isdisjoint([folder, *buckets]):
                unused.append(folder)
            else:
                unused += [b for b in buckets if b not in needed]
        return unused

    def expire(self, spark: SparkSession, keep: int) -> list[str]:
        """Forget all but the last ``keep`` versions and those still held; remove their files.

        Returns the files and folders that no kept version needs but that an
        earlier process made. Those are never removed here; delete them by the
        storage's own means. Call it between refreshes, not during one.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        versions = [self.version(spark, n) for n in self.numbers(spark)]
        visible = [v.number for v in versions if v.visible]
        last = {*visible[-keep:], *(v.number for v in versions[-1:])}
        held = self._held(spark)
        foreign = []
        for v in versions:
            if v.number not in last | held and not remove_own(spark, self._manifest(v.number)):
                foreign.append(self._manifest(v.number))
        # A reader that came in between has noted its version before it was forgotten.
        held |= self._held(spark)
        kept = [v for v in versions if v.number in last | held]
        for v in versions:
            if v not in kept:
                spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(v.number)}")
        return foreign + [f for f in self.unused_folders(spark, kept) if not remove_own(spark, f)]
