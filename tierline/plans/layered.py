"""The layered job: landing folder -> bronze -> silver -> gold -> summary.

Per feed, three ``availableNow`` streaming queries run in order, each with
its own checkpoint:

* bronze ``<feed>_raw``: every new landed file once, plus ``file_name``
  and ``load_timestamp``;
* silver ``<feed>_staging``: junk columns dropped, names lower-cased,
  personal columns replaced by SHA-2 digests;
* gold ``<feed>_clean``: the latest row per key, kept by an incremental
  upsert (see ``tierline.streaming.gold``).

Then ``summary_statistics_gold`` counts rows and non-null ids of each gold
table. A separate batch path copies each landing folder, untyped, into
``<feed>_simple_table``.

Every run re-creates missing schemas and re-registers tables from the
storage root, so the job can be called again in a new process and resumes
from its checkpoints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.columns import check_digest_bits
from tierline.operators.changes import CHANGE_COLUMNS, count_changes
from tierline.operators.summary import SUMMARY_SCHEMA, table_stats
from tierline.plans.layout import Layout
from tierline.sources.files import UNFIT_LINE, infer_schema, load_schema, read_files, save_schema, unfit_lines
from tierline.sources.folders import children, exists, join_path, own, remove_own, write_text
from tierline.sources.versions import Version, VersionedTable
from tierline.streaming.gold import GoldTarget, keep_latest, upsert_stream, version_changes
from tierline.streaming.history import keep_history
from tierline.streaming.layers import bronze_frame, point_table, silver_frame, write_stream_table

SUMMARY_TABLE = "summary_statistics_gold"
DEFAULT_DROP = ("nonsense_column",)
DEFAULT_SENSITIVE = ("personal_email", "personal_address", "person_surname")


@dataclass(frozen=True)
class FeedSpec:
    """Settings of one feed's layered job.

    ``keys`` and ``sequence`` name silver (lower-case) columns. ``schema``
    is the landing schema to use when none was saved yet; without it the
    schema is inferred from the landed files at the first run (one extra
    pass over the backlog, so large backlogs should pass a schema).
    ``read_options`` override the reader's options, for instance
    ``{"multiLine": "false"}`` for feeds without quoted line breaks, which
    lets Spark split large files across tasks. ``max_files_per_trigger``
    bounds a micro-batch when a large backlog is ingested. ``gold_buckets``
    is the bucket count of gold; by default it follows gold's rows, up to that of the
    shuffle partitions.
    Without ``infer_types`` every landed column stays text, so codes keep their
    leading zeros. With ``change_log`` each merge appends the gold rows that it
    changed to ``<feed>_changes``. ``column_bits`` sets the digest length of single
    sensitive columns; the others take ``hash_bits``. With ``quarantine``, landed CSV lines
    that don't fit the schema go to bronze ``<feed>_quarantine`` instead of failing the
    refresh; supply a schema then, as inference would widen the types to fit them.
    """

    feed: str
    source_path: str
    keys: tuple[str, ...] = ("id",)
    sequence: str = "timestamp"
    drop: tuple[str, ...] = DEFAULT_DROP
    sensitive: tuple[str, ...] = DEFAULT_SENSITIVE
    hash_bits: int = 256
    tie_breakers: tuple[str, ...] = ()
    fmt: str = "csv"
    header: bool = True
    schema: StructType | None = field(default=None, compare=False)
    max_files_per_trigger: int | None = None
    read_options: dict[str, str] = field(default_factory=dict, compare=False, hash=False)
    gold_buckets: int | None = None
    infer_types: bool = True
    change_log: bool = False
    column_bits: dict[str, int] = field(default_factory=dict, compare=False, hash=False)
    quarantine: bool = False

    @property
    def bronze(self) -> str:
        return f"{self.feed}_raw"

    @property
    def unfit(self) -> str:
        return f"{self.feed}_quarantine"

    @property
    def silver(self) -> str:
        return f"{self.feed}_staging"

    @property
    def gold(self) -> str:
        return f"{self.feed}_clean"

    @property
    def history(self) -> str:
        return f"{self.feed}_history"

    @property
    def changes(self) -> str:
        return f"{self.feed}_changes"

    @property
    def simple(self) -> str:
        return f"{self.feed}_simple_table"


# -- batch load ------------------------------------------------------------


def batch_load(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Copy a landing folder, untyped, into bronze ``<feed>_simple_table``.

    Every column stays a string holding the landed text; a refresh replaces
    the previous contents, which stay readable if it fails. The copy is a scan
    and a write, with no shuffle.
    """
    layout.create_schemas(spark, layout.bronze_schema)
    table = simple_table(layout, spec)
    table.declare(spark)
    table.replace(read_files(spark, spec.source_path, spec.fmt, spec.header, options=spec.read_options))
    return spark.read.table(table.name)


def simple_table(layout: Layout, spec: FeedSpec) -> VersionedTable:
    """The versions of bronze ``<feed>_simple_table``."""
    return VersionedTable(
        layout.table(layout.bronze_schema, spec.simple), layout.table_path(layout.bronze_schema, spec.simple))


def load_tables(
    spark: SparkSession, layout: Layout, specs: Sequence[FeedSpec], parallel_feeds: int = 1
) -> list[DataFrame]:
    """``batch_load`` for each feed of a list, in order or up to ``parallel_feeds`` at once."""
    if parallel_feeds == 1:
        return [batch_load(spark, layout, spec) for spec in specs]
    layout.create_schemas(spark, layout.bronze_schema)
    with ThreadPoolExecutor(parallel_feeds, thread_name_prefix="feed") as pool:
        return list(pool.map(lambda spec: batch_load(spark, layout, spec), specs))


# -- streaming layers ------------------------------------------------------


def landing_schema(spark: SparkSession, layout: Layout, spec: FeedSpec, save: bool = True) -> StructType:
    """The saved landing schema, else the supplied one, else an inferred one."""
    path = layout.schema_file(layout.bronze_schema, spec.bronze)
    saved = load_schema(spark, path)
    if saved is not None:
        return saved
    schema = spec.schema or infer_schema(spark, spec.source_path, spec.fmt, spec.header, spec.read_options, spec.infer_types)
    if save:
        save_schema(spark, schema, path)
    return schema


def ingest_bronze(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Append newly landed files of the feed to bronze ``<feed>_raw``."""
    layout.create_schemas(spark, layout.bronze_schema)
    schema = landing_schema(spark, layout, spec)
    stream = _landed(spark, spec, schema)
    if spec.quarantine:
        set_aside_unfit(spark, layout, spec)
        stream = stream.where(F.col(UNFIT_LINE).isNull()).drop(UNFIT_LINE)
    return _append(spark, layout, stream, spec.bronze)


def set_aside_unfit(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Append newly landed lines that don't fit to bronze ``<feed>_quarantine``.

    Each has its file, first fault, text and load time (see ``unfit_lines``). This is
    a stream of its own, so either table has every line once whatever fails between
    them; the price is a second pass over the new files.
    """
    layout.create_schemas(spark, layout.bronze_schema)
    schema = landing_schema(spark, layout, spec)
    lines = unfit_lines(_landed(spark, spec, schema), schema, spec.read_options)
    return _append(spark, layout, lines.select("file_name", "column_name", "value", "record", "load_timestamp"), spec.unfit)


def _landed(spark: SparkSession, spec: FeedSpec, schema: StructType) -> DataFrame:
    return bronze_frame(
        spark, spec.source_path, schema, spec.fmt, spec.header, spec.read_options,
        max_files_per_trigger=spec.max_files_per_trigger, keep_unfit=spec.quarantine,
    )


def _append(spark: SparkSession, layout: Layout, stream: DataFrame, name: str) -> DataFrame:
    table = layout.table(layout.bronze_schema, name)
    write_stream_table(stream, table, layout.table_path(layout.bronze_schema, name), layout.checkpoint(layout.bronze_schema, name))
    return spark.read.table(table)


def silver_folders(layout: Layout, spec: FeedSpec, generation: int) -> tuple[str, str]:
    """Storage and checkpoint of silver ``<feed>_staging``; each rebuild has its own."""
    name = f"{spec.silver}-{generation}" if generation else spec.silver
    return layout.table_path(layout.silver_schema, name), layout.checkpoint(layout.silver_schema, name)


def _silver_rebuilds(layout: Layout, spec: FeedSpec) -> str:
    return layout.checkpoint(layout.silver_schema, f"{spec.silver}.rebuilds")


def silver_generation(spark: SparkSession, layout: Layout, spec: FeedSpec) -> int:
    """How often silver was rebuilt."""
    return sum(not n.startswith(".") for n in children(spark, _silver_rebuilds(layout, spec)))


def cleanse_silver(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Append new bronze rows of the feed, cleansed, to silver ``<feed>_staging``."""
    layout.create_schemas(spark, layout.silver_schema)
    bronze = spark.readStream.table(layout.table(layout.bronze_schema, spec.bronze))
    stream = silver_frame(bronze, spec.drop, spec.sensitive, spec.hash_bits, spec.column_bits)
    table = layout.table(layout.silver_schema, spec.silver)
    generation = silver_generation(spark, layout, spec)
    path, checkpoint = silver_folders(layout, spec, generation)
    if not exists(spark, path):
        own(path)
    if generation:
        point_table(spark, table, path, stream.schema)
    write_stream_table(stream, table, path, checkpoint)
    return spark.read.table(table)


def gold_target(layout: Layout, spec: FeedSpec, name: str | None = None) -> GoldTarget:
    """Gold ``<feed>_clean``, or another gold table of the feed."""
    name = name or spec.gold
    logged = spec.change_log and name == spec.gold
    return GoldTarget(
        name=layout.table(layout.gold_schema, name),
        path=layout.table_path(layout.gold_schema, name),
        keys=spec.keys,
        checkpoint_root=layout.checkpoint(layout.gold_schema, name),
        buckets=spec.gold_buckets,
        change_log=layout.table(layout.gold_schema, spec.changes) if logged else None,
    )


def merge_gold(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Upsert new silver rows of the feed into gold ``<feed>_clean``."""
    layout.create_schemas(spark, layout.gold_schema)
    silver = spark.readStream.table(layout.table(layout.silver_schema, spec.silver))
    target = gold_target(layout, spec)
    upsert_stream(spark, silver, target, keep_latest(spec.keys, spec.sequence, spec.tie_breakers))
    return spark.read.table(target.name)


def merge_history(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Add new silver rows of the feed to gold ``<feed>_history``: every version and its time span."""
    layout.create_schemas(spark, layout.gold_schema)
    silver = spark.readStream.table(layout.table(layout.silver_schema, spec.silver))
    target = gold_target(layout, spec, spec.history)
    upsert_stream(spark, silver, target, keep_history(silver.schema, spec.keys, spec.sequence, spec.tie_breakers))
    return spark.read.table(target.name)


def rebuild_gold(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Rebuild gold from every silver row, then resume.

    The next merge reads all of silver once, into a version of its own; later
    runs continue incrementally from there.
    """
    gold_target(layout, spec).start_new_epoch(spark)
    return merge_gold(spark, layout, spec)


def rebuild_layers(spark: SparkSession, layout: Layout, spec: FeedSpec) -> list[str]:
    """Rebuild silver and gold from bronze under new settings, and remove the old files.

    For a longer list of sensitive columns, say: afterwards no version of silver or
    gold holds them in clear, except one that a reader still holds. Bronze stays as
    it is, and later refreshes go on from its new rows. Readers keep the old gold
    until the new one is complete; silver fills up anew. The feed's history, if it
    has one, is rebuilt too.

    Returns old files and folders that an earlier process made; they are not removed
    here, and the caller has to delete them.
    """
    targets = [gold_target(layout, spec)]
    if gold_target(layout, spec, spec.history).table.numbers(spark):
        targets.append(gold_target(layout, spec, spec.history))
    for target in targets:
        target.start_new_epoch(spark)
    generation = silver_generation(spark, layout, spec)
    write_text(spark, join_path(_silver_rebuilds(layout, spec), str(generation + 1)), "")
    cleanse_silver(spark, layout, spec)
    merge_gold(spark, layout, spec)
    if len(targets) > 1:
        merge_history(spark, layout, spec)
    old = [silver_folders(layout, spec, g)[0] for g in range(generation + 1)]
    left = []
    for target in targets:
        left += target.table.expire(spark, keep=1)
        old += [target.log_folder(e) for e in range(target.table.newest(spark).epoch)]
    return left + [p for p in old if exists(spark, p) and not remove_own(spark, p)]


def gold_version(spark: SparkSession, layout: Layout, spec: FeedSpec) -> int:
    """Number of the gold version that readers see now; 0 before the first refresh."""
    version = gold_target(layout, spec).table.current(spark)
    return version.number if version else 0


def _versions_since(spark: SparkSession, layout: Layout, spec: FeedSpec, since: int) -> tuple[VersionedTable, Version | None, Version]:
    table = gold_target(layout, spec).table
    after = table.current(spark)
    if after is None:
        raise ValueError(f"gold table of feed {spec.feed!r} has no version yet")
    return table, table.version(spark, since) if since else None, after


def gold_changes(spark: SparkSession, layout: Layout, spec: FeedSpec, since: int) -> DataFrame:
    """Keys inserted, updated, unchanged and removed after version ``since`` (see ``gold_version``).

    Audit columns don't count. Only buckets with new files are compared, without a
    shuffle; the others' rows are known to be unchanged.
    """
    table, before, after = _versions_since(spark, layout, spec, since)
    counts = count_changes(version_changes(spark, table, before, after))
    shared = set(after.parts) - set(after.changed_buckets(before))
    if before is not None and before.buckets != after.buckets:
        shared = set()
    kept = sum(after.parts[b].rows for b in shared)
    return counts.withColumn("unchanged", F.col("unchanged") + F.lit(kept)).select(F.lit(spec.feed).alias("feed"), *CHANGE_COLUMNS)


def gold_writes(spark: SparkSession, layout: Layout, spec: FeedSpec, since: int) -> DataFrame:
    """What the merges after version ``since`` wrote: one row of counts from the manifests.

    ``buckets_written`` have new files with ``rows_written`` rows; ``buckets_shared``, empty ones
    included, have the files of that version.
    """
    _, before, after = _versions_since(spark, layout, spec, since)
    written = after.changed_buckets(before)
    row = (spec.feed, after.rows, len(written), after.buckets - len(written), sum(after.parts[b].rows for b in written if b in after.parts))
    return spark.createDataFrame(
        [row], "feed string, gold_rows bigint, buckets_written bigint, buckets_shared bigint, rows_written bigint")


def changes_by_refresh(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """The change log of gold with one row for each refresh and key.

    ``change`` says whether the key was new to that refresh; the row is what it left.
    """
    log = spark.read.table(gold_target(layout, spec).change_log)
    keys = [F.col(f"`{k}`") for k in spec.keys]
    row = F.struct(*[F.col(f"`{c}`") for c in log.columns if c not in ("refresh", "version", "change", *spec.keys)])
    return log.groupBy("refresh", *keys).agg(
        F.min_by("change", "version").alias("change"), F.max_by(row, F.col("version")).alias("row")
    ).select("refresh", "change", *keys, "row.*")


def refresh_feed(spark: SparkSession, layout: Layout, spec: FeedSpec) -> DataFrame:
    """Bronze, silver and gold for one feed, in order; returns gold."""
    ingest_bronze(spark, layout, spec)
    cleanse_silver(spark, layout, spec)
    return merge_gold(spark, layout, spec)


# -- summary ---------------------------------------------------------------


def summarize_gold(
    spark: SparkSession,
    layout: Layout,
    specs: Sequence[FeedSpec],
    id_column: str | None = "id",
    summary_table: str = SUMMARY_TABLE,
) -> DataFrame:
    """Materialize ``summary_table`` in the gold schema: one row per gold table.

    ``table_name`` is the full name ``<catalog>.<gold schema>.<feed>_clean``. Merges
    count the buckets they write, so the counts come from the manifests and no gold
    table is read. Without a new version of any of them, the summary stays as it is.
    ``unique_ids`` counts non-null values of ``id_column``, or of the feed's
    first key where that is None or the table has no such column; another column than
    the first key is counted by reading the table. An empty list stores and returns an
    empty summary.
    """
    layout.create_schemas(spark, layout.gold_schema)
    rows, sources = [], {}
    for spec in specs:
        gold = gold_target(layout, spec).table
        version = gold.declare(spark)
        table = spark.read.table(gold.name)
        counted = id_column if id_column in table.columns else spec.keys[0]
        if counted == spec.keys[0]:
            rows.append((version.rows, version.ids, gold.name))
        else:
            rows.append(tuple(table_stats(table, gold.name, counted).first()))
        sources[f"{gold.name} by {counted}"] = version.number
    summary = summary_versions(layout, summary_table)
    stored = summary.declare(spark)
    if stored is None or stored.sources != sources:
        summary.replace(spark.createDataFrame(rows, SUMMARY_SCHEMA).coalesce(1), sources)
    return spark.read.table(summary.name)


def summary_versions(layout: Layout, summary_table: str = SUMMARY_TABLE) -> VersionedTable:
    """The versions of the gold summary."""
    return VersionedTable(
        layout.table(layout.gold_schema, summary_table), layout.table_path(layout.gold_schema, summary_table))


def versioned_tables(layout: Layout, specs: Sequence[FeedSpec]) -> list[VersionedTable]:
    """Every table of these feeds whose refreshes leave old versions, and the summary."""
    tables = [t for s in specs for t in (
        simple_table(layout, s), gold_target(layout, s).table, gold_target(layout, s, s.history).table)]
    return [*tables, summary_versions(layout)]


def expire_versions(spark: SparkSession, layout: Layout, specs: Sequence[FeedSpec], keep: int = 3) -> list[str]:
    """Remove all but the last ``keep`` versions of every table, sparing those that readers hold.

    Returns files of earlier processes that can go too (see ``VersionedTable.expire``).
    """
    return [path for t in versioned_tables(layout, specs) if t.numbers(spark) for path in t.expire(spark, keep)]


def refresh_all(
    spark: SparkSession,
    layout: Layout,
    specs: Sequence[FeedSpec],
    parallel_feeds: int = 4,
    id_column: str | None = "id",
) -> DataFrame:
    """Run every feed's layers, then the gold summary; returns the summary.

    Feeds are independent, so up to ``parallel_feeds`` of them run at once,
    each on its own thread (Spark schedules their jobs side by side); the
    layers of one feed always run in order. Any failure is raised after the
    other feeds finish, and the summary is only written when all succeed.
    """
    for spec in specs:
        for bits in (spec.hash_bits, *spec.column_bits.values()):
            check_digest_bits(bits)
    if len({s.feed for s in specs}) != len(specs):
        raise ValueError("each feed may appear only once")
    layout.create_schemas(spark)
    workers = max(1, min(parallel_feeds, len(specs)))
    if workers == 1:
        for spec in specs:
            refresh_feed(spark, layout, spec)
    else:
        with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="feed") as pool:
            futures = [pool.submit(refresh_feed, spark, layout, spec) for spec in specs]
            errors = [f.exception() for f in futures if f.exception() is not None]
        if errors:
            raise errors[0]
    return summarize_gold(spark, layout, specs, id_column)


# -- settings table --------------------------------------------------------


class SettingsError(ValueError):
    """A settings row cannot be run."""


def specs_from_settings(
    spark: SparkSession,
    settings: DataFrame,
    landing: Mapping[str, str],
    layout: Layout,
    schemas: Mapping[str, StructType] | None = None,
) -> list[FeedSpec]:
    """Feed specs from a settings table, validated before anything is written.

    ``landing`` maps each known feed to its landing folder. A row naming an
    unknown feed, an unsupported digest length, or a key or sequence column
    missing from the feed's landing schema raises ``SettingsError``.
    """
    # The settings table holds one short row per feed.
    rows = settings.select(
        "feed", "key_columns", "sequence_column", "drop_columns", "sensitive_columns", "hash_bits"
    ).collect()
    specs = []
    for r in rows:
        if r.feed not in landing:
            raise SettingsError(f"unknown feed {r.feed!r}; known feeds: {sorted(landing)}")
        if not r.key_columns or None in r.key_columns:
            raise SettingsError(f"feed {r.feed!r} has no key columns")
        bits = int(r.hash_bits)
        try:
            check_digest_bits(bits)
        except ValueError as exc:
            raise SettingsError(f"feed {r.feed!r}: {exc}") from exc
        spec = FeedSpec(
            feed=r.feed,
            source_path=landing[r.feed],
            keys=tuple(k.lower() for k in r.key_columns),
            sequence=r.sequence_column.lower(),
            drop=tuple(r.drop_columns or ()),
            sensitive=tuple(r.sensitive_columns or ()),
            hash_bits=bits,
            schema=(schemas or {}).get(r.feed),
        )
        schema = landing_schema(spark, layout, spec, save=False)
        silver_cols = {c.lower() for c in schema.names} - {d.lower() for d in spec.drop}
        missing = [c for c in (*spec.keys, spec.sequence) if c not in silver_cols]
        if missing:
            raise SettingsError(f"feed {r.feed!r}: key or sequence columns {missing} not in {schema.names}")
        specs.append(replace(spec, schema=schema))  # inferred once for the check and the ingest
    return specs


def refresh_from_settings(
    spark: SparkSession,
    settings: DataFrame,
    landing: Mapping[str, str],
    layout: Layout,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Validate every settings row, then run the layered job and summary."""
    specs = specs_from_settings(spark, settings, landing, layout, schemas)
    return refresh_all(spark, layout, specs)


def default_specs(landing: Mapping[str, str], schemas: Mapping[str, StructType] | None = None) -> list[FeedSpec]:
    """Specs with the default keys, sequence, drop and sensitive lists."""
    return [FeedSpec(feed=f, source_path=p, schema=(schemas or {}).get(f)) for f, p in landing.items()]
