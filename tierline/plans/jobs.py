"""Ready-made batch jobs over a folder of Parquet tables.

Each job takes the session and the folder holding ``<table>.parquet`` files
and returns a lazy DataFrame. Where a job's answer can be stated in plain
SQL, the statement sits beside it as a ``*_SQL`` constant over views named
after the tables; the tests run both and compare.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.columns import digest, drop_columns, hash_columns, with_source_file
from tierline.operators.summary import approx_distinct_ids, counts_with_distinct, tag_and_union
from tierline.operators.upsert import latest_by_key
from tierline.plans.layout import fresh_folder, join_path
from tierline.sources import synthetic
from tierline.sources.files import append_csv, read_csv_typed
from tierline.streaming.layers import silver_frame

FEEDS = ("user_feed", "product_feed", "order_feed")
USER_SENSITIVE = ("person_surname", "personal_address", "personal_email")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


# -- latest row per key ----------------------------------------------------

LATEST_ORDERS_BY_KEY_SQL = """
SELECT id, productid, price, product_name, "timestamp", nonsense_column, file_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY TRY_CAST("timestamp" AS TIMESTAMPTZ) DESC NULLS LAST, "timestamp" DESC NULLS LAST,
             productid DESC NULLS LAST, price DESC NULLS LAST, product_name DESC NULLS LAST,
             nonsense_column DESC NULLS LAST, file_id DESC NULLS LAST) AS rn
  FROM order_feed)
WHERE rn = 1
"""


def latest_orders_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per order id of the raw order feed, in one batch pass.

    Versions are ordered by the instant their text timestamp denotes
    (offsets applied), not by the text. The hot order id collapses in the
    map-side partial aggregate, so it costs no more than any other id.
    """
    return latest_by_key(table(spark, data_dir, "order_feed"), ["id"], "timestamp")


LATEST_USERS_HASHED_SQL = """
SELECT id, person_name, person_surname, personal_address, city, country, personal_email,
       "timestamp", file_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY TRY_CAST("timestamp" AS TIMESTAMPTZ) DESC NULLS LAST, "timestamp" DESC NULLS LAST,
             person_name DESC NULLS LAST, person_surname DESC NULLS LAST,
             personal_address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
             personal_email DESC NULLS LAST, file_id DESC NULLS LAST) AS rn
  FROM (
    SELECT id, "Person_Name" AS person_name, sha256(person_surname) AS person_surname,
           sha256("Personal_Address") AS personal_address, city, "Country" AS country,
           sha256(personal_email) AS personal_email, "timestamp", file_id
    FROM user_feed))
WHERE rn = 1
"""


def latest_users_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse raw user rows and keep each user's current row, in one plan.

    Hashing happens before the reduction, so ties are broken on digests and
    no clear personal value is shuffled.
    """
    users = silver_frame(table(spark, data_dir, "user_feed"))
    return latest_by_key(users, ["id"], "timestamp")


LATEST_EVENTS_BY_USER_AND_TYPE_SQL = """
SELECT user_id, event_type, event_id, ts, value, props
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, value DESC NULLS LAST,
             props DESC NULLS LAST) AS rn
  FROM events)
WHERE rn = 1
"""


def latest_events_by_user_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event per (user, event type): a reduction on a composite key."""
    latest = latest_by_key(table(spark, data_dir, "events"), ["user_id", "event_type"], "ts")
    return latest.select("user_id", "event_type", "event_id", "ts", "value", "props")


LATEST_EVENT_PER_USER_HASHED_SQL = """
SELECT user_id, event_id, ts, event_type, value, props
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, event_type DESC NULLS LAST,
             value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM (SELECT event_id, ts, user_id, event_type, value, sha256(props) AS props FROM events))
WHERE rn = 1
"""


def latest_event_per_user_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest event with its payload hashed: silver and gold in one plan."""
    events = silver_frame(table(spark, data_dir, "events"), drop=(), sensitive=("props",))
    latest = latest_by_key(events, ["user_id"], "ts")
    return latest.select("user_id", "event_id", "ts", "event_type", "value", "props")


# -- counts ----------------------------------------------------------------

TABLE_COUNTS_WITH_DISTINCT_SQL = """
SELECT 'user_feed' AS table_name, count(*) AS table_rows, count(id) AS unique_ids,
       count(DISTINCT id) AS distinct_ids FROM user_feed
UNION ALL
SELECT 'product_feed', count(*), count(id), count(DISTINCT id) FROM product_feed
UNION ALL
SELECT 'order_feed', count(*), count(id), count(DISTINCT id) FROM order_feed
"""


def table_counts_with_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null ids and distinct ids per feed."""
    frames = [counts_with_distinct(table(spark, data_dir, f), f) for f in FEEDS]
    return frames[0].union(frames[1]).union(frames[2])


def approx_unique_ids_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts next to sketch estimates of distinct ids per feed."""
    frames = [approx_distinct_ids(table(spark, data_dir, f), f) for f in FEEDS]
    return frames[0].union(frames[1]).union(frames[2])


# -- column operators ------------------------------------------------------

DROP_LISTED_COLUMNS_SQL = "SELECT p_partkey, p_name, p_size, p_retailprice FROM part"


def drop_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop junk columns named in any case; absent names are ignored."""
    return drop_columns(table(spark, data_dir, "part"), ["p_brand", "P_TYPE", "no_such_column"])


HASH_COLUMNS_SHA256_SQL = """
SELECT c_custkey, sha256(c_name) AS c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer
"""


def hash_columns_sha256(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the listed sensitive columns that exist by their SHA-256 digests."""
    return hash_columns(table(spark, data_dir, "customer"), ["C_NAME", "c_address"])


def hash_digest_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer name under every SHA-2 length the job allows."""
    customer = table(spark, data_dir, "customer")
    return customer.select(
        "c_custkey",
        *[digest("c_name", bits).alias(f"sha{bits}") for bits in (224, 256, 384, 512)],
    )


HASH_NON_STRING_COLUMNS_SQL = """
SELECT sha256(CAST(id AS VARCHAR)) AS id, sha256(CAST(productid AS VARCHAR)) AS productid,
       price, product_name, "timestamp", nonsense_column, file_id
FROM order_feed
"""


def hash_non_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash integer columns by the digest of their decimal text."""
    return hash_columns(table(spark, data_dir, "order_feed"), ["id", "productid"])


ADD_SOURCE_FILE_NAME_SQL = "SELECT *, 'orders.parquet' AS file_name FROM orders"


def add_source_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record on each row the name of the file it was read from."""
    return with_source_file(table(spark, data_dir, "orders"))


TAG_AND_UNION_TABLES_SQL = """
SELECT c_custkey AS key, c_name AS name, c_nationkey AS nationkey, 'customer' AS table_name
FROM customer
UNION ALL
SELECT s_suppkey, s_name, s_nationkey, 'supplier' FROM supplier
"""


def tag_and_union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag customer and supplier keys with their table and stack them."""
    customer = table(spark, data_dir, "customer").select("c_custkey", "c_name", "c_nationkey")
    supplier = table(spark, data_dir, "supplier").select("s_suppkey", "s_name", "s_nationkey")
    stacked = tag_and_union([("customer", customer), ("supplier", supplier)])
    return stacked.toDF("key", "name", "nationkey", "table_name")


# -- CSV round trips -------------------------------------------------------


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Append ``df`` as headered CSV to ``folder`` and read it back typed."""
    schema: StructType = df.schema
    append_csv(df, folder)
    return read_csv_typed(spark, folder, schema)


CSV_ROUND_TRIP_PRODUCT_TEXT_SQL = """
SELECT id, product_name, price, description, stock, company_name, "timestamp", nonsense_column
FROM product_feed
"""


def csv_round_trip_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows through CSV and back, multi-line descriptions included."""
    products = table(spark, data_dir, "product_feed").drop("file_id")
    return csv_round_trip(spark, products, fresh_folder(spark, "product_csv"))


DOCUMENTS_CSV_ROUND_TRIP_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"


def documents_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long multilingual documents through CSV and back, exactly."""
    return csv_round_trip(spark, table(spark, data_dir, "documents"), fresh_folder(spark, "documents_csv"))


EVENTS_CSV_ROUND_TRIP_SQL = "SELECT event_id, ts, user_id, event_type, value, props FROM events"


def events_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table through CSV and back, microsecond timestamps kept."""
    return csv_round_trip(spark, table(spark, data_dir, "events"), fresh_folder(spark, "events_csv"))



# -- generated feeds -------------------------------------------------------

# Run time stamped on generated rows by the jobs below, so reruns agree.
GENERATED_AT = datetime(2026, 5, 4, 9, 15, tzinfo=timezone.utc)
GENERATOR_SEED = 42


def feed_size(spark: SparkSession, data_dir: str, feed: str) -> int:
    """Distinct non-null ids of a feed: the row count of one generated run."""
    n = table(spark, data_dir, feed).agg(F.count_distinct("id")).first()[0]
    return max(int(n or 0), 1)


def synthetic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generated run of users, as many as the user feed has ids."""
    return synthetic.users(spark, feed_size(spark, data_dir, "user_feed"), GENERATOR_SEED, GENERATED_AT)


def synthetic_users_own_vocabulary(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Generated users with the names and places of the user feed.

    Each list is a vocabulary, the distinct values of one column, not its rows.
    """
    columns = ("Person_Name", "person_surname", "city", "Country")
    lists = table(spark, data_dir, "user_feed").agg(
        *[F.collect_set(F.when(F.col(c) != "", F.col(c))).alias(c) for c in columns]).first()
    return synthetic.users(spark, n, GENERATOR_SEED, datetime(2026, 6, 1, 8, tzinfo=timezone.utc), words=lists.asDict())


def synthetic_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generated run of products, as many as the product feed has ids."""
    return synthetic.products(spark, feed_size(spark, data_dir, "product_feed"), GENERATOR_SEED, GENERATED_AT)


def synthetic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generated run of orders, as many as the order feed has ids."""
    return synthetic.orders(spark, feed_size(spark, data_dir, "order_feed"), GENERATOR_SEED, GENERATED_AT)


REQUESTED_KINDS = ("users", "products", "orders", "Users", "customers", "")


def generate_kinds(spark: SparkSession, data_dir: str, kinds=REQUESTED_KINDS) -> DataFrame:
    """Generate each requested kind on its own; unknown kinds are refused.

    One row per request: the kind as given, whether it was accepted and
    how many rows were generated (0 when refused).
    """
    sizes = {
        "users": feed_size(spark, data_dir, "user_feed"),
        "products": feed_size(spark, data_dir, "product_feed"),
        "orders": feed_size(spark, data_dir, "order_feed"),
    }
    frames = []
    for kind in kinds:
        try:
            rows = synthetic.generate(spark, kind, sizes.get(kind, 1), GENERATOR_SEED, GENERATED_AT)
        except synthetic.UnknownKindError:
            frames.append(spark.createDataFrame([(kind, False, 0)], "kind string, accepted boolean, rows bigint"))
            continue
        frames.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(kind).alias("kind"), F.lit(True).alias("accepted"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def land_generated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one run sized like the feeds and land it as CSV in a new folder."""
    root = fresh_folder(spark, "generated")
    return synthetic.land_run(
        spark, root,
        n_users=feed_size(spark, data_dir, "user_feed"),
        n_products=feed_size(spark, data_dir, "product_feed"),
        n_orders=feed_size(spark, data_dir, "order_feed"),
        seed=GENERATOR_SEED, at=GENERATED_AT,
    )
