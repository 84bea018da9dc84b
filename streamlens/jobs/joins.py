"""Join, sort, projection and catalog jobs over users, orders and the endpoint catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.jobs import table
from streamlens.operators import joins as j
from streamlens.session import checkpoint_root, scratch_path
from streamlens.sources import catalog
from streamlens.sources.files import inline_table

ACCOUNT_EXTRA = ("login", "email", "user_state")


def _names_visits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    names = j.account_names(table(spark, data_dir, "accounts"))
    visits = table(spark, data_dir, "visit_counts").select("user_id", "visits")
    return names, visits


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present among both account names and visit counts."""
    return j.keyed_join(*_names_visits(spark, data_dir), "user_id", "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """All account names, with visit counts where present."""
    return j.keyed_join(*_names_visits(spark, data_dir), "user_id", "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visit counts, with the account name where present."""
    return j.keyed_join(*_names_visits(spark, data_dir), "user_id", "right")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and visits, unmatched rows of both sides kept."""
    return j.keyed_join(*_names_visits(spark, data_dir), "user_id", "full")


_NAMES = "(SELECT uid AS user_id, login AS name FROM accounts)"
JOIN_INNER_SQL = f"""
SELECT n.user_id, n.name, v.visits FROM {_NAMES} n JOIN visit_counts v ON n.user_id = v.user_id
"""
JOIN_LEFT_SQL = f"""
SELECT n.user_id, n.name, v.visits FROM {_NAMES} n LEFT JOIN visit_counts v ON n.user_id = v.user_id
"""
JOIN_RIGHT_SQL = f"""
SELECT v.user_id, n.name, v.visits FROM {_NAMES} n RIGHT JOIN visit_counts v ON n.user_id = v.user_id
"""
JOIN_FULL_SQL = f"""
SELECT coalesce(n.user_id, v.user_id) AS user_id, n.name, v.visits
FROM {_NAMES} n FULL JOIN visit_counts v ON n.user_id = v.user_id
"""


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the user whose login is that of account uid 1."""
    accounts = table(spark, data_dir, "accounts")
    row = accounts.where(F.col("uid") == 1).select("login").first()
    names, visits = _names_visits(spark, data_dir)
    if row is None:
        return names.join(visits, "user_id").select("user_id", "name", "visits").limit(0)
    return j.lookup_by_name(names, visits, row["login"])


JOIN_LOOKUP_SQL = f"""
SELECT n.user_id, n.name, v.visits FROM {_NAMES} n JOIN visit_counts v ON n.user_id = v.user_id
WHERE n.name = (SELECT login FROM accounts WHERE uid = 1) ORDER BY n.user_id
"""


def join_on_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors joined to their books on differently named keys."""
    authors = table(spark, data_dir, "authors").select("id", "name", "book_id")
    books = table(spark, data_dir, "books").select("id", "name", "year")
    return j.authors_with_books(authors, books)


JOIN_ON_EXPRESSION_SQL = """
SELECT a.id AS author_id, a.name AS author_name, b.id AS book_id, b.name AS book_name, b.year
FROM authors a JOIN books b ON a.book_id = b.id
"""


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request enriched with its endpoint's service and tier; the catalog
    is broadcast after its size is checked, the request side never moves."""
    requests = table(spark, data_dir, "request_log")
    endpoints = table(spark, data_dir, "endpoint_catalog").select("endpoint", "service", "tier")
    return j.enrich_with_dimension(requests, endpoints, "endpoint")


JOIN_BROADCAST_SQL = """
SELECT r.*, c.service, c.tier FROM request_log r JOIN endpoint_catalog c ON r.endpoint = c.endpoint
"""


def request_service_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and latency statistics per owning service."""
    requests = table(spark, data_dir, "request_log").select("endpoint", "latency")
    endpoints = table(spark, data_dir, "endpoint_catalog").select("endpoint", "service")
    enriched = j.enrich_with_dimension(requests, endpoints, "endpoint")
    return enriched.groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("latency").alias("max_latency"),
        F.min("latency").alias("min_latency"),
        F.avg("latency").cast("double").alias("mean_latency"))


REQUEST_SERVICE_LATENCY_SQL = """
SELECT c.service, CAST(count(*) AS BIGINT) AS requests, max(r.latency) AS max_latency,
       min(r.latency) AS min_latency, CAST(avg(r.latency) AS DOUBLE) AS mean_latency
FROM request_log r JOIN endpoint_catalog c ON r.endpoint = c.endpoint GROUP BY c.service
"""


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders joined to their buyers' accounts as a sort-merge join."""
    purchases = table(spark, data_dir, "purchases")
    accounts = table(spark, data_dir, "accounts")
    return j.sort_merge_join(purchases, accounts, "uid", ACCOUNT_EXTRA)


JOIN_SORT_MERGE_SQL = """
SELECT p.*, a.login, a.email, a.user_state FROM purchases p JOIN accounts a ON p.uid = a.uid
"""
JOIN_BUCKETED_SQL = JOIN_SORT_MERGE_SQL


def join_bucketed(spark: SparkSession, data_dir: str, buckets: int = 8,
                  database: str = "streamlens") -> DataFrame:
    """Orders joined to accounts from tables stored in matching uid buckets.

    Both tables are written as bucketed Parquet catalog tables (their files in a
    fresh folder under the shared checkpoint folder), cached, and joined with no
    exchange; the result is checkpointed there too, so the caches can be
    released before it is returned.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.quote_name(database)}")
    orders_t, users_t = f"{database}.purchases_by_uid", f"{database}.accounts_by_uid"
    catalog.write_bucketed_table(table(spark, data_dir, "purchases"), orders_t, "uid", buckets,
                                 scratch_path(spark, "purchases_by_uid"))
    catalog.write_bucketed_table(table(spark, data_dir, "accounts"), users_t, "uid", buckets,
                                 scratch_path(spark, "accounts_by_uid"))
    checkpoint_root(spark)
    with catalog.cached(spark, orders_t, users_t):
        joined = j.sort_merge_join(catalog.read_table(spark, orders_t),
                                   catalog.read_table(spark, users_t), "uid", ACCOUNT_EXTRA)
        result = joined.checkpoint(eager=True)
    return result


def sink_bucketed(spark: SparkSession, data_dir: str, table_name: str = "streamlens.accounts_bucketed",
                  buckets: int = 8, location: str | None = None) -> DataFrame:
    """Overwrite a catalog table of accounts in 8 uid buckets and read it back.

    The files go to ``location``, by default a fresh folder under the shared
    checkpoint folder, so a rerun replaces the table even where the catalog
    does not outlive the session but the files of an earlier run remain.
    """
    database = table_name.split(".")[0] if "." in table_name else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.quote_name(database)}")
    catalog.write_bucketed_table(table(spark, data_dir, "accounts"), table_name, "uid", buckets,
                                 location or scratch_path(spark, "accounts_bucketed"))
    return catalog.read_table(spark, table_name)


SINK_BUCKETED_SQL = "SELECT uid, login, email, user_state FROM accounts"


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order columns selected and renamed by position."""
    return (table(spark, data_dir, "purchases")
            .select("transaction_id", "uid", "ship_state", "sku")
            .toDF("order_id", "user_id", "state", "item"))


PROJECT_RENAME_SQL = """
SELECT transaction_id AS order_id, uid AS user_id, ship_state AS state, sku AS item FROM purchases
"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sorted globally by buyer id, NULL first.

    Orders of one buyer may come in any order; sorting them by order id as well
    lets the range partitioner split a buyer with a large share of all orders.
    """
    return (table(spark, data_dir, "purchases")
            .orderBy(F.col("uid").asc_nulls_first(), F.col("transaction_id")))


SORT_BY_KEY_SQL = "SELECT * FROM purchases ORDER BY uid ASC NULLS FIRST"


def limit_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` orders by order id (a distributed top-k)."""
    return table(spark, data_dir, "purchases").orderBy("transaction_id").limit(n)


LIMIT_ROWS_SQL = "SELECT * FROM purchases ORDER BY transaction_id LIMIT 5"

# HTTP status classes with their meaning, written inline as a tiny dimension.
STATUS_CLASSES = (
    ("1", "informational"),
    ("2", "success"),
    ("3", "redirection"),
    ("4", "client error"),
    ("5", "server error"),
)


def scan_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status class, labelled from an inline dimension table.

    The literal rows become a small declared-schema table that is joined
    (broadcast, fixed size) to the request counts; statuses outside the
    dimension are labelled ``unknown``.
    """
    classes = inline_table(spark, STATUS_CLASSES, "status_class string, meaning string")
    counts = (table(spark, data_dir, "request_log")
              .groupBy(F.substring("status_code", 1, 1).alias("status_class"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return (counts.join(F.broadcast(classes), "status_class", "left")
            .select("status_class", F.coalesce("meaning", F.lit("unknown")).alias("meaning"),
                    "requests"))


def join_salted(spark: SparkSession, data_dir: str,
                rows_per_task: int = 1_000_000) -> DataFrame:
    """Orders joined to accounts with each hot buyer spread over tasks of ``rows_per_task`` orders."""
    purchases = table(spark, data_dir, "purchases")
    accounts = table(spark, data_dir, "accounts")
    return j.salted_join(purchases, accounts, "uid", "transaction_id", rows_per_task,
                         small_columns=ACCOUNT_EXTRA)


JOIN_SALTED_SQL = JOIN_SORT_MERGE_SQL


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, orders, revenue and latest order of every account, also of those without any.

    Visits and orders are summed up by account before the join, so that neither
    multiplies the other and a hot account costs one row per task.
    """
    paid = F.col("quantity") * F.col("unit_price")
    orders = table(spark, data_dir, "purchases").groupBy("uid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(paid).alias("revenue"), F.max("ordered_at").alias("last_order_at"))
    visits = table(spark, data_dir, "visit_counts").groupBy(F.col("user_id").alias("uid")).agg(F.sum("visits").alias("visits"))
    return (table(spark, data_dir, "accounts").select("uid", "login")
            .join(visits, "uid", "left").join(orders, "uid", "left")
            .select("uid", "login", F.coalesce("visits", F.lit(0)).alias("visits"), F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "last_order_at"))


ACCOUNT_ACTIVITY_SQL = """
SELECT a.uid, a.login, CAST(coalesce(v.n, 0) AS BIGINT) AS visits, coalesce(p.orders, 0) AS orders,
       coalesce(p.revenue, 0.0) AS revenue, p.last_order_at
FROM accounts a
LEFT JOIN (SELECT user_id, sum(visits) AS n FROM visit_counts GROUP BY 1) v ON v.user_id = a.uid
LEFT JOIN (SELECT uid, count(*) AS orders, sum(quantity * unit_price) AS revenue, max(ordered_at) AS last_order_at
           FROM purchases GROUP BY 1) p ON p.uid = a.uid
"""
