"""The same set preparation and clustering over other entity/item tables.

Orders and customers become sets of part names, documents sets of words,
event-stream users sets of event types; each is then clustered with the
playlist rules (k 10, threshold 0.65, cap 50, seed 42).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setfold.functions.text import word_set
from setfold.operators.prepare import build_sets, distinct_pairs
from setfold.plans import playlists
from setfold.plans.fit import fit_clusters
from setfold.plans.sql_parts import fit_ctes
from setfold.sources.tables import read_table


def _fit_rows(sets: DataFrame, id_col: str) -> DataFrame:
    fit = fit_clusters(
        sets, id_col, k=playlists.K, max_iter=playlists.MAX_ITER, threshold=playlists.THRESHOLD, seed=playlists.SEED
    )
    return playlists.fit_rows(fit, id_col)


def order_part_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order, part name) pairs; unmatched parts and null names add nothing."""
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_partkey"])
    parts = read_table(spark, root, "part", ["p_partkey", "p_name"]).filter(F.col("p_name").isNotNull())
    named = lines.join(parts, lines["l_partkey"] == parts["p_partkey"]).select("l_orderkey", "p_name")
    return distinct_pairs(named, "l_orderkey", "p_name")


def order_part_sets(spark: SparkSession, root: str) -> DataFrame:
    """One set of part names per order."""
    return build_sets(order_part_names(spark, root), "l_orderkey", "p_name")


def order_part_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many orders contain each part name."""
    return order_part_names(spark, root).groupBy("p_name").agg(F.count("*").alias("n"))


def cluster_orders_by_part_names(spark: SparkSession, root: str) -> DataFrame:
    """Ten kinds of order by the names of the parts in them."""
    return _fit_rows(order_part_sets(spark, root), "l_orderkey")


def prepare_customer_part_sets(spark: SparkSession, root: str) -> DataFrame:
    """One set of ordered part names per customer."""
    customers = read_table(spark, root, "customer", ["c_custkey"])
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey"])
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_partkey"])
    parts = read_table(spark, root, "part", ["p_partkey", "p_name"]).filter(F.col("p_name").isNotNull())
    named = (
        lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
        .join(parts, lines["l_partkey"] == parts["p_partkey"])
        .join(customers, orders["o_custkey"] == customers["c_custkey"])
        .select("c_custkey", "p_name")
    )
    return build_sets(distinct_pairs(named, "c_custkey", "p_name"), "c_custkey", "p_name")


def cluster_customers_by_part_names(spark: SparkSession, root: str) -> DataFrame:
    """Ten kinds of customer by the names of the parts they ordered."""
    return _fit_rows(prepare_customer_part_sets(spark, root), "c_custkey")


def document_word_sets(spark: SparkSession, root: str) -> DataFrame:
    """One set of words (runs of non-white-space, exact text) per document with any word."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return docs.select("doc_id", word_set("text").alias("items")).filter(F.coalesce(F.size("items"), F.lit(0)) > 0)


def cluster_documents_by_words(spark: SparkSession, root: str) -> DataFrame:
    """Ten kinds of document by the words they contain."""
    return _fit_rows(document_word_sets(spark, root), "doc_id")


def event_user_sets(spark: SparkSession, root: str) -> DataFrame:
    """One set of event types per user of the event stream."""
    events = read_table(spark, root, "events", ["user_id", "event_type"])
    return build_sets(events, "user_id", "event_type")


def cluster_event_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten kinds of event-stream user by the event types they produced."""
    return _fit_rows(event_user_sets(spark, root), "user_id")



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant restates what the query of the same name returns, over the
# input tables registered as views; tests compare the Spark result with it.

_ORDER_NAMES = (
    "order_names AS (SELECT DISTINCT l.l_orderkey, p.p_name FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey "
    "WHERE p.p_name IS NOT NULL)"
)

ORDER_PART_NAME_COUNTS_SQL = f"WITH {_ORDER_NAMES} SELECT p_name, count(*) AS n FROM order_names GROUP BY p_name"

CLUSTER_ORDERS_BY_PART_NAMES_SQL = (
    f"WITH {_ORDER_NAMES}, sets AS (SELECT l_orderkey AS id, list_sort(list(p_name)) AS items FROM order_names GROUP BY l_orderkey), "
    f"{fit_ctes('sets')} SELECT id AS l_orderkey, cluster_id, similarity, iterations, stop_reason FROM final"
)

_CUSTOMER_SETS = (
    "customer_sets AS (SELECT c.c_custkey, list_sort(list(DISTINCT p.p_name)) AS items FROM lineitem l "
    "JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey "
    "JOIN customer c ON o.o_custkey = c.c_custkey WHERE p.p_name IS NOT NULL GROUP BY c.c_custkey)"
)

PREPARE_CUSTOMER_PART_SETS_SQL = f"WITH {_CUSTOMER_SETS} SELECT c_custkey, items FROM customer_sets"

CLUSTER_CUSTOMERS_BY_PART_NAMES_SQL = (
    f"WITH {_CUSTOMER_SETS}, sets AS (SELECT c_custkey AS id, items FROM customer_sets), {fit_ctes('sets')} "
    "SELECT id AS c_custkey, cluster_id, similarity, iterations, stop_reason FROM final"
)

CLUSTER_EVENT_USERS_SQL = (
    "WITH sets AS (SELECT user_id AS id, list_sort(list(DISTINCT event_type)) AS items FROM events "
    f"WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY user_id), {fit_ctes('sets')} "
    "SELECT id AS user_id, cluster_id, similarity, iterations, stop_reason FROM final"
)

# Unicode white space, as Java's \p{IsWhite_Space} defines it.
_WHITE = "[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"

CLUSTER_DOCUMENTS_BY_WORDS_SQL = (
    f"WITH words AS (SELECT doc_id AS id, list_sort(list_distinct(list_filter(regexp_split_to_array(text, '{_WHITE}'), "
    "lambda w: w <> ''))) AS items FROM documents), sets AS (SELECT * FROM words WHERE len(items) > 0), "
    f"{fit_ctes('sets')} SELECT id AS doc_id, cluster_id, similarity, iterations, stop_reason FROM final"
)
