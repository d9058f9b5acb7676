"""Jobs over profile crawls and spam verdicts, alone or joined with the follow snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.operators import profiles as P
from follownet.operators.edges import as_edges, simple_edges
from follownet.plans.sql_common import EDGES_CTE, SIMPLE_CTE
from follownet.session import work_path
from follownet.sources import versioned
from follownet.sources.tables import read_edges, read_profiles, read_spam_labels


def latest_profiles(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert all crawls into the current profile table (a new version) and return that version."""
    table = table or work_path(spark, "current_profiles")
    current = versioned.read_latest(spark, table)
    merged = P.upsert_profiles(current, read_profiles(spark, folder))
    path = versioned.write_version(merged, table)
    return spark.read.parquet(path)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_history(read_profiles(spark, folder))


def handle_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return P.handle_collisions(P.latest_profiles(read_profiles(spark, folder), ["screen_name"]))


def spam_label_latest(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_spam_labels(read_spam_labels(spark, folder))


def dangling_follow_check(spark: SparkSession, folder: str) -> DataFrame:
    return P.dangling_follows(as_edges(read_edges(spark, folder)), read_profiles(spark, folder))


def suspended_follower_share(spark: SparkSession, folder: str) -> DataFrame:
    simple = simple_edges(as_edges(read_edges(spark, folder)))
    return P.suspended_follower_share(simple, P.latest_profiles(read_profiles(spark, folder), ["status"]))


def followers_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return P.followers_by_language(read_edges(spark, folder), P.latest_profiles(read_profiles(spark, folder), ["lang"]))


_LATEST = (
    "lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY crawled_at DESC) AS rn "
    "FROM profiles) WHERE rn = 1)"
)

# Reference SQL stating each job's result (DuckDB, tables registered as views).
LATEST_PROFILES_SQL = (
    f"WITH {_LATEST} SELECT account_id, crawled_at, screen_name, display_name, lang, created_at, verified, status, bio FROM lp"
)
PROFILE_HISTORY_SQL = (
    "WITH c AS (SELECT DISTINCT ON (account_id, crawled_at) account_id, crawled_at, screen_name, status FROM profiles) "
    "SELECT account_id, crawled_at AS valid_from, lead(crawled_at) OVER (PARTITION BY account_id ORDER BY crawled_at) AS valid_to, "
    "screen_name, status FROM c"
)
SPAM_LABEL_LATEST_SQL = (
    "SELECT account_id, is_spam, labeled_at, source FROM (SELECT *, row_number() OVER "
    "(PARTITION BY account_id ORDER BY labeled_at DESC) AS rn FROM spam_labels) WHERE rn = 1"
)
DANGLING_FOLLOW_CHECK_SQL = (
    f"WITH {EDGES_CTE}, k AS (SELECT DISTINCT account_id FROM profiles), "
    "p AS (SELECT src, dst, count(*) AS copies FROM e GROUP BY src, dst) "
    "SELECT src AS user_id, dst AS follower_id, src NOT IN (SELECT account_id FROM k) AS missing_user, "
    "dst NOT IN (SELECT account_id FROM k) AS missing_follower, copies FROM p "
    "WHERE src NOT IN (SELECT account_id FROM k) OR dst NOT IN (SELECT account_id FROM k)"
)
SUSPENDED_FOLLOWER_SHARE_SQL = (
    f"WITH {SIMPLE_CTE}, {_LATEST} SELECT s.src AS user_id, count(*) AS followers, "
    "count(*) FILTER (WHERE lp.status = 'suspended') AS suspended, "
    "count(*) FILTER (WHERE lp.status = 'suspended') / count(*) AS share "
    "FROM s LEFT JOIN lp ON lp.account_id = s.dst GROUP BY s.src"
)
FOLLOWERS_BY_LANGUAGE_SQL = (
    f"WITH {_LATEST} SELECT lp.lang, count(*) AS follow_rows, count(DISTINCT e.user_id) AS accounts "
    "FROM edges e LEFT JOIN lp ON lp.account_id = e.user_id WHERE e.user_id IS NOT NULL GROUP BY lp.lang"
)
HANDLE_COLLISIONS_SQL = (
    f"WITH {_LATEST}, h AS (SELECT lower(regexp_replace(screen_name, '^\\s+|\\s+$', '', 'g')) AS handle, account_id "
    "FROM lp WHERE screen_name IS NOT NULL) "
    "SELECT handle, count(DISTINCT account_id) AS n_accounts, list(DISTINCT account_id ORDER BY account_id) AS account_ids "
    "FROM h GROUP BY handle HAVING count(DISTINCT account_id) >= 2"
)
