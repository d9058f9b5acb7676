"""Profile crawls and spam verdicts: latest state, history, handle collisions and joins with follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.skew import salted_join
from follownet.session import cut_lineage

PROFILE_COLUMNS = (
    "account_id", "crawled_at", "screen_name", "display_name", "lang",
    "created_at", "verified", "status", "bio",
)


def latest_by(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, by a partial ``max_by`` aggregate."""
    latest = df.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def latest_profiles(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest crawl of each account; ``columns`` limits what is carried through the shuffle."""
    wanted = list(PROFILE_COLUMNS) if columns is None else list(columns)
    cols = ["account_id", "crawled_at"] + [c for c in wanted if c not in ("account_id", "crawled_at")]
    return latest_by(profiles.select(*cols), "account_id", "crawled_at", cols)


def upsert_profiles(current: DataFrame | None, crawls: DataFrame) -> DataFrame:
    """Merge new crawls into a current-profile table by ``account_id``; the later crawl wins."""
    merged = crawls.select(*PROFILE_COLUMNS)
    if current is not None:
        merged = current.select(*PROFILE_COLUMNS).unionByName(merged)
    return latest_profiles(merged)


def profile_history(profiles: DataFrame) -> DataFrame:
    """Validity intervals of handle and status: one row per distinct crawl, ``valid_to`` = next crawl."""
    crawls = profiles.select("account_id", "crawled_at", "screen_name", "status").dropDuplicates(
        ["account_id", "crawled_at"]
    )
    nxt = Window.partitionBy("account_id").orderBy("crawled_at")
    return crawls.select(
        "account_id",
        F.col("crawled_at").alias("valid_from"),
        F.lead("crawled_at").over(nxt).alias("valid_to"),
        "screen_name",
        "status",
    )


def normalise_handle(col: str = "screen_name"):
    """Lower-case (Unicode) after trimming Unicode white space from both ends."""
    return F.lower(F.regexp_replace(F.col(col), "(?U)^\\s+|\\s+$", ""))


def handle_collisions(latest: DataFrame) -> DataFrame:
    """Normalised handles held by two or more accounts, with the sorted account ids."""
    handles = latest.where(F.col("screen_name").isNotNull()).select(
        normalise_handle().alias("handle"), "account_id"
    )
    grouped = handles.groupBy("handle").agg(F.sort_array(F.collect_set("account_id")).alias("account_ids"))
    return grouped.select(
        "handle", F.size("account_ids").cast("long").alias("n_accounts"), "account_ids"
    ).where(F.col("n_accounts") >= 2)


def latest_spam_labels(labels: DataFrame) -> DataFrame:
    cols = ["account_id", "is_spam", "labeled_at", "source"]
    return latest_by(labels.select(*cols), "account_id", "labeled_at", cols)


def dangling_follows(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct follow pairs naming an account without any profile crawl, with copy counts."""
    known = profiles.select(F.col("account_id")).distinct()
    # Written, since a salted join reads its heavy side more than once.
    pairs = cut_lineage(edges.groupBy(F.col("src").alias("user_id"), F.col("dst").alias("follower_id")).agg(
        F.count(F.lit(1)).alias("copies")
    ))
    user_known = known.select(F.col("account_id").alias("user_id"), F.lit(True).alias("_u"))
    follower_known = known.select(F.col("account_id").alias("follower_id"), F.lit(True).alias("_f"))
    flagged = cut_lineage(salted_join(pairs, user_known, ["user_id"], "left"))
    flagged = salted_join(flagged, follower_known, ["follower_id"], "left")
    out = flagged.select(
        "user_id", "follower_id",
        F.col("_u").isNull().alias("missing_user"),
        F.col("_f").isNull().alias("missing_follower"),
        "copies",
    )
    return out.where(F.col("missing_user") | F.col("missing_follower"))


def suspended_follower_share(simple: DataFrame, latest: DataFrame) -> DataFrame:
    """Per followed account: distinct followers, those whose latest status is ``suspended``, share."""
    suspended = latest.where(F.col("status") == "suspended").select(
        F.col("account_id").alias("dst"), F.lit(True).alias("_s")
    )
    flagged = salted_join(simple, suspended, ["dst"], "left")
    agg = flagged.groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("followers"), F.count_if(F.col("_s").isNotNull()).alias("suspended")
    )
    return agg.withColumn("share", F.col("suspended") / F.col("followers"))


def followers_by_language(edges_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Follow rows and followed accounts per latest interface language of the followed account.

    Rows are first counted per account (a partial aggregate), so the language join sees one row
    per account however popular it is.
    """
    per_account = edges_rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    langs = latest.select(F.col("account_id").alias("user_id"), "lang")
    joined = per_account.join(langs, "user_id", "left")
    return joined.groupBy("lang").agg(
        F.sum("rows").alias("follow_rows"), F.count(F.lit(1)).alias("accounts")
    )
