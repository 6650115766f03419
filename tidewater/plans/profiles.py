"""Profile table upkeep from captured changes: current state, point-in-time
state, cell-level upserts, merges, diffs, TTL views and DML rewrites."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changes import (
    SNAPSHOT_SEQ,
    alter_columns,
    apply_changes,
    delete_keys,
    insert_rows,
    latest_by,
    merge_upsert,
    net_changes,
    snapshot_diff,
    ttl_view,
    update_where,
)
from tidewater.operators.skew import sliced_lag_lead, sliced_last_values, sliced_running_totals
from tidewater.session import new_run_dir
from tidewater.sources.files import write_files
from tidewater.sources.tables import read_table

PROFILE_COLUMNS = ("username", "email", "age", "city")
CHANGE_COLUMNS = ("change_id", "user_id", "op", "seq", "commit_ts", "username", "email", "age", "city", "written")
AS_OF = "2026-03-16 00:00:00"
TTL_AS_OF = "2026-03-30 00:00:00"
TTL_SECONDS = 7 * 24 * 3600


def profile_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles as (user_id, username, email, age, city = address.city)."""
    p = read_table(spark, sf_dir, "user_profiles", "user_id", "username", "email", "age", "address")
    return p.select("user_id", "username", "email", "age", F.col("address.city").alias("city"))


def profile_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "profile_changes", *CHANGE_COLUMNS)


def _ts(text: str):
    return F.to_timestamp(F.lit(text))


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write to a fresh folder (never over the input) and read it back."""
    path = os.path.join(new_run_dir(spark, job), "table")
    write_files(df, path, "parquet")
    return spark.read.schema(df.schema).parquet(path)


def current_profiles(spark: SparkSession, sf_dir: str, at: str | None = None) -> DataFrame:
    at_col = _ts(at) if at else None
    return apply_changes(profile_snapshot(spark, sf_dir), profile_changes(spark, sf_dir), "user_id", PROFILE_COLUMNS, at_col)


def apply_profile_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Captured inserts, updates and deletes applied to the snapshot, written
    to a new location."""
    state = current_profiles(spark, sf_dir).select("user_id", *PROFILE_COLUMNS, "last_seq")
    return _written(spark, state, "apply_profile_changes")


def profiles_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The profile table as it stood at 2026-03-16T00:00Z."""
    return current_profiles(spark, sf_dir, AS_OF).select("user_id", *PROFILE_COLUMNS, "last_seq")


def profile_cell_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last-write-wins per cell, with each cell's write time."""
    state = current_profiles(spark, sf_dir)
    return state.select(
        "user_id", "username", "username_ts", "email", "email_ts", "age", "age_ts", "city", "city_ts"
    )


def profile_ttl_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current profiles with remaining life under a 7-day TTL at 2026-03-30."""
    state = current_profiles(spark, sf_dir)
    view = ttl_view(state, "write_time", TTL_SECONDS, _ts(TTL_AS_OF))
    return view.select("user_id", *PROFILE_COLUMNS, "write_time", "remaining_seconds")


def profile_changes_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net change per user between 2026-03-16T00:00Z and now."""
    diff = net_changes(profile_snapshot(spark, sf_dir), profile_changes(spark, sf_dir), "user_id", PROFILE_COLUMNS, _ts(AS_OF))
    change = F.when(F.col("mark") == "+", F.lit("I")).when(F.col("mark") == "-", F.lit("D")).otherwise(F.lit("U"))
    cols = []
    for c in PROFILE_COLUMNS:
        cols += [F.col(f"_o_{c}").alias(f"before_{c}"), F.col(f"_n_{c}").alias(f"after_{c}")]
    return diff.select("user_id", change.alias("change"), *cols)


def profile_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users created, deleted or modified between the snapshot and now."""
    diff = snapshot_diff(profile_snapshot(spark, sf_dir), current_profiles(spark, sf_dir), "user_id", PROFILE_COLUMNS)
    return diff.select("user_id", "mark", "changed")


def profile_merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full insert images (op I, latest seq per user) merged into the snapshot."""
    images = latest_by(
        profile_changes(spark, sf_dir).filter(F.col("op") == "I"), "user_id", "seq", list(PROFILE_COLUMNS)
    )
    return merge_upsert(profile_snapshot(spark, sf_dir), images, "user_id", PROFILE_COLUMNS)


def profile_update_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Avaland profiles with a known age: age + 1, username suffixed with the old age."""
    table = read_table(spark, sf_dir, "user_profiles", "user_id", "username", "email", "age", "country")
    pred = (F.col("country") == "Avaland") & F.col("age").isNotNull()
    return update_where(
        table,
        pred,
        {"age": F.col("age") + 1, "username": F.concat(F.col("username"), F.lit("_"), F.col("age").cast("string"))},
    )


def append_new_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles plus users first seen in the change log (from their first insert)."""
    profiles = read_table(spark, sf_dir, "user_profiles")
    inserts = profile_changes(spark, sf_dir).filter(F.col("op") == "I")
    first = inserts.groupBy("user_id").agg(
        F.min_by(F.struct("username", "email", "age"), "seq").alias("_r")
    ).select("user_id", "_r.username", "_r.email", "_r.age")
    new_users = first.join(profiles.select("user_id"), "user_id", "left_anti")
    return insert_rows(profiles, new_users).select(*profiles.columns)


def erase_deleted_users_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts without those of users whose profile was deleted, written anew."""
    posts = read_table(spark, sf_dir, "user_posts")
    deleted = profile_changes(spark, sf_dir).filter(F.col("op") == "D").select("user_id")
    return _written(spark, delete_keys(posts, deleted, "user_id").select(*posts.columns), "erase_deleted_users_posts")


def profile_hobby_contains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles whose hobby list holds 'coding'."""
    p = read_table(spark, sf_dir, "user_profiles", "user_id", "username", "hobbies")
    return p.filter(F.coalesce(F.array_contains("hobbies", "coding"), F.lit(False))).select("user_id", "username")


def profile_email_mask(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emails replaced by a SHA-256 of the normalised address and its domain."""
    p = read_table(spark, sf_dir, "user_profiles", "user_id", "username", "email")
    norm = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    domain = F.when(norm.contains("@"), F.substring_index(norm, "@", -1))
    return p.select("user_id", "username", F.sha2(norm, 256).alias("email_hash"), domain.alias("email_domain"))


def profile_alter_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age widened to bigint and a new NULL ``tier`` column, rewritten to a new location."""
    p = read_table(spark, sf_dir, "user_profiles")
    return _written(spark, alter_columns(p, add={"tier": "string"}, retype={"age": "bigint"}), "profile_alter_columns")


_STATE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM profile_changes WHERE {filter}),
d AS (SELECT user_id, max(seq) FILTER (WHERE op = 'D') AS last_del, max(seq) AS last_seq,
        arg_max(op, seq) AS last_op, arg_max(commit_ts, seq) AS write_time FROM ch GROUP BY 1),
cw AS (SELECT c.*, d.last_del FROM ch c JOIN d USING (user_id) WHERE d.last_del IS NULL OR c.seq > d.last_del),
w AS (SELECT user_id,
  bool_or(list_contains(written, 'username')) AS w_username,
  arg_max_null(username, seq) FILTER (WHERE list_contains(written, 'username')) AS username,
  arg_max_null(commit_ts, seq) FILTER (WHERE list_contains(written, 'username')) AS username_ts,
  bool_or(list_contains(written, 'email')) AS w_email,
  arg_max_null(email, seq) FILTER (WHERE list_contains(written, 'email')) AS email,
  arg_max_null(commit_ts, seq) FILTER (WHERE list_contains(written, 'email')) AS email_ts,
  bool_or(list_contains(written, 'age')) AS w_age,
  arg_max_null(age, seq) FILTER (WHERE list_contains(written, 'age')) AS age,
  arg_max_null(commit_ts, seq) FILTER (WHERE list_contains(written, 'age')) AS age_ts,
  bool_or(list_contains(written, 'city')) AS w_city,
  arg_max_null(city, seq) FILTER (WHERE list_contains(written, 'city')) AS city,
  arg_max_null(commit_ts, seq) FILTER (WHERE list_contains(written, 'city')) AS city_ts
  FROM cw WHERE op <> 'D' GROUP BY 1),
p AS (SELECT user_id, username, email, age, address.city AS city FROM user_profiles),
st AS (
  SELECT coalesce(p.user_id, d.user_id) AS user_id,
    CASE WHEN w.w_username THEN w.username WHEN d.last_del IS NULL THEN p.username END AS username,
    CASE WHEN w.w_username THEN w.username_ts END AS username_ts,
    CASE WHEN w.w_email THEN w.email WHEN d.last_del IS NULL THEN p.email END AS email,
    CASE WHEN w.w_email THEN w.email_ts END AS email_ts,
    CASE WHEN w.w_age THEN w.age WHEN d.last_del IS NULL THEN p.age END AS age,
    CASE WHEN w.w_age THEN w.age_ts END AS age_ts,
    CASE WHEN w.w_city THEN w.city WHEN d.last_del IS NULL THEN p.city END AS city,
    CASE WHEN w.w_city THEN w.city_ts END AS city_ts,
    d.last_seq, d.write_time
  FROM p FULL JOIN d USING (user_id) LEFT JOIN w USING (user_id)
  WHERE d.user_id IS NULL OR d.last_op <> 'D'
)
"""

APPLY_PROFILE_CHANGES_SQL = _STATE_SQL.format(filter="true") + "SELECT user_id, username, email, age, city, last_seq FROM st"

PROFILES_AS_OF_SQL = (
    _STATE_SQL.format(filter="commit_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'")
    + "SELECT user_id, username, email, age, city, last_seq FROM st"
)

PROFILE_CELL_UPSERT_SQL = _STATE_SQL.format(filter="true") + """
SELECT user_id, username, username_ts, email, email_ts, age, age_ts, city, city_ts FROM st
"""

PROFILE_TTL_VIEW_SQL = _STATE_SQL.format(filter="true") + """
SELECT user_id, username, email, age, city, write_time, remaining_seconds FROM (
  SELECT *, CASE WHEN write_time IS NOT NULL THEN
    CAST(floor((CAST(604800000000 AS BIGINT) - (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(write_time))) / 1000000) AS BIGINT) END
    AS remaining_seconds FROM st)
WHERE remaining_seconds IS NULL OR remaining_seconds > 0
"""

PROFILE_SNAPSHOT_DIFF_SQL = _STATE_SQL.format(filter="true") + """
SELECT coalesce(o.user_id, n.user_id) AS user_id,
  CASE WHEN o.user_id IS NULL THEN '+' WHEN n.user_id IS NULL THEN '-' ELSE 'M' END AS mark,
  CASE WHEN o.user_id IS NULL OR n.user_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN o.username IS DISTINCT FROM n.username THEN 'username' END,
    CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
    CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
    CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END], lambda x: x IS NOT NULL) END AS changed
FROM p o FULL JOIN st n ON o.user_id = n.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL OR o.username IS DISTINCT FROM n.username
  OR o.email IS DISTINCT FROM n.email OR o.age IS DISTINCT FROM n.age OR o.city IS DISTINCT FROM n.city
"""

PROFILE_MERGE_UPSERT_SQL = """
WITH s AS (SELECT user_id, arg_max(struct_pack(username, email, age, city), seq) AS r
           FROM profile_changes WHERE op = 'I' GROUP BY 1),
t AS (SELECT user_id, username, email, age, address.city AS city FROM user_profiles)
SELECT coalesce(t.user_id, s.user_id) AS user_id,
  CASE WHEN s.user_id IS NOT NULL THEN s.r.username ELSE t.username END AS username,
  CASE WHEN s.user_id IS NOT NULL THEN s.r.email ELSE t.email END AS email,
  CASE WHEN s.user_id IS NOT NULL THEN s.r.age ELSE t.age END AS age,
  CASE WHEN s.user_id IS NOT NULL THEN s.r.city ELSE t.city END AS city,
  CASE WHEN s.user_id IS NOT NULL AND t.user_id IS NOT NULL THEN 'updated'
       WHEN s.user_id IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS action
FROM t FULL JOIN s ON t.user_id = s.user_id
"""

PROFILE_UPDATE_WHERE_SQL = """
SELECT user_id,
  CASE WHEN country = 'Avaland' AND age IS NOT NULL THEN username || '_' || CAST(age AS VARCHAR) ELSE username END AS username,
  email,
  CASE WHEN country = 'Avaland' AND age IS NOT NULL THEN age + 1 ELSE age END AS age,
  country
FROM user_profiles
"""

APPEND_NEW_PROFILES_SQL = """
SELECT * FROM user_profiles
UNION ALL
SELECT user_id, r.username, r.email, r.age, NULL, NULL, NULL, NULL FROM (
  SELECT user_id, arg_min(struct_pack(username, email, age), seq) AS r FROM profile_changes
  WHERE op = 'I' AND user_id NOT IN (SELECT user_id FROM user_profiles) GROUP BY 1)
"""

ERASE_DELETED_USERS_POSTS_SQL = """
SELECT * FROM user_posts WHERE user_id NOT IN (SELECT user_id FROM profile_changes WHERE op = 'D')
"""

PROFILE_HOBBY_CONTAINS_SQL = "SELECT user_id, username FROM user_profiles WHERE list_contains(hobbies, 'coding')"

PROFILE_EMAIL_MASK_SQL = """
SELECT user_id, username, sha256(e) AS email_hash, CASE WHEN contains(e, '@') THEN split_part(e, '@', -1) END AS email_domain
FROM (SELECT user_id, username, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM user_profiles)
"""

PROFILE_ALTER_COLUMNS_SQL = """
SELECT user_id, username, email, CAST(age AS BIGINT) AS age, country, signup_ts, hobbies, address, CAST(NULL AS VARCHAR) AS tier
FROM user_profiles
"""


def profile_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each user's profile and the time for which it held."""
    start = profile_snapshot(spark, sf_dir).withColumns(
        {"seq": F.lit(SNAPSHOT_SEQ), "op": F.lit("S"), "written": F.array(*[F.lit(c) for c in PROFILE_COLUMNS])}
    )
    changes = profile_changes(spark, sf_dir).dropDuplicates(["change_id"])
    events = changes.unionByName(start, allowMissingColumns=True)
    # A cell is set by a change that lists it, and emptied by a removal.
    removed = F.col("op") == "D"
    cells = {
        c: F.when(removed | F.array_contains("written", c), F.struct(F.when(~removed, F.col(c)).alias("value")))
        for c in PROFILE_COLUMNS
    }
    order = ["seq", "change_id"]
    filled = sliced_last_values(events.withColumns(cells).drop("written"), "user_id", order, PROFILE_COLUMNS)
    profile = F.struct(*[F.col(c).getField("value").alias(c) for c in PROFILE_COLUMNS])
    states = filled.select("user_id", *order, "commit_ts", F.when(~removed, profile).alias("profile"))
    # Only changes that start, replace or end a version stay.
    stepped = sliced_lag_lead(states, "user_id", order, "profile").filter(
        ~F.col("profile").eqNullSafe(F.col("prev_profile"))
    )
    bounds = sliced_lag_lead(stepped.select(*states.columns), "user_id", order, "commit_ts").withColumn(
        "starts", F.col("profile").isNotNull().cast("int")
    )
    numbered = sliced_running_totals(bounds, "user_id", order, "starts").filter("starts = 1")
    return numbered.select(
        "user_id",
        F.col("running_total").cast("int").alias("version"),
        "profile.*",
        F.col("commit_ts").alias("valid_from"),
        F.col("next_commit_ts").alias("valid_to"),
    )


def login_directory_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logins created (``+``), removed (``-``), renamed (``R``) or modified (``M``)
    since the snapshot. The user id tells a renamed login from a new one."""
    has_login = F.col("username").isNotNull()
    old = profile_snapshot(spark, sf_dir).filter(has_login)
    new = current_profiles(spark, sf_dir).filter(has_login)
    diff = snapshot_diff(old, new, "user_id", PROFILE_COLUMNS)
    renamed = F.array_contains("changed", "username")
    return diff.select(
        "user_id",
        F.when(renamed, F.lit("R")).otherwise(F.col("mark")).alias("mark"),
        F.coalesce("_o_username", "_n_username").alias("username"),
        F.when(renamed, F.col("_n_username")).alias("renamed_to"),
    )
