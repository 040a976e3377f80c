"""User directory, sign-in audit and account changes in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import blank_to_null, display_name
from depotflow.functions.requests import assign_ids, distinct_requests, last_by_seq, last_issued_id
from depotflow.sources.schemas import USER_ROLES


def list_users(users: DataFrame, role: str | None = None) -> DataFrame:
    """Directory columns, optionally one role (exact text); never the credential."""
    if role is not None:
        users = users.filter(F.col("role") == F.lit(role))
    return users.select("id", "username", "full_name", "role", "email")


LIST_USERS_SQL = """
SELECT id, username, full_name, role, email FROM app_users WHERE role = 'Driver'
"""


def user_profiles(users: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Profile with display name (full name when non-empty, else username);
    ``ids`` (column ``id``) optionally restricts the users."""
    if ids is not None:
        users = users.join(ids, "id", "left_semi")
    return users.select("id", "username", "role", "email",
                        display_name("full_name", "username").alias("display_name"))


USER_PROFILES_SQL = """
SELECT id, username, role, email,
       CASE WHEN full_name IS NULL OR full_name = '' THEN username ELSE full_name END AS display_name
FROM app_users
"""


def identifiers(users: DataFrame) -> DataFrame:
    """Each user under both sign-in identifiers (username and email), so that an
    OR lookup becomes an equi-join instead of a nested-loop join."""
    return (users.select("id", "role", "credential_digest",
                         F.explode(F.array_distinct(F.array("username", "email"))).alias("identifier"))
            .filter(F.col("identifier").isNotNull()))


def audit_logins(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Whether each sign-in attempt matches a user by username or email and
    credential digest (exact text); user and role of the lowest-id match."""
    attempts = distinct_requests(requests, "login").select("seq", "identifier", "credential_digest")
    ids = identifiers(users).filter(F.col("credential_digest").isNotNull())
    matches = (attempts.join(ids, ["identifier", "credential_digest"], "inner")
               .groupBy("seq").agg(F.min_by(F.struct("id", "role"), "id").alias("_m")))
    return (attempts.select("seq").join(matches, "seq", "left")
            .select("seq", F.col("_m").isNotNull().alias("success"),
                    F.col("_m.id").alias("user_id"), F.col("_m.role").alias("role")))


AUDIT_LOGINS_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) seq, identifier, credential_digest FROM user_requests WHERE kind = 'login'),
m AS (SELECT a.seq, arg_min_null(u.id, u.id) AS user_id, arg_min_null(u.role, u.id) AS role
      FROM a JOIN app_users u
        ON (u.username = a.identifier OR u.email = a.identifier) AND u.credential_digest = a.credential_digest
      GROUP BY a.seq)
SELECT a.seq, m.seq IS NOT NULL AS success, m.user_id, m.role FROM a LEFT JOIN m ON a.seq = m.seq
"""


def departures(users: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored users that delete requests remove (id) and the seq at which each goes (left_at)."""
    named = distinct_requests(requests, "delete").groupBy(F.col("user_id").alias("id")).agg(F.min("seq").alias("left_at"))
    return named.join(users.select("id"), "id", "left_semi")


def register_users(users: DataFrame, requests: DataFrame, last_id: int | None = None,
                   leaving: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Self-registration in bulk. Name, email and credential are required; an email
    already used as a username or email, or by an earlier accepted request, is
    'taken'. Accepted rows get the email as username, role Driver only when asked
    exactly, else Customer, and new ids rising with seq. They follow ``last_id``, by default
    the highest id in ``users``. The emails of users that are ``leaving`` (``departures``) are free from then on.

    Returns (outcome per request, new user rows).
    """
    reqs = distinct_requests(requests, "register")
    missing = (blank_to_null("full_name").isNull() | blank_to_null("email").isNull()
               | blank_to_null("credential_digest").isNull())
    holders = identifiers(users).select("id", F.col("identifier").alias("email"))
    if leaving is not None:
        stays = holders.join(leaving, "id", "left").groupBy("email").agg(
            F.max("left_at").alias("_free_at"), (F.count("*") > F.count("left_at")).alias("_held"))
        checked = reqs.join(stays, "email", "left").withColumn(
            "_taken", F.when(F.col("_held") | (F.col("seq") < F.col("_free_at")), F.lit(True)))
    else:
        checked = reqs.join(holders.select("email").distinct().withColumn("_taken", F.lit(True)), "email", "left")
    candidates = checked.filter(~missing & F.col("_taken").isNull())
    first = candidates.groupBy("email").agg(F.min("seq").alias("seq")).withColumn("_first", F.lit(True))
    reason = (F.when(missing, F.lit("missing_fields"))
              .when(F.col("_first").isNull(), F.lit("taken")))
    marked = checked.join(first, ["email", "seq"], "left").withColumn("reason", reason) \
                    .withColumn("accepted", F.col("reason").isNull())
    last = last_issued_id(users) if last_id is None else last_id
    ids = assign_ids(marked.filter("accepted").select("seq"), [F.col("seq").asc()], F.lit(last).cast("bigint"))
    out = marked.join(ids, "seq", "left")
    role = F.when(F.col("role") == "Driver", F.lit("Driver")).otherwise(F.lit("Customer"))
    outcomes = out.select("seq", "accepted", "reason", "id",
                          F.when(F.col("accepted"), F.col("email")).alias("username"),
                          F.when(F.col("accepted"), role).alias("role"))
    new_users = out.filter("accepted").select("id", F.col("email").alias("username"), "credential_digest",
                                              role.alias("role"), "full_name", "email")
    return outcomes, new_users


REGISTER_USERS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM user_requests WHERE kind = 'register'),
c AS (SELECT r.*,
             (full_name IS NULL OR full_name = '' OR email IS NULL OR email = ''
              OR credential_digest IS NULL OR credential_digest = '') AS missing,
             EXISTS (SELECT 1 FROM app_users u WHERE u.username = r.email OR u.email = r.email) AS taken_old
      FROM r),
f AS (SELECT email, min(seq) AS seq FROM c WHERE NOT missing AND NOT taken_old GROUP BY email),
j AS (SELECT c.*, CASE WHEN missing THEN 'missing_fields' WHEN f.seq IS NULL THEN 'taken' END AS reason
      FROM c LEFT JOIN f ON c.email = f.email AND c.seq = f.seq)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM app_users)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
       CASE WHEN reason IS NULL THEN email END AS username,
       CASE WHEN reason IS NULL THEN CASE WHEN role = 'Driver' THEN 'Driver' ELSE 'Customer' END END AS role
FROM j
"""


def change_roles(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply role changes: null or one of the four roles is valid; the highest-seq
    valid request per user wins. Returns (users with ``changed``, outcome per request)."""
    reqs = distinct_requests(requests, "role")
    valid = F.col("role").isNull() | F.col("role").isin(*USER_ROLES)
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    marked = reqs.join(known, "user_id", "left").withColumn(
        "reason", F.when(~valid, F.lit("invalid_role")).when(F.col("_known").isNull(), F.lit("not_found")))
    last = last_by_seq(marked.filter(F.col("reason").isNull()), ["user_id"], ["role"]).select(
        F.col("user_id").alias("_uid"), F.col("role").alias("_role"), F.lit(True).alias("_hit"))
    j = users.join(last, users["id"] == last["_uid"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = j.withColumn("role", F.when(hit, F.col("_role")).otherwise(F.col("role"))) \
               .withColumn("changed", hit).drop("_uid", "_role", "_hit")
    return updated, marked.select("seq", "user_id", "role", "reason")


CHANGE_ROLES_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, user_id, role FROM user_requests WHERE kind = 'role'),
v AS (SELECT * FROM r WHERE role IS NULL OR role IN ('Customer', 'Driver', 'RDC', 'Manager')),
w AS (SELECT user_id, arg_max_null(role, seq) AS role FROM v WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.id, CASE WHEN w.user_id IS NOT NULL THEN w.role ELSE u.role END AS role,
       w.user_id IS NOT NULL AS changed
FROM app_users u LEFT JOIN w ON w.user_id = u.id
"""


def delete_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove users named by delete requests, with no cascade.
    Returns (remaining users, deleted ids)."""
    named = distinct_requests(requests, "delete").filter(F.col("user_id").isNotNull()) \
        .select(F.col("user_id").alias("id")).distinct()
    return users.join(named, "id", "left_anti"), users.join(named, "id", "left_semi").select("id")


DELETE_USERS_SQL = """
SELECT * FROM app_users
WHERE id NOT IN (SELECT user_id FROM user_requests WHERE kind = 'delete' AND user_id IS NOT NULL)
"""


def apply_user_requests(users: DataFrame, requests: DataFrame, last_id: int | None = None) -> dict[str, DataFrame]:
    """Accounts after all requests (``app_users``), with the outcomes of each kind:
    ``registrations``, ``role_changes`` and ``deleted``.

    A deleted account's email can register again. New ids follow ``last_id``, by default the highest in ``users``; requests
    about an id that a registration gives out count only if they come after it.
    """
    registered, new_users = register_users(users, requests, last_id, departures(users, requests))
    born = registered.filter("accepted").select(F.col("id").alias("user_id"), F.col("seq").alias("_born"))
    dated = requests.filter(F.col("kind").isin("role", "delete")).join(born, "user_id", "left")
    early = F.coalesce(F.col("seq") < F.col("_born"), F.lit(False))
    changed, outcomes = change_roles(users.unionByName(new_users), dated.filter(~early))
    _, too_early = change_roles(users, dated.filter(early))
    remaining, deleted = delete_users(changed.drop("changed"), dated.filter(~early))
    return {"app_users": remaining, "registrations": registered,
            "role_changes": outcomes.unionByName(too_early), "deleted": deleted}
