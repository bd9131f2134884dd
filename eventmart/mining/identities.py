"""Identity resolution for accounts linked by shared session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from eventmart.functions.events import SESSION_KEY, has_session
from eventmart.operators.graphs import connected_components
from eventmart.operators.joins import join_on
from eventmart.sources.scratch import Scratch


def linked_accounts(detail: DataFrame) -> DataFrame:
    """Return each user's identity: the minimum user id and size of their connected component.

    Users who share a session are linked only to its minimum user id, which yields the same
    components as linking every pair.
    """
    scratch = Scratch(detail.sparkSession, "identities")
    sessions = scratch.store(detail.select(*SESSION_KEY).distinct())
    session_users = sessions.filter(has_session()).withColumnRenamed("user_id", "high")
    # Few sessions are shared. Materialize them so Spark sees this and avoids shuffling the rest.
    shared_sessions = scratch.store(
        session_users.groupBy("user_session")
        .agg(F.min("high").alias("low"), count("*").alias("users"))
        .filter("users > 1")
    )
    components = connected_components(
        session_users.join(shared_sessions, "user_session").filter("high > low"),
        scratch,
    )
    sizes = components.groupBy(col("root").alias("identity_id")).agg(
        count("*").alias("others")
    )
    users = (
        sessions.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("identity_id"))
    )
    size = coalesce("others", lit(0)) + 1
    identities = join_on(users, sizes, ["identity_id"], "left")
    return identities.select("user_id", "identity_id", size.alias("identity_size"))
