"""Detection of candidate spam rings: groups of accounts connected by posting the same links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from chatmere.functions.text import extract_urls, non_empty
from chatmere.operators.components import connected_components
from chatmere.operators.joins import null_safe_join
from chatmere.records import CHATTER_ID_COL
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets


def find_link_rings(chat: DataFrame) -> DataFrame:
    """Return each chatter who posted the same link as another, with their ring's ID, size and link count.

    Each poster of a link is connected only to its anchor, the poster with the lowest ID. This yields the
    same connected components as all-pairs edges, with one edge per post, and counts each link once.
    """
    posts = (
        chat.filter(non_empty(CHATTER_ID_COL) & col("message_text").contains("http"))
        .select(CHATTER_ID_COL, explode(extract_urls("message_text")).alias("link"))
        .distinct()
    )
    anchors = posts.groupBy("link").agg(F.min(CHATTER_ID_COL).alias("dst"))
    edges = materialize(
        null_safe_join(posts, anchors, ["link"]).select(
            col(CHATTER_ID_COL).alias("src"), "dst"
        ),
        "ties",
    )
    members = connected_components(edges).toDF(CHATTER_ID_COL, "ring_id")

    anchor_link_counts = (
        edges.filter("src = dst").groupBy(col("src").alias(CHATTER_ID_COL)).count()
    )
    ring_stats = (
        members.join(anchor_link_counts, CHATTER_ID_COL, "left")
        .groupBy("ring_id")
        .agg(count("*").alias("ring_size"), F.sum("count").alias("ring_links"))
    )
    return null_safe_join(members, ring_stats, ["ring_id"])


def link_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings connected by posting the same links."""
    return find_link_rings(Datasets(spark, data_dir).read("chat_records"))


LINK_RINGS_SQL = r"""
WITH RECURSIVE posts AS (
    SELECT DISTINCT chatter_user_id, link
    FROM (SELECT *, unnest(regexp_split_to_array(message_text, '[ \t\r\n]')) AS link FROM chat_records)
    WHERE chatter_user_id <> '' AND (link LIKE 'http://%' OR link LIKE 'https://%')
), ties AS (
    SELECT DISTINCT a.chatter_user_id AS one, b.chatter_user_id AS other
    FROM posts a JOIN posts b USING (link)
), reachable AS (
    SELECT one, other FROM ties
    UNION SELECT reachable.one, ties.other FROM reachable JOIN ties ON reachable.other = ties.one
), members AS (
    SELECT one AS chatter_user_id, min(other) AS ring_id, count(*) AS ring_size
    FROM reachable GROUP BY one HAVING ring_size > 1
)
SELECT members.*, ring_links FROM members JOIN (
    SELECT ring_id, count(DISTINCT link) AS ring_links
    FROM members JOIN posts USING (chatter_user_id) GROUP BY ring_id
) USING (ring_id)
"""
