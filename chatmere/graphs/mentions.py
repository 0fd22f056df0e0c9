"""Account influence ranking using PageRank on the chat mention graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from chatmere.functions.text import extract_mentions, non_empty
from chatmere.operators.dedup import deduplicate_messages
from chatmere.operators.pagerank import pagerank
from chatmere.records import CHATTER_ID_COL
from chatmere.sources.datasets import Datasets


def build_mention_graph(chat: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build edges from chatters to the other open accounts they mention, weighted by mention count."""
    return (
        deduplicate_messages(
            chat, CHATTER_ID_COL, extract_mentions("message_text").alias("logins")
        )
        .filter(non_empty(CHATTER_ID_COL))
        .select(CHATTER_ID_COL, explode("logins").alias("login"))
        .groupBy(CHATTER_ID_COL, "login")
        .count()
        .join(accounts, "login")
        .filter(col(CHATTER_ID_COL) != col("user_id"))
        .select(CHATTER_ID_COL, "user_id", "count")
        .toDF("src", "dst", "weight")
    )


def rank_by_mentions(
    chat: DataFrame, accounts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank score and inbound and outbound mention counts of each account in the graph."""
    scores = pagerank(build_mention_graph(chat, accounts), iterations, damping)
    return scores.withColumnsRenamed(
        {"node": "user_id", "weight_in": "mentions_in", "weight_out": "mentions_out"}
    )


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account influence by running PageRank on the mention graph."""
    datasets = Datasets(spark, data_dir)
    return rank_by_mentions(
        datasets.read("chat_records"), datasets.read("user_accounts")
    )
