"""Discover chat themes with a topic model (PLSA) that treats each stream as a document.

Each stream is a mixture of themes and each theme a distribution over terms, fitted by smoothed
expectation-maximisation (Hofmann, 1999). Both are DataFrames with one row per stream or term, so
every term keeps its own weights regardless of vocabulary size.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from math import hypot

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
)

from chatmere.functions.text import non_empty, terms
from chatmere.operators.dedup import deduplicate_messages
from chatmere.operators.joins import null_safe_join
from chatmere.operators.ordered import top_n_per_group
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.scratch import Scratch, materialize
from chatmere.sources.datasets import Datasets

STREAM_KEY = [CHANNEL_ID_COL, "stream_id"]
TOP_TERMS_PER_THEME = 8

# EM stops early once the log-likelihood per unit of weight improves by less than LEAST_GAIN.
MOST_PASSES, LEAST_GAIN = 30, 2e-3
# Fraction of each row's weight spread uniformly over all themes to avoid zero probabilities.
SMOOTHING = 0.02

# Themes are seeded from dissimilar streams, selected from the largest streams by comparing their
# highest-weighted terms. These limits bound the only rows collected to the driver.
CANDIDATES_PER_THEME = 10
TERMS_PER_CANDIDATE = 100


@dataclass(frozen=True)
class ThemeModel:
    """Fitted model: `mixes` holds each stream's theme `mix`; `terms` holds P(term | theme) in `chances`."""

    mixes: DataFrame
    terms: DataFrame


def compute_term_weights(chat_df: DataFrame) -> DataFrame:
    """Compute the TF-IDF `weight` of each `term` in each stream.

    A term counts once per chatter per stream so that spam does not become a theme. IDF down-weights
    small talk that is common to many streams. URLs and mentions are excluded.
    """
    term_counts_df = materialize(
        deduplicate_messages(chat_df, "stream_id", CHATTER_ID_COL, "message_text")
        .filter(non_empty("stream_id"))
        .select(
            *STREAM_KEY, CHATTER_ID_COL, explode(terms("message_text")).alias("term")
        )
        .filter(~col("term").rlike(r"^(@|https?://)"))
        .withColumn("term", regexp_replace("term", r"^\p{P}+|\p{P}+$", ""))
        .filter(non_empty("term"))
        .distinct()
        .groupBy(*STREAM_KEY, "term")
        .count(),
        "term-usage",
    )
    n_streams = term_counts_df.select(*STREAM_KEY).distinct().count()
    idf_df = term_counts_df.groupBy("term").agg(
        log((n_streams + 1) / (count("*") + 0.5)).alias("rarity")
    )
    return null_safe_join(term_counts_df, idf_df, ["term"]).selectExpr(
        *STREAM_KEY, "term", "count * rarity AS weight"
    )


def fit_themes(weights_df: DataFrame, themes: int) -> ThemeModel:
    """Fit a model with the given number of `themes` to the output of `compute_term_weights`."""
    theme_ids = range(themes)
    with Scratch(weights_df.sparkSession, "themes") as scratch:
        weights_df = scratch.save(weights_df)
        odds_df, prev_log_likelihood = _initialize_theme_odds(
            weights_df, themes
        ), float("-inf")
        for iteration in range(MOST_PASSES):
            theme_totals = {
                f"total_{theme}": expr(f"sum(if(term IS NULL, 0, sums[{theme}]))")
                for theme in theme_ids
            }
            sums_df, metrics = scratch.save_measuring(
                _aggregate_theme_weights(odds_df, themes),
                fit=expr("sum(fit) / sum(weight)"),
                **theme_totals,
            )
            mix_expr = _array(f"sums[{theme}] / weight" for theme in theme_ids)
            term_probs_expr = _array(
                f"sums[{theme}] / {metrics[f'total_{theme}'] or 1:e}"
                for theme in theme_ids
            )
            mixes_df = sums_df.filter("term IS NULL").selectExpr(
                *STREAM_KEY, f"{mix_expr} AS mix"
            )
            vocabulary_df = sums_df.filter("term IS NOT NULL").selectExpr(
                "term", f"{term_probs_expr} AS chances"
            )
            if metrics["fit"] is None or (
                iteration > 1 and metrics["fit"] - prev_log_likelihood < LEAST_GAIN
            ):
                break
            odds_expr = _array(
                f"mix[{theme}] * chances[{theme}]" for theme in theme_ids
            )
            odds_df = (
                weights_df.join(mixes_df, STREAM_KEY)
                .join(vocabulary_df, "term")
                .withColumn("odds", expr(odds_expr))
            )
            prev_log_likelihood = metrics["fit"]
        return ThemeModel(
            materialize(mixes_df, "theme-mixes"),
            materialize(vocabulary_df, "theme-terms"),
        )


def find_themes(chat_df: DataFrame, themes: int = 12) -> DataFrame:
    """Return each stream's `share` of each `theme`, with the theme's top terms in `theme_terms`."""
    model = fit_themes(compute_term_weights(chat_df), themes)
    shares_df = model.mixes.select(
        *STREAM_KEY, posexplode("mix").alias("theme", "share")
    )
    labels_df = materialize(_label_themes(model.terms), "theme-labels")
    return shares_df.join(labels_df, "theme").select(
        *STREAM_KEY, "theme", "share", "theme_terms"
    )


def chat_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the themes found in chat and each stream's theme mixture."""
    return find_themes(Datasets(spark, data_dir).read("chat_records"))


def _initialize_theme_odds(weights_df: DataFrame, themes: int) -> DataFrame:
    """Add initial `odds`: the term's weight in each theme's seed profile, or uniform if no seed has it."""
    stream_sizes_df = weights_df.groupBy(*STREAM_KEY).agg(F.sum("weight").alias("size"))
    candidates_df = stream_sizes_df.orderBy(desc("size"), *STREAM_KEY).limit(
        CANDIDATES_PER_THEME * themes
    )
    candidate_weights_df = weights_df.join(candidates_df, STREAM_KEY, "left_semi")
    top_terms_df = top_n_per_group(
        candidate_weights_df,
        TERMS_PER_CANDIDATE,
        keys=STREAM_KEY,
        order=[desc("weight"), "term"],
    )
    profiles = defaultdict(dict)
    for row in sorted(top_terms_df.collect()):
        profiles[row[CHANNEL_ID_COL], row.stream_id][row.term] = row.weight
    seeds = _select_farthest_seeds(
        [_normalize_profile(profile) for profile in profiles.values()], themes
    )
    seed_weights = [
        (term, [seed.get(term, 0.0) for seed in seeds]) for term in set().union(*seeds)
    ]
    odds_df = weights_df.sparkSession.createDataFrame(
        seed_weights, "term string, odds array<double>"
    )
    uniform_odds = lit([1.0] * themes)
    return weights_df.join(broadcast(odds_df), "term", "left").withColumn(
        "odds", coalesce("odds", uniform_odds)
    )


def _normalize_profile(profile: dict[str, float]) -> dict[str, float]:
    l2_norm = hypot(*profile.values())
    return {term: weight / l2_norm for term, weight in profile.items()}


def _select_farthest_seeds(
    profiles: list[dict[str, float]], n_seeds: int
) -> list[dict[str, float]]:
    """Select seeds by farthest-first traversal. Seeds repeat if there are too few profiles."""
    seeds = profiles[:1]

    def max_seed_similarity(profile: dict[str, float]) -> float:
        return max(
            sum(weight * seed.get(term, 0) for term, weight in profile.items())
            for seed in seeds
        )

    while 0 < len(seeds) < n_seeds:
        seeds.append(min(profiles, key=max_seed_similarity))
    return seeds


def _aggregate_theme_weights(weights_df: DataFrame, themes: int) -> DataFrame:
    """Split each weight across themes by its `odds`, then sum per stream (null `term`) and per term."""
    total_odds_expr = " + ".join(f"odds[{theme}]" for theme in range(themes))
    theme_sum_exprs = (
        f"sum(weight * ({1 - SMOOTHING:e} * odds[{theme}] / chance + {SMOOTHING:e} / {themes}))"
        for theme in range(themes)
    )
    return (
        weights_df.withColumn("chance", expr(total_odds_expr))
        .groupingSets([STREAM_KEY, ["term"]], *STREAM_KEY, "term")
        .agg(
            expr(f"{_array(theme_sum_exprs)} AS sums"),
            F.sum("weight").alias("weight"),
            expr("sum(weight * ln(chance)) AS fit"),
        )
    )


def _array(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"


def _label_themes(vocabulary_df: DataFrame) -> DataFrame:
    """Label each theme with the terms that contribute most to its KL divergence from the average theme."""
    mean_prob = aggregate("chances", lit(0.0), lambda acc, prob: acc + prob) / size(
        "chances"
    )
    term_probs_df = vocabulary_df.withColumn("usual", mean_prob).select(
        "term", "usual", posexplode("chances").alias("theme", "chance")
    )
    divergence = expr("chance * ln(chance / usual)")
    top_terms_df = top_n_per_group(
        term_probs_df,
        TOP_TERMS_PER_THEME,
        keys=["theme"],
        order=[divergence.desc(), "term"],
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms_df.groupBy("theme").agg(
        array_join(sorted_terms, " ").alias("theme_terms")
    )
