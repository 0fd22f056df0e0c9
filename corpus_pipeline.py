"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The four filter stages return the retained rows
unchanged, with all their columns; the last stage returns the position of every packed chunk. Texts that
are null, empty or have no letters are dropped in the first stage and duplicate rows in the second, but
each stage also handles such input on its own, as documented by its operator. Texts are never truncated,
ties are broken by smallest ID, extra columns pass through the filters regardless of name, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chatmere.llm.corpus import read_table
from chatmere.llm.decontamination import drop_contaminated
from chatmere.llm.digest_index import DigestIndex
from chatmere.llm.jaccard_join import drop_near_duplicates
from chatmere.llm.language import drop_unidentified, fit_language_model
from chatmere.llm.packing import build_packing_index
from chatmere.scratch import Scratch, tidying_up


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that clearly match no language."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical after whitespace normalization, keeping the smallest ID."""
    return DigestIndex.temporary(spark).drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences."""
    return build_packing_index(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_first_copies),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in shared storage and deleted once the next output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with tidying_up():
            docs = scratch.save(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
