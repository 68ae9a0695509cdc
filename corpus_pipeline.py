"""Transform raw documents into packed training sequences.

Each stage reads the previous stage's output, and its result is materialized as Parquet before the next begins. Losing
an executor therefore recomputes at most part of one stage, and every intermediate corpus can be inspected.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import corpus, decontamination, packing, pii, simhash
from contrail.llm.expressions import in_fold
from contrail.llm.quality_model import QualityTrainer
from contrail.llm.queries import PACKING_TOKENIZER, QUALITY_HOLD_OUT
from contrail.llm.tokens import Encoder, tokenizer_file
from contrail.session import build_session, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the corpus labels for ``docs`` and drop the documents it rejects.

    Each row is scored independently, including empty and null texts. If no document has a label, all rows are kept.
    """
    labels = corpus.labels(spark, sf_dir).filter(~in_fold(*QUALITY_HOLD_OUT))
    return QualityTrainer(metadata=("n_chars",)).fit(docs, labels).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates.

    Identical rows are deduplicated, and all empty and null texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark. Empty and null texts are kept."""
    return decontamination.remove_contaminated(docs, corpus.benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept, and a null text gets a null count."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. An empty or null text produces only the end-of-document token."""
    return packing.pack(docs, Encoder(tokenizer_file(PACKING_TOKENIZER)))


# Every stage except the last preserves its input schema, and all stages return no rows for empty input.
STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the packed sequences."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the corpus given on the command line and write the sequences as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(SparkSession.getActiveSession() or build_session(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
