"""Queries that run each operator on a full corpus folder and return the results as flat columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    corpus,
    decontamination,
    packing,
    pii,
    quality_rules,
    simhash,
    token_files,
)
from contrail.llm.expressions import in_fold
from contrail.llm.language import LanguageTrainer
from contrail.llm.likelihood import TextModelTrainer
from contrail.llm.quality_model import QualityTrainer
from contrail.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file
from contrail.llm.toxicity import ToxicityTrainer
from contrail.session import new_work_dir

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

# (number of folds, fold held out from training) for each model.
TOXICITY_HOLD_OUT = (3, 1)
LIKELIHOOD_HOLD_OUT = (7, 2)
LANGUAGE_HOLD_OUT = (4, 2)
QUALITY_HOLD_OUT = (5, 0)

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains all or most of the item."""
    return decontamination.find_contamination(
        corpus.documents(spark, folder), corpus.benchmark(spark, folder)
    )


def grammar_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_work_dir(spark, "tokens")
    token_files.write(
        corpus.documents(spark, folder),
        output_dir,
        Encoder(tokenizer_file(STORAGE_TOKENIZER)),
    )
    n_tokens = (
        (F.octet_length("token_ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens")
    )
    stored_df = token_files.read_documents(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", n_tokens, F.crc32("token_ids").alias("ids_crc32")
    )


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the combined quality rules."""
    scored_df = quality_rules.apply_quality_rules(corpus.documents(spark, folder))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    components_df = simhash.near_duplicates(corpus.documents(spark, folder))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = corpus.documents(spark, folder)
    held_out = in_fold(*TOXICITY_HOLD_OUT)
    model = ToxicityTrainer().fit(docs, corpus.labels(spark, folder).filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as a string, plus counts and a digest of the spans in ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_spans(corpus.documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the suffix tree model."""
    docs = corpus.documents(spark, folder)
    held_out = in_fold(*LIKELIHOOD_HOLD_OUT)
    model = TextModelTrainer().fit(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored_df = model.score(docs).withColumn("held_out", held_out)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language and its number of monolingual spans."""
    docs = corpus.documents(spark, folder)
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions_df = LanguageTrainer().fit(docs.filter(~held_out)).identify(docs)
    span_count = F.size("stretches").alias("n_stretches")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", span_count
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return packing.pieces(
        packing.pack(
            corpus.documents(spark, folder), Encoder(tokenizer_file(PACKING_TOKENIZER))
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = corpus.documents(spark, folder)
    held_out = in_fold(*QUALITY_HOLD_OUT)
    model = QualityTrainer(metadata=("n_chars",)).fit(
        docs, corpus.labels(spark, folder).filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
