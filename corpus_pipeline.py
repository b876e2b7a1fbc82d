"""Five-stage pipeline that turns raw documents into packed training sequences."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.language import fit_language_model, filter_known_languages
from tallyworks.llm.near_duplicates import drop_near_duplicates
from tallyworks.llm.packing import WORD_TOKENIZER, pack_documents
from tallyworks.llm.secret_examples import starter_findings
from tallyworks.llm.secret_scan import fit_secret_forest, redact_secrets
from tallyworks.llm.tables import BENCHMARK, DOCUMENTS
from tallyworks.llm.tokens import get_tokenizer_path
from tallyworks.session import build_session
from tallyworks.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents to known languages, using a model fitted on the non-null ``lang`` labels.

    Texts that are null or contain no letters are dropped. If any labels exist, texts that match none of the
    labelled languages are dropped too.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each group.

    Rows with no ID or no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` from the redacted text. No documents are dropped."""
    redacted = redact_secrets(
        docs, fit_secret_forest(starter_findings(spark)), path="source"
    )
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences, treating null text as empty."""
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_document_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Every stage except the last preserves extra columns. Empty input produces empty output.
    """
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
