"""Turn a table of raw documents into tokenised training text, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns, including any extra ones. Null text is treated as empty and stays
null, rows with a null id are processed like any other, and empty input produces empty output.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.bpe import BytePairCodec
from ordertide.llm.corpus import (
    read_corpus_table,
    repartition_if_small,
    resolve_tokenizer_path,
)
from ordertide.llm.decontamination import drop_contaminated
from ordertide.llm.jobs import WORD_VOCABULARY, trained_quality_network
from ordertide.llm.quality import filter_by_quality
from ordertide.llm.secret_scan import (
    MarkovRatio,
    build_training_samples,
    redact_secrets,
)
from ordertide.llm.simhash import drop_near_duplicates
from ordertide.session import build_session
from ordertide.sources.files import exists, move_path
from ordertide.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``; keep all if there are none."""
    return filter_by_quality(
        repartition_if_small(docs), trained_quality_network(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Also removes exact duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for modified texts."""
    return redact_secrets(docs, MarkovRatio.fit(build_training_samples(docs)))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded tokens.

    Existing columns with these names are overwritten.
    """
    codec = BytePairCodec(resolve_tokenizer_path(WORD_VOCABULARY))
    encoded_df = docs.withColumn("token_ids", codec.encode("text")).drop("text")
    decoded_hash = F.sha2(codec.decode("token_ids"), 256)
    return encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "decoded_sha256": decoded_hash}
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``. Each writes a Parquet table, which the next one reads.

    Output is written to a temporary path and renamed once complete, and stages whose table already
    exists are skipped. An interrupted run therefore resumes, and new input needs a new ``output_dir``.
    """
    base_dir = output_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{base_dir}/{name}"
        temp_path = f"{base_dir}/unfinished-{name}-{uuid.uuid4().hex}"
        if not exists(spark, table_path):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path)
            move_path(spark, temp_path, table_path)
        docs = spark.read.parquet(table_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for each stage's table; a stopped run resumes there"
    )
    arguments = parser.parse_args(argv)
    spark = build_session()
    run(spark, arguments.data, arguments.output)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(f'{arguments.output}/{name}').count()} documents"
        )


if __name__ == "__main__":
    main()
