"""Jobs that run each corpus operator over a full table in a data directory, with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.bpe import BytePairCodec
from ordertide.llm.byte_network import ByteNetwork
from ordertide.llm.corpus import (
    read_corpus_table,
    repartition_if_small,
    resolve_tokenizer_path,
)
from ordertide.llm.decontamination import contamination_report
from ordertide.llm.neighbours import NeighbourIndex
from ordertide.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from ordertide.llm.repeats import remove_repeats
from ordertide.llm.secret_scan import (
    MarkovRatio,
    build_training_samples,
    find_secret_spans,
)
from ordertide.llm.simhash import cluster_near_duplicates
from ordertide.llm.token_shards import TokenShards
from ordertide.llm.url_rules import Rule, RuleIndex, apply_url_rules
from ordertide.sources.scratch import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# Site allow and block rules for the crawl, followed by common URL patterns for gambling, adult,
# drug, advertising and link-farm pages, and for downloads.
CRAWL_RULES = (
    Rule.site("block", "net", "/"),
    Rule.site("allow", "example.net", "/en/"),
    Rule.site("block", "example.com", "/de/"),
    Rule.site("allow", "org", "/fr/"),
    Rule.pattern("block", "||casino-"),
    Rule.pattern("block", "-bets."),
    Rule.pattern("block", "||adult-"),
    Rule.pattern("block", "-pills."),
    Rule.pattern("block", "||ads-"),
    Rule.pattern("block", "||ads."),
    Rule.pattern("block", "||spam-"),
    Rule.pattern("block", ".exe^"),
)


def is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def trained_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network trained on the labels that are not held out."""
    score = quality_score("text", trained_quality_network(spark, data_dir)).alias(
        "score"
    )
    scored = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate cluster of every document."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document statistics."""
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in every document; ``base_sha256`` covers only those matching a known pattern."""
    model = MarkovRatio.fit(
        build_training_samples(read_corpus_table(spark, data_dir, "documents"))
    )
    findings = _read_documents(spark, data_dir).select(
        "doc_id", find_secret_spans(F.col("text"), model).alias("found")
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return findings.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("found", lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans("found").alias("spans"),
        count_spans("random"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text", packed=True).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.expr("length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors, output_dir).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = CRAWL_RULES
) -> DataFrame:
    """Allow or block every page by URL, reporting the site ``rule`` or ``pattern`` that decided the verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, RuleIndex.fit(rules, pages)).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rule_kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("rule_kind") == "pattern", F.col("rule")).alias("pattern"),
    )


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards and read back each document's offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocab_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    stored = TokenShards.write(
        documents, output_dir or create_scratch_folder(spark), vocab_path
    ).documents(packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and at which word positions."""
    return contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
