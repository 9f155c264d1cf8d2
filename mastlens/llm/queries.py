"""Report queries that each apply one operator to a full table, replacing long values with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    when,
)

from mastlens.llm import byte_pairs
from mastlens.llm.decontamination import find_benchmark_passages
from mastlens.llm.jaccard import near_duplicate_groups
from mastlens.llm.language import fit_languages, identify_languages
from mastlens.llm.minhash import minhash_groups
from mastlens.llm.personal_data import find_personal_data, fit_span_classifier
from mastlens.llm.personal_spans import BASE_KINDS
from mastlens.llm.repeats import remove_repeats
from mastlens.llm.search import build_index, search
from mastlens.llm.tables import read_corpus, get_tokenizer_path
from mastlens.llm.token_counts import count_tokens
from mastlens.llm.toxicity import fit_toxicity, score_toxicity
from mastlens.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    looks_like_junk,
)
from mastlens.runtime import checkpoint

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    matches_df = find_benchmark_passages(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents_df = read_corpus(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    predictions_df = identify_languages(
        documents_df, fit_languages(documents_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans and count the well-formed spans of each of the four base kinds."""
    documents_df = read_corpus(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(documents_df, fit_span_classifier(documents_df)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        _list_digest(format_spans(F.filter("spans", lambda span: span.base))).alias(
            "base_sha256"
        ),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on four fifths of the labels."""
    documents_df = read_corpus(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    train_df = documents_df.filter(~is_held_out)
    labels_df = read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = score_toxicity(
        documents_df, fit_toxicity(train_df, labels_df, fit_languages(train_df))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the multilingual BPE vocabulary and decode it again."""
    vocabulary = byte_pairs.Vocabulary(
        byte_pairs.read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    )
    return byte_pairs.encode_and_decode(
        read_corpus(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _list_digest(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed from each document by deduplicating substrings of at least 200 bytes."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    Template labels are learned from the rule verdicts or, where no rule matches, from the junk-page heuristic.
    """
    pages_df = apply_rules(read_corpus(spark, data_dir, "pages"), URL_RULES)
    is_junk = when(col("rule").isNull(), looks_like_junk("html"))
    classified_df = classify_urls(
        checkpoint(pages_df.select("page_id", "url", is_junk.alias("junk"))),
        URL_RULES,
        blocked="junk",
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=4, similarity=0.85
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than ``limit``."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8, keeping one per group."""
    return minhash_groups(read_corpus(spark, data_dir), shingle_words=4, similarity=0.8)


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return search(
        build_index(read_corpus(spark, data_dir)),
        read_corpus(spark, data_dir, "benchmark"),
        top=10,
    )
