"""Five-stage preprocessing pipeline from raw documents to token ids.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the ``documents`` schema. Inputs may contain nulls or duplicate rows, or be empty; each stage documents how it handles
them. Python workers are reused across stages, so every stage limits the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from mastlens.llm import byte_pairs
from mastlens.llm.batches import limit_arrow_batches
from mastlens.llm.decontamination import drop_contaminated
from mastlens.llm.jaccard import drop_near_duplicates
from mastlens.llm.language import drop_unidentified, fit_languages
from mastlens.llm.personal_data import fit_span_classifier, redact
from mastlens.llm.queries import MULTILINGUAL_RANKS
from mastlens.llm.tables import read_corpus, get_tokenizer_path
from mastlens.operators.profiling import compute_content_hash
from mastlens.runtime import resolve_output_dir
from mastlens.sources.stages import StageCache


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang``, and drop texts that are null, have no letters or can't be identified.

    A document's own ``lang`` may be null or wrong, so the filter ignores it. If there are texts with letters but none
    of them has a ``lang``, the stage fails instead of dropping the whole corpus.
    """
    limit_arrow_batches(spark)
    language_model = fit_languages(docs)
    if (
        not language_model.languages
        and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "No language can be learned, because no text with letters has a lang."
        )
    return drop_unidentified(docs, language_model)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are reduced to one. Documents with no words or a null id never match, and are kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item. Null texts are kept."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders like ``[EMAIL]`` and update ``n_chars`` in redacted rows. No rows are dropped."""
    limit_arrow_batches(spark)
    return redact(docs, fit_span_classifier(docs), length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the token ``ids``, ``n_tokens``, and ``round_trip``: whether the ids decode to the text.

    A null text has no tokens.
    """
    limit_arrow_batches(spark)
    vocabulary = byte_pairs.Vocabulary(
        byte_pairs.read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    )
    tokens_df = byte_pairs.encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    return tokens_df.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back for the next stage.

    Results go to ``<output_dir>/<stage>``, by default in a new directory under ``spark.checkpoint.dir``. Stages
    that an earlier run completed there, on the same documents and benchmark, are skipped.
    """
    docs, benchmark = read_corpus(spark, sf_dir), read_corpus(
        spark, sf_dir, "benchmark"
    )
    cache_key = (
        f"{compute_content_hash(docs)}; {compute_content_hash(benchmark)}"
        if output_dir
        else "a folder of its own"
    )
    stage_cache = StageCache(spark, resolve_output_dir(spark, output_dir), cache_key)
    for name, stage in STAGES:
        docs = spark.read.parquet(
            stage_cache.run(
                name, lambda path: stage(spark, docs, sf_dir).write.parquet(path)
            )
        )
    return docs
