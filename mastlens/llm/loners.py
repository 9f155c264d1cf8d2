"""Rule out matches between documents without pairwise comparison.

Documents generated from one template have similar sketches, and comparing them all takes quadratic time. Their unique
content distinguishes them. A shingle is private if it occurs in exactly one document. If a document has p private and
s other shingles, its similarity to any document with at least p private shingles is at most s / (s + 2p). A document
is isolated (a "loner") if this bound is below the threshold. Two isolated documents can never match, because the bound
of the one with fewer private shingles applies to the pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mastlens.llm.arrays import lengths_of
from mastlens.llm.batches import split_batches
from mastlens.llm.selection import filter_by_ids
from mastlens.llm.shingles import shingle_tokens


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct tokens, with their document frequency in the batch and first document id."""
    for batch in split_batches(batches):
        sets = shingle_tokens(batch["bytes"].to_pylist(), width)
        tokens, first_indices, doc_counts = np.unique(
            np.concatenate(sets), return_index=True, return_counts=True
        )
        ids = batch["id"].to_numpy().repeat(lengths_of(sets))[first_indices]
        yield pa.record_batch(
            [tokens.view(np.int64), doc_counts, ids], ["token", "holders", "id"]
        )


def find_loners(
    ids: DataFrame, texts: DataFrame, sizes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the documents that are isolated within ``ids``. No two of them reach a similarity of ``threshold``.

    ``texts`` has columns ``id`` and ``bytes``. ``sizes`` has ``id`` and ``size``, the row's number of distinct
    ``width``-word shingles. Ids with multiple rows and texts without shingles are never returned.
    """
    count_frequencies = partial(_count_document_frequencies, width=width)
    token_counts = filter_by_ids(texts, ids).mapInArrow(
        count_frequencies, "token long, holders long, id long"
    )
    private_tokens = (
        token_counts.groupBy("token")
        .agg(F.sum("holders").alias("holders"), F.min("id").alias("id"))
        .filter("holders = 1")
    )
    single_row_ids = (
        sizes.groupBy("id")
        .agg(count("*").alias("rows"), F.max("size").alias("size"))
        .filter("rows = 1")
    )
    doc_stats = (
        private_tokens.groupBy("id")
        .agg(count("*").alias("private"))
        .join(single_row_ids, "id")
    )
    size, private = col("size"), col("private")
    return doc_stats.filter(
        (size - private) * threshold.denominator
        < (size + private) * threshold.numerator
    ).select("id")
