"""Brute-force reference implementations of the corpus operators, plus edge-case texts and test helpers."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations, groupby
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mastlens.runtime import create_local_df

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \x0b\r\n",
    "a",
    "12 345 !!!",
    "Twice the same row.",
    "Twice the same row.",
    "nul\x00inside \x1c\x1d fields\x85and\xa0odd\u2028spaces",
    "ÉCOLE İstanbul ß 漢字かな 🙂🙂 e\u0301",
    "it's  <|endoftext|> they'll <s> 'VE   ",
    "a" * 3_000,
    "ab " * 2_000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(
    spark: SparkSession, texts: list[str | None], **extra_columns: str
) -> DataFrame:
    """Create a corpus DataFrame with a zero-based ``doc_id``; ``extra_columns`` adds constant string columns."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_local_df(
        spark, [(*row, *extra_columns.values()) for row in enumerate(texts)], schema
    ).coalesce(2)


def column(data: DataFrame | pa.Table, name: str, key: str = "doc_id") -> list:
    """Return a column's values sorted by ``key``."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.sort_by(key)[name].to_pylist()


def stored(data_dir: str, table: str = "documents") -> pa.Table:
    """Read a Parquet table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet")


def random_text(n_words: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate a text of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with a seed-specific token."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def encode_texts(texts: list[str | None]) -> list[bytes]:
    """Encode texts as UTF-8, treating null as empty."""
    return [(text or "").encode() for text in texts]


def sha256(value: str | bytes) -> str:
    """Return the SHA-256 hex digest."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def measure_contamination(
    text: str | None, items: list[tuple], width: int = 10
) -> tuple[int, int, list[str]]:
    """Return a text's word count, contaminated word count and matching benchmark item IDs."""

    def tokenize(value: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(_LOWER)
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(width, len(item))
        ngrams = [item[start : start + size] for start in range(len(item) - size + 1)]
        for start in range(len(words)):
            if size and words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each valid email address, IP address, card number and phone number."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (pii_type, match)
        for pii_type, (pattern, _) in detectors.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [
            (pii_type, *match.span())
            for pii_type, match in matches
            if detectors[pii_type][1](match[0])
        ],
        key=lambda s: s[1],
    )


def remove_repeated_spans(texts: list[bytes], window: int) -> list[tuple[int, bytes]]:
    """Return the number of duplicate spans removed from each text, and its remaining bytes."""
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        is_removed = [False] * len(text)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                is_removed[start : start + window] = [True] * window
        results.append(
            (
                sum(flag for flag, _ in groupby(is_removed)),
                bytes(b for b, flag in zip(text, is_removed) if not flag),
            )
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return a text's set of word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def jaccard_components(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[int]:
    """Return the smallest index in each text's connected component, using all-pairs Jaccard similarity."""
    shingle_sets, roots = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return roots


def leaf_of(values: Sequence) -> str:
    """Return the Merkle leaf digest of a row."""
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(digest: str, proof: list[tuple[str, str]]) -> str:
    """Apply a Merkle proof by hashing the digest with its siblings at each level."""
    for before, after in proof:
        digest = sha256(before + digest + after)
    return digest


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof, as the siblings before and after it at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256("".join(group)) for group in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def manifest(rows: list[tuple], arity: int) -> list[tuple]:
    """Return (row, position, subroot, root, proof) for each row. Rows must start with their key and group."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, members)), arity) for members in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, position, subroot, root, proofs[position] + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for position, row in enumerate(members)
    ]


def build_bm25_ranker(
    documents: list[tuple], k1_tenths: int, b_percent: int
) -> Callable[[str | None], list[tuple]]:
    """Return a function that maps a query to (rank, key, score) for every document with a non-zero BM25 score."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    indexed_docs = [
        (key, Counter(tokenize(text)))
        for key, text in documents
        if key is not None and tokenize(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in indexed_docs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in indexed_docs)

    def score(query_terms: list[str], term_freqs: Counter) -> int:
        length_norm = (
            100
            - b_percent
            + b_percent * term_freqs.total() * len(indexed_docs) // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(indexed_docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1_tenths * length_norm)
            )
            for term in query_terms
            if term in term_freqs
        )

    def rank_documents(query: str | None) -> list[tuple]:
        scored = sorted(
            (-score(tokenize(query), term_freqs), key)
            for key, term_freqs in indexed_docs
        )
        return [
            (rank, key, -negated_score)
            for rank, (negated_score, key) in enumerate(scored, 1)
            if negated_score
        ]

    return rank_documents


def path_templates(
    rows: list[tuple[str, bool | None]], template: str = ""
) -> list[tuple[str, str, float]]:
    """Return (path, template, purity) for each of a single host's labelled paths under ``template``."""

    def get_labels(subset: list[tuple]) -> list[bool]:
        return [label for _, label in subset if label is not None]

    def get_next_segment(row: tuple) -> str | None:
        return [*row[0].split("/"), None][template.count("/") + 1]

    def generalize_segment(segment: str) -> str:
        segment_labels, sibling_labels = (
            get_labels(
                [
                    row
                    for row in descendant_rows
                    if (get_next_segment(row) == segment) == is_match
                ]
            )
            for is_match in (True, False)
        )
        if min(len(segment_labels), len(sibling_labels)) >= 5:
            variance = (
                fmean(segment_labels + sibling_labels)
                * (1 - fmean(segment_labels + sibling_labels))
                * (1 / len(segment_labels) + 1 / len(sibling_labels))
            )
            if abs(fmean(segment_labels) - fmean(sibling_labels)) <= 1.96 * math.sqrt(
                variance
            ):
                return "*"
        return (
            segment
            if list(map(get_next_segment, descendant_rows)).count(segment) >= 5
            else "*"
        )

    terminal_rows, descendant_rows = (
        [row for row in rows if (get_next_segment(row) is None) == is_terminal]
        for is_terminal in (True, False)
    )
    segment_patterns = {
        segment: generalize_segment(segment)
        for segment in set(map(get_next_segment, descendant_rows))
    }
    results = [
        (
            path,
            template,
            (sum(get_labels(terminal_rows)) + 1) / (len(get_labels(terminal_rows)) + 2),
        )
        for path, _ in terminal_rows
    ]
    for pattern in set(segment_patterns.values()):
        results += path_templates(
            [
                row
                for row in descendant_rows
                if segment_patterns[get_next_segment(row)] == pattern
            ],
            f"{template}/{pattern}",
        )
    return results
