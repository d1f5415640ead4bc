"""Find near-duplicate documents with a chosen-path similarity join on their MinHash tokens.

Follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each tree
node samples on average ``1 / threshold`` MinHash functions and, for each one, routes documents to
child nodes by token. Two documents at the threshold are therefore expected to share one node at
every depth, while less similar ones quickly diverge. Small nodes are compared exhaustively, large
ones are split further, and enough independent trees are built to reach the target recall.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgergate.llm.arrays import (
    distinct,
    mix64,
    generate_odd_constants,
    lengths_to_offsets,
    segment_sums,
    to_binary,
)
from ledgergate.llm.clustering import (
    Comparator,
    SimilarityCriteria,
    cluster_similar_texts,
)
from ledgergate.llm.tasks import (
    join_annotations,
    materialize_and_free_shuffle,
    make_text_udf,
)
from ledgergate.llm.words import NON_WHITESPACE, Words
from ledgergate.operators.lookup import skew_safe_join

N_HASHES = 256
MULTIPLIERS = generate_odd_constants(N_HASHES, seed=2).astype(np.uint32)
# Computing node sizes requires a shuffle, so descend this many levels between size checks.
LEVELS_PER_PASS = 4
MAX_DEPTH = 12
# Margin, in standard deviations, before the sketch filter rejects a pair at the threshold.
SKETCH_MARGIN = 4.5


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A shingle is a sequence of ``shingle_words`` whitespace-delimited words with ASCII letters
    lowercased; a shorter text is a single shingle. Documents are linked if the Jaccard similarity
    of their full shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and that document is kept. Links are found with probability ``recall``
    even at exactly the threshold and at maximum tree depth.

    Texts that are null or have no words are never linked. Nor are rows with a null id, which are
    kept with a null component. Rows that share an id are each evaluated on their own text.
    """
    sketch = _make_sketch_udf(shingle_words)("text").alias("found")
    sketches = docs.select("doc_id", xxhash64("text").alias("text_hash"), sketch)
    sketches = materialize_and_free_shuffle(
        sketches.select("doc_id", "text_hash", "found.*"), "shingle-sets"
    )
    is_eligible = "doc_id IS NOT NULL AND size > 0"
    distinct_sets = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(expr("min(struct(doc_id, text_hash, size, sketch, tokens)) AS first"))
        .select(monotonically_increasing_id().alias("id"), "digest", "first.*")
    )
    distinct_sets = materialize_and_free_shuffle(distinct_sets, "distinct-sets")

    def fetch_texts(df: DataFrame) -> DataFrame:
        doc_keys = df.join(
            distinct_sets.selectExpr("id", "doc_id AS noted_id", "text_hash"), "id"
        )
        joined = join_annotations(docs.select("doc_id", "text"), doc_keys).filter(
            "xxhash64(text) = text_hash"
        )
        return joined.select(*df.columns, "text")

    def refine_nodes(nodes: DataFrame) -> DataFrame:
        return _split_nodes(
            nodes.join(distinct_sets.select("id", "tokens"), "id"), threshold
        )

    roots = explode(
        sequence(lit(1), lit(required_tree_count(threshold, recall)))
    ).alias("bucket")
    labels = cluster_similar_texts(
        _split_nodes(distinct_sets.select("*", roots), threshold),
        fetch_texts,
        _build_similarity_measure(shingle_words, threshold),
        refinements=[refine_nodes] * (MAX_DEPTH // LEVELS_PER_PASS - 1),
    )

    labelled = distinct_sets.join(labels, "id", "left")
    labelled = labelled.select(
        "digest", "doc_id", coalesce("label", "id").alias("label")
    )
    min_doc_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    components = materialize_and_free_shuffle(
        skew_safe_join(labelled.drop("doc_id"), min_doc_ids, ["label"]).drop("label"),
        "classes",
    )
    return (
        skew_safe_join(
            sketches.select("doc_id", "size", "digest"), components, ["digest"]
        )
        .withColumn("component_id", expr(f"if({is_eligible}, smallest, doc_id)"))
        .selectExpr("doc_id", "size AS n_shingles", "component_id")
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Drop every row whose id ``find_near_duplicates`` flags as a duplicate; keep all columns."""
    duplicates = find_near_duplicates(docs, **kwargs).filter("NOT kept")
    return join_annotations(
        docs,
        materialize_and_free_shuffle(
            duplicates.selectExpr("doc_id AS noted_id"), "copies"
        ),
        "left_anti",
    )


def required_tree_count(threshold: float, recall: float) -> int:
    """Return the tree count needed to reach ``recall`` at ``MAX_DEPTH`` for pairs at ``threshold``."""
    base_fanout, extra_branch_prob = divmod(1 / threshold, 1)
    collision_prob = 1.0
    for _ in range(MAX_DEPTH):
        miss_prob = 1 - threshold * collision_prob
        collision_prob = 1 - miss_prob**base_fanout * (
            1 - extra_branch_prob * (1 - miss_prob)
        )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = Words(texts, NON_WHITESPACE)
    hashes, _ = words.shingles(shingle_words)
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    return [
        distinct(hashes[start : start + n]) for start, n in zip(words.offsets, counts)
    ]


def _make_sketch_udf(shingle_words: int):
    """Build a UDF for a shingle set's size, 128-bit digest, and 8-bit and 1-bit MinHash values."""

    def compute_sketches(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        starts = lengths_to_offsets(sizes)[:-1]
        # A sentinel gives a trailing empty set a valid start index; it never lowers a set's minimum.
        values = np.concatenate([*sets, np.zeros(1, np.uint64)]).astype(np.uint32)
        minhashes = np.empty((N_HASHES, len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(MULTIPLIERS, minhashes):
            np.multiply(values, multiplier, out=permuted)
            permuted[-1] = 2**32 - 1
            np.minimum.reduceat(permuted, starts, out=row)
        tokens = mix64(minhashes.T.astype(np.uint64)).astype(np.uint8)
        return {
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "tokens": to_binary(tokens),
            "sketch": to_binary(np.packbits(tokens & 1, axis=1)),
        }

    return make_text_udf(
        compute_sketches, "size long, digest binary, tokens binary, sketch binary"
    )


def _split_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Route the members of each node (``bucket``) ``LEVELS_PER_PASS`` levels down their tree."""
    base_fanout, extra_branch_prob = divmod(1 / threshold, 1)
    base_choices, extended_choices = (
        lit(list(range(int(base_fanout) + extra))) for extra in (0, 1)
    )
    has_extra_branch = pmod(F.hash("bucket"), 2**16) < extra_branch_prob * 2**16
    choice = explode(when(has_extra_branch, extended_choices).otherwise(base_choices))
    token = f"substring(tokens, 1 + pmod(hash(bucket, choice), {N_HASHES}), 1)"
    for _ in range(LEVELS_PER_PASS):
        nodes = nodes.withColumn("choice", choice)
        nodes = nodes.withColumn("bucket", expr(f"xxhash64(bucket, choice, {token})"))
    return nodes.select("bucket", "id", "size", "sketch")


def _build_similarity_measure(
    shingle_words: int, threshold: float
) -> SimilarityCriteria:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def build_comparator(batch: pa.RecordBatch) -> Comparator:
        sets = shingle_sets(batch["text"], shingle_words)

        def is_similar(query_idx: int, candidates: np.ndarray) -> np.ndarray:
            query = sets[query_idx]
            candidate_hashes = np.concatenate([sets[i] for i in candidates])
            offsets = lengths_to_offsets([len(sets[i]) for i in candidates])
            is_shared = (
                query.take(np.searchsorted(query, candidate_hashes), mode="clip")
                == candidate_hashes
            )
            n_shared = segment_sums(is_shared.astype(np.int64), offsets)
            return denominator * n_shared >= numerator * (
                len(query) + np.diff(offsets) - n_shared
            )

        return is_similar

    flip_prob = (1 - threshold) / 2
    max_hamming_distance = N_HASHES * flip_prob + SKETCH_MARGIN * math.sqrt(
        N_HASHES * flip_prob * (1 - flip_prob)
    )
    return SimilarityCriteria(
        threshold, math.ceil(max_hamming_distance), build_comparator
    )
