"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and vantage-point trees."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from lapsewatch.llm.arrays import concat_ranges, sizes_to_row_indices, iter_text_chunks
from lapsewatch.llm.corpus import wrap_in_struct, select_id_and_text, deduplicate_by_id
from lapsewatch.llm.vantage_trees import find_spanning_edges
from lapsewatch.llm.words import Words
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.joins import lookup_join
from lapsewatch.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and its 64-bit SimHash `fingerprint` as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. A shingle is a run of words joined by spaces, with A-Z lowercased. Text
    with fewer than `shingle_words` words forms one shingle. Null text and text with no words have
    fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fingerprints = _majority_bits(
                *_hash_shingles(Words.of(chunk["text"]), shingle_words)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
            )

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its cluster.

    Clusters are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. Each distinct fingerprint is searched once, but duplicate input rows are kept in
    the output. Rows with a null id are clustered normally, and `component_id` is null only if every
    id in the cluster is null. Other columns are ignored, and empty input produces empty output.
    Each text is fingerprinted whole regardless of length, using task memory proportional to its
    word count.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    aggregations = F.min("doc_id").alias("first_id"), count("*").alias("copies")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )

    # Most documents are singletons, so only clusters with multiple documents are joined back.
    labelled = lookup_join(
        distinct_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    non_singletons = materialize(
        labelled.filter("component IS NOT NULL OR copies > 1").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    component_ids = non_singletons.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = lookup_join(non_singletons, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, clusters, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`.

    All columns are preserved. Rows are first deduplicated by id; see `deduplicate_by_id`. Rows with
    a null id are always kept.
    """
    docs = deduplicate_by_id(docs)
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    return lookup_join(wrap_in_struct(docs), duplicate_ids, ["doc_id"], "anti").select(
        "row.*"
    )


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    joined, word_bounds = words.single_spaced()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], counts))
    slices = map(slice, word_bounds[starts].tolist(), (word_bounds[ends] - 1).tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes. Histograms count eight bits at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    bin_offsets = sizes_to_row_indices(counts) * 256
    majority = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            bin_offsets + byte, minlength=256 * len(counts)
        ).reshape(-1, 256)
        majority.append(
            np.packbits(2 * (histogram @ byte_to_bits) > counts[:, None], axis=1)
        )
    return np.hstack(majority).view("<i8").ravel()
