"""Exact deduplication, backed by an index that supports incremental inserts and deletes.

Texts are duplicates if they are equal after removing ASCII whitespace. The index hash-partitions
the digests of this normalized *content* into buckets, each with a cuckoo filter. A filter miss
means the digest is definitely new, so its text is never compared. Only hits are verified against
the contents of their bucket. A filter that overflows is rebuilt at twice the size from the keys
stored with it.

Null text is treated as empty, and columns other than `doc_id` and `text` are ignored. Each text is
hashed in one piece regardless of length, which takes a few times its size in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from lapsewatch.llm.arrays import flat_bytes, to_list_column
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.corpus import wrap_in_struct, select_id_and_text, deduplicate_by_id
from lapsewatch.llm.cuckoo import CuckooFilter, FilterOverflowError
from lapsewatch.llm.stages import store, store_result
from lapsewatch.llm.words import WHITESPACE
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.operators.reshape import create_small_dataframe

KEYS_PER_BUCKET = 500_000

_PROBE_BATCH_SIZE = 2048
_CONTENT_SCHEMA = "doc_id bigint, chars int, content string, digest binary, key bigint"
_FILTER_SCHEMA = "bucket bigint, slots binary, keys array<bigint>, hits array<bigint>"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 bytes."""
    return unhex(sha2(content, 256))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Index the documents and return `DigestIndex.groups`. Empty input produces no rows."""
    spark = docs.sparkSession
    return store_result(spark, lambda: DigestIndex.empty(spark).insert(docs).groups())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns.

    Rows are first deduplicated by id; see `deduplicate_by_id`. All rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    duplicates = find_exact_duplicates(docs.filter("doc_id IS NOT NULL")).filter(
        "NOT kept"
    )
    return lookup_join(
        wrap_in_struct(docs), duplicates.select("doc_id"), ["doc_id"], "anti"
    ).select("row.*")


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of documents, with filters over their digests. Updates return a new index.

    Attributes:
        contents: One row per document: `doc_id`, text length in `chars`, normalized `content`,
            its `digest`, and a 64-bit `key` derived from the digest.
        filters: One row per `bucket`: the filter's `slots`, its `keys`, and the `hits` among them.
        buckets: The number of buckets. It grows with the index.
        digest: The content hash function. A weak one affects performance, but not correctness.
    """

    contents: DataFrame
    filters: DataFrame
    buckets: int
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def empty(
        cls, spark: SparkSession, digest: Callable[[Column], Column] = sha256
    ) -> "DigestIndex":
        """Create an empty index."""
        tables = create_small_dataframe(
            spark, [], _CONTENT_SCHEMA
        ), create_small_dataframe(spark, [], _FILTER_SCHEMA)
        return cls(*tables, spark.sparkContext.defaultParallelism, digest)

    def insert(
        self, docs: DataFrame, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> "DigestIndex":
        """Return a new index with these rows appended, even if their ids are already indexed."""
        new_contents = store(self._digested(docs))
        contents = self.contents.unionByName(new_contents)
        index = self._with_buckets(contents.count() // keys_per_bucket)
        key_counts = new_contents.select("key").mapInArrow(
            _count_keys_per_batch, "key bigint, copies bigint"
        )
        return replace(
            index,
            contents=contents,
            filters=store(index._per_bucket(key_counts, _insert_keys)),
        )

    def delete(self, doc_ids: DataFrame) -> "DigestIndex":
        """Return a new index without the rows that match `doc_ids`.

        A digest is removed when its last document is deleted. Null and unknown ids are ignored.
        """
        deleted_ids = LookupTable(
            doc_ids.select(col("doc_id").cast("bigint")).distinct(), ["doc_id"]
        )
        contents = deleted_ids.join_to(self.contents, "anti")
        affected_keys = deleted_ids.join_to(
            self.contents.select("doc_id", "key"), "semi"
        ).select("key")
        orphaned_keys = affected_keys.distinct().join(
            contents.select("key").distinct(), "key", "anti"
        )
        return replace(
            self,
            contents=contents,
            filters=store(self._per_bucket(orphaned_keys, _delete_keys)),
        )

    def known(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` of each row whose content is already indexed. Nothing is inserted."""
        queries = store(self._digested(docs))
        slots_only = replace(self, filters=self.filters.select("bucket", "slots"))
        hits = slots_only._per_bucket(
            queries.select("key").distinct(), _probe, "key bigint"
        )
        hit_lookup = LookupTable(hits, ["key"])
        join_keys = ["key", "content"]
        candidates = hit_lookup.join_to(
            self.contents.select(join_keys), "semi"
        ).distinct()
        return lookup_join(
            hit_lookup.join_to(queries, "semi"), candidates, join_keys, "semi"
        ).select("doc_id")

    def groups(self) -> DataFrame:
        """Map every indexed row to the canonical row of its duplicate group.

        The canonical row has the most code points, with ties broken by smallest id, nulls last.
        Identical rows each count towards the group size, and all get the same `kept` value.

        Returns:
            `doc_id`, `keep_id`, `group_size`, whether the row is `kept`, and its `digest`.
        """
        hit_lookup = LookupTable(
            self.filters.select(explode("hits").alias("key")), ["key"]
        )
        sort_key = expr("struct(-chars AS lack, doc_id IS NULL AS nameless, doc_id)")
        ranked = self.contents.withColumn("standing", sort_key)
        candidates = hit_lookup.join_to(ranked, "semi")
        verified = candidates.groupBy("digest", "content").agg(
            count("*").alias("size"), F.min("standing").alias("best")
        )
        # A group's content is only needed to resolve digest collisions.
        has_collision = count("*").over(Window.partitionBy("digest")) > 1
        groups = store(
            verified.withColumn("content", when(has_collision, col("content")))
        )

        metadata = ranked.drop("content")
        assigned = lookup_join(
            metadata, groups.filter("content IS NULL").drop("content"), ["digest"]
        )
        if not (collisions := groups.filter("content IS NOT NULL")).isEmpty():
            resolved = lookup_join(
                candidates, collisions, ["digest", "content"], "inner"
            ).drop("content")
            non_colliding = lookup_join(
                assigned, collisions.select("digest"), ["digest"], "anti"
            )
            assigned = non_colliding.unionByName(resolved)
        return assigned.withColumn("best", coalesce("best", "standing")).selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "coalesce(size, 1) AS group_size",
            "standing <=> best AS kept",
            "digest",
        )

    def save(self, directory: str) -> None:
        """Write the index to a new directory, with the contents clustered by bucket."""
        spark = self.contents.sparkSession
        sort_cols = [self._bucket(), "key", "doc_id"]
        bucketed = self.contents.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        bucketed.write.parquet(f"{directory}/contents", compression="zstd")
        self.filters.write.parquet(f"{directory}/filters")
        create_small_dataframe(
            spark, [(self.buckets,)], "buckets bigint"
        ).write.parquet(f"{directory}/summary")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        directory: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> "DigestIndex":
        """Read an index written by `save`. `digest` must be the function it was built with."""
        contents = spark.read.schema(_CONTENT_SCHEMA).parquet(f"{directory}/contents")
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{directory}/filters")
        return cls(
            contents,
            filters,
            spark.read.parquet(f"{directory}/summary").first()[0],
            digest,
        )

    def _digested(self, docs: DataFrame) -> DataFrame:
        content = reduce(F.replace, map(lit, WHITESPACE.decode()), text_or_empty())
        normalized = select_id_and_text(docs).select(
            "doc_id", length(text_or_empty()).alias("chars"), content.alias("content")
        )
        with_digest = normalized.withColumn("digest", self.digest(col("content")))
        return with_digest.withColumn("key", xxhash64("digest"))

    def _bucket(self) -> Column:
        return pmod("key", lit(self.buckets))

    def _with_buckets(self, min_buckets: int) -> "DigestIndex":
        """Redistribute the keys over `2 * min_buckets` buckets if below `min_buckets`."""
        if min_buckets <= self.buckets:
            return self
        stored_keys = self.filters.select(
            explode("keys").alias("key"), lit(1).alias("copies")
        )
        hit_keys = self.filters.select(explode("hits"), lit(1))
        resized = replace(self, filters=self.filters.limit(0), buckets=2 * min_buckets)
        return replace(
            resized,
            filters=store(
                resized._per_bucket(stored_keys.union(hit_keys), _insert_keys)
            ),
        )

    def _per_bucket(
        self,
        keys: DataFrame,
        bucket_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str = _FILTER_SCHEMA,
    ) -> DataFrame:
        keys_by_bucket = keys.withColumn("bucket", self._bucket()).groupBy("bucket")
        return (
            self.filters.groupBy("bucket")
            .cogroup(keys_by_bucket)
            .applyInArrow(bucket_fn, schema)
        )


def _count_keys_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate keys within each batch so that large duplicate groups don't skew a bucket."""
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(batch["key"]).flatten(), ["key", "copies"]
        )


def _insert_keys(state: pa.Table, arrivals: pa.Table) -> pa.Table:
    """Probe the filter with each incoming key, and insert the key if it is new."""
    cuckoo, stored_keys, hits = (
        _deserialize_filter(state),
        [_flatten_list_column(state, "keys")],
        [_flatten_list_column(state, "hits")],
    )

    def insert(new_keys: np.ndarray) -> None:
        nonlocal cuckoo
        stored_keys.append(new_keys)
        try:
            cuckoo.insert(new_keys)
        except FilterOverflowError:
            cuckoo = CuckooFilter.of(np.concatenate(stored_keys), 2 * len(cuckoo.slots))

    # Cap each key at two copies, since the second is enough to record a hit.
    pending = np.repeat(_keys(arrivals), np.minimum(arrivals["copies"].to_numpy(), 2))
    for start in range(0, len(pending), _PROBE_BATCH_SIZE):
        batch = pending[start : start + _PROBE_BATCH_SIZE]
        first_indices = np.unique(batch, return_index=True)[1]
        for keys in batch[first_indices], np.delete(batch, first_indices):
            is_hit = cuckoo.contains(keys)
            hits.append(keys[is_hit])
            insert(keys[~is_hit])

    # A false positive needs its own fingerprint, since the one it matched may be deleted later.
    distinct_hits = np.unique(np.concatenate(hits))
    insert(np.setdiff1d(distinct_hits, np.concatenate(stored_keys), assume_unique=True))
    bucket_rows = arrivals if len(arrivals) else state
    return _serialize_state(
        bucket_rows, cuckoo, np.concatenate(stored_keys), distinct_hits
    )


def _delete_keys(state: pa.Table, orphaned_keys: pa.Table) -> pa.Table:
    cuckoo = _deserialize_filter(state)
    keys = _keys(orphaned_keys)
    cuckoo.delete(keys)
    remaining = [
        np.setdiff1d(_flatten_list_column(state, name), keys)
        for name in ("keys", "hits")
    ]
    return _serialize_state(state, cuckoo, *remaining)


def _probe(state: pa.Table, queries: pa.Table) -> pa.Table:
    return queries.select(["key"]).filter(
        _deserialize_filter(state).contains(_keys(queries))
    )


def _deserialize_filter(state: pa.Table) -> CuckooFilter:
    if not len(state):
        return CuckooFilter.of(np.zeros(0, np.uint64))
    return CuckooFilter(flat_bytes(state["slots"])[0].view(np.uint16).copy())


def _keys(rows: pa.Table) -> np.ndarray:
    return rows["key"].to_numpy().view(np.uint64)


def _flatten_list_column(state: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(state[name]).to_numpy().view(np.uint64)


def _serialize_state(
    rows: pa.Table, cuckoo: CuckooFilter, keys: np.ndarray, hits: np.ndarray
) -> pa.Table:
    list_columns = [
        to_list_column(v.view(np.int64), np.array([0, len(v)])) for v in (keys, hits)
    ]
    columns = [rows["bucket"][:1], pa.array([cuckoo.slots.tobytes()]), *list_columns]
    return pa.table(columns, ["bucket", "slots", "keys", "hits"])
