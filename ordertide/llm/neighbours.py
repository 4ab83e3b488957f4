"""Approximate nearest neighbour search by cosine similarity, with one robust-pruned graph per shard.

Identical vectors are deduplicated into one node, so duplicates neither skew a shard nor trap a
search. Nodes are hash-partitioned by content, which keeps shards balanced however the vectors
cluster. Every query block is searched against every shard. Each task handles one block and a group
of shards (the ``shelf`` column), so a block is replicated once per shard group and only each
query's top results within the group are shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.pruned_graph import GraphConfig, beam_search, build_graph
from ordertide.operators.joins import lookup_join
from ordertide.operators.ordering import top_n_rows
from ordertide.sources.scratch import materialise, create_scratch_folder

_GROUP_SCHEMA = "dimension int, number int, groups long, ids binary, vectors binary"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "node": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class NeighbourIndex:
    """An index stored in ``folder`` as two tables: one row per shard, and a ``vec_id`` to ``node`` mapping."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str | None = None,
        config: GraphConfig = GraphConfig(),
        rows_per_shard: int = 4096,
    ) -> "NeighbourIndex":
        """Build an index over the ``vec_id`` and ``embedding`` columns and write it to a new folder.

        Rows with a null id are skipped, as are vectors that are null, all zero, or contain a null or
        non-finite component. Vectors of different dimensions are never compared. Larger shards take
        longer to build but make searches cheaper.
        """
        index = cls(
            vectors.sparkSession, folder or create_scratch_folder(vectors.sparkSession)
        )
        valid_vectors = _filter_valid_vectors(vectors)
        nodes = materialise(
            valid_vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
        )
        content_hash = F.struct(
            F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")
        ).alias("content")
        node_hashes = nodes.select(F.col("vec_id").alias("node"), content_hash)
        members = (
            valid_vectors.select("vec_id", content_hash)
            .join(node_hashes, "content")
            .select("node", "vec_id")
        )
        members.distinct().write.parquet(f"{index.folder}/members")

        def build_shard(table: pa.Table) -> pa.Table:
            shard = _pack_vectors(table)
            graph = build_graph(_l2_normalise(_unpack_vectors(shard, 0)[1]), config)
            return shard.append_column("graph", pa.array([graph.tobytes()]))

        shards = _group_vectors(nodes, rows_per_shard).applyInArrow(
            build_shard, f"{_GROUP_SCHEMA}, graph binary"
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(f"{index.folder}/shards")
        return index

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 96,
        rows_per_block: int = 16_384,
        shards_per_task: int = 8,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same columns as the indexed table; invalid rows produce no results. The
        score is the double-precision cosine similarity of the original vectors, with ties broken by
        the smaller id. Rows with the same id are deduplicated, keeping the best score. Other columns
        are ignored, and an empty index returns no rows. ``rows_per_block`` and ``shards_per_task``
        limit task memory and do not affect the results.
        """
        blocks = materialise(
            _group_vectors(_filter_valid_vectors(queries), rows_per_block).applyInArrow(
                _pack_vectors, _GROUP_SCHEMA
            )
        )
        shards = self.spark.read.parquet(f"{self.folder}/shards")
        num_shards = _max_group_count(shards)
        num_blocks = _max_group_count(blocks)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_shard_groups = max(
            math.ceil(num_shards / shards_per_task),
            min(num_shards, num_cores // num_blocks),
        )

        def partition_by_task(
            df: DataFrame, shard_group_id: Column, block_id: Column
        ) -> GroupedData:
            replicated = df.select(
                "*", shard_group_id.alias("shelf"), block_id.alias("block")
            )
            with_task_id = replicated.withColumn(
                "task", F.col("shelf") * num_blocks + F.col("block")
            )
            return with_task_id.repartitionById(
                num_shard_groups * num_blocks, "task"
            ).groupBy("task", "dimension")

        def search_shard_group(
            shard_group: pa.Table, query_block: pa.Table
        ) -> pa.Table:
            # Fetch k + 1 nodes, because the top node may contain only the query itself.
            return _search_shards(
                shard_group, query_block, k + 1, max(beam_width, k + 1)
            )

        candidates = (
            partition_by_task(
                shards, F.col("number") % num_shard_groups, _explode_range(num_blocks)
            )
            .cogroup(
                partition_by_task(
                    blocks, _explode_range(num_shard_groups), F.col("number")
                )
            )
            .applyInArrow(search_shard_group, "query_id long, node long, score double")
        )
        top_nodes = materialise(
            _rank_neighbours(candidates, "node", k + 1).drop("rank")
        )
        members = self.spark.read.parquet(f"{self.folder}/members")
        first_members = materialise(
            top_n_rows(members, ["vec_id"], k + 1, "place", ["node"])
        )
        neighbours = top_nodes.join(first_members, "node")
        return _rank_neighbours(
            neighbours.filter("vec_id != query_id") if exclude_self else neighbours,
            "vec_id",
            k,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_valid & F.isnotnull("vec_id")
    )


def _group_vectors(vectors: DataFrame, rows_per_group: int) -> GroupedData:
    """Hash-partition the vectors of each dimension into groups of about ``rows_per_group``, one per task."""
    with_dimension = vectors.withColumn("dimension", F.size("embedding"))
    group_counts = materialise(
        with_dimension.groupBy("dimension").agg(
            F.ceil(F.count("*") / rows_per_group).alias("groups")
        )
    )
    hashed = lookup_join(with_dimension, group_counts, ["dimension"]).withColumn(
        "draw", F.xxhash64("vec_id", "embedding")
    )
    bucketed = hashed.withColumn("number", F.pmod("draw", "groups").cast("int"))
    return bucketed.repartitionById(_max_group_count(group_counts), "number").groupBy(
        "dimension", "number"
    )


def _max_group_count(table: DataFrame) -> int:
    return table.agg(F.max("groups")).first()[0] or 1


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _rank_neighbours(df: DataFrame, id_col: str, k: int) -> DataFrame:
    best_scores = df.groupBy("query_id", id_col).agg(F.max("score").alias("score"))
    return top_n_rows(best_scores, [F.desc("score"), id_col], k, "rank", ["query_id"])


def _pack_vectors(table: pa.Table) -> pa.Table:
    table = table.sort_by("draw")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    packed = table.select(["dimension", "number", "groups"]).slice(0, 1)
    packed = packed.append_column(
        "ids", pa.array([table["vec_id"].to_numpy().tobytes()])
    )
    return packed.append_column("vectors", pa.array([values.tobytes()]))


def _unpack_vectors(table: pa.Table, row_idx: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's ids and vectors, rescaled by powers of two to avoid overflow without changing cosines."""
    ids = np.frombuffer(table["ids"][row_idx].as_buffer(), np.int64)
    buffer = table["vectors"][row_idx].as_buffer()
    dimension = table["dimension"][row_idx].as_py()
    vectors = np.frombuffer(
        buffer, f"f{buffer.size // (len(ids) * dimension)}"
    ).reshape(len(ids), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return ids, np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _search_shards(
    shard_group: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return each query's top ``k`` nodes across a group of shards, ranked by exact cosine similarity."""
    if not len(shard_group) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    query_ids, queries = _unpack_vectors(query_block, 0)
    shard_results = [
        _search_shard(shard_group, i, queries, k, beam_width)
        for i in range(len(shard_group))
    ]
    nodes, scores = _top_k(*map(np.hstack, zip(*shard_results)), k)
    return pa.table(
        [query_ids.repeat(nodes.shape[1]), nodes.ravel(), scores.ravel()],
        schema=_RESULT_SCHEMA,
    )


def _search_shard(
    shard_group: pa.Table,
    shard_idx: int,
    all_queries: np.ndarray,
    k: int,
    beam_width: int,
) -> tuple[np.ndarray, ...]:
    ids, vectors = _unpack_vectors(shard_group, shard_idx)
    graph = np.frombuffer(
        shard_group["graph"][shard_idx].as_buffer(), np.int32
    ).reshape(len(ids), -1)
    points = _l2_normalise(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for start in range(0, len(all_queries), _QUERY_BATCH_SIZE):
        queries = all_queries[start : start + _QUERY_BATCH_SIZE]
        nodes = beam_search(
            points, graph, _l2_normalise(queries), min(beam_width, len(ids))
        )
        dot_products = np.stack(
            [(vectors[column] * queries).sum(axis=1) for column in nodes.T], axis=1
        )
        scores = dot_products / (
            norms[nodes] * np.linalg.norm(queries, axis=1, keepdims=True)
        )
        results.append(_top_k(ids[nodes], scores, k))
    return tuple(map(np.vstack, zip(*results)))


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((nodes, -scores))[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
