"""Nearest neighbours by a permutation index.

Every vector is represented by its nearest pivots in order. Pivots have inverted files: the
vectors that list them, and at which place. A query adds up how far each vector's places differ
from its own (the footrule distance), reads only the files of its own pivots, and reranks the
closest orders by true distance.

The index is built in blocks of vectors, each with its own inverted files, and blocks of queries
meet blocks of the index. So one task holds one block of each, and work grows with the stated
queries times the vectors. Equal vectors are one entry that keeps only the ids that any answer
could name, so a vector that fills a third of the table costs no more than another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.tables import lowest_hashed, table
from ordercraft.sources.store import checkpoint_dir

#: Vectors that serve as pivots, picked by a hash of their id, and how many represent a vector.
PIVOTS, LISTED = 512, 128
#: Part of each block that is reranked, and the least number.
RERANKED, LEAST = 0.35, 200
BLOCK, QUERY_BLOCK = 8192, 1024


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    distance = (pivots * pivots).sum(axis=1) - 2 * vectors @ pivots.T
    listed = min(LISTED, len(pivots))
    near = np.argpartition(distance, listed - 1, axis=1)[:, :listed]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(distance, near, axis=1), axis=1, kind="stable"), axis=1)


def _search(queries, query_vectors, keys, vectors, pivots, nearest):
    """(query, key, distance) of the entries found for each query, ``nearest`` + 1 of them with all ties."""
    orders = _orders(vectors, pivots)
    listed = orders.shape[1]
    by_pivot = np.argsort(orders.ravel(), kind="stable")
    cuts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
    member, place = by_pivot // listed, by_pivot % listed
    take = min(len(keys), max(LEAST, int(RERANKED * len(keys))))
    for query, vector, order in zip(queries, query_vectors, _orders(query_vectors, pivots)):
        footrule = np.zeros(len(keys), np.int32)
        for own, pivot in enumerate(order):
            a, b = cuts[pivot], cuts[pivot + 1]
            footrule[member[a:b]] += np.abs(place[a:b] - own) - listed  # a pivot that is not listed counts as last
        near = np.argpartition(footrule, take - 1)[:take]
        difference = vectors[near] - vector
        distance = np.sqrt((difference * difference).sum(axis=1))
        kth = np.partition(distance, min(nearest, take - 1))[min(nearest, take - 1)]
        kept = distance <= kth
        yield np.full(kept.sum(), query), keys[near[kept]], distance[kept]


def _blocks(rows: DataFrame, key: str, size: int, name: str) -> DataFrame:
    """Rows of about ``size`` vectors each: the keys, and the vectors one after another."""
    blocks = -(-rows.count() // size)
    return (
        rows.groupBy(F.pmod(F.xxhash64(key), F.lit(max(1, blocks))).alias("_block"))
        .agg(F.collect_list(F.struct(key, "vector")).alias("_all"))
        .select(F.col(f"_all.{key}").alias(f"{name}_keys"), F.flatten("_all.vector").alias(f"{name}_vectors"))
    )


def nearest_neighbours(vectors: DataFrame, is_query, nearest: int = 10,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``nearest`` other rows of each query row: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on ``vec_id``. The score is the Euclidean distance of the given
    vectors in double precision; ties go to the smaller id. Rows without an id, with a null, empty or zero
    vector, or with a null or non-finite component take no part. Vectors must share one length,
    and a repeated id with equal vectors counts once. Other columns are ignored; without
    queries or candidates the result is empty.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> coalesce(abs(x) < double('infinity'), false)) and exists(vector, x -> x <> 0)"
    rows = rows.where(usable).distinct().withColumn("vector", F.expr("transform(vector, x -> x + 0D)"))
    rows = rows.withColumn("key", F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256)).checkpoint()
    # A query's own row is no answer, so one id more than asked for.
    ranked = rows.selectExpr("key", "vec_id", "row_number() over (partition by key order by vec_id) as place")
    ids = ranked.where(F.col("place") <= nearest + 1).select("key", "vec_id").checkpoint()
    entries = rows.groupBy("key").agg(F.first("vector").alias("vector"))
    found = lowest_hashed(entries, "key", PIVOTS).select("vector").toArrow().column(0).to_pylist()
    schema = "query_id long, key string, score double"
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = np.array(found)

    def search(batches):
        for batch in batches:
            for a, b, c, d in zip(*(batch.column(k) for k in ("query_keys", "query_vectors", "index_keys", "index_vectors"))):
                a, c = a.values.to_numpy(), np.array(c.as_py(), object)
                b, d = (x.values.to_numpy().reshape(-1, pivots.shape[1]) for x in (b, d))
                hits = [np.concatenate(x) for x in zip(*_search(a, b, c, d, pivots, nearest))]
                yield pa.RecordBatch.from_arrays([pa.array(hits[0]), pa.array(hits[1], pa.string()), pa.array(hits[2])],
                                                 names=["query_id", "key", "score"])

    queries = _blocks(rows.where(is_query).select("vec_id", "vector"), "vec_id", QUERY_BLOCK, "query")
    index = _blocks(entries, "key", BLOCK, "index")
    met = queries.crossJoin(index).repartition(F.xxhash64("query_keys", "index_keys"))
    hits = met.mapInArrow(search, schema)
    # Entries first, so that only answers meet the ids of their copies.
    few = hits.selectExpr("*", "rank() over (partition by query_id order by score) as place").where(F.col("place") <= nearest + 1)
    named = few.drop("place").join(ids, "key").where("vec_id <> query_id")
    ranked = named.selectExpr("query_id", "cast(row_number() over (partition by query_id order by score, vec_id) as int) as rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= nearest)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
