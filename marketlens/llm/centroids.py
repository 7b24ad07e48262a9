"""Centroid clustering (Lloyd's rounds) with the vectors split by dimension.

Vectors are stored as blocks of columns: a few thousand vectors by a few dozen
dimensions each.  A task that holds a block needs only the matching slice of the
centroids.  It computes its exact part of every squared distance; parts of the
same vectors are added up and give the nearest centroid.  Each block then adds
up its own columns per cluster, which gives its slice of the next centroids.

All arithmetic is on integers, so results don't depend on the order of rows or
on how they are spread.  Components beyond ``LIMIT`` count as ``LIMIT``, which
keeps every distance within 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from marketlens.llm.tables import read
from marketlens.operators.ordering import stable

#: Vectors in one block; bounds a task's memory.
CHUNK = 4096
#: Dimensions in one block.
WIDTH = 32
#: Largest size of an integer component.
LIMIT = 1 << 27


def _pack(values: np.ndarray) -> bytes:
    """A matrix of integers in the narrowest type that holds them, after one byte for its width."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    width = next(w for w in (1, 2, 4, 8) if -(1 << 8 * w - 1) <= low and high < 1 << 8 * w - 1)
    return bytes([width]) + values.astype(f"<i{width}").tobytes()


def _unpack(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(-1, columns).astype("i8")


def _blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Integer vectors as blocks of columns: ``chunk``, ``block``, ``ids`` (with block 0) and ``part``."""
    id_field = vectors.schema[0]
    schema = StructType([
        StructField("chunk", LongType()),
        StructField("block", IntegerType()),
        StructField("ids", ArrayType(id_field.dataType)),
        StructField("part", BinaryType()),
    ])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                ids, values = batch.slice(at, CHUNK).columns
                whole = np.floor(np.asarray(values.flatten(), "f8") * scale)
                whole = np.clip(whole, -LIMIT, LIMIT).astype("i8").reshape(-1, dimensions)
                starts = range(0, dimensions, WIDTH)
                yield pa.record_batch(
                    [
                        pa.array([at] * len(starts), pa.int64()),
                        pa.array(range(len(starts)), pa.int32()),
                        pa.array([None if d else ids.to_pylist() for d in starts], pa.list_(ids.type)),
                        pa.array([_pack(whole[:, d : d + WIDTH]) for d in starts], pa.binary()),
                    ],
                    ["chunk", "block", "ids", "part"],
                )

    # The blocks of a chunk are consecutive rows of one partition.
    blocks = vectors.mapInArrow(split, schema)
    row = F.monotonically_increasing_id() - F.col("block")
    return stable(blocks.withColumn("chunk", row))


def _partial_distances(blocks: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """Each block with its part of the squared distances to all ``k`` centroids.

    The centroids' slices have k * dimensions numbers in all, so every task gets them.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                centres = np.array(row["centroids"][0].as_py(), "i8")
                part = _unpack(row["part"][0].as_py(), centres.shape[1])
                found = np.stack([((part - c) ** 2).sum(axis=1) for c in centres], axis=1)
                yield row.drop_columns("centroids").append_column("distances", pa.array([_pack(found)], pa.binary()))

    schema = StructType([*blocks.schema.fields, StructField("distances", BinaryType())])
    return blocks.join(F.broadcast(centroids), "block").select(*blocks.columns, "centroids").mapInArrow(measure, schema)


def _nearest(chunk: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of and distance to the nearest centroid, the smaller number at equal distance."""
    total = sum(_unpack(d, k) for d in chunk["distances"].to_pylist())
    return total.argmin(axis=1), total.min(axis=1)


def _next_centroids(measured: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """Slices of the next centroids: the floor of each cluster's mean, or as before for an empty cluster."""

    def add_up(chunk: pa.Table) -> pa.Table:
        nearest, _ = _nearest(chunk, k)
        member = nearest == np.arange(k)[:, None]
        sums = []
        for data in chunk["part"].to_pylist():
            part = _unpack(data, (len(data) - 1) // data[0] // len(nearest))
            sums.append([part[m].sum(axis=0).tolist() for m in member])
        return pa.table({
            "block": chunk["block"],
            "sums": pa.array(sums, pa.list_(pa.list_(pa.int64()))),
            "counts": pa.array([member.sum(axis=1).tolist()] * len(sums), pa.list_(pa.int64())),
        })

    sums = measured.groupBy("chunk").applyInArrow(add_up, "block int, sums array<array<bigint>>, counts array<bigint>")
    # One row per component, so that tasks add up before rows are moved.
    clusters = sums.select("block", F.posexplode(F.arrays_zip("sums", "counts")).alias("cluster", "c"))
    parts = clusters.select("block", "cluster", "c.counts", F.posexplode("c.sums").alias("dimension", "sum"))
    total = parts.groupBy("block", "cluster", "dimension").agg(F.sum("sum").alias("s"), F.sum("counts").alias("n"))
    before = centroids.select("block", F.posexplode("centroids").alias("cluster", "c")).select(
        "block", "cluster", F.posexplode("c").alias("dimension", "old")
    )
    moved = before.join(total, ["block", "cluster", "dimension"], "left").withColumn(
        "value", F.expr("if(n > 0, (s - pmod(s, n)) div n, old)")
    )
    return _slices(moved)


def _slices(components: DataFrame) -> DataFrame:
    """One row per block from one row per component: its slice of all centroids, in order."""
    rows = components.groupBy("block", "cluster").agg(F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias("c"))
    rows = rows.select("block", F.struct("cluster", F.col("c.value").alias("values")).alias("row"))
    slices = rows.groupBy("block").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return slices.select("block", F.col("rows.values").alias("centroids"))


def cluster(
    vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, k: int, rounds: int, scale: int, seed: str
) -> tuple[DataFrame, DataFrame]:
    """Clusters of vectors whose components ``x`` count as ``floor(scale * x)``.

    Vectors that are null, have another number of components, or hold a null or
    non-finite component are left out.  The first centroids are the ``k`` vectors
    whose ids have the smallest SHA-256 of ``<seed>:<id>``, all vectors if there
    are fewer.  Each of ``rounds`` rounds assigns every vector to the nearest
    centroid and moves the centroids to the floor of their clusters' means.

    Returns the vectors (id, ``cluster``, ``distance``, the squared distance) and
    the last centroids (``cluster``, ``centroid``).  Both are empty without vectors.
    """
    values = F.col(vector_column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select(id_column, values.alias("v")).where((F.size("v") == dimensions) & finite)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    whole = F.transform("v", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))))
    # At most k rows.
    first = [r.whole for r in kept.orderBy(order, id_column, "v").limit(k).select(whole.alias("whole")).collect()]
    k = len(first)
    slices = [(b, [c[d : d + WIDTH] for c in first]) for b, d in enumerate(range(0, dimensions, WIDTH))]
    spark = vectors.sparkSession
    centroids = spark.createDataFrame(slices if k else [], "block int, centroids array<array<bigint>>")

    blocks = _blocks(kept, dimensions, scale)
    for _ in range(rounds):
        centroids = stable(_next_centroids(_partial_distances(blocks.drop("ids"), centroids, k), centroids, k))

    def assign(chunk: pa.Table) -> pa.Table:
        nearest, distance = _nearest(chunk, k)
        ids = next(x for x in chunk["ids"] if x.is_valid).values
        return pa.table({id_column: ids, "cluster": pa.array(nearest, pa.int32()), "distance": pa.array(distance)})

    schema = StructType([kept.schema[0], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    measured = _partial_distances(blocks, centroids, k).drop("part")
    assigned = measured.groupBy("chunk").applyInArrow(assign, schema)
    parts = centroids.select("block", F.posexplode("centroids").alias("cluster", "c"))
    last = parts.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("block", "c"))).alias("parts"))
    return assigned, last.select("cluster", F.flatten("parts.c").alias("centroid"))


def embedding_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Sixteen clusters of the 64-dimensional embeddings after three rounds.

    One row per vector with its cluster and squared distance, the sums of these
    distances over its cluster and over all vectors, and a digest of its centroid.
    """
    vectors, centroids = cluster(
        read(spark, path, "embeddings"), "vec_id", "embedding", dimensions=64, k=16, rounds=3, scale=64, seed="1"
    )
    vectors = stable(vectors)
    sums = vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # One row per cluster.
    of_cluster = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(
        F.broadcast(centroids.select("cluster", digest.alias("centroid_sha256"))), "cluster"
    )
    return vectors.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
