"""Near duplicates among labelled vectors: spherical k-means cells, compared in blocks.

Spherical k-means places centres on the unit sphere, and each vector lies in
the cell of the centre that it has the greatest cosine with.  Within a cell,
cosines are products of matrices, in double precision; a large cell is cut into
blocks of about ``BLOCK`` vectors, which are compared pair by pair.  One vector
of each group of linked ones is kept.

A link can cross the border between two cells.  Vectors near a border therefore
also visit the cell beyond it, and each link is counted in one cell only.  Two
vectors with the wanted cosine are at most d apart, so one of them is within
d / 2 of the border: visiting all cells that near loses no link
(``certain=True``).  In many dimensions that would be most cells, though a
difference hardly ever points straight across a border.  By default vectors
visit the cells within ``DEVIATIONS`` standard deviations of a difference in a
random direction: about one link in 2000 whose cosine is just enough, and that
crosses a border, can be lost, and far fewer of the closer ones.  In up to 12
dimensions both are the same.

Only vectors with equal labels and equal lengths are compared.  Vectors that
are null, empty or zero, or hold null or non-finite components, and those
without a label link with nothing.  Rows that repeat an id are vectors of their
own.  A vector without an id can link others but names no group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.expressions import unit_hash
from tableprep.llm.near_duplicates import components
from tableprep.llm.storage import stored, table

COSINE = 0.93
DEVIATIONS = 3.5
BLOCK = 2048
#: Vectors, and components of vectors, that the centres are fitted to at most.
SAMPLE = 20_000
SAMPLE_COMPONENTS = 1 << 24
MOST_CENTRES = 4096
ROUNDS = 8

_PLACED = ("row", "vec_id", "label", "length", "cell", "home", "visits", "vector")


def fit_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centres of spherical k-means: unit vectors, ``count`` at most; one centre, anywhere, for no vectors."""
    vectors = _unit(vectors if len(vectors) else np.ones((1, vectors.shape[1])))
    centres = vectors[np.random.default_rng(12).permutation(len(vectors))[:count]]
    for _ in range(ROUNDS if len(centres) > 1 else 0):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square is too small or too large
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([np.empty((0, length)), *(chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, length) for chunk in chunks)])


def _places(centres: np.ndarray, reach: float):
    """Each vector in its cell, and in the cells within ``reach`` that it visits."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = np.zeros(batch.num_rows, np.int32)
            fits = np.flatnonzero(batch["length"].to_numpy() == centres.shape[1])
            near = _unit(_matrix(batch["vector"].take(pa.array(fits)), centres.shape[1])) @ centres.T
            home[fits] = best = np.argmax(near, axis=1)
            visits = near[np.arange(len(best)), best][:, None] - near <= reach * apart[best]
            visits[np.arange(len(best)), best] = False
            of, cells = np.nonzero(visits)
            visited: list[list[int]] = [[] for _ in home]
            for row, cell in zip(fits[of].tolist(), cells.tolist()):
                visited[row].append(cell)
            row = np.concatenate([np.arange(len(home)), fits[of]])
            at = {"cell": np.concatenate([home, cells]), "home": home[row]}
            rows = batch.take(pa.array(row))
            columns = [rows[name] for name in ("row", "vec_id", "label", "length")]
            columns += [pa.array(x, pa.int32()) for x in at.values()]
            columns += [pa.array(visited, pa.list_(pa.int32())).take(pa.array(row)), rows["vector"]]
            yield pa.RecordBatch.from_arrays(columns, _PLACED)

    return place


def _links(cosine: float):
    """For the vectors of two blocks of a cell, or of one: how many each links with, and the first of its group there."""

    def compare(rows: pa.Table) -> pa.Table:
        cell, length = rows["cell"][0].as_py(), rows["length"][0].as_py()
        vectors, home = _unit(_matrix(rows["vector"], length)), rows["home"].to_numpy()
        first, second = (np.flatnonzero(rows[name].to_numpy()) for name in ("in_one", "in_other"))
        linked = vectors[first] @ vectors[second].T >= cosine
        if rows["one"][0] == rows["other"][0]:
            linked &= np.arange(len(first))[:, None] < np.arange(len(second))
        at_home = home == cell
        linked &= at_home[first][:, None] | at_home[second]
        # A link over a border is found on both sides if both vectors visit; then the lower cell counts it.
        visits = rows["visits"].to_pylist()
        for other in np.unique(home[home < cell]).tolist():
            meets = np.array([other in v for v in visits]) & at_home
            linked &= ~(meets[first][:, None] & (home == other)[second]) & ~((home == other)[first][:, None] & meets[second])
        a, b = np.nonzero(linked)
        a, b = first[a], second[b]
        links = np.bincount(a, minlength=len(home)) + np.bincount(b, minlength=len(home))
        group, before = np.arange(len(home)), None
        while before is None or (group != before).any():
            before = group.copy()
            np.minimum.at(group, a, before[b])
            np.minimum.at(group, b, before[a])
            group = group[group]
        some = np.flatnonzero(links)
        row = rows["row"].to_numpy()
        return pa.table({"row": row[some], "links": links[some].astype(np.int64), "to": row[group[some]]})

    return compare


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, certain: bool = False) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of each row of ``vectors`` (``vec_id``, ``label``, ``embedding``).

    component_id: the smallest ``vec_id`` that links lead to, its own included.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.when(usable, F.col("label").cast("string")).alias("label"), F.when(usable, F.col("embedding").cast(kind)).alias("vector")
    ).withColumn("length", F.coalesce(F.size("vector"), F.lit(-1)))

    lengths = rows.filter("label is not null").groupBy("length").count().orderBy(F.desc("count"), "length").first()
    length, count = (lengths["length"], lengths["count"]) if lengths else (1, 0)
    wanted = max(1, min(SAMPLE, SAMPLE_COMPONENTS // length))
    fitted = rows.filter((F.col("length") == length) & (unit_hash("row") < wanted / max(count, 1))).select("vector").limit(2 * wanted).toArrow()
    # As many cells as keep both the cells and the number of centres small while the table grows.
    centres = fit_centres(_matrix(fitted["vector"], length), min(MOST_CENTRES, max(1, math.isqrt(count) // 4)))
    share = 1.0 if certain else min(1.0, DEVIATIONS / math.sqrt(length))
    reach = share * math.sqrt(2 - 2 * cosine) / 2 + 1e-9

    types = ("long", "long", "string", "int", "int", "int", "array<int>", kind)
    schema = ", ".join(map(" ".join, zip(_PLACED, types)))
    placed = stored(rows.select("row", "vec_id", "label", "length", "vector").mapInArrow(_places(centres, reach), schema), "placed-vectors")
    cells = placed.filter("label is not null").groupBy("label", "length", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = placed.filter("label is not null").join(cells, ["label", "length", "cell"])
    members = members.withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    members = members.withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
    members = members.select("*", (F.col("block") == F.col("one")).alias("in_one"), (F.col("block") == F.col("other")).alias("in_other"))
    found = members.drop("vec_id", "blocks", "block", "with").groupBy("label", "length", "cell", "one", "other")
    found = stored(found.applyInArrow(_links(cosine), "row long, links long, to long"), "vector-links")

    groups = components(found.filter("row != to").select(F.col("row").alias("a"), F.col("to").alias("b"))).toDF("row", "group")
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    every = placed.filter("cell = home").select("row", "vec_id").join(links, "row", "left").join(groups, "row", "left")
    every = every.withColumn("group", F.coalesce("group", "row"))
    names = every.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    result = every.join(names, "group").select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), "component_id")
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The links and the group of each stored vector."""
    return linked_vectors(table(spark, tables, "embeddings").select("vec_id", "label", "embedding"))
