"""Hard negatives: rows of another label that come close to an anchor, but not as close as its positives.

Anchors are searched in clusters. For a cluster, every candidate has an upper bound on its score
with any member: the angle between them is at least the candidate's angle to the cluster's centre
less that of the farthest member. Candidates are sorted by this bound once. Each member walks
the shared list from the top until the bound shows that no later candidate can enter its answer.

Anchors and candidates are cut into blocks, and each pair of blocks is one unit of work that
returns a few rows for each anchor. The best of them are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_package, work_dir

from .language import cluster_directions

#: Rows of a block at most, of candidates or of queries; a table this small is cut into one block per task.
BLOCK_ROWS = 100_000
_LEAST_ROWS = 2_000
#: Candidates that are scored at once, and members of a cluster that walk together.
_STRIDE, _MEMBERS = 1_024, 2_048
#: Queries for each cluster, and clusters at most.
_PER_CLUSTER, _CLUSTERS = 128, 64
_ANY = 1 << 62


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which add nothing to a score."""
    sizes = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(column), sizes.max(initial=0)))
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(column)), sizes), places] = pc.list_flatten(column).to_numpy()
    return rows


class Best:
    """The best candidates found so far for some queries: highest score first, ties by smaller id."""

    def __init__(self, queries: int, most: int):
        self.scores = np.full((queries, most), -_ANY, dtype=np.int64)
        self.ids = np.full((queries, most), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        most = self.scores.shape[1]
        touched = np.unique(rows)
        rows = np.concatenate([np.repeat(touched, most), rows])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, rows))
        rows, scores, ids = rows[order], scores[order], ids[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = rank < most
        self.scores[rows[kept], rank[kept]] = scores[kept]
        self.ids[rows[kept], rank[kept]] = ids[kept]


def search(queries: dict[str, np.ndarray], candidates: dict[str, np.ndarray], most: int, same: bool) -> Best:
    """The best candidates of each query whose score lies from ``low`` to ``high``.

    Both sides have ``id``, ``label`` and ``vector``. With ``same`` a candidate must share the
    query's label and not be the query itself; otherwise its label must differ.
    """
    best = Best(len(queries["id"]), most)
    width = max(queries["vector"].shape[1], candidates["vector"].shape[1])
    left, right = (np.pad(side["vector"], ((0, 0), (0, width - side["vector"].shape[1]))) for side in (queries, candidates))
    reach, norms = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    # Sums of whole numbers are exact as long as no partial sum outgrows the type.
    largest = reach.max(initial=0) * norms.max(initial=0)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    exact, listed = left.astype(kind), right.astype(kind)
    left /= np.maximum(reach, 1e-9)[:, None]
    right /= np.maximum(norms, 1e-9)[:, None]
    centres = cluster_directions(left, min(max(len(left) // _PER_CLUSTER, 1), _CLUSTERS))
    nearest = (left @ centres.T).argmax(axis=1)
    for number, centre in enumerate(centres):
        cluster = np.flatnonzero(nearest == number)
        if not len(cluster):
            continue
        spread = np.arccos(np.clip((left[cluster] @ centre).min(), -1, 1)) + 1e-6
        bound = norms * np.cos(np.maximum(np.arccos(np.clip(right @ centre, -1, 1)) - spread, 0))
        order = np.argsort(-bound)
        bound = bound[order]
        for start in range(0, len(cluster), _MEMBERS):
            members = cluster[start : start + _MEMBERS]
            for first in range(0, len(order), _STRIDE):
                least = np.maximum(queries["low"][members], best.scores[members, -1])
                going = reach[members] * bound[first] * (1 + 1e-6) + 1e-3 >= least
                members, least = members[going], least[going]
                if not len(members):
                    break  # no candidate from here on can enter any member's answer
                part = order[first : first + _STRIDE]
                scores = exact[members] @ listed[part].T
                fits = (scores >= least[:, None]) & (scores <= queries["high"][members, None])
                fits &= (queries["label"][members, None] == candidates["label"][part]) == same
                if same:
                    fits &= queries["id"][members, None] != candidates["id"][part]
                row, column = np.nonzero(fits)
                if len(row):
                    best.add(members[row], scores[row, column].astype(np.int64), candidates["id"][part[column]])
    return best


def _side(table: pa.Table, *columns: str) -> dict[str, np.ndarray]:
    table = table.combine_chunks()
    return {c: table[c].to_numpy() for c in columns} | {"vector": _matrix(pa.concat_arrays(table["vector"].chunks))}


def _nearest(queries: DataFrame, candidates: DataFrame, most: int, same: bool) -> DataFrame:
    """``id, pair, found, score, rank`` of the best candidates of each query ``id, pair``."""
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(rows: int, least: int) -> int:
        return max(-(-rows // BLOCK_ROWS), min(least, -(-rows // _LEAST_ROWS)), 1)

    across, down = blocks(queries.count(), 1), blocks(candidates.count(), tasks)
    # Each query meets every block of candidates, each candidate every block of queries.
    asked = (queries.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
             .withColumn("tile", F.col("other") * across + F.pmod(F.xxhash64("id", "pair"), F.lit(across))))
    listed = (candidates.select(*(F.col(c).alias(f"{c}_") for c in candidates.columns)).toDF(*candidates.columns)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
              .withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(down)) * across + F.col("other")))

    def mine(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "pair", "found", "score")})
        best = search(_side(left, "id", "label", "low", "high"), _side(right, "id", "label"), most, same)
        row, place = np.nonzero(best.scores > -_ANY)
        return pa.table({"id": left["id"].take(pa.array(row)), "pair": left["pair"].take(pa.array(row)),
                         "found": best.ids[row, place], "score": best.scores[row, place]})

    found = asked.groupBy("tile").cogroup(listed.groupBy("tile")).applyInArrow(
        mine, "id long, pair long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "pair").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components were multiplied by ``scale``
    and rounded down. An anchor's positives are its best rows of the same label. For each of
    them, the negatives are the best rows of other labels that score from ``low`` to ``high`` per
    cent of the positive's score. Higher scores come first, ties by smaller key.

    Rows take no part if their key, label or vector is NULL, if a component is NULL or not
    finite, or if the vector is longer than 2^22, so that every score fits. Of rows that share a
    key the least counts. Anchors without positives, and positives without negatives, have no
    rows; an empty table gives an empty result. Keys and labels are whole numbers; other columns
    are ignored.
    """
    spark = rows.sparkSession
    work_dir(spark)
    ship_package(spark)
    numbers = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= 1 << 22))
    taken = (rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
             .select(F.col(key).cast("long").alias("id"), is_anchor.alias("anchor"), F.col(label).cast("long").alias("label"),
                     F.transform(numbers, lambda x: x.cast("int")).alias("vector"))
             .where(F.sqrt(length) <= (1 << 22) * scale))
    held = taken.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").checkpoint()

    anchors = held.where("anchor").withColumn("pair", F.col("id"))
    every = anchors.withColumns({"low": F.lit(-_ANY + 1), "high": F.lit(_ANY)}).drop("anchor")
    near = (_nearest(every, held.drop("anchor"), positives, same=True)
            .select("id", F.col("found").alias("pair"), F.col("score").alias("positive_score")).checkpoint())
    # A negative score has no such range: half of it is more than 95 per cent of it.
    ranges = near.where("positive_score >= 0").withColumns({
        "low": F.expr(f"({low} * positive_score + 99) div 100"), "high": F.expr(f"{high} * positive_score div 100")})
    found = _nearest(ranges.drop("positive_score").join(anchors.drop("pair", "anchor"), "id"), held.drop("anchor"),
                     negatives, same=False)
    return found.join(near, ["id", "pair"]).select(
        F.col("id").alias("anchor_id"), F.col("pair").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
