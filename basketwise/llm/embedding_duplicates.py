"""Near-duplicate embeddings: vectors of one label whose cosine reaches a limit.

1. Equal vectors of a label form one class and go on as one row with a weight.
2. Every vector belongs to the inverted list of its closest centroid and visits those of
   the next closest ones.  A visit carries only product-quantised codes of what separates
   the vector from its centroid: one byte per group of components.
3. In each list, looked-up tables of the members' products with all code words estimate
   the cosines.  What the codes lose is known per vector and bounds the error, so no pair
   of a list is missed; pairs are lost only if neither vector visits the other's list.
4. The vectors that remain meet again in full and the exact cosines decide.

Centroids and code words are fitted on a bounded sample.  Centroids keep apart, so a crowd
of near copies has one list and is not torn up.  Long lists are dealt in parts.  Tasks return
counts and one link per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.components import connected_components
from basketwise.llm.corpus import corpus_table
from basketwise.sources.sinks import materialize

SAMPLE = 20_000  # vectors that centroids and code words are fitted on, about
MOST_LISTS = 4_096
PROBES = 12  # lists that a vector is looked up in, its own included
GROUP = 8  # components that share a byte
CODE_WORDS = 256
PART_ROWS = 20_000  # members of a list held by one task
CELLS = 4_000_000  # pairs looked at together


class Quantizer(NamedTuple):
    centroids: np.ndarray  # list x component
    words: np.ndarray  # group x code word x component of the group


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision (none may be zero)."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _groups(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, GROUP).transpose(1, 0, 2)


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmax(points @ words.T - (words**2).sum(axis=1) / 2, axis=1)


def fit_quantizer(sample: np.ndarray, lists: int, min_cosine: float) -> Quantizer:
    """Centroids and code words from unit vectors; no two centroids could be near the same vector."""
    free, chosen = np.ones(len(sample), dtype=bool), []
    apart = 2 * min_cosine**2 - 1  # twice the angle
    while len(chosen) < lists and free.any():
        chosen.append(int(np.argmax(free)))
        free &= sample @ sample[chosen[-1]] < apart
        free[chosen[-1]] = False
    centroids = sample[chosen]
    left = _groups(sample - centroids[np.argmax(sample @ centroids.T, axis=1)])
    rng = np.random.default_rng(0)
    words = np.stack([part[rng.choice(len(part), CODE_WORDS, replace=len(part) < CODE_WORDS)] for part in left])
    for _ in range(6):
        for part, own in zip(left, words):
            near = _nearest(part, own)
            held = np.bincount(near, minlength=CODE_WORDS)
            sums = np.stack([np.bincount(near, part[:, k], CODE_WORDS) for k in range(GROUP)], axis=1)
            own[held > 0] = sums[held > 0] / held[held > 0, None]
    return Quantizer(centroids, words)


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def _placed(rows: DataFrame, model: Quantizer) -> DataFrame:
    """``rows`` (id, space, weight, embedding) with unit ``vector``, ``probes`` (its own list first) and codes."""
    width = model.centroids.shape[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if not len(part):
                continue
            vectors = np.zeros((len(part), width))
            for row, vector in zip(vectors, part["embedding"]):
                row[: len(vector)] = vector
            vectors = unit_rows(vectors)
            near = vectors @ model.centroids.T
            probes = np.argsort(-near, axis=1, kind="stable")[:, :PROBES].astype(np.int32)
            left = vectors - model.centroids[probes[:, 0]]
            codes = np.stack([_nearest(g, w) for g, w in zip(_groups(left), model.words)], axis=1)
            spelled = np.concatenate([w[c] for w, c in zip(model.words, codes.T)], axis=1)
            error = left - spelled
            out = part[["id", "space", "weight"]].copy()
            out["vector"] = [v.tobytes() for v in vectors]
            out["probes"] = list(probes)
            out["home"] = probes[:, 0]
            out["codes"] = [c.tobytes() for c in codes.astype(np.uint8)]
            out["lost"] = (vectors * error).sum(axis=1)
            out["error"] = np.linalg.norm(error, axis=1)
            yield out

    schema = "id long, space string, weight long, vector binary, probes array<int>, home int, codes binary, lost double, error double"
    return rows.mapInPandas(place, schema)


def _meet(members: DataFrame, visits: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Bring the visits of each list (space, list) together with its members.

    ``work(members)`` returns a function of each batch of visits, and one that ends the list;
    both yield frames.  Long lists are dealt in parts of members that all visits see.
    """
    key = ["space", "list"]
    long = members.groupBy(*key).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).filter("parts > 1")
    own_part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    dealt = members.join(long, key, "left").withColumn("part", own_part).withColumn("visiting", F.lit(False)).drop("parts")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    seen = visits.join(long, key, "left").withColumn("part", parts).withColumn("visiting", F.lit(True)).drop("parts")
    rows = dealt.unionByName(seen, allowMissingColumns=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, visit, finish = None, [], None, None
        for batch in batches:
            for place, rows in batch.groupby(["space", "list", "part"], sort=False):
                if place != current:
                    if finish:
                        yield from finish()
                    current, held, visit, finish = place, [], None, None
                own, guests = rows[~rows["visiting"]], rows[rows["visiting"]]
                if len(own):
                    held.append(own)
                if len(guests) and held:
                    if visit is None:
                        visit, finish = work(pd.concat(held))
                    yield from visit(guests)
        if finish:
            yield from finish()

    order = ["space", "list", "part", "visiting"]
    return rows.repartition("space", "list", "part").sortWithinPartitions(*order).mapInPandas(run, schema)


def _candidates(placed: DataFrame, model: Quantizer, min_cosine: float) -> DataFrame:
    """(id, space, list): vectors that may be near a member of a list, and members that a visit may be near."""
    reach = np.sqrt(2 - 2 * min_cosine)
    centroids, words = model.centroids.astype(np.float32), model.words.astype(np.float32)

    def work(members: pd.DataFrame):
        vectors, ids = _matrix(members["vector"], "<f8").astype(np.float32), members["id"].to_numpy()
        wanted = np.zeros(len(members), dtype=bool)
        place = members[["space", "list"]].iloc[0].tolist()

        def found(chosen: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"id": chosen, "space": place[0], "list": place[1]})

        def visit(guests: pd.DataFrame) -> Iterator[pd.DataFrame]:
            codes, homes = _matrix(guests["codes"], "u1"), guests["home"].to_numpy(dtype=np.int64)
            least = (min_cosine - 1e-5 - guests["lost"] - reach * guests["error"]).to_numpy(dtype=np.float32)
            own, hit = guests["id"].to_numpy(), np.zeros(len(guests), dtype=bool)
            step = max(1, CELLS // max(len(guests), CODE_WORDS * len(words)))
            for at in range(0, len(vectors), step):
                block = vectors[at : at + step]
                tables = np.einsum("gmk,gwk->gwm", _groups(block), words)
                cosines = (block @ centroids.T).T[homes]
                for table, code in zip(tables, codes.T):
                    cosines += table[code]
                near = (cosines >= least[:, None]) & (own[:, None] != ids[at : at + step])
                hit |= near.any(axis=1)
                wanted[at : at + step] |= near.any(axis=0)
            yield found(own[hit])

        return visit, lambda: iter([found(ids[wanted])])

    members = placed.select("id", "space", F.col("home").alias("list"), "vector")
    visits = placed.select("id", "space", F.explode("probes").alias("list"), "home", "codes", "lost", "error")
    return _meet(members, visits, work, "id long, space string, list int").distinct()


def _links(placed: DataFrame, wanted: DataFrame, min_cosine: float) -> DataFrame:
    """(a, found, b): per vector and list the number of vectors linked to it, and one that it is connected with."""

    def work(members: pd.DataFrame):
        vectors, ids = _matrix(members["vector"], "<f8"), members["id"].to_numpy()
        weights, probes = members["weight"].to_numpy(), np.stack(members["probes"].to_list())
        place, roots, found = members["list"].iloc[0], np.arange(len(members)), np.zeros(len(members), dtype=np.int64)

        def visit(guests: pd.DataFrame) -> Iterator[pd.DataFrame]:
            step = max(1, CELLS // len(members))
            for at in range(0, len(guests), step):
                own = guests.iloc[at : at + step]
                names, homes = own["id"].to_numpy(), own["home"].to_numpy()
                near = (_matrix(own["vector"], "<f8") @ vectors.T >= min_cosine) & (names[:, None] != ids)
                for linked in map(np.flatnonzero, near):
                    if len(linked) > 1:
                        joined = roots[linked]
                        if joined.min() != joined.max():
                            roots[np.isin(roots, joined)] = joined.min()
                met = near.any(axis=1)
                first = ids[near[met].argmax(axis=1)]
                # two members of different lists may meet in both: the lower list counts them, for both
                away = np.flatnonzero(met & (homes != place))
                for v in away:
                    if homes[v] < place:
                        near[v] &= ~(probes == homes[v]).any(axis=1)
                    found[near[v]] += own["weight"].iloc[v]
                yield pd.DataFrame({"a": names[met], "found": near[met] @ weights, "b": first})

        return visit, lambda: iter([pd.DataFrame({"a": ids, "found": found, "b": ids[roots]})])

    full = wanted.join(placed.select("id", "home", "weight", "probes", "vector"), "id")
    return _meet(full.filter("list = home"), full, work, "a long, found long, b long")


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = 0.93
) -> DataFrame:
    """(``id_col``, n_links, component_id) per row: how many others are linked to it, and the smallest id of its group.

    Two vectors are linked if their labels are equal and their cosine is ``min_cosine`` or more;
    a group is everything reachable by links.  Vectors that are null, empty or zero, or hold
    null, infinite or undefined components, and those without a label, are linked with
    nothing; so are vectors of different lengths.  Repeated rows and ids are rows of their own.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    space = F.when(usable, F.concat_ws("/", F.size(value), F.col(label_col).cast("string")))
    space = F.when(F.col(label_col).isNotNull(), space)
    same = ["space", "hash_a", "hash_b"]
    rows = vectors.select(
        F.monotonically_increasing_id().alias("id"), F.col(id_col).alias("name"), space.alias("space"), value.alias("embedding"),
        F.xxhash64(value).alias("hash_a"), F.xxhash64(F.lit(1), value).alias("hash_b"),
    )
    rows = materialize(rows, "vector-rows")
    firsts = rows.filter("space is not null").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    firsts = materialize(firsts, "vector-classes")
    classes = rows.select("id", "space", "embedding").join(firsts.select("id", "weight"), "id")

    size, width = firsts.count(), rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-width // GROUP) * GROUP
    picked = classes.select("embedding").sample(min(1.0, SAMPLE / max(size, 1)), seed=1).toPandas()["embedding"]
    sample = np.zeros((max(len(picked), 1), width))
    sample[0, 0] = 1
    for row, vector in zip(sample, picked):
        row[: len(vector)] = vector
    model = fit_quantizer(unit_rows(sample), max(1, min(MOST_LISTS, int(size**0.5))), min_cosine)

    placed = materialize(_placed(classes, model), "vector-codes")
    wanted = materialize(_candidates(placed, model, min_cosine), "vector-candidates")
    links = materialize(_links(placed, wanted, min_cosine), "vector-links")
    found = links.groupBy(F.col("a").alias("id")).agg(F.sum("found").alias("found"))
    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("id"), "component")
    known = firsts.join(found, "id", "left").join(groups, "id", "left").select(
        *same, (F.col("weight") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    named = rows.select("id", "name", *same).join(known, same, "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("name").alias("component_id"))
    return named.join(names, "component").select(F.col("name").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near-duplicates and its group; the first of each group is kept."""
    found = near_vectors(corpus_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
