"""Near-duplicate embeddings within each label, by exact cosine similarity.

Unit vectors of cosine t or more are at most 2 - 2t apart in squared
distance. After a rotation that spreads this distance evenly, the vectors are
split into blocks of coordinates. At least one block then holds no more than
its proportional share of the distance. So each block is range-joined on its
own. A label with many vectors is cut into cells at quantiles of the block's
coordinates; a vector lies in one cell, and is also sent to those that its
range reaches. Within a cell, halving the vectors again and again leaves each
few with only those that their range reaches. Candidates are verified on the
whole vectors. A pair that several blocks find counts in the first of them,
so no list of pairs has to be made and de-duplicated.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.components import connected_components, local_components
from snapmart.session import Staged

BLOCKS = 8
#: A label with more vectors is cut into cells; a cell with still more is dealt out, so that a task never holds more than twice as many.
CELL_ROWS = 8192
CUTS = 16  # parts into which a coordinate may be cut
CUT_COORDINATES = 12  # how many of a block's coordinates may be cut
#: Within a task, vectors are halved until no more than so many pairs are left to compare at once.
LEAF_PAIRS = 16_384
SLACK = 1e-9  # of a squared distance, far above rounding errors


@lru_cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def _blocks(size: int, least: float) -> list[tuple[slice, float]]:
    """Each block's coordinates, and its share of the squared distance that ``least`` allows."""
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    whole = max(0.0, 2 - 2 * least) + SLACK
    return [(slice(a, b), whole * (b - a) / size) for a, b in zip(edges, edges[1:], strict=False)]


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares within range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _vectors(batch: pa.RecordBatch):
    """For each length of vector: its rows in the batch, and their unit vectors after the rotation."""
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        rows = batch.filter(pa.array(sizes == size))
        vectors = rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        yield rows, vectors, _units(vectors) @ _rotation(int(size))


def _turn(batches):
    for batch in batches:
        for rows, _, turned in _vectors(batch):
            yield pa.RecordBatch.from_arrays([rows["label"], rows["size"], pa.array(list(turned))], ["label", "size", "turned"])


def _cuts(quantiles: np.ndarray, splits: int, reach: float) -> list[np.ndarray]:
    """Where to cut each coordinate of a block, so that about 2 ** ``splits`` cells of equal content result.

    ``quantiles`` has a row for each coordinate. Cuts are further apart than
    the range, which therefore ends in a neighbouring cell.
    """
    cuts = []
    for number, values in enumerate(quantiles[:CUT_COORDINATES]):
        halvings = min(splits // len(quantiles[:CUT_COORDINATES]) + (number < splits % len(quantiles[:CUT_COORDINATES])), CUTS.bit_length() - 1)
        step, kept = CUTS >> halvings, []
        for value in values[step - 1 :: step] if halvings else ():
            if not kept or value - kept[-1] > 1.01 * reach:
                kept.append(value)
        cuts.append(np.array(kept))
    return cuts


def _cells(block: np.ndarray, cuts: list[np.ndarray], budget: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the cells that they reach, given a block's coordinates. Each row's own cell comes first, in the order of rows."""
    rows, cells, spent = np.arange(len(block)), np.zeros(len(block), np.int64), np.zeros(len(block))
    for number, inner in enumerate(cuts):
        if not len(inner):
            continue
        edges = np.concatenate(([-np.inf], inner, [np.inf]))
        x = block[rows, number]
        own = np.searchsorted(inner, x, "right")
        found = [(rows, cells * CUTS + own, spent)]
        for side, edge in ((-1, edges[own]), (1, edges[own + 1])):
            away = spent + (x - edge) ** 2
            near = away <= budget + SLACK
            found.append((rows[near], cells[near] * CUTS + own[near] + side, away[near]))
        rows, cells, spent = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return rows, cells


def _spread(least: float, with_vectors: bool):
    """Rows of the range join; without vectors, only the cells, to count them."""

    def run(batches):
        for batch in batches:
            for every, vectors, turned in _vectors(batch):
                labels = every["label"].dictionary_encode().indices.to_numpy()
                labels = np.where(every["splits"].to_numpy() > 0, labels, -1)  # labels without cuts are treated as one
                for label in np.unique(labels):
                    at = np.flatnonzero(labels == label)
                    splits, quantiles = every["splits"][at[0]].as_py(), every["quantiles"][at[0]].as_py()
                    for number, (part, budget) in enumerate(_blocks(turned.shape[1], least)):
                        cuts = _cuts(np.array(quantiles[part]), splits, budget**0.5) if splits else []
                        rows, cells = _cells(turned[at, part], cuts, budget)
                        sent = every.select(["label", "size", "node", "copies"] if with_vectors else ["label", "size"]).take(pa.array(at[rows]))
                        columns = [pa.array(np.full(len(rows), number, np.int32)), pa.array(cells), pa.array(np.arange(len(rows)) < len(at))]
                        names = [*sent.schema.names, "block", "cell", "home"]
                        if with_vectors:
                            columns.append(pa.array([vectors[i].tobytes() for i in at[rows]], pa.binary()))
                            names.append("vector")
                        yield pa.RecordBatch.from_arrays([*sent.columns, *columns], names)

    return run


def _within_reach(own: np.ndarray, other: np.ndarray, block: np.ndarray, budget: float):
    """Split the pairs of ``own`` and ``other`` rows into small groups, leaving out most that are too far apart in the block.

    The own rows are halved at the median of their widest coordinate. Each half
    goes on with the others whose distance from its bounding box is within ``budget``.
    """
    left = [(own, other)]
    while left:
        own, other = left.pop()
        low, high = block[own].min(0), block[own].max(0)
        box = np.clip(block[other], low, high)
        box -= block[other]
        other = other[np.einsum("ij,ij->i", box, box) <= budget + SLACK]
        widest = np.argmax(high - low)
        if len(own) * len(other) <= LEAF_PAIRS or (high - low)[widest] ** 2 <= budget:
            yield from ((own[i : i + 256], other) for i in range(0, len(own), 256))
        else:
            order = own[np.argsort(block[own, widest])]
            left += [(order[: len(own) // 2], other), (order[len(own) // 2 :], other)]


def _verify(least: float, kind: str):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        block = table["block"][0].as_py()
        data = [v.as_py() for v in table["vector"]]
        size = table["size"][0].as_py()
        units = _units(np.frombuffer(b"".join(data), kind).reshape(-1, size))
        # Not a matrix product, whose last bits may depend on the other rows: all tasks must agree on the block that counts a pair.
        turned, blocks = np.einsum("ij,jk->ik", units, _rotation(size)), _blocks(size, least)
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        home, other = (np.flatnonzero(table[c].to_numpy()) for c in ("home", "other"))
        part, budget = blocks[block]
        links, found = np.zeros(len(nodes), np.int64), []
        own_part = np.ascontiguousarray(turned[:, part])
        lengths = (own_part**2).sum(1)
        for own, reached in _within_reach(home, other, own_part, budget) if len(home) else ():
            apart = lengths[own][:, None] + lengths[reached] - 2 * (own_part[own] @ own_part[reached].T)
            near = (apart <= budget + SLACK) & (nodes[own][:, None] != nodes[reached])
            some = np.flatnonzero(near.any(0))
            if len(some):
                others = reached[some]
                a, b = np.nonzero(near[:, some] & (units[own] @ units[others].T >= least))
                a, b = own[a], others[b]
                for number, (coordinates, share) in enumerate(blocks[: block + 1]):  # the first block where they are near counts them
                    near = ((turned[a, coordinates] - turned[b, coordinates]) ** 2).sum(1) <= share
                    a, b = a[near == (number == block)], b[near == (number == block)]
                np.add.at(links, a, copies[b])
                found.append((a, b))
        a, b = (np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))
        group = nodes[local_components(a, b, len(nodes))]
        linked = np.flatnonzero((links > 0) | (group != nodes))
        return pa.table({"node": nodes[linked], "links": links[linked], "least": group[linked]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link the vectors of equal label whose cosine is ``least_cosine`` (0.5 or more) at least.

    Returns a row per vector: ``vec_id``, ``n_links`` (how many other vectors
    it is linked to directly), ``component_id`` (the smallest id it reaches by
    links) and ``kept`` (whether that is its own).

    A row without an id or label, and a vector that is null, empty, zero or has
    a null or non-finite component, links with nothing. Vectors of different
    lengths never link. Repeated rows count as separate vectors. Equal vectors
    are compared once, as one. Other columns are not read, so their names
    cannot clash.
    """
    if least_cosine < 0.5:
        raise ValueError("least_cosine must be 0.5 or more")
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    )
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("vector", lambda x: x != 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~odd & some
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = Staged(spark, distinct.withColumn("size", F.size("vector")), "distinct-vectors").df
    kind = "float64" if "double" in dict(rows.dtypes)["vector"] else "float32"

    # Where to cut the labels that are too large for a task: quantiles of each coordinate over all their vectors.
    keys, label = ["label", "size"], f"label {dict(rows.dtypes)['label']}, size int"
    large = distinct.groupBy(*keys).count().where(F.col("count") > CELL_ROWS)
    large = large.select(*keys, F.ceil(F.log2(F.col("count") / CELL_ROWS)).cast("int").alias("splits"))
    turned = distinct.join(large, keys, "left_semi").mapInArrow(_turn, f"{label}, turned array<double>")
    quantiles = turned.select(*keys, F.posexplode("turned").alias("place", "value")).groupBy(*keys, "place")
    quantiles = quantiles.agg(F.percentile_approx("value", [n / CUTS for n in range(1, CUTS)], 1000).alias("quantiles"))
    quantiles = quantiles.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("place", "quantiles")))["quantiles"].alias("quantiles"))
    cut = Staged(spark, large.join(quantiles, keys), "vector-cuts").df
    placed = distinct.join(cut, keys, "left").withColumn("splits", F.coalesce("splits", F.lit(0)))

    cell = f"{label}, block int, cell long, home boolean"
    counted = distinct.join(cut, keys).mapInArrow(_spread(least_cosine, False), cell)
    crowded = counted.groupBy(*keys, "block", "cell").agg(F.count_if("home").alias("homes"), F.count("*").alias("others"))
    crowded = crowded.where(F.col("others") > CELL_ROWS)
    spread = placed.mapInArrow(
        _spread(least_cosine, True), f"{label}, node long, copies long, block int, cell long, home boolean, vector binary"
    ).join(crowded, [*keys, "block", "cell"], "left")

    # In a crowded cell each part of the home rows meets each part of all rows.
    def parts(count):
        return F.greatest(F.ceil(F.coalesce(count, F.lit(1)) / CELL_ROWS), F.lit(1)).cast("int")

    def part(count):
        return F.pmod(F.xxhash64("node"), parts(count)).cast("int")

    def role(home_part, other_part, home, other):
        return F.struct(home_part.alias("home_part"), other_part.alias("other_part"), home.alias("home"), other.alias("other"))

    home_part, other_part = part("homes"), part("others")
    every_home, every_other = (F.sequence(F.lit(0), parts(c) - 1) for c in ("homes", "others"))
    as_home = F.transform(F.filter(every_other, lambda p: F.col("home")), lambda p: role(home_part, p, F.lit(True), p == other_part))
    as_other = F.transform(
        F.filter(every_home, lambda p: ~F.col("home") | (p != home_part)), lambda p: role(p, other_part, F.lit(False), F.lit(True))
    )
    dealt = spread.withColumn("role", F.explode(F.concat(as_home, as_other)))
    dealt = dealt.select(*keys, "block", "cell", "node", "copies", "vector", "role.*")
    found = Staged(
        spark,
        dealt.groupBy(*keys, "block", "cell", "home_part", "other_part").applyInArrow(_verify(least_cosine, kind), "node long, links long, least long"),
        "vector-links",
    ).df
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "least"))
    known = distinct.drop("size").join(totals, "node", "left").join(groups, "node", "left")
    known = known.withColumn("usable", F.lit(True))
    return rows.withColumn("usable", usable).join(known, ["usable", "label", "vector"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "node", "vec_id")).alias("kept"),
    )
