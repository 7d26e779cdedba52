"""Links between embeddings of high cosine similarity, by a subspace pigeonhole join.

For unit vectors a cosine of ``c`` or more is a squared distance of ``2 - 2c`` or less. After a
rotation that spreads every direction evenly, the vectors are split into blocks of a few
dimensions. If two vectors are within the whole distance, then in some block they are within
that block's share of it. So each block is joined by range under its share, and the union of
what the blocks find is checked on the whole vectors in double precision. A block's range join
sorts by its first coordinate into slabs as wide as the range: partners are in the same slab or
the next. A pair that several blocks find is counted in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.groups import dealt, spanning_links, whole_groups
from panelcast.llm.tables import stored

SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def block_edges(size: int, block: int) -> np.ndarray:
    """Where blocks of about ``block`` dimensions start, and ``size``."""
    return np.linspace(0, size, max(1, round(size / block)) + 1).astype(int)


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    # Scaled first, so that neither tiny nor huge components under- or overflow when squared.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _slabs(nodes: DataFrame, reach: float, block: int) -> DataFrame:
    """(node, label, size, block, slab, home): each vector in its own slab and, as a guest, the next."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, part in pdf.groupby(pdf["embedding"].map(len)):
                edges = block_edges(size, block)
                turned = _units(part["embedding"]) @ rotation(size)
                for i, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                    width = np.sqrt(reach * (high - low) / size) * (1 + 1e-6) + SLACK
                    slab = np.floor(turned[:, low] / width).astype(np.int64)
                    for home in (True, False):
                        yield pd.DataFrame({
                            "node": part["node"], "label": part["label"], "size": size, "block": i,
                            "slab": slab if home else slab + 1, "home": home,
                        })

    return nodes.select("node", "label", "embedding").mapInPandas(
        place, "node long, label long, size int, block int, slab long, home boolean"
    )


def _links(nodes: DataFrame, cosine: float, block: int, tile: int) -> DataFrame:
    """Rows (a, b, n): a spanning tree of the links with n 0, and with b null, how many vectors link to a."""
    reach = 2 - 2 * cosine

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, "slab_key"):
            found = []
            for low, high in zip(bounds[:-1], bounds[1:]):
                part = rows.iloc[low:high]
                home, own, label = (part[c].to_numpy() for c in ("home", "own", "label"))
                if not home.any():
                    continue
                size, index = int(part["size"].iloc[0]), int(part["block"].iloc[0])
                edges = block_edges(size, block)
                units = _units(part["embedding"])
                turned = units @ rotation(size)
                near = turned[:, edges[index] : edges[index + 1]]
                square = (near * near).sum(axis=1)
                apart = square[:, None] + square - 2 * near @ near.T
                pairs = np.triu(apart <= reach * near.shape[1] / size + SLACK, 1) & (home[:, None] | home)
                if part["left"].iloc[0] != part["right"].iloc[0]:
                    pairs &= own[:, None] != own
                a, b = np.nonzero(pairs)
                alike = (label[a] == label[b]) & ((units[a] * units[b]).sum(axis=1) >= cosine)
                a, b = a[alike], b[alike]
                by_block = np.add.reduceat((turned[a] - turned[b]) ** 2, edges[:-1], axis=1)
                within = by_block <= reach * np.diff(edges) / size + SLACK
                first = within.argmax(axis=1) == index
                found.append((a[first] + low, b[first] + low))
            if not found:
                continue
            a, b = map(np.concatenate, zip(*found))
            node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
            count = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
            some = count > 0
            yield pd.DataFrame({"a": node[some], "b": pd.array([None] * some.sum(), "Int64"), "n": count[some].astype(np.int64)})
            a, b = spanning_links(node, a, b)
            yield pd.DataFrame({"a": a, "b": pd.array(b, "Int64"), "n": 0})

    slabs = _slabs(nodes, reach, block).withColumn("slab_key", F.xxhash64("label", "size", "block", "slab"))
    carried = nodes.select("node", "embedding", "copies")
    return dealt(slabs, "slab_key", "node", tile, carried).mapInPandas(compare, "a long, b long, n long")


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, block: int = 16, tile: int = 1_024) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link at ``cosine`` or more. Vectors without a label, null, of zeros,
    with a null or non-finite component, or of unequal length link with nothing. Equal vectors
    of a label are compared once. ``component_id`` is the smallest vec_id reachable. Rows that
    repeat a vec_id are one vector; a row without vec_id is kept and has no component.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = whole & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    nodes = stored(
        vectors.filter(usable).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    links = stored(_links(nodes, cosine, block, tile), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    components = connected_components(links.filter("b is not null"))
    repeated = nodes.filter("copies > 1").select("label", "embedding", F.col("node").alias("same"), "copies")
    component = F.coalesce("component", "node")
    return (
        vectors.withColumn("label", F.when(usable, F.col("label")))
        .join(repeated, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("same", "vec_id").alias("node"), F.coalesce("copies", F.lit(1)).alias("copies"))
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "vec_id",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )
