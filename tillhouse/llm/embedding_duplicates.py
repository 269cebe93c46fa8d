"""Near-duplicate embedding detection using an inverted multi-index and exact verification.

Each vector is indexed in its nearest cell and, as a query, probes the cells within the search
radius. A cell's queries are compared with its indexed vectors of the same label in bounded-size
tiles. A tile emits per-vector link counts and just enough edges to connect its components, never
all the pairs.

Consecutive grid cells form a *zone*, and a query is shuffled to a zone once for all its probes
there. Zones are processed in *passes*, so peak disk usage doesn't grow with the number of probes.

Identical vectors are deduplicated and weighted by their count. A *dense cluster* (the ``crowd``
column) holds vectors within half the threshold angle of its centroid. By the triangle inequality
they all match each other, so their links are counted without pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import compare_in_tiles, label_by_min_node, scratch, stored
from tillhouse.llm.multi_index import MultiIndex
from tillhouse.llm.vectors import (
    is_valid_vector,
    to_normalized_matrix,
    deduplicate_by_id,
    sample_matrix,
)
from tillhouse.operators.bags import union_all
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import look_up
from tillhouse.session import Store

# Codewords per subspace. The maximum gives 4 million cells per label; oversized cells are tiled.
FEWEST_WORDS, MOST_WORDS = 6, 2048

_NO_DENSE_CLUSTER = -1
# Minimum number of sampled members for a dense cluster, and the sample size used to find them.
_CROWD_MEMBERS, _CROWD_SAMPLE = 8, 2048
_ZONE_CELLS = 16
_MATCH_SCHEMA = "id bigint, links bigint, root bigint"
_EMPTY_MATCHES = pa.schema(
    dict.fromkeys(("id", "links", "root"), pa.int64())
).empty_table()


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    sample_rows: int = 32_768,
    cell_rows: int = 512,
    tile_rows: int = 8192,
    copies_per_pass: float = 2.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links``, ``component_id`` (the lowest id in the
    connected component) and ``kept`` (true for the row with that id).

    A vector has no links if its label is null, or if it is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate ids resolve to the
    greatest row, and null ids are dropped. Other columns are ignored, and empty input gives empty
    output.

    Args:
        recall: Target recall for pairs exactly at the threshold. It is higher for closer pairs.
        sample_rows: Maximum number of vectors used to fit the codebooks. All vectors are indexed.
        cell_rows: Target mean number of vectors per cell, used to size the codebooks.
        tile_rows: Number of vectors on each side of a tile. Doesn't affect the result.
        copies_per_pass: Approximate table copies shuffled per pass. Doesn't affect the result.
        label_column: ``None`` compares all vectors.
    """
    if not 0 < threshold < 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must lie between 0 and 1")
    if min(sample_rows, cell_rows, tile_rows, copies_per_pass) <= 0:
        raise ValueError(
            "The sizes of samples, cells, tiles and waves must be positive"
        )
    label = col(label_column) if label_column else lit(0)
    rows = deduplicate_by_id(
        embeddings, id_column, label=label, vector=col(vector_column)
    )
    digest = struct(
        *(xxhash64(lit(n), "label", "vector").alias(f"half{n}") for n in (0, 1))
    )
    is_eligible = is_valid_vector("vector") & col("label").isNotNull()

    with scratch(embeddings.sparkSession, "embedding-duplicates") as store:
        digests = store(
            rows.select("id", "label", when(is_eligible, digest).alias("digest"))
        )
        distinct = store(
            digests.filter("digest IS NOT NULL")
            .groupBy("digest", "label")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        matches = distinct.select(
            "id", (col("copies") - 1).alias("links"), col("id").alias("root")
        )
        if (
            max_label_rows := distinct.groupBy("label")
            .count()
            .agg(F.max("count"))
            .first()[0]
        ):
            vectors = rows.join(distinct.select("id", "copies"), "id")
            sample = sample_matrix(vectors, sample_rows)
            num_codes = min(
                max(ceil(sqrt(max_label_rows / cell_rows)), FEWEST_WORDS), MOST_WORDS
            )
            index = MultiIndex.fit(sample, num_codes, threshold, recall)
            assigned = store(
                _assign_cells(
                    vectors, index, _find_dense_centroids(sample, threshold), threshold
                )
            )
            cell_matches = _match_in_cells(
                assigned, threshold, tile_rows, copies_per_pass, store
            )
            matches = store(
                matches.union(cell_matches).union(_match_in_dense_clusters(assigned))
            )

        edges = matches.select(col("id").alias("node"), col("root").alias("other"))
        components = label_by_min_node(connected_components(edges)).toDF(
            "id", "smallest"
        )
        link_counts = (
            matches.groupBy("id").agg(F.sum("links").alias("links")).filter("links > 0")
        )
        linked = look_up(
            look_up(link_counts, components, ["id"]), distinct, ["id"]
        ).select("digest", "links", coalesce("smallest", "id").alias("smallest"))
        component_id = coalesce("smallest", "id")
        result = look_up(digests, linked, ["digest"]).select(
            col("id").alias("vec_id"),
            zeroifnull("links").alias("n_links"),
            component_id.alias("component_id"),
            (col("id") == component_id).alias("kept"),
        )
        return stored(result, "embedding-components")


def _find_dense_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the sample's dense clusters, densest first."""
    sample = sample[:_CROWD_SAMPLE]
    adjacency = sample @ sample.T >= threshold
    centroids = []
    while (degrees := adjacency.sum(axis=1)).max() >= _CROWD_MEMBERS:
        members = adjacency[degrees.argmax()].copy()
        total = sample[members].sum(axis=0)
        centroids.append(total / np.linalg.norm(total))
        adjacency[members] = adjacency[:, members] = False
    return np.reshape(centroids, (-1, sample.shape[1]))


def _assign_cells(
    distinct_vectors: DataFrame,
    index: MultiIndex,
    centroids: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Add each vector's ``cells`` to probe (its own first) and its dense cluster (``crowd``)."""
    min_cosine = sqrt((1 + threshold) / 2) + 1e-9

    def assign_blocks(vectors: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(vectors), index.block_rows):
            normed = to_normalized_matrix(
                vectors[start : start + index.block_rows], index.width
            )
            cells, offsets = index.visits(normed)
            cluster_ids = np.full(len(normed), _NO_DENSE_CLUSTER, np.int32)
            members, centroid_indices = np.nonzero(normed @ centroids.T >= min_cosine)
            cluster_ids[members] = centroid_indices
            fields = [arrays.pack_lists(cells.astype(np.int32), offsets), cluster_ids]
            yield pa.StructArray.from_arrays(fields, ["cells", "crowd"])

    @arrow_udf("cells array<int>, crowd int")
    def assign(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(assign_blocks(vectors)))

    assigned = distinct_vectors.withColumn("place", assign("vector"))
    return assigned.select(
        "id", "label", "copies", "vector", size("vector").alias("width"), "place.*"
    )


def _match_in_dense_clusters(assigned: DataFrame) -> DataFrame:
    keys = ["label", "width", "crowd"]
    members = assigned.filter(col("crowd") != _NO_DENSE_CLUSTER)
    clusters = members.groupBy(*keys).agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    return look_up(members, clusters, keys).selectExpr(
        "id", "size - copies AS links", "root"
    )


def _match_in_cells(
    assigned: DataFrame,
    threshold: float,
    tile_rows: int,
    copies_per_pass: float,
    store: Store,
) -> DataFrame:
    zone_keys = ["label", "width", "zone"]
    zones = array_distinct(transform("cells", lambda cell: floor(cell / _ZONE_CELLS)))
    candidates = assigned.withColumn("zone", floor(col("cells")[0] / _ZONE_CELLS))
    queries = assigned.withColumn("zone", explode(zones))
    # A dense cluster that is large within a zone gets a subpartition (lane) to skip its own pairs.
    lanes = store(
        candidates.filter(col("crowd") != _NO_DENSE_CLUSTER)
        .groupBy(*zone_keys, "crowd")
        .count()
        .filter(col("count") > tile_rows // 32)
        .groupBy(*zone_keys)
        .agg(collect_list("crowd").alias("lanes"))
    )
    query_lane = expr(f"if(array_contains(lanes, crowd), crowd, {_NO_DENSE_CLUSTER})")
    other_lanes = coalesce(array_remove("lanes", col("crowd")), array())
    candidate_lanes = explode(array_append(other_lanes, _NO_DENSE_CLUSTER))
    num_passes = ceil(assigned.agg(avg(size(zones) + 1)).first()[0] / copies_per_pass)

    def match_in_pass(pass_index: int) -> DataFrame:
        in_pass = pmod(xxhash64(*zone_keys), lit(num_passes)) == pass_index
        sides = (
            look_up(side.filter(in_pass), lanes, zone_keys)
            .withColumn("lane", lane)
            .drop("lanes")
            for side, lane in ((queries, query_lane), (candidates, candidate_lanes))
        )
        compare = partial(_compare_by_cell, threshold, ceil(tile_rows / 4))
        return compare_in_tiles(
            *sides,
            [*zone_keys, "lane"],
            compare,
            _MATCH_SCHEMA,
            (tile_rows, tile_rows),
            store,
        )

    return union_all(
        store(match_in_pass(pass_index)) for pass_index in range(num_passes)
    )


def _compare_by_cell(
    threshold: float, block_rows: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return a tile's matches, comparing each query only with candidates in cells it probes."""

    def iter_blocks(table: pa.Table) -> Iterator[pa.Table]:
        return (
            table.slice(start, block_rows) for start in range(0, len(table), block_rows)
        )

    probes, offsets = arrays.unpack_lists(queries["cells"])
    query_indices = arrays.offsets_to_row_indices(offsets)
    cells = pc.list_element(candidates["cells"], 0).to_numpy()
    matches = [_EMPTY_MATCHES]
    for cell in np.unique(cells):
        left = queries.take(query_indices[probes == cell])
        right = candidates.filter(cells == cell)
        block_pairs = product(iter_blocks(left), iter_blocks(right))
        matches += [
            _compare_vectors(threshold, *block_pair) for block_pair in block_pairs
        ]
    return pa.concat_tables(matches)


def _compare_vectors(
    threshold: float, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return the new link count and local component root of each vector matched in one cell."""
    combined = pa.concat_tables([queries, candidates])
    ids, copies, cluster_ids = (
        combined[name].to_numpy() for name in ("id", "copies", "crowd")
    )
    normed = to_normalized_matrix(combined["vector"])
    src, dst = np.nonzero(
        normed[: len(queries)] @ normed[len(queries) :].T >= threshold
    )
    dst += len(queries)

    # If two vectors probe each other's cells, count the pair only when the lower id is the query.
    cells, offsets = arrays.unpack_lists(combined["cells"])
    is_mutual = np.isin(
        dst << 32 | cells[offsets[src]],
        arrays.offsets_to_row_indices(offsets) << 32 | cells,
    )
    same_cluster = (cluster_ids[src] == cluster_ids[dst]) & (
        cluster_ids[dst] != _NO_DENSE_CLUSTER
    )
    is_new = ~same_cluster & ((ids[src] < ids[dst]) | ~is_mutual)
    src, dst = src[is_new], dst[is_new]

    links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[arrays.local_connected_components(len(ids), src, dst)]
    return pa.table({"id": ids, "links": links.astype(np.int64), "root": roots}).filter(
        links > 0
    )
