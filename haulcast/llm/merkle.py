"""Build a Merkle manifest of a corpus and per-document inclusion proofs, using only native Spark operators.

Each source has a tree over its documents, and a top-level tree combines the sources. Trees are content-addressed: a
record maps a node's digest to its children and does not store the node's position. A leaf is identified by its rank,
whose base-``fanout`` digits select the child at each level. A proof request traverses down from the root and collects
the sibling digests, which are reversed to give the leaf-to-root proof.

The records for several levels below a node are stored in one row, a *pack*, keyed by that node's digest. Those levels
take one shuffle to build and one join to traverse. Requests with a common rank prefix share a traversal, so the root
is looked up once rather than once per document, and per-leaf paths are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.numbers import as_column
from haulcast.llm.documents import materialise
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, accumulate_in_chunks, position
from haulcast.operators.skew import GroupSizes
from haulcast.sources import files

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_BYTES = 32
# Maximum number of nodes that a pack spans in the level below it.
_NODES_PER_PACK = 1024
_TABLES = ("leaves", "packs", "sources", "source_packs", "root")
_EMPTY_PATH = "cast(array() AS array<struct<left: binary, right: binary>>)"
_EMPTY_RECORDS = "cast(array() AS array<struct<unit: bigint, digests: array<binary>, children: array<binary>>>)"


@dataclass(frozen=True)
class Manifest:
    """The tables that make up a Merkle manifest. Digests are stored as binary.

    - ``leaves``: ``source``, ``rank``, ``digest`` and ``entry``, a struct of ``doc_id`` and any extra columns;
    - ``packs``: each pack's ``digest``, its base ``level``, and its ``records`` ordered from the top level down;
    - ``sources``: each ``source`` with its ``rank``, and the ``digest`` and ``level`` of its root pack;
    - ``source_packs`` and ``root``: the equivalents for the top-level tree. ``root`` is empty for an empty corpus.
    """

    fanout: int
    leaves: DataFrame
    packs: DataFrame
    sources: DataFrame
    source_packs: DataFrame
    root: DataFrame

    def save(self, folder: str) -> None:
        """Write the manifest to ``folder`` so that proofs can be generated later without the corpus."""
        with files.publishing(self.root.sparkSession, folder) as staging_dir:
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{staging_dir}/{name}")
            files.write_json(
                self.root.sparkSession,
                f"{staging_dir}/manifest.json",
                {"fanout": self.fanout},
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a saved manifest from ``folder``."""
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        return cls(files.read_json(spark, f"{folder}/manifest.json")["fanout"], *tables)


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    strings = [as_column(field).cast("string") for field in fields]
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in strings
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fanout: int = 3,
    fields: Sequence[str] = LEAF_FIELDS,
    **kept: Column,
) -> Manifest:
    """Hash each row of ``docs`` into a leaf and build the trees. Only digests and the ``kept`` columns are shuffled.

    Leaves are sorted within each ``source`` by ``doc_id`` (nulls first), then digest. Duplicate rows each get a leaf.
    Each group of up to ``fanout`` consecutive nodes is hashed into a parent (the SHA-256 of their hex digests) until
    one node remains. Sources are sorted in byte order, nulls first. Other columns are ignored, and empty input
    produces empty tables.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    entry = F.struct(
        "doc_id", *(value.alias(name) for name, value in kept.items())
    ).alias("entry")
    digest = F.unhex(leaf_digest(fields)).alias("digest")
    row_id = F.monotonically_increasing_id().alias("serial")
    hashed = materialise(docs.select("source", entry, digest, row_id))
    order_by = ["entry.doc_id", "digest", "serial"]
    ranked = accumulate_in_chunks(
        hashed, ["source"], order_by, {"rank": position()}, hashed.count()
    )
    leaves = materialise(
        ranked.selectExpr("source", "rank - 1 AS rank", "digest", "entry")
    )
    packs, subroots = _build_trees(leaves, fanout)

    n_sources = subroots.count()
    ranked_sources = accumulate(
        subroots, [], ["source"], {"rank": position()}, GroupSizes(n_sources, n_sources)
    )
    sources = materialise(
        ranked_sources.withColumns({"rank": F.col("rank") - 1, "corpus": F.lit("")})
    )
    return Manifest(
        fanout,
        leaves,
        packs,
        sources,
        *_build_trees(_as_single_source(sources), fanout),
    )


def build_inclusion_proofs(
    manifest: Manifest, requests: DataFrame | None = None
) -> DataFrame:
    """Build inclusion proofs for the requested rows of the manifest's ``leaves`` (all leaves by default).

    Returns the entry fields, ``leaf``, ``subroot``, ``root`` and ``proof``, with hex-encoded digests. A proof has one
    step per level from leaf to root, holding the concatenated ``left`` and ``right`` siblings. Requests that match no
    leaf are dropped, and repeated requests are deduplicated.
    """
    requests = manifest.leaves if requests is None else requests
    fanout = manifest.fanout
    sources = join_dimension(
        manifest.sources,
        requests.select("source").distinct(),
        ["source"],
        "semi",
        nulls_match=True,
    )
    roots = manifest.root.selectExpr(
        "source", "level", "digest", "digest AS root", f"{_EMPTY_PATH} AS path"
    )
    source_requests = _as_single_source(
        sources.withColumn("entry", F.struct("source", "level"))
    )
    subroots = _traverse_to_leaves(
        roots, manifest.source_packs, source_requests, fanout
    )
    roots = materialise(
        subroots.selectExpr("entry.*", "digest", "digest AS subroot", "root", "path")
    )
    leaves = _traverse_to_leaves(
        roots, manifest.packs, requests, fanout
    ).withColumnRenamed("digest", "leaf")
    return leaves.selectExpr(
        "entry.*",
        *(f"lower(hex({name})) AS {name}" for name in ("leaf", "subroot", "root")),
        "transform(reverse(path), s -> struct(lower(hex(s.left)) AS left, lower(hex(s.right)) AS right)) AS proof",
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf digest and its proof. It matches the manifest only if the document is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def verify_corpus(
    manifest: Manifest, docs: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify a copy of the corpus against its manifest, trusting only the published hex ``root``.

    Returns one row per ``doc_id``, including null. ``n_listed`` counts leaves whose proof resolves to ``root``,
    ``n_received`` counts input rows, and ``n_verified`` counts rows matched one-to-one with those leaves. ``status`` is
    ``verified`` if all three are equal, ``missing`` if only leaves are unmatched, ``added`` if only rows are unmatched,
    and ``altered`` otherwise, so an extra duplicate row counts as added. Only digests are shuffled, other columns are
    ignored, and either side may be empty.
    """
    valid_leaves = build_inclusion_proofs(manifest).filter(
        compute_root_from_proof("leaf", "proof") == root.lower()
    )
    doc_digests = docs.select("doc_id", leaf_digest(fields), F.lit(False))
    status = """CASE WHEN n_verified < least(n_listed, n_received) THEN 'altered' WHEN n_verified < n_listed
        THEN 'missing' WHEN n_verified < n_received THEN 'added' ELSE 'verified' END"""
    return (
        valid_leaves.selectExpr("doc_id", "leaf", "true AS is_listed")
        .union(doc_digests)
        .groupBy("doc_id", "leaf")
        .agg(
            F.expr("count_if(is_listed) AS listed"),
            F.expr("count_if(NOT is_listed) AS received"),
        )
        .withColumn("verified", F.least("listed", "received"))
        .groupBy("doc_id")
        .agg(
            *(
                F.sum(name).alias(f"n_{name}")
                for name in ("listed", "received", "verified")
            )
        )
        .withColumn("status", F.expr(status))
    )


def _as_single_source(sources: DataFrame) -> DataFrame:
    return sources.withColumn("source", F.col("corpus"))


def _levels_per_pack(fanout: int) -> int:
    return max(1, int(math.log(_NODES_PER_PACK, fanout)))


def _build_trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Build one tree per ``source``. Return the deduplicated packs and each root pack's ``level`` and ``digest``."""
    nodes, layers = leaves, []
    while not layers or not nodes.isEmpty():
        level = F.lit(len(layers) * _levels_per_pack(fanout))
        layers.append(
            materialise(_build_parent_packs(nodes, fanout).withColumn("level", level))
        )
        nodes = layers[-1].filter("NOT is_top")
    all_packs = reduce(DataFrame.union, layers)
    packs = materialise(
        all_packs.select("level", "digest", "records").dropDuplicates(
            ["level", "digest"]
        )
    )
    return packs, all_packs.filter("is_top").select("source", "level", "digest")


def _build_parent_packs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the packs above ``nodes``. If a tree's first pack is not full, it is the root and may have fewer levels.

    In each level of ``records``, ``children`` holds the concatenated child digests for each entry in ``digests``, and
    ``unit`` is the number of input ``nodes`` that one child spans.
    """
    child_spans = [fanout**step for step in range(_levels_per_pack(fanout))]
    span = child_spans[-1] * fanout
    groups = nodes.groupBy("source", F.expr(f"rank DIV {span} AS rank")).agg(
        F.expr("sort_array(collect_list(struct(rank, digest))).digest AS digests")
    )
    children = f"""transform(sequence(1, size(pack.digests), {fanout}), first ->
        aggregate(slice(pack.digests, first, {fanout}), binary(''), (run, digest) -> run || digest))"""
    parents = "transform(children, run -> unhex(sha2(lower(hex(run)), 256)))"
    records = "array(struct(unit AS unit, parents AS digests, children AS children)) || pack.records"
    next_level = f"struct(parents AS digests, {records} AS records)"
    pack = f"""aggregate(array({", ".join(f"{n}L" for n in child_spans)}), struct(digests, {_EMPTY_RECORDS} AS records),
        (pack, unit) -> if(is_top AND size(pack.digests) = 1, pack, {_with_bindings(next_level, children=children, parents=parents)}))"""
    return (
        groups.withColumn("is_top", F.expr(f"rank = 0 AND size(digests) < {span}"))
        .selectExpr("source", "rank", "is_top", f"inline(array({pack}))")
        .selectExpr("source", "rank", "is_top", "digests[0] AS digest", "records")
    )


def _traverse_to_leaves(
    roots: DataFrame, packs: DataFrame, requests: DataFrame, fanout: int
) -> DataFrame:
    """Traverse from each source's root to the requested leaves, returning their ``entry``, ``digest`` and ``path``.

    ``roots`` supplies the path prefix, and its extra columns pass through. A node's ``place`` (its index within its
    level) is the common rank prefix of its leaves. Shorter trees enter the traversal at their own root level.
    """
    stride = _levels_per_pack(fanout)
    span = fanout**stride
    extra_cols = [
        name for name in roots.columns if name not in ("level", "digest", "path")
    ]
    children = "get(records_of_level.children, int(array_position(records_of_level.digests, node.digest)) - 1)"
    offset = (
        f"int(request.place DIV records_of_level.unit % {fanout}) * {_DIGEST_BYTES}"
    )
    siblings = f"substr(children, 1, {offset}) AS left, substr(children, {offset} + {_DIGEST_BYTES + 1}) AS right"
    child_digest = f"substr(children, {offset} + 1, {_DIGEST_BYTES})"
    child = f"{child_digest} AS digest, node.path || array(struct({siblings})) AS path"
    traversal = f"""aggregate(records, struct(digest, path),
        (node, records_of_level) -> {_with_bindings(f"struct({child})", children=children)},
        node -> struct(request.place AS place, request.entry AS entry, node.digest AS digest, node.path AS path))"""
    in_range_requests = f"filter(requests, request -> request.place % {span} < pow({fanout}, size(records)))"

    def traverse_packs(frontier: DataFrame, level: int) -> DataFrame:
        request = f"struct(rank DIV {fanout**level} AS place, {0 if level else 'entry'} AS entry) AS request"
        distinct_requests = (
            requests.filter("rank >= 0").selectExpr("source", request).distinct()
        )
        batches = distinct_requests.groupBy(
            "source", F.expr(f"request.place DIV {span} AS place")
        ).agg(F.collect_list("request").alias("requests"))
        level_packs = packs.filter(f"level = {level}").drop("level")
        node_packs = join_dimension(
            frontier.filter(f"level = {level}"),
            level_packs.hint("merge"),
            ["digest"],
            "inner",
        )
        joined = join_dimension(
            node_packs,
            batches.hint("merge"),
            ["source", "place"],
            "inner",
            nulls_match=True,
        )
        return joined.selectExpr(
            *extra_cols,
            f"inline(transform({in_range_requests}, request -> {traversal}))",
        )

    frontier = roots.selectExpr(*extra_cols, "0L AS place", "digest", "path", "level")
    for level in range(roots.agg(F.max("level")).first()[0] or 0, 0, -stride):
        next_nodes = (
            traverse_packs(frontier, level)
            .drop("entry")
            .withColumn("level", F.lit(level - stride))
        )
        frontier = materialise(
            frontier.filter(f"level < {level}").unionByName(next_nodes)
        )
    return traverse_packs(frontier, 0).filter("length(digest) > 0")


def _with_bindings(expression: str, **bindings: str) -> str:
    """Wrap a SQL expression in let-style bindings, each evaluated once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        expression = f"transform(array({value}), {name} -> {expression})[0]"
    return expression
