"""From MinHash buckets to classes of near copies, without listing the pairs of a bucket.

1. Equal sets become one node, so a group of exact copies costs as much as one text.
2. Every bucket becomes a star: each member is compared with one hub, on the full sets.
3. A member that its hub refused may still be like another member. Most such members have too many
   shingles of their own for that. The rest meet the other members in blocks of bounded size, and
   only a spanning forest of their links leaves the task.
4. The connected components of all links are the classes.

So every similar pair that shares a bucket ends in one class, and every link is exact.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from jobtide.llm.batches import Columns, passthrough_columns, map_groups, map_texts
from jobtide.llm.components import connected_components
from jobtide.llm.corpus import (
    NULL_ID_ORDER,
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    row_key,
    settle,
    settled,
)
from jobtide.llm.minhash import LshBanding
from jobtide.llm.ragged import Ragged
from jobtide.llm.words import shingle_sets, hash_words
from jobtide.operators.screening import bloom_filtered_join

SIMILARITY = 0.8

# A block holds about so many sets or so many shingles, whichever is reached first.
BLOCK_SETS = 128
BLOCK_SHINGLES = 2**19
SHINGLES_PER_PRODUCT = 2**13
# Two blocks of one star, which one task compares.
CELL = ["hub", "low", "high"]

SKETCH_SCHEMA = f"{ROW_KEY_SCHEMA}, part int, set_key binary, buckets array<long>"

Signer = Callable[[Ragged, int], np.ndarray]
# Cuts each text into the parts that are compared.
Splitter = Callable[[pa.Array], pa.ListArray]


def sketch_columns(sets: Ragged, banding: LshBanding, sign: Signer) -> dict:
    """Each set's `buckets`, and a 128-bit `set_key` that is null for an empty set."""
    return {
        "set_key": [xxh3_128_digest(row) if len(row) else None for row in sets],
        "buckets": banding.buckets(sign(sets, banding.hashes)).to_arrow(),
    }


@settled
def document_classes(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    banding: LshBanding,
    sign: Signer,
) -> DataFrame:
    """`ROW_KEY`, `doc_id`, `n_shingles`, `leader` and `leader_id` per row, from whole texts."""

    def sketch_documents(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(hash_words(batch["text"]), shingle_words)
        described = {"part": np.zeros(len(sets), np.int32), "n_shingles": sets.sizes}
        sketched = sketch_columns(sets, banding, sign)
        return passthrough_columns(batch, [*ROW_KEY, "doc_id"]) | described | sketched

    def whole(texts: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )

    rows = docs.select(*row_key(), col("doc_id").cast("long"), "text")
    sketches = map_texts(
        rows, sketch_documents, f"{SKETCH_SCHEMA}, doc_id long, n_shingles long"
    )
    classes = with_representatives(sketches, docs, whole, threshold, shingle_words)
    first = col("leader.doc_order")
    leader_id = (
        when(first < NULL_ID_ORDER, first).otherwise(col("doc_id")).alias("leader_id")
    )
    return classes.select(*ROW_KEY, "doc_id", "n_shingles", "leader", leader_id)


def with_representatives(
    sketches: DataFrame,
    docs: DataFrame,
    split: Splitter,
    threshold: float,
    shingle_words: int,
    order: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add `leader`, the least `order` in the class of each sketched part of `docs`.

    Parts are linked if the Jaccard similarity of their shingle sets reaches `threshold`. A part
    with an empty set is linked with nothing. `order` is `ROW_KEY`, with or without `part` after it.
    """
    sketches = settle(sketches, "sketches")
    nodes = (
        sketches.where(col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(
            F.min(struct(*ROW_KEY, "part", "buckets")).alias("first"),
            F.count("*").alias("n"),
        )
        .select("set_key", "first.*", "n", monotonically_increasing_id().alias("node"))
    )
    nodes = settle(nodes, "nodes")
    links = _links(
        nodes, docs, split, Fraction(threshold).limit_denominator(), shingle_words
    )

    rooted = nodes.join(connected_components(links), "node", "left")
    rooted = rooted.select(
        "set_key", *order, "n", coalesce("root", "node").alias("root")
    )
    rooted = settle(rooted, "rooted")
    own = struct(*order)
    leaders = rooted.groupBy("root").agg(
        F.min(own).alias("leader"), F.sum("n").alias("members")
    )
    led = rooted.join(settle(leaders.where("members > 1"), "leaders"), "root")
    joined = sketches.join(led.select("set_key", "leader"), "set_key", "left")
    return joined.withColumn("leader", coalesce("leader", own)).drop(
        "set_key", "buckets"
    )


@settled
def _links(
    nodes: DataFrame,
    docs: DataFrame,
    split: Splitter,
    threshold: Fraction,
    shingle_words: int,
) -> DataFrame:
    """Confirmed links, as `node` and `other`, that connect all similar nodes of each bucket."""
    colliding = _colliding(nodes)
    sets = _full_sets(
        nodes.join(colliding, "node", "left_semi"), docs, split, shingle_words
    )
    hub_sets = sets.select(
        col("node").alias("hub"), col("shingles").alias("hub_shingles")
    )
    size = F.size("shingles").cast("long")
    hub_size = F.size("hub_shingles")
    common = F.size(array_intersect("shingles", "hub_shingles")).cast("long")
    linked = _meets_jaccard_threshold(common, size + hub_size, threshold)
    # The hub's set is joined last, so its many copies are never shuffled.
    compared = _build_star_edges(colliding).join(sets, "node").join(hub_sets, "hub")
    spokes = compared.select("hub", "node", size.alias("size"), linked.alias("linked"))
    spokes = settle(spokes, "spokes")
    to_hubs = spokes.where("linked").select("node", col("hub").alias("other"))
    return to_hubs.unionByName(_link_similar_spokes(spokes, sets, threshold))


def _meets_jaccard_threshold(common, sizes, threshold: Fraction):
    """Jaccard's test in whole numbers, on columns or arrays. `sizes` is the sum of both sizes."""
    return common * threshold.denominator >= (sizes - common) * threshold.numerator


@settled
def _colliding(nodes: DataFrame) -> DataFrame:
    """The nodes that share buckets, with those `buckets` and the number of `meetings` in them."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared = settle(entries.groupBy("bucket").count().where("count > 1"), "buckets")
    return (
        bloom_filtered_join(entries, shared, ["bucket"])
        .groupBy("node")
        .agg(
            F.sum(col("count") - 1).alias("meetings"),
            bit_xor("bucket").alias("lot"),
            collect_list("bucket").alias("buckets"),
        )
    )


def _build_star_edges(colliding: DataFrame) -> DataFrame:
    """`hub` and `node` for the other members of each bucket.

    The hub is the member with the most meetings. That is the most typical text of a family, so it
    accepts the most members, and the family's many buckets fold into one star.
    """
    entries = colliding.select(
        "node", "meetings", "lot", explode("buckets").alias("bucket")
    )
    hub = F.max(struct("meetings", "lot", "node"))["node"]
    hubs = settle(entries.groupBy("bucket").agg(hub.alias("hub")), "hubs")
    return (
        entries.join(hubs, "bucket")
        .where("node != hub")
        .select("hub", "node")
        .distinct()
    )


@settled
def _full_sets(
    nodes: DataFrame, docs: DataFrame, split: Splitter, shingle_words: int
) -> DataFrame:
    """The `shingles` of each `node`, from its text again, which is smaller than they are."""

    def shingle_parts(batch: pa.RecordBatch) -> Columns:
        parts = split(batch["text"])
        wanted = batch["wanted"].flatten()
        firsts = np.repeat(
            parts.offsets[:-1].to_numpy(), batch["wanted"].value_lengths()
        )
        texts = parts.values.take(firsts + wanted.field("part").to_numpy())
        sets = shingle_sets(hash_words(texts), shingle_words)
        return {"node": wanted.field("node"), "shingles": sets.to_arrow()}

    wanted = nodes.groupBy(*ROW_KEY).agg(
        collect_list(struct("part", "node")).alias("wanted")
    )
    texts = bloom_filtered_join(
        select_keyed_texts(docs), settle(wanted, "wanted"), ROW_KEY
    ).drop(*ROW_KEY)
    sets = map_texts(texts, shingle_parts, "node long, shingles array<long>")
    return sets.dropDuplicates(["node"])


def _link_similar_spokes(
    spokes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Links that join each refused spoke to all similar spokes of its star."""
    hopeful = _hopeful(_filter_unresolved_stars(spokes), sets, threshold)
    refused = col("refused_blocks")
    accepted = col("accepted_blocks")
    draw, linked = xxhash64("node"), col("linked")
    # The refused spokes fill the first blocks. Accepted ones are connected already, and don't meet.
    block = when(linked, refused + pmod(draw, accepted)).otherwise(pmod(draw, refused))
    partners = sequence(lit(0), when(linked, refused).otherwise(refused + accepted) - 1)
    dealt = (
        _filter_unresolved_stars(hopeful)
        .join(sets, "node")
        .select(
            "hub",
            "node",
            "shingles",
            block.alias("block"),
            explode(partners).alias("partner"),
        )
    )
    cells = dealt.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def link_blocks(cell: pa.Table) -> Columns:
        members = Ragged.from_arrow(cell["shingles"].combine_chunks())
        nodes = cell["node"].to_numpy()
        blocks = cell["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == cell[side].to_numpy()) for side in ("low", "high")
        )
        sizes = members.sizes[left, None] + members.sizes[right]
        ones, others = np.nonzero(
            _meets_jaccard_threshold(
                _intersection_sizes(members, left, right), sizes, threshold
            )
        )
        roots = nodes[_find_local_roots(len(nodes), left[ones], right[others])]
        return {"node": nodes[nodes != roots], "other": roots[nodes != roots]}

    # Cells differ in size, and ranges share them out more evenly than a hash does.
    return map_groups(
        cells.repartitionByRange(*CELL), CELL, link_blocks, "node long, other long"
    )


def _filter_unresolved_stars(spokes: DataFrame) -> DataFrame:
    """The spokes of stars with a refused spoke and another one, with the star's measures."""

    def blocks(chosen: Column) -> Column:
        weight = greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS))
        return ceil(F.sum(when(chosen, weight).otherwise(0)) / BLOCK_SHINGLES)

    stars = spokes.groupBy("hub").agg(
        F.count("*").alias("spokes"),
        F.min("size").alias("least_size"),
        blocks(~col("linked")).alias("refused_blocks"),
        blocks(col("linked")).alias("accepted_blocks"),
    )
    return spokes.join(
        settle(stars.where("refused_blocks > 0 AND spokes > 1"), "stars"), "hub"
    )


@settled
def _hopeful(spokes: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The spokes that share enough shingles with the rest of their star to be like any of it.

    This rules out, exactly, the many texts that only met because of common boilerplate.
    """
    shingles = spokes.join(sets, "node").select(
        "hub", "node", explode("shingles").alias("item")
    )
    holders = shingles.groupBy("hub", "item").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    alone = (
        holders.where("holders = 1")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("alone"))
    )
    common = col("size") - coalesce("alone", lit(0))
    at_best = _meets_jaccard_threshold(
        common, col("size") + greatest(common, "least_size"), threshold
    )
    measured = spokes.join(alone, ["hub", "node"], "left")
    return measured.where(at_best).select("hub", "node", "size", "linked")


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """How many elements each set in `left` has in common with each in `right`."""
    elements, columns = np.unique(sets.values, return_inverse=True)
    common = np.zeros((len(left), len(right)), np.int64)
    rows = sets.rows
    for start in range(0, len(elements), SHINGLES_PER_PRODUCT):
        width = min(SHINGLES_PER_PRODUCT, len(elements) - start)
        within = (start <= columns) & (columns < start + width)
        holds = np.zeros((len(sets), width), np.float32)
        holds[rows[within], columns[within] - start] = 1
        common += (holds[left] @ holds[right].T).astype(np.int64)
    return common


def _find_local_roots(count: int, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of `count` members of a block pair, the first one that links connect it with."""
    roots = np.arange(count)
    while (roots[ones] != roots[others]).any():
        lesser = np.minimum(roots[ones], roots[others])
        np.minimum.at(roots, ones, lesser)
        np.minimum.at(roots, others, lesser)
        roots = roots[roots]
    return roots
