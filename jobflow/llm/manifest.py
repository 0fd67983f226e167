"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

The rows of each group are the leaves of a tree. Every 16 consecutive nodes are
hashed into one, level by level, until one is left. The groups' last nodes are
the leaves of one more tree, whose top stands for the whole table.

Trees are walked by time-forward processing. Nodes are swept in the order of
their labels, children before parents, and a priority queue hands each digest on
to the parent that waits for it. A sweep covers blocks of 256 leaves, and Spark's
sorted shuffles carry what leaves a block to the next sweep. So trees of any size
are spread over tasks, and a task holds no more than the path it is on. Sweeps in
reverse order then hand the siblings met on the way from the top to every leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobflow.operators.joins import broadcast_if_small
from jobflow.sinks.shared import write_shared

RUN = 16
BLOCK = RUN**2
# A node's label is four times the position of the last leaf below it, plus its
# level in the sweep: 0 for leaves, up to 2 for the top of a block. What a block
# gets from above is labelled 3, so labels rise from children to parents.
KINDS = 4
PROOF = "array<struct<before:string,after:string>>"
# Rows with proofs that leave a task at a time; a proof takes about a kilobyte a level.
PROOFS_PER_BATCH = 1000


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of values in turn, each as its length in bytes, a colon and the
    value as text; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def fold(digest: Column | str, proof: Column | str) -> Column:
    """The top digest that a row's digest and its proof lead to. It equals the
    table's root only if the row is as it was when the manifest was made."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings in a proof, from the row's level to the top."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str) -> DataFrame:
    """``rows`` with the digest at the top of their group (``subroot``) and of the
    table (``root``), and the siblings on the way there (``proof``).

    A group's rows stand in the order of ``order_col``, nulls first and equal
    ones by digest; groups in the order of their names as text, the null one
    first. Repeated rows are leaves of their own, and digests may not be null.
    Columns named like the three results are replaced; no rows give no rows.
    """
    group = F.col(f"`{group_col}`").cast("string")
    named = rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        F.col(f"`{order_col}`").alias("place"),
        F.col(f"`{digest_col}`").alias("digest"),
        F.struct(*[f"`{c}`" for c in rows.columns if c not in ("subroot", "root", "proof")]).alias("row"),
    )
    leaves = _placed(named)
    sweeps, tops = _climb(leaves)
    groups = _placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("row")))
    group_sweeps, root = _climb(groups)
    root = root.select("tree", "at", F.array().cast(PROOF).alias("proof"), F.array("digest").alias("tops"))
    proven = _descend(groups, group_sweeps, root).select(
        F.col("row").alias("tree"), F.lit(0).cast("bigint").alias("at"), "proof", F.array_append("tops", F.col("digest")).alias("tops")
    )
    found = _descend(leaves, sweeps, write_shared(proven, "manifest-groups"))
    return found.select("row.*", F.col("tops")[1].alias("subroot"), F.col("tops")[0].alias("root"), "proof")


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, place, digest, ...) stored with their position in their tree
    (``at``, from 0) and the tree's number of leaves (``size``).

    Rows are sorted over all tasks. A position is the row's distance from the
    first row of its tree in its task, plus the tree's rows in earlier tasks.
    """
    order = [F.col("tree"), F.col("place").asc_nulls_first(), F.col("digest")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
    ordered = write_shared(ordered.withColumn("id", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("id", 33).alias("task")
    parts = ordered.groupBy("tree", task).agg(F.min("id").alias("first"), F.count("id").alias("n"))
    whole = Window.partitionBy("tree")
    offset = F.sum("n").over(whole.orderBy("task")) - F.col("n") - F.col("first")
    parts = write_shared(parts.select("tree", "task", offset.alias("offset"), F.sum("n").over(whole).alias("size")), "manifest-parts")
    placed = ordered.withColumn("task", task).join(broadcast_if_small(parts), ["tree", "task"])
    return placed.withColumn("at", F.col("id") + F.col("offset")).drop("id", "task", "offset")


def _climb(leaves: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """For each sweep from the leaves up, the nodes it starts from and those it
    makes; then the top of every tree."""
    sweeps, nodes = [], leaves.select("tree", "at", "size", "digest")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or not sweeps:
        blocks = nodes.where("size > 1").repartition("tree", F.expr(f"at div {BLOCK}")).sortWithinPartitions("tree", "at")
        made = write_shared(blocks.mapInArrow(_sweep_up, "tree string, label long, size long, digest string, children array<string>"), "manifest-nodes")
        sweeps.append((nodes, made))
        tops = made.where(f"label % {KINDS} = if(size <= {RUN}, 1, 2)")
        tops = tops.selectExpr("tree", f"label div {KINDS * BLOCK} AS at", f"(size + {BLOCK - 1}) div {BLOCK} AS size", "digest")
        nodes = tops.union(nodes.where("size = 1"))
        largest = -(-largest // BLOCK)
    return sweeps, nodes


def _descend(leaves: DataFrame, sweeps: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """``leaves`` with the ``proof`` and ``tops`` that lead up from each, given
    those of every tree's top (``above``)."""
    for i, (nodes, made) in reversed(list(enumerate(sweeps))):
        starts = nodes.select("tree", "at") if i else leaves.drop("size")
        waiting = starts.withColumn("label", F.col("at") * KINDS)
        sent = above.select("tree", ((F.col("at") + 1) * KINDS * BLOCK - 1).alias("label"), "proof", "tops")
        swept = waiting.unionByName(made.select("tree", "label", "children"), allowMissingColumns=True).unionByName(sent, allowMissingColumns=True)
        blocks = swept.repartition("tree", F.expr(f"label div {KINDS * BLOCK}")).sortWithinPartitions("tree", F.desc("label"))
        above = blocks.mapInArrow(_sweep_down, swept.schema).drop("label", "children")
        if i:
            above = write_shared(above, "manifest-proofs")
    return above


def _sweep_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inner nodes of the blocks whose leaves arrive in the order of their labels."""
    queue: list[tuple[int, int, str]] = []  # digests on their way, by the labels of parent and child
    tree, size, top, made = None, 0, 0, []

    def send(last: int, level: int, digest: str) -> None:
        """To the parent, which is labelled by the last leaf of its run."""
        run = RUN ** (level + 1)
        heappush(queue, (min((last // run + 1) * run, size) * KINDS - KINDS + level + 1, last, digest))

    def deliver(until: float) -> None:
        """Make the nodes labelled below ``until``; all their children have arrived."""
        while queue and queue[0][0] < until:
            label, children = queue[0][0], []
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[2])
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            made.append({"tree": tree, "label": label, "size": size, "digest": digest, "children": children})
            if label % KINDS < top:
                send(label // KINDS, label % KINDS, digest)

    for batch in batches:
        for name, at, leaves, digest in zip(*(batch[c].to_pylist() for c in ("tree", "at", "size", "digest"))):
            if name != tree:
                deliver(float("inf"))
                tree, size, top = name, leaves, 1 if leaves <= RUN else 2
            deliver(at * KINDS)
            send(at, 0, digest)
        yield _nodes(made)
        made.clear()
    deliver(float("inf"))
    yield _nodes(made)


def _nodes(made: list[dict]) -> pa.RecordBatch:
    text = pa.string()
    return pa.RecordBatch.from_pylist(made, pa.schema({"tree": text, "label": pa.int64(), "size": pa.int64(), "digest": text, "children": pa.list_(text)}))


def _sweep_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaves among the rows, with what reaches them from above. Rows arrive in
    the reverse order of their labels, so the first in the queue is always for
    the row at hand."""
    queue: list[tuple[int, list[tuple[str, str]], list[str]]] = []
    for batch in batches:
        proofs, tops = [], []
        columns = (batch[c].to_pylist() for c in ("label", "children", "proof", "tops"))
        for label, children, proof, top in zip(*columns):
            if top is not None:
                heappush(queue, (-label, [(step["before"], step["after"]) for step in proof], top))
                continue
            _, path, top = heappop(queue)
            if children is None:
                proofs.append(path)
                tops.append(top)
                continue
            last, level = divmod(label, KINDS)
            run = RUN ** (level - 1)
            first = last // (run * RUN) * RUN
            for i in range(len(children)):
                child = last if i == len(children) - 1 else (first + i + 1) * run - 1
                step = "".join(children[:i]), "".join(children[i + 1 :])
                heappush(queue, (-(child * KINDS + level - 1), [step, *path], top))
        leaves = batch.filter(pc.and_(pc.is_null(batch["children"]), pc.is_null(batch["tops"])))
        for start in range(0, len(proofs), PROOFS_PER_BATCH):
            part = slice(start, start + PROOFS_PER_BATCH)
            found = leaves.slice(start, PROOFS_PER_BATCH)
            found = found.set_column(found.schema.get_field_index("proof"), "proof", _proofs(proofs[part]))
            yield found.set_column(found.schema.get_field_index("tops"), "tops", pa.array(tops[part], pa.list_(pa.string())))


def _proofs(paths: list[list[tuple[str, str]]]) -> pa.Array:
    steps = [step for path in paths for step in path]
    sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
    stops = pa.array([0, *accumulate(map(len, paths))], pa.int32())
    return pa.ListArray.from_arrays(stops, pa.StructArray.from_arrays(sides, ["before", "after"]))
