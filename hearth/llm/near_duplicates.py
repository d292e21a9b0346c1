"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its 5-word shingles. Equal sets collapse to one
representative first. Independent trees then branch the representatives by
chosen minwise tokens: similar sets choose the same token with a probability
equal to their similarity, so they mostly walk down together, while crowds that
share one passage part ways. Members of crowds also meet by their rarest
shingles, which finds near copies among texts of one template. Nodes that are
small enough are compared exhaustively on sketches, and every link is confirmed
on the full sets.

A group of n near copies needs only n - 1 links to hold together. So the first
round confirms the most similar pairs that connect each node, and the second
looks only at members that look similar but that the confirmed links leave apart.
It counts what they share in full and again keeps only the links that connect
them, so the work handed on grows with the members of a group, not with its
pairs. A document that no pair of the first round names has no similar one in
any node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm import words as W
from hearth.llm.components import connected_components
from hearth.llm.storage import stored

SHINGLE = 5
TREES = 12
# A sketch has this many bins (a power of two), each with one byte of its lowest hash.
SKETCH_BITS = 10
SKETCH = 1 << SKETCH_BITS
FEW = 128
NODE = 2048
DEPTH = 12
# Candidates may look less similar than the threshold by this many standard errors of the sketch.
ERRORS = 4
CHUNK = 64
# Shingles of a group that are compared at a time.
SLICE = 1 << 21
# 4 MiB of marks for the documents whose texts are compared.
FILTER_BITS = 25
# 16 MiB of shingle counts for the texts of crowds.
COUNT_BITS = 22
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, TREES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Node(NamedTuple):
    """Members of one node; ``few`` holds the first bins of their sketches."""

    reps: np.ndarray
    sizes: np.ndarray
    component: np.ndarray
    sketches: np.ndarray
    few: np.ndarray


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct shingles in ascending order, and the offsets of the texts.

    Words are lower-cased (A-Z). A text with fewer words than a shingle has its
    whole sequence as one; a text without words has none.
    """
    texts = W.lower_ascii(W.flat_texts(column))
    words = W.find_words(texts)
    at, hashes = W.ngrams(words, SHINGLE)
    owner = words.text[at]
    count = np.bincount(words.text, minlength=len(column))
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        first = np.searchsorted(words.text, short)
        whole = W.span_hashes(W.prefix_sums(words.hash), first, first + count[short])
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.chunks(batch, "text", 1 << 20):
            hashes, cuts = shingle_sets(part.column("text"))
            size = np.diff(cuts)
            some = np.flatnonzero(size)
            first = cuts[:-1][some]
            lowest = np.zeros((part.num_rows, TREES), dtype=np.uint64)
            keys = np.zeros((2, part.num_rows), dtype=np.uint64)
            if len(some):
                for k, m in enumerate(_MULTIPLIERS):
                    lowest[some, k] = np.minimum.reduceat(hashes * m, first)
                keys[0, some] = np.add.reduceat(W.mix(hashes), first)
                keys[1, some] = np.add.reduceat(W.mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first)
            tokens = W.mix(lowest).view(np.int64)
            # The hashes of a text ascend, so the first of each bin is its lowest.
            bins = (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64) + np.repeat(np.arange(part.num_rows), size) * SKETCH
            lead = np.flatnonzero(np.diff(bins, prepend=-1))
            sketch = np.zeros((part.num_rows, SKETCH), dtype=np.uint8)
            sketch.ravel()[bins[lead]] = W.mix(hashes[lead]) % np.uint64(255) + np.uint64(1)
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    pa.array(size.astype(np.int64)),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * TREES, tokens.ravel()),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "key1", "key2", "tokens", "sketch"],
            )


def _fresh_tokens(seeds: pa.Array, sketches: pa.Array) -> pa.Array:
    """One more minwise token of every sketch: its first filled bin in an order that the seed draws."""
    found = np.zeros(len(seeds), dtype=np.int64)
    drawn = W.mix(seeds.to_numpy(zero_copy_only=False).view(np.uint64))
    for first in range(0, len(seeds), NODE):
        part = slice(first, first + NODE)
        sketch = np.frombuffer(b"".join(sketches[part].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)
        step, start = (drawn[part] | np.uint64(1)).astype(np.uint16), (drawn[part] >> np.uint64(32)).astype(np.uint16)
        order = (np.arange(SKETCH, dtype=np.uint16) * step[:, None] + start[:, None]) % np.uint16(SKETCH)
        order[sketch == 0] = SKETCH
        lead = order.argmin(axis=1)
        found[part] = lead * 256 + sketch[np.arange(len(sketch)), lead]
    return pa.array(found)


def _sized(rows: DataFrame) -> DataFrame:
    """Rows of nodes with several members, with the node's ``size`` and its shortest member as ``lead``."""
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("n_shingles", "rep"))["rep"].alias("lead"))
    return stored(rows.join(sizes.where("size > 1"), "node"))


def _once(rows: DataFrame) -> DataFrame:
    """One node for each set of members: similar texts meet in most trees, and in many shingles."""
    members = F.bit_xor(F.xxhash64("rep")).alias("members")
    same = rows.groupBy("node").agg(members, F.count(F.lit(1)).alias("n"), F.min("rep").alias("first"))
    return rows.join(same.groupBy("members", "n", "first").agg(F.min("node").alias("node")).select("node"), "node")


def _dealt(crowded: DataFrame) -> DataFrame:
    """Crowded nodes in blocks that all hold the shortest member."""
    blocks = F.ceil(F.col("size") * 2 / NODE).cast("long")
    dealt = crowded.withColumn("block", F.pmod(F.xxhash64("rep"), blocks))
    rows = dealt.select("node", "block", "rep").union(dealt.select("node", "block", "lead").distinct()).distinct()
    return rows.select(F.xxhash64("node", "block").alias("node"), "rep")


def _rare_nodes(texts: DataFrame, percent: int) -> DataFrame:
    """Rows ``node``, ``rep`` that bring together similar texts of a crowd, however much all of it has in common.

    With shingles in one order for all texts, the first one that two similar
    texts share is among the first few of both. The order is by frequency, so
    these are rare and lead to small nodes. Frequencies are counted in cells of
    a fixed table; shingles that share a cell change the order, not the result.
    Texts that share only frequent shingles are similar if the rest is short:
    where all frequent ones agree, each is then similar to the shortest text.
    """
    shift = np.uint64(64 - COUNT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text", 1 << 20):
                cell, times = np.unique(shingle_sets(part.column("text"))[0] >> shift, return_counts=True)
                yield pa.record_batch([pa.array(cell.astype(np.int64)), pa.array(times)], names=["cell", "times"])

    counted = texts.select("text").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    table = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    table[counted.column("cell").to_numpy()] = counted.column("times").to_numpy()
    frequent = NODE + 2 * int(table.mean())
    shared = texts.sparkSession.sparkContext.broadcast(np.minimum(table, (1 << 32) - 1).astype(np.uint32))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text", 1 << 20):
                hashes, cuts = shingle_sets(part.column("text"))
                size = np.diff(cuts)
                owner = np.repeat(np.arange(part.num_rows), size)
                times = shared.value[hashes >> shift]
                order = np.lexsort((times, owner))
                hashes, times = hashes[order], times[order]
                first = np.arange(len(hashes)) - cuts[owner] <= (size - -(-percent * size // 100))[owner]
                rare = first & (times > 1) & (times <= frequent)
                common = np.concatenate([[0], np.cumsum(times > frequent)])
                common = common[cuts[1:]] - common[cuts[:-1]]
                sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(W.mix(hashes) * (times > frequent), dtype=np.uint64)])
                mostly = np.flatnonzero((common > 0) & (100 * common >= percent * size))
                node = np.concatenate([hashes[rare], W.mix(sums[cuts[1:]] - sums[cuts[:-1]])[mostly]])
                at = np.concatenate([owner[rare], mostly])
                yield pa.record_batch([pa.array(node.view(np.int64)), part.column("rep").take(pa.array(at)), pa.array(size[at])], names=["node", "rep", "n_shingles"])

    rows = _once(_sized(texts.mapInArrow(choose, "node long, rep long, n_shingles long")))
    small = F.col("size") <= frequent
    return rows.where(small).select("node", "rep").union(_dealt(rows.where(~small)))


def _nodes(heads: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Rows ``node``, ``rep``: the leaves of all trees, with 2 to about NODE members.

    A crowded node branches on fresh tokens, drawn by the node's own number:
    one always and a second one in a third of the nodes, which makes up for
    similar pairs that part. What is still crowded at the last level agrees on
    nearly every token; it is dealt into blocks. Whoever was in a crowd also
    meets all texts that share rare shingles, so neither step parts those.
    """
    rows = heads.select("rep", "n_shingles", F.posexplode("tokens").alias("tree", "token"))
    rows = _sized(rows.select(F.xxhash64("tree", "token").alias("node"), "rep", "n_shingles"))
    leaves = rows.where(F.col("size") <= NODE).select("node", "rep")
    crowded = rows.where(F.col("size") > NODE)
    if crowded.isEmpty():
        return leaves
    reps = stored(crowded.select("rep").distinct())
    leaves = leaves.union(_rare_nodes(_texts_of(docs, reps), percent))
    sketches = stored(heads.select("rep", "sketch").join(reps, "rep"))
    fresh = F.arrow_udf(_fresh_tokens, "long")
    for depth in range(DEPTH):
        second = F.when(F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(3)) == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        branched = crowded.select("node", "rep", "n_shingles", F.explode(second).alias("branch"))
        branched = branched.select(F.xxhash64("node", "branch").alias("seed"), "rep", "n_shingles").join(sketches, "rep")
        rows = branched.select("seed", "rep", "n_shingles", fresh("seed", "sketch").alias("token"))
        rows = _sized(rows.select(F.xxhash64("seed", "token").alias("node"), "rep", "n_shingles"))
        leaves = leaves.union(rows.where(F.col("size") <= NODE).select("node", "rep"))
        crowded = rows.where(F.col("size") > NODE)
        if crowded.isEmpty():
            return leaves
    return leaves.union(_dealt(crowded))


def _alike(node: Node, k: int, among: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Those members of ``among`` that may be linked with member ``k``, and their estimated similarity.

    Sizes rule out most pairs, a few bins most others. The filled bins are a
    sample of the union without replacement, so for short texts the estimate
    from all bins is nearly exact.
    """
    sizes, own = node.sizes[among], node.sizes[k]
    among = among[np.minimum(sizes, own) >= threshold * np.maximum(sizes, own)]
    share = np.zeros(0)
    for sketches in (node.few, node.sketches):
        theirs, mine = sketches[among], sketches[k]
        filled = np.maximum(np.count_nonzero(theirs | mine, axis=1), 1)
        share = np.count_nonzero((theirs == mine) & (mine > 0), axis=1) / filled
        union = np.maximum((node.sizes[among] + own) / (1 + threshold), filled)
        error = np.sqrt(threshold * (1 - threshold) / filled * (1 - filled / (union + 1)))
        near = share >= threshold - ERRORS * error - 1 / filled
        among, share = among[near], share[near]
    return among, share


def _connecting_pairs(node: Node, threshold: float) -> list[tuple[int, int]]:
    """The most similar pairs that hold the node's similar members together (a maximum spanning forest)."""
    found, waiting = [], np.ones(len(node.reps), dtype=bool)
    best, partner, k = np.full(len(node.reps), -1.0), np.zeros(len(node.reps), dtype=np.int64), 0
    for _ in range(len(node.reps) - 1):
        waiting[k] = False
        near, share = _alike(node, k, np.flatnonzero(waiting), threshold)
        closer = share > best[near]
        best[near[closer]], partner[near[closer]] = share[closer], k
        k = int(np.where(waiting, best, -2).argmax())
        if best[k] >= 0:
            found.append((int(node.reps[partner[k]]), int(node.reps[k])))
    return found


def _joined(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[tuple[int, int]]]:
    """For each set of members that ``near(member, among)`` holds together, one pair fewer than it has members."""
    waiting = np.ones(count, dtype=bool)
    for root in range(count):
        if waiting[root]:
            waiting[root] = False
            reached, pairs = [root], []
            for k in reached:
                new = near(k, np.flatnonzero(waiting))
                waiting[new] = False
                reached += new.tolist()
                pairs += [(k, j) for j in new.tolist()]
            if pairs:
                yield pairs


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Sorted rows, in one table for each combination of the keys."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if batch.num_rows:
            new = np.zeros(batch.num_rows, dtype=bool)
            for key in keys:
                new[1:] |= np.diff(batch.column(key).dictionary_encode().indices.to_numpy()) != 0
            edges = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
            for first, last in zip(edges, edges[1:]):
                own = tuple(batch.column(key)[first].as_py() for key in keys)
                if held and own != current:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held = []
                current = own
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _read_node(rows: pa.Table) -> Node:
    reps, sizes, component = (rows.column(c).to_numpy() for c in ("rep", "n_shingles", "component"))
    sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(reps), SKETCH)
    return Node(reps, sizes, component, sketches, np.ascontiguousarray(sketches[:, :FEW]))


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node", "rep")


def _candidate_pairs(rows: DataFrame, threshold: float) -> DataFrame:
    """The pairs that connect each node, from rows ``node``, ``rep``, ``n_shingles``, ``sketch``, ``component``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "node"):
            a, b = np.array(_connecting_pairs(_read_node(rows), threshold), dtype=np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return _by_node(rows).mapInArrow(compare, "a long, b long").distinct()


def _groups_apart(rows: DataFrame, threshold: float) -> DataFrame:
    """Members of each node that look similar although they are in different components.

    Whoever is held together by such similarity forms a group, with one row
    ``node``, ``members``, ``place``, ``slices``, ``rep`` for each member. So rows
    grow with the members, not with their pairs. Groups are named by their
    members: the same one found in several nodes counts once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "node"):
            component = rows.column("component").to_numpy()
            if (component == component[0]).all():
                continue
            node = _read_node(rows)
            for pairs in _joined(len(component), lambda k, among: _alike(node, k, among[component[among] != component[k]], threshold)[0]):
                group = np.unique(pairs)
                n, reps = len(group), node.reps[group]
                name = hashlib.blake2b(reps.tobytes(), digest_size=16).digest()
                slices = 1 + int(node.sizes[group].sum()) // SLICE
                yield pa.record_batch(
                    [pa.array([name] * n, pa.binary()), pa.array([n] * n), pa.array(np.arange(n)), pa.array([slices] * n), pa.array(reps)],
                    names=["node", "members", "place", "slices", "rep"],
                )

    return _by_node(rows).mapInArrow(compare, "node binary, members long, place long, slices long, rep long").distinct()


def _add_common(common: np.ndarray, place: np.ndarray, hashes: np.ndarray) -> None:
    """Adds to ``common`` how many of the hashes each two members share."""
    column, times = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
    several = times[column] > 1
    place, column = place[several], (np.cumsum(times > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    place, column = place[order], column[order]
    width = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, width, CHUNK * 16):
        at = slice(*np.searchsorted(column, [first, first + CHUNK * 16]))
        held = np.zeros((len(common), min(CHUNK * 16, width - first)), dtype=np.float32)
        held[place[at], column[at] - first] = 1
        common += (held @ held.T).astype(np.int32)


def _confirm_groups(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that hold together the similar members of each group, found on their full sets.

    Sets are cut into slices of the hash space. A task adds up what the members
    share slice by slice, so long texts don't have to fit into memory together.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text", 1 << 20):
                hashes, cuts = shingle_sets(part.column("text"))
                size = np.diff(cuts)
                owner = np.repeat(np.arange(part.num_rows), size)
                slices = part.column("slices").to_numpy().astype(np.uint64)[owner]
                number = ((hashes >> np.uint64(32)) * slices >> np.uint64(32)).astype(np.int64)
                lead = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
                at = pa.array(owner[lead])
                sets = pa.ListArray.from_arrays(np.append(lead, len(hashes)).astype(np.int32), hashes.view(np.int64))
                yield pa.record_batch(
                    [*(part.column(c).take(at) for c in ("node", "members", "place", "rep")), pa.array(number[lead]), pa.array(size[owner[lead]]), sets],
                    names=["node", "members", "place", "rep", "slice", "size", "hashes"],
                )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slices in groupby(_runs(batches, "node", "slice"), lambda rows: rows.column("node")[0]):
            common = reps = sizes = None
            for rows in slices:
                if common is None:
                    n = rows.column("members")[0].as_py()
                    common, reps, sizes = np.zeros((n, n), dtype=np.int32), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
                place = rows.column("place").to_numpy()
                reps[place], sizes[place] = rows.column("rep").to_numpy(), rows.column("size").to_numpy()
                sets = rows.column("hashes").combine_chunks()
                _add_common(common, np.repeat(place, sets.value_lengths().to_numpy()), sets.flatten().to_numpy())
            similar = lambda k, among: among[100 * common[k, among].astype(np.int64) >= percent * (sizes[k] + sizes[among] - common[k, among])]
            for pairs in _joined(len(reps), similar):
                a, b = reps[np.array(pairs).T]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    cuts = "node binary, members long, place long, rep long, slice long, size long, hashes array<long>"
    rows = groups.join(texts, "rep").select("node", "members", "place", "slices", "rep", "text").mapInArrow(cut, cuts)
    return rows.repartition("node").sortWithinPartitions("node", "slice").mapInArrow(confirm, "a long, b long")


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union.

    Each text ``a`` leads chunks of its partners; a task streams the partners
    past the set of the leader, so however many a text has, no task holds them.
    """
    spread = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("long").alias("chunks"))
    dealt = stored(pairs.join(spread, "a").select("a", F.pmod(F.xxhash64("b"), "chunks").alias("chunk"), "b"))
    leaders = dealt.select("a", "chunk", F.lit(None).cast("long").alias("b"), F.col("a").alias("rep")).distinct()
    rows = leaders.union(dealt.select("a", "chunk", "b", F.col("b").alias("rep"))).join(texts, "rep")
    rows = rows.select("a", "chunk", "b", "text").repartition("a", "chunk").sortWithinPartitions("a", "chunk", F.col("b").asc_nulls_first())

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            for part in W.chunks(batch, "text", 1 << 20):
                hashes, cuts = shingle_sets(part.column("text"))
                kept = np.zeros(part.num_rows, dtype=bool)
                for k, leads in enumerate(part.column("b").is_null().to_pylist()):
                    mine = hashes[cuts[k] : cuts[k + 1]]
                    if leads:
                        leader = mine
                    elif len(leader):
                        common = int((leader[np.minimum(np.searchsorted(leader, mine), len(leader) - 1)] == mine).sum())
                        kept[k] = 100 * common >= percent * (len(leader) + len(mine) - common)
                yield part.select(["a", "b"]).filter(pa.array(kept))

    return rows.mapInArrow(confirm, "a long, b long")


def _marked(ids: DataFrame) -> Column:
    """True for every ``doc_id`` in ``ids`` and for few others.

    The ids are marked in a bitmap of fixed size; more ids only let more others through.
    """
    spark = ids.sparkSession
    cell = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << FILTER_BITS))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits")
    words = ids.select(cell.alias("cell")).groupBy(F.floor(F.col("cell") / 64).alias("word")).agg(bits).toArrow()
    marks = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = spark.sparkContext.broadcast(marks)

    def marked(cells: pa.Array) -> pa.Array:
        at = cells.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return F.arrow_udf(marked, "boolean")(cell)


def _rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, nearly without shuffling the others."""
    return docs.where(_marked(ids)).join(ids, "doc_id")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and the others, most of which are not shuffled."""
    marked = _marked(ids)
    near = docs.where(marked)
    others = docs.where(~marked).unionByName(near.join(ids, "doc_id", "left_anti").select(*docs.columns))
    return near.join(ids, "doc_id", "left_semi").select(*docs.columns), others


def _members(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """Rows ``node``, ``rep``, ``n_shingles``, ``sketch``; only the sketches that some node needs are shuffled."""
    sketches = heads.select(F.col("rep").alias("doc_id"), "n_shingles", "sketch")
    needed = _rows_of(sketches, nodes.select(F.col("rep").alias("doc_id")).distinct())
    return nodes.join(needed.withColumnRenamed("doc_id", "rep"), "rep")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows ``rep``, ``text`` of the documents in ``ids``, one for each."""
    ids = ids.select(F.col("rep").alias("doc_id"))
    return stored(_rows_of(docs.where("doc_id is not null"), ids).groupBy(F.col("doc_id").alias("rep")).agg(F.min("text").alias("text")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Groups documents linked by at least ``percent`` of common shingles, directly or through others.

    Returns one row per row of ``docs``: ``doc_id`` (long), ``n_shingles``,
    ``component_id`` (the smallest id in the group, its own if alone) and
    ``kept`` (whether it is that document). Documents without words are linked
    with nothing. A null id is linked with nothing either, has a null component
    and is kept. Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, key1 long, key2 long, tokens array<long>, sketch binary"))
    whole = signed.where("n_shingles > 0 and doc_id is not null")
    heads = whole.groupBy("key1", "key2").agg(F.min(F.struct("doc_id", "n_shingles", "tokens", "sketch")).alias("head"))
    heads = stored(heads.select("key1", "key2", F.col("head.doc_id").alias("rep"), "head.n_shingles", "head.tokens", "head.sketch"))
    nodes = stored(_once(_nodes(heads, docs, percent)))

    threshold = percent / 100
    pairs = stored(_candidate_pairs(_members(nodes, heads).withColumn("component", F.col("rep")), threshold))
    paired = stored(pairs.select(F.col("a").alias("rep")).union(pairs.select("b")).distinct())
    texts = _texts_of(docs, paired)
    links = stored(_confirm(pairs, texts, percent))
    groups = stored(connected_components(links))

    # Only these have a similar text in some node.
    placed = stored(nodes.join(paired, "rep").join(groups.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep")))
    split = placed.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(_groups_apart(_members(stored(placed.join(split.select("node"), "node")), heads), threshold))
    groups = connected_components(links.union(_confirm_groups(apart, texts, percent)))

    named = heads.select("key1", "key2", "rep").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    named = named.select("key1", "key2", F.coalesce("component", "rep").alias("group_id"))
    alone = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").isNull()
    out = signed.select("doc_id", "n_shingles", "key1", "key2").join(named, ["key1", "key2"], "left")
    out = out.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
