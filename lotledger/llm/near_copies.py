"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles, and a document's sketch holds its smallest
``SKETCH`` hashes. Similar documents keep many of the same ones.

1. Documents with equal shingle sets are one from here on.
2. The first ``INDEXED`` hashes of each sketch go into inverted lists. Linked documents
   share at least ``SHARED`` of these (missed with a chance under 1 in 50,000 at a similarity
   of 0.85), so they meet in the list of one of their rarest, and common phrases need no list.
3. Each list has a hub, the document whose hashes are the most common ones: the likely
   original of a group of copies. Lists with the same hub are one group, so a group of copies
   that share many hashes is compared once.
4. A task compares the sketches of a group with one matrix product. It passes on the links
   that hold the group together, never all pairs. Where sketches leave pairs open, full sets
   decide, again first for the likeliest pairs that would hold the group together.
5. A group of more than ``GROUP`` documents is dealt into blocks, each with the hub. The
   documents that the hub does not reach are then compared with every block.
6. Where full sets refuted one of the likeliest pairs, the group's other open pairs between
   documents that are still apart are decided in the same way, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm import fingerprints as fp
from lotledger.llm.components import components
from lotledger.llm.tables import settled, with_ids

SKETCH = 256
INDEXED = 16
SHARED = 6
#: Documents that one task compares with each other.
GROUP = 3_000
_COLUMNS = 4_096
_KIND = "id long, n long, same string, sketch array<long>"
_KEYS = ["hub", "block", "other"]


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its shingles' hashes, each once, in ascending order."""
    for _, _, data, offsets in fp.text_chunks(column):
        starts, ends, first = fp.word_bounds(data, offsets)
        words = fp.word_values(fp.LOWER_ASCII[data], starts, ends)
        shingles = fp.grams(words, size) >> np.uint64(1)
        whole = fp.stretch(fp.running_sums(words), first[:-1], first[1:]) >> np.uint64(1)
        for i, (begin, end) in enumerate(zip(first, first[1:])):
            yield np.unique(shingles[begin : end - size + 1]) if end - begin >= size else whole[i : i + (end > begin)]


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, same, sketches = [], [], []
            for shingles in _shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                sums = [int(fp.mix(shingles + np.uint64(salt)).sum(dtype=np.uint64)) for salt in (1, 2)]
                same.append("{:016x}{:016x}".format(*sums) if len(shingles) else None)
                sketches.append(shingles[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(same, pa.string()), pa.array(sketches, pa.list_(pa.int64()))], ["id", "n", "same", "sketch"])

    return sketch


def _full_sets(size: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.view(np.int64) for x in _shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return full


def _alike(shingles: list[np.ndarray], n: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare all sketches of a group: pairs that are or may be linked, whether their sketches prove it, and their likely similarity."""
    sizes = np.array([len(x) for x in shingles])
    owner = np.repeat(np.arange(len(n)), sizes)
    values, rank, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    several = count[rank] > 1
    rows, (kept, column) = owner[several], np.unique(rank[several], return_inverse=True)
    shared = np.zeros((len(n), len(n)), np.float32)
    for begin in range(0, len(kept), _COLUMNS):  # entries of the product are numbers of common hashes
        here = (column >= begin) & (column < begin + _COLUMNS)
        holds = np.zeros((len(n), min(_COLUMNS, len(kept) - begin)), np.float32)
        holds[rows[here], column[here] - begin] = 1
        shared += holds @ holds.T
    a, b = np.nonzero(np.triu(2 * shared >= np.minimum.outer(sizes, sizes), 1))
    close = np.minimum(n[a], n[b]) >= share * np.maximum(n[a], n[b])
    a, b = a[close], b[close]
    common = shared[a, b].astype(np.int64)
    # Both sketches are complete up to the smaller of their last hashes; whole sets have no end.
    last = np.where(n > SKETCH, rank[np.cumsum(sizes) - 1], len(values))
    reach, whole = np.minimum(last[a], last[b]), (n[a] <= SKETCH) & (n[b] <= SKETCH)
    keys, first = owner * (len(values) + 1) + rank, np.cumsum(sizes) - sizes
    within = lambda side: np.searchsorted(keys, side * (len(values) + 1) + reach, "right") - first[side]
    union = within(a) + within(b) - common
    unseen = np.where(whole, 0, np.maximum(0, 1 - union * (1 + share) / (n[a] + n[b])))
    maybe = common >= union * (share - 4 * np.sqrt(share * (1 - share) / union * unseen)) - 1e-9
    return a[maybe], b[maybe], whole[maybe], common[maybe] / union[maybe]


def _joined(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` members the smallest one that links lead to."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _forest(a: np.ndarray, b: np.ndarray, likely: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Positions of the likeliest pairs that connect all that the pairs ``a``, ``b`` connect; members with one label count as connected."""
    order = np.argsort(-likely, kind="stable")
    a, b, chosen = a[order], b[order], [np.empty(0, np.int64)]
    while True:
        between = np.flatnonzero(label[a] != label[b])
        if not len(between):
            return order[np.concatenate(chosen)]
        ends = np.stack([label[a[between]], label[b[between]]], 1).ravel()
        best = np.unique(between[np.unique(ends, return_index=True)[1] // 2])
        chosen.append(best)
        label = _joined(label[a[best]], label[b[best]], len(label))[label]


def _link(percent: int, every: bool):
    """Links within each group, between members of different components; rows come sorted by ``_KEYS``.

    Of the pairs that sketches leave open, pass on ``every`` one or the forest that connects as much;
    ``partial`` tells that some were held back.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids, at = np.unique(group["id"].to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            n = group["n"].to_numpy()[at]
            _, first, member = np.unique(group["component"].to_numpy()[at], return_index=True, return_inverse=True)
            known = first[member]
            a, b, sure, likely = _alike([x.values.to_numpy() for x in group["sketch"].take(at)], n, percent / 100)
            label = _joined(known[a[sure]], known[b[sure]], len(ids))[known]
            star = np.flatnonzero(label != known)
            open_ = np.flatnonzero(~sure & (label[a] != label[b]))
            sent = open_ if every else open_[_forest(a[open_], b[open_], likely[open_], label)]
            a, b = np.append(star, a[sent]), np.append(label[star], b[sent])
            keys = {k: np.full(len(a), group[k][0].as_py()) for k in _KEYS}
            flags = {"sure": np.arange(len(a)) < len(star), "partial": np.full(len(a), len(sent) < len(open_))}
            yield pa.RecordBatch.from_pydict(keys | {"a": ids[a], "b": ids[b], "n_a": n[a], "n_b": n[b]} | flags)

    return link


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows into groups with the same first three columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = [c.to_numpy() for c in batch.columns[:3]]
        edges = [0, *(np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1).tolist(), batch.num_rows]
        if held and any(k[0] != c[-1].as_py() for k, c in zip(keys, held[-1].columns)):
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(edges, edges[1:]):
            if begin:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _linked(groups: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int, every: bool = False) -> tuple[DataFrame, DataFrame]:
    """Links between the members of each group (``_KEYS``, ``id``, ``component``), and the groups with pairs left to decide.

    Full sets decide where sketches cannot.
    """
    rows = groups.join(with_ids(sketches.select("id", "n", "sketch"), groups.select("id").distinct()), "id").select(*_KEYS, "id", "n", "component", "sketch")
    found = ", ".join(f"{k} long" for k in [*_KEYS, "a", "b", "n_a", "n_b"]) + ", sure boolean, partial boolean"
    judged = settled(rows.repartition(*_KEYS).sortWithinPartitions(*_KEYS).mapInArrow(_link(percent, every), found))
    open_ = judged.filter("not sure").select("a", "b", "n_a", "n_b").distinct()
    wanted = open_.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = settled(with_ids(texts, wanted).mapInArrow(_full_sets(size), "id long, shingles array<long>"))
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    alike = shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent
    proved = settled(open_.join(side("a"), "a").join(side("b"), "b").filter(alike).select("a", "b"))
    refuted = judged.filter("partial and not sure").join(proved, ["a", "b"], "left_anti")
    return judged.filter("sure").select("a", "b").unionByName(proved), refuted.select(*_KEYS).distinct()


def near_copies(docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by links between texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A shingle is ``shingle`` consecutive words, with A-Z in lower case; a text with fewer words is one shingle as
    a whole. Returns one row per document: the id, ``n_shingles`` (distinct ones), ``component_id`` (the smallest
    id that links lead to, possibly its own) and ``kept``, true for that document. Null texts and texts without
    words have no shingles and are linked with nothing. Other columns are ignored. Ids must be unique integers;
    rows without one are not compared, and their ``component_id`` and ``kept`` are null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = settled(texts.mapInArrow(_sketch(shingle), _KIND))
    least = F.slice("sketch", 1, INDEXED).alias("least")
    forms = settled(sketches.filter("n > 0 and id is not null").groupBy("same").agg(F.min(F.struct("id", "n", least)).alias("form")).select("same", "form.*"))

    values = forms.select("id", "n", F.explode("least").alias("value"))
    common = settled(values.groupBy("value").agg(F.count("*").alias("many")).filter("many > 1"))
    own = Window.partitionBy("id")
    kept = F.least("n", F.lit(INDEXED))
    lists = settled(
        values.join(common, "value", "left")
        .withColumn("many", F.coalesce("many", F.lit(1)))
        .withColumn("rank", F.row_number().over(own.orderBy("many", "value")))
        .withColumn("weight", F.sum(F.log("many")).over(own) / kept)
        .filter((F.col("many") > 1) & (F.col("rank") <= kept - F.ceil(kept * SHARED / INDEXED) + 1))
        .select("value", "id", "n", "weight")
    )
    hubs = settled(lists.groupBy("value").agg(F.max(F.struct("weight", F.negative("id").alias("id"))).alias("hub")).select("value", F.negative("hub.id").alias("hub")))
    around = lists.join(hubs, "value").select("hub", "id").distinct()
    around = settled(around.join(around.groupBy("hub").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks")), "hub"))
    dealt = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    alone = F.col("id").alias("component")
    blocks = settled(around.select("hub", F.explode(F.when(F.col("id") == F.col("hub"), every).otherwise(F.array(dealt))).alias("block"), F.lit(-1).alias("other"), "id", alone))
    links, undecided = _linked(blocks, sketches, texts, shingle, percent)
    groups = components(links)

    large = around.filter("blocks > 1").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = large.filter("id = hub").select("hub", F.col("component").alias("main"))
    large = settled(large.join(main, "hub").withColumn("apart", F.col("component") != F.col("main")))
    apart = large.filter("apart").groupBy("hub").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    strays = large.filter("apart").join(apart, "hub").select("hub", F.explode(every).alias("block"), F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("other"), "id", "component")
    others = large.join(apart, "hub").select("hub", dealt.alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "id", "component")
    across = settled(strays.unionByName(others).distinct())
    if not across.isEmpty():
        more, undecided_across = _linked(across, sketches, texts, shingle, percent)
        links, undecided = links.unionByName(more), undecided.unionByName(undecided_across)
        groups = components(links)

    left = blocks.unionByName(across).join(undecided, _KEYS, "left_semi").drop("component")
    left = settled(left.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    last, _ = _linked(left, sketches, texts, shingle, percent, every=True)
    groups = components(links.unionByName(last))

    leaders = forms.select("same", F.col("id").alias("leader")).join(groups.withColumnRenamed("id", "leader"), "leader", "left").select("same", F.coalesce("component", "leader").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.select("id", "n", "same").join(leaders, "same", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_copy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"), percent=85, shingle=3)
