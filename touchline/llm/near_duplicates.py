"""Near-duplicate documents by MinHash signatures, banding and connected components.

1. Every text becomes its set of distinct word shingles, hashed to 64 bits. Universal hash
   functions ``a * x + b`` give one minimum each; the minima are the signature.
2. Texts with equal sets are one node from here on, however many copies there are.
3. The signature is cut into bands. Nodes that share a band's minima share a bucket, and each
   bucket belongs to its hub: the member that shares most buckets with others. All members of a
   near-copy family meet at few hubs, so their texts travel once or twice, not once per band.
4. Inside a hub's group, pairs whose signatures rule out the similarity are passed over and the
   others are confirmed on their full sets. A pair already connected needs no test, so a group
   returns at most one link per member. Groups beyond ``GROUP_ROWS`` are cut into pairs of
   blocks, which together still hold every pair.
5. Large-star and small-star steps turn links into components.

The bands are as long as the asked similarity allows: two sets that just reach it share a bucket with
a probability of 0.99998 or more. At 0.85 these are 24 bands of 6 minima, at 0.8 they are 28 of 5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.storage import stored

MINIMA = 144
# How often a pair that just reaches the threshold may have no bucket in common.
MISSED = 2e-5
GROUP_ROWS = 1024
PIECE_BYTES = 1 << 22
# How many standard deviations a signature's estimate may lie below the threshold before a pair is passed over.
DEVIATIONS = 5

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_random = np.random.default_rng(20240501)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POSITIONS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_A = _random.integers(1, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
_B = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_powers: dict[str, np.ndarray] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``n`` positions."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, n.bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about ``PIECE_BYTES`` that end at white space, to bound memory."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        ahead = min(PIECE_BYTES, len(data) - at - PIECE_BYTES)
        blank = np.flatnonzero(SPACES[np.frombuffer(data, np.uint8, ahead, at + PIECE_BYTES)])
        end = at + PIECE_BYTES + int(blank[0]) if len(blank) else len(data)
        yield data[at:end]
        at = end
    yield data[at:]


def _word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order: differences of one running polynomial sum."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.diff((~SPACES[codes]).view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * up[: len(codes)], out=total[1:])
    return _mix((total[ends] - total[starts]) * down[starts])


def shingle_set(data: bytes | None, words: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words in UTF-8 ``data``, with A-Z in
    lower case. Fewer words count as one run; no words give an empty set."""
    parts = [_word_hashes(p) for p in _pieces((data or b"").translate(LOWER))]
    h = np.concatenate(parts)
    if not len(h):
        return h
    width = min(words, len(h))
    runs = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        runs += h[k : len(h) - width + 1 + k] * _POSITIONS[k]
    return np.unique(_mix(runs))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every universal hash function over a non-empty set."""
    x, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(x), 4096):
        part = (_A[:, None] * x[None, at : at + 4096] + _B[:, None]).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def band_rows(percent: int) -> int:
    """The most minima a band can have so that pairs of this similarity still meet; at least one."""
    meets = lambda rows: (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= MISSED
    return max(filter(meets, range(1, 7)), default=1)


def _set_id(shingles: np.ndarray) -> int:
    both = np.array([np.bitwise_xor.reduce(_mix(shingles)) ^ shingles.sum(dtype=np.uint64)], np.uint64)
    return int(_mix(both).astype(np.int64)[0])


_SIGNATURES = "row_id long, doc_id long, n_shingles long, set_id long, signature binary, bands array<long>"


def row_id() -> Column:
    """A hash of doc_id and text, either of which may be null; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def signatures(docs: DataFrame, percent: int = 85, words: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): size and id of its shingle set, one byte of
    each minimum, and the bucket keys. The last three are null for an empty set."""
    width = band_rows(percent)
    n_bands = MINIMA // width

    def sign(batches):
        for batch in batches:
            rows = []
            for data in batch.column("text").cast(pa.binary()).to_pylist():
                s = shingle_set(data, words)
                if not len(s):
                    rows.append((0, None, None, None))
                    continue
                m = minima(s)
                keys = (m[: n_bands * width].reshape(n_bands, width).astype(np.uint64) * _POSITIONS[:width]).sum(axis=1, dtype=np.uint64)
                keys = _mix(_mix(keys) + np.arange(n_bands, dtype=np.uint64))
                rows.append((len(s), _set_id(s), m.astype(np.uint8).tobytes(), keys.astype(np.int64)))
            n, ids, sigs, bands = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sigs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["row_id", "doc_id", "n_shingles", "set_id", "signature", "bands"],
            )

    return docs.select(row_id().alias("row_id"), F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, _SIGNATURES)


def _links_in(sets: list[np.ndarray], signature: np.ndarray, block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among ``sets``; between two blocks only, if there are two."""
    n, found = len(sets), []
    sizes = np.array([len(s) for s in sets])
    label = np.arange(n)
    two = block.min() != block.max()
    least = percent / 100 - DEVIATIONS * (percent / 100 * (1 - percent / 100) / MINIMA) ** 0.5
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[(label[rest] != label[i]) & (100 * small >= percent * large) & ((block[rest] != block[i]) | (not two))]
        if len(rest):
            rest = rest[(signature[rest] == signature[i]).mean(axis=1) >= least]
        if not len(rest):
            continue
        ends = np.cumsum(sizes[rest])
        values = np.concatenate([sets[j] for j in rest])
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        shared = np.add.reduceat((sets[i][at] == values).astype(np.int64), ends - sizes[rest])
        for j in rest[100 * shared >= percent * (sizes[rest] + sizes[i] - shared)]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                found.append((i, int(j)))
    return found


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """``hub, set_id``: every pair of nodes that shares a bucket meets at one hub at least."""
    keys = nodes.select("set_id", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(keys.join(sizes, "key"), "buckets")
    weight = shared.groupBy("set_id").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weight, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("top"))
    return shared.join(hubs, "key").select(F.col("top.set_id").alias("hub"), "set_id").distinct()


def links(docs: DataFrame, signed: DataFrame, percent: int = 85, words: int = 3) -> DataFrame:
    """``u, v``: set ids whose sets share ``percent`` of their union, enough of them to connect all
    that are similar."""
    nodes = stored(
        signed.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct("row_id", "signature", "bands")).alias("one"))
        .select("set_id", "one.*"),
        "sets",
    )
    groups = stored(_candidate_groups(nodes), "groups")
    blocks = groups.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("blocks"))
    placed = (
        groups.join(blocks, "hub")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("hub", "set_id", "block", F.least("block", "other").alias("b1"), F.greatest("block", "other").alias("b2"))
    )
    texts = docs.select(row_id().alias("row_id"), F.col("text").cast("string"))
    wanted = placed.join(nodes.select("set_id", "row_id", "signature"), "set_id")
    chosen = texts.join(groups.select("set_id").distinct().join(nodes, "set_id").select("row_id").distinct(), "row_id")
    members = wanted.join(chosen.dropDuplicates(["row_id"]), "row_id")

    def confirm(table: pa.Table) -> pa.Table:
        ids, signature, block, sets = [], [], [], []
        columns = [table.column(c) for c in ("set_id", "signature", "block")] + [table.column("text").cast(pa.binary())]
        for set_id, sig, part, data in zip(*(c.to_pylist() for c in columns)):
            s = shingle_set(data, words)
            if len(s) and _set_id(s) == set_id:
                ids.append(set_id), signature.append(np.frombuffer(sig, np.uint8)), block.append(part), sets.append(s)
        found = _links_in(sets, np.array(signature), np.array(block), percent) if len(sets) > 1 else []
        return pa.table({"u": pa.array([ids[i] for i, _ in found], pa.int64()), "v": pa.array([ids[j] for _, j in found], pa.int64())})

    return members.groupBy("hub", "b1", "b2").applyInArrow(confirm, "u long, v long")


def marked_rows(docs: DataFrame, percent: int = 85, words: int = 3) -> DataFrame:
    """``row_id, doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked when their sets of distinct ``words``-word shingles share at least
    ``percent`` hundredths of their union; a component is named by its smallest doc_id, and that
    document is kept. A row without a doc_id is kept, and the name null, only if no other in its
    component has one. Texts that are null or hold no word have no shingles and stand alone. Rows
    that repeat a doc_id each get a row; one of them is kept where their texts are alike, or all if
    they are equal. Other columns are not read. An empty table gives no rows."""
    signed = stored(signatures(docs, percent, words), "signatures")
    parts = connected_components(links(docs, signed, percent, words)).withColumnRenamed("node", "set_id")
    first = signed.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("first"))
    labelled = first.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = labelled.groupBy("component").agg(F.min("first").alias("first"))
    of_set = labelled.drop("first").join(named, "component").select("set_id", F.col("first.doc_id").alias("component_id"), F.col("first.row_id").alias("kept_row"))
    out = signed.select("row_id", "doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    kept = F.col("row_id") == F.coalesce("kept_row", "row_id")
    return out.select("row_id", "doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 3) -> DataFrame:
    """``marked_rows`` without the row_id."""
    return marked_rows(docs, percent, words).drop("row_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
