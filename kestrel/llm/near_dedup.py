"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its distinct word shingles.  The shingles' hashes are
dealt to 128 buckets; a bucket's register keeps the smallest hash as a count
of leading zeros and four mantissa bits, one byte in all.  Bands of five
registers propose pairs, the share of equal registers, corrected for chance
collisions, estimates their similarity, and full sets confirm the links.

Other documents of a band that stay unconnected can be many, all alike but not alike
enough.  They are matched by their rarest shingles instead: two sets that share
80% of their union share at least one of the rarest fifth of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.storage import written
from kestrel.llm.textblock import mix, text_blocks
from kestrel.sources.tables import read_table

REGISTERS = 128
LONGS = REGISTERS // 8
BAND = 5
"""Registers in a band.  Unrelated sets agree in one in forty million bands; of pairs
that share 80% of their union, one in thirty thousand agrees in none of the 25."""
CHANCE = 0.03
"""Share of registers of unrelated sets that agree by chance."""
ERRORS = 4.5
"""Standard errors by which an estimate may fall short before a pair is dropped."""
ID_BITS = 1 << 25
"""Size of the bitmap that tells which texts may be wanted: 4 MB."""
FREQUENCIES = 1 << 20
"""Counters for how many documents hold a shingle; they order shingles by rarity."""

PAIRWISE = 50
"""So many documents with a rare shingle in common are compared with each other at once."""


def shingle_sets(column, words: int):
    """Per block of texts: the distinct shingle hashes, and the text of each.

    Upper-case A-Z counts as lower case.  A text with fewer words than a
    shingle is one shingle; one without words has none."""
    for block in text_blocks(column, lower=True):
        starts, ends, edges = block.words()
        n_words = np.diff(edges)
        word = block.hash(starts, ends)
        row = np.repeat(np.arange(len(n_words)), n_words)
        at = np.flatnonzero(row[words - 1 :] == row[: len(row) - words + 1]) if len(word) >= words else np.zeros(0, np.int64)
        chain = np.zeros(len(at), np.uint64)
        for k in range(words):
            chain = mix(chain + word[at + k])
        owner = row[at]
        short = np.flatnonzero((n_words > 0) & (n_words < words))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for k in range(words - 1):
                there = n_words[short] > k
                whole[there] = mix(whole[there] + word[edges[short[there]] + k])
            chain, owner = np.concatenate([chain, whole]), np.concatenate([owner, short])
        order = np.lexsort((chain, owner))
        chain, owner = chain[order], owner[order]
        first = np.ones(len(chain), bool)
        first[1:] = (chain[1:] != chain[:-1]) | (owner[1:] != owner[:-1])
        yield chain[first], owner[first], len(n_words)


def registers(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of 128 registers per text.  A bucket without shingles borrows the
    hash of the next filled one and mixes it with the distance, so that small
    sets too agree in about as many registers as they are similar, and
    different ones in few."""
    least = np.full((n, REGISTERS), np.iinfo(np.uint64).max)
    spread = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    np.minimum.at(least, (owner, (spread % np.uint64(REGISTERS)).astype(np.int64)), spread >> np.uint64(7))
    filled = least != np.iinfo(np.uint64).max
    mantissa, exponent = np.frexp(least.astype(float))
    register = np.minimum(57 - exponent, 15) * 16 + ((2 * mantissa - 1) * 16).astype(np.int64)
    column = np.arange(2 * REGISTERS)
    ahead = np.where(np.hstack([filled, filled]), column, 4 * REGISTERS)
    nearest = np.minimum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS]
    distance = (nearest - column[:REGISTERS]).astype(np.uint64)
    borrowed = mix(np.take_along_axis(least, nearest % REGISTERS, axis=1) + distance * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(256)
    return np.where(filled, register, borrowed.astype(np.int64)).astype(np.uint8)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_a`` and ``set_b`` (hashes of the whole set),
    ``registers`` (eight to a long) and ``bits``, the last bit of each register."""

    def sign(batches):
        for batch in batches:
            sizes, a, b, packed, bits = [], [], [], [], []
            for shingles, owner, n in shingle_sets(batch.column(1), words):
                edges = np.searchsorted(owner, np.arange(n + 1))
                sizes.append(np.diff(edges))
                for out, salt in ((a, 0x2545F4914F6CDD1D), (b, 0x1B873593CC9E2D51)):
                    total = np.zeros(len(shingles) + 1, np.uint64)
                    np.cumsum(mix(shingles + np.uint64(salt)), out=total[1:])
                    out.append(total[edges[1:]] - total[edges[:-1]])
                found = registers(shingles, owner, n)
                packed.append(found.view(np.int64))
                bits.append(np.packbits(found & 1, axis=1).view(np.int64))
            if sizes:
                longs = pa.array(np.concatenate(packed).ravel())
                rows = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * LONGS), longs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(sizes)), *(pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)), rows,
                     *map(pa.array, np.concatenate(bits).T.copy())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers", "bits_a", "bits_b"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, registers array<long>, bits_a long, bits_b long")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the whole set of hashes."""

    def collect(batches):
        for batch in batches:
            done = 0
            for shingles, owner, n in shingle_sets(batch.column(1), words):
                edges = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, n), lists], ["doc_id", "shingles"])
                done += n

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from the share of equal registers, without the share
    that agrees by chance."""
    differing = F.lit(0)
    for i in range(LONGS):
        x = a[i].bitwiseXOR(b[i])
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return (1 - differing / REGISTERS - CHANCE) / (1 - CHANCE)


def band_keys(registers: Column) -> Column:
    """The bands of a signature, each as its number and registers in one long."""
    keys = []
    for band in range(REGISTERS // BAND):
        at, shift = divmod(8 * BAND * band, 64)
        key = F.shiftrightunsigned(registers[at], shift)
        if shift + 8 * BAND > 64:
            key = key.bitwiseOR(F.shiftleft(registers[at + 1], 64 - shift))
        keys.append(key.bitwiseAND(F.lit((1 << 8 * BAND) - 1)).bitwiseOR(F.lit(band << 8 * BAND)))
    return F.array(*keys)


def _promising(a: str, b: str, similarity: float) -> Column:
    """Whether a pair can reach the similarity: its sizes allow it, and neither
    the last bits nor the whole registers differ too often (small sets fill few
    buckets, so their estimates may err more)."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    filled = 0.6 * F.least(small, F.lit(REGISTERS))
    flips = (1 - similarity) / 2
    flipped = F.bit_count(F.col(f"{a}.bits_a").bitwiseXOR(F.col(f"{b}.bits_a"))) + F.bit_count(F.col(f"{a}.bits_b").bitwiseXOR(F.col(f"{b}.bits_b")))
    estimate = estimated_similarity(F.col(f"{a}.registers"), F.col(f"{b}.registers"))
    return (
        (small >= similarity * large - 1e-9)
        & (flipped <= REGISTERS * (flips + ERRORS * F.sqrt(flips * (1 - flips) / filled)))
        & (estimate >= similarity - ERRORS * F.sqrt(similarity * (1 - similarity) / filled))
    )


def rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``place`` and ``shingle``: so many of the rarest shingles
    of each set that two similar sets must have one in common, and how many
    shingles of the set are rarer still.  Rarity comes from a
    table of fixed size, in which shingles may share a counter; any common
    order would do."""

    def slot(shingles):
        return (shingles % np.uint64(FREQUENCIES)).astype(np.int64)

    def count(batches):
        total = np.zeros(FREQUENCIES, np.int64)
        for batch in batches:
            for shingles, _, _ in shingle_sets(batch.column(0), words):
                np.add.at(total, slot(shingles), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "times"])

    counted = docs.select("text").mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(FREQUENCIES, np.int32)
    times[counted["slot"].to_numpy()] = np.minimum(counted["times"].to_numpy(), 2**31 - 1)

    def rarest(batches):
        for batch in batches:
            ids, done = batch.column(0).to_numpy(), 0
            for shingles, owner, n in shingle_sets(batch.column(1), words):
                order = np.lexsort((shingles, times[slot(shingles)], owner))
                edges = np.searchsorted(owner, np.arange(n + 1))
                size = np.diff(edges)[owner]
                rank = np.arange(len(owner)) - edges[owner]
                taken = rank < size - (percent * size + 99) // 100 + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[done : done + n][owner[taken]]), pa.array(size[taken]), pa.array(rank[taken]), pa.array(shingles[order[taken]].view(np.int64))],
                    ["doc_id", "n_shingles", "place", "shingle"],
                )
                done += n

    return docs.select("doc_id", "text").mapInArrow(rarest, "doc_id long, n_shingles long, place long, shingle long")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``wanted``.

    A bitmap of hashed ids, whose size is fixed, first drops most others, so that
    few texts are shuffled; a join then keeps the wanted ones alone."""

    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    word, bit = F.shiftright(place, 6).cast("int"), F.pmod(place, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    found = wanted.groupBy(word.alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(ID_BITS // 64, np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    held = docs.sparkSession.createDataFrame(pa.table({"bitmap": pa.array([bitmap], pa.list_(pa.int64()))}))
    near = docs.select("doc_id", "text").join(F.broadcast(held), F.getbit(F.get("bitmap", word), bit) == 1, "left_semi")
    return near.join(wanted.select("doc_id"), "doc_id", "left_semi")


def sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full sets of the documents in ``wanted``, written once."""
    return written(full_sets(texts_of(docs, wanted), words), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    both = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets share ``percent`` of their union;
    ``component_id`` is the smallest doc_id reachable over links, and that
    document is kept.  Documents with equal sets are first reduced to one.  In
    each band, all documents are compared with the smallest one, so large groups
    of copies cost one comparison a copy.  Where these others still belong to
    several components, they are then matched by rare shingles.  Where many share
    one, they first meet the most central of them, round by round while this joins
    many; then the rest meet each other.  This loses no link that could join two components.  Texts without words are linked with
    nothing; rows that repeat a doc_id are equal sets.
    """
    signed = written(signatures(docs, words), "signatures")
    sets = signed.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    sets = written(sets, "distinct-sets")
    single = signed.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    single = written(single.select("doc_id", "n_shingles", "registers", "bits_a", "bits_b"), "distinct-signatures")
    bands = single.select("doc_id", F.explode(band_keys(F.col("registers"))).alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    bands = written(bands.join(shared.select("band", "leader"), "band"), "bands")

    def promising(pairs: DataFrame) -> DataFrame:
        found = pairs.join(single.alias("x"), F.col("a") == F.col("x.doc_id")).join(single.alias("y"), F.col("b") == F.col("y.doc_id"))
        return found.filter(_promising("x", "y", percent / 100)).select("a", "b")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        pairs = written(promising(pairs), "pairs")
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        return written(confirmed(pairs, sets_of(docs, wanted, words), percent), "confirmed")

    joined = components(linked(bands.filter("leader != doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()))

    others = bands.filter("leader != doc_id")  # the leader has been compared with all of them
    placed = others.join(joined, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    unsure = written(placed.join(open_bands.select("band"), "band").select("doc_id", "component").distinct(), "unsure")
    texts = texts_of(docs, unsure)
    rare = written(rare_shingles(texts, words, percent).join(unsure, "doc_id"), "rare-shingles")
    # Nothing rarer than the rarest shingle of both sets is shared, so what follows it bounds their overlap.
    overlap = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    fitting = (100 + percent) * overlap >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    pair = F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")
    # The document with the fewest rarer shingles has the least text of its own, so it is most like the others.
    central = F.min(F.struct("place", "doc_id", "n_shingles", "component")).alias("central")
    members, joining = F.count(F.lit(1)).alias("members"), True
    while joining:
        crossing = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), members, central).filter("low < high")
        crossing = written(crossing.select("shingle", "members", "central.*"), "crossing")
        rare = rare.join(crossing.select("shingle"), "shingle")
        large = crossing.filter(F.col("members") > PAIRWISE)
        if large.isEmpty():
            break
        more = linked(rare.alias("x").join(large.alias("y"), "shingle").filter("x.component != y.component").filter(fitting).select(*pair).distinct())
        joining = more.count() > PAIRWISE
        joined = components(joined.toDF("a", "b").unionByName(more))
        compared = rare.join(large.select("shingle", F.col("doc_id").alias("done")), "shingle", "left").filter("done is null or doc_id != done")
        rare = written(compared.drop("component").join(joined, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "n_shingles", "place", "shingle", F.coalesce("component", "doc_id").alias("component")
        ), "rare-shingles")

    rest = rare.alias("x").join(rare.alias("y"), "shingle").filter("x.component < y.component").filter(fitting).select(*pair).distinct()
    more = linked(rest)
    if not more.isEmpty():
        joined = components(joined.toDF("a", "b").unionByName(more))

    groups = sets.join(joined, F.col("first_id") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    found = signed.join(groups, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, one document of each group of near duplicates."""
    dropped = near_duplicates(docs, words, percent).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=4)
