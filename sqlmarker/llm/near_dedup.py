"""Near duplicates: ProbMinHash signatures, bands, and a check of each candidate pair.

A text is a set of weighted shingles: runs of five words, weighted by how often
they occur.  The similarity of two texts is their probability Jaccard index, which
is the plain Jaccard index if no shingle repeats.  A signature has one register per
hash; in each, the shingles arrive as Poisson processes with their weights as rates,
and the first to arrive is kept.  Two texts agree in a register with a probability
equal to their similarity.

Texts with the same shingles and weights need no comparison: one of them takes part in
the search, and the others share its group.

Texts that agree in a whole band of registers are candidates.  A band may hold
thousands of copies, so its texts are first compared with three of them only, and
groups are joined over what matches.  That connects most copies.  Texts of bands that
still hold several groups are then searched completely, by a join on their rarest
shingles that leaves out no pair similar enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlmarker.llm.common import Memo, bound_batches, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
# Sums of shares may be off by this much.
ROUNDING = 1e-9

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
WORD_FACTORS = np.array([3, 5, 7, 11, 13], np.uint64) * GOLDEN | np.uint64(1)

def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that each result bit depends on all bits (splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: its bytes, each times a power that stands for its place."""
    letters = np.frombuffer(text.lower().encode() + b" ", np.uint8)
    breaks = np.flatnonzero(letters <= 32)
    starts = np.concatenate([[0], breaks[:-1] + 1])
    sizes = breaks - starts
    values = BYTE_VALUES[letters]
    values[breaks] = 0
    places = np.arange(len(letters)) - np.repeat(starts, sizes + 1)
    powers = np.cumprod(np.full(int(sizes.max()) + 1, WORD_FACTORS[0]))
    return np.add.reduceat(values * powers[places], starts)[sizes > 0]


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles, and their weights.

    Words are what spaces and other ASCII control characters separate, in lower case.
    A text of fewer than five words is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes, np.zeros(0)
    count = max(1, len(hashes) - SHINGLE_WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(hashes))):
        runs += hashes[i : i + count] * WORD_FACTORS[i]
    found, weights = np.unique(mixed(runs), return_counts=True)
    return found, weights.astype(float)


def signature(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The shingle that arrives first in each register.

    Every shingle has its own stream of arrivals, each in a random register.  A
    shingle is done once its next arrival is later than the first ones of all registers.
    """
    first = np.full(REGISTERS, np.inf)
    owner = np.zeros(REGISTERS, np.uint64)
    clock, step = np.zeros(len(hashes)), 0
    while len(hashes):
        # Few shingles need many arrivals each to fill the registers: draw them together.
        at_once = max(1, 2 * REGISTERS // len(hashes))
        steps = np.arange(step + 1, step + 1 + at_once, dtype=np.uint64)[:, None]
        random = mixed(hashes + steps * GOLDEN)
        waits = -np.log(((random >> np.uint64(12)) + 0.5) * 2.0**-52) / weights
        times = clock + np.cumsum(waits, axis=0)
        registers = (random * WORD_FACTORS[1] >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
        registers = registers.astype(np.int64)
        np.minimum.at(first, registers.ravel(), times.ravel())
        newest = times == first[registers]
        owner[registers[newest]] = np.broadcast_to(hashes, times.shape)[newest]
        clock, step = times[-1], step + at_once
        going = clock < first.max()
        hashes, weights, clock = hashes[going], weights[going], clock[going]
    return owner


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """The probability Jaccard index of two weighted sets.

    Sum over common shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i);
    sorting by x / y tells for every j which of the two is larger.
    """
    (a, x), (b, y) = one, other
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x_common, y_common = x[at_a], y[at_b]
    order = np.argsort(x_common / y_common)
    x_common, y_common = x_common[order], y_common[order]
    only_x, only_y = x.sum() - x_common.sum(), y.sum() - y_common.sum()
    above = np.cumsum(x_common[::-1])[::-1] + only_x  # the j whose x_j / y_j is not smaller than that of i
    below = np.cumsum(y_common) - y_common + only_y
    return float(np.sum(1 / (above / x_common + below / y_common)))


def sketch(docs: DataFrame) -> DataFrame:
    """Per document with words: doc_id, a digest of its shingles, and the keys of its bands."""

    @F.pandas_udf("shingles binary, bands array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes, weights = shingles(text)
            digest = xxhash.xxh3_128_digest(hashes.tobytes() + weights.tobytes())
            owner = signature(hashes, weights)
            bands = owner.reshape(BANDS, ROWS) * WORD_FACTORS[:ROWS] + np.arange(BANDS, dtype=np.uint64)[:, None]
            bands = mixed(np.bitwise_xor.reduce(mixed(bands), axis=1) + np.arange(BANDS, dtype=np.uint64))
            rows.append((digest, bands.view(np.int64)))
        return pd.DataFrame(rows, columns=["shingles", "bands"])

    return with_words(docs).select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


def with_words(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S"))


def candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b), b smaller, that share a band, and in how many bands they were paired."""
    banded = classes.select(F.col("least").alias("doc_id"), F.explode("bands").alias("band"))
    one_of = {"first": F.min("doc_id"), "last": F.max("doc_id"), "drawn": F.max_by("doc_id", F.xxhash64("doc_id", "band"))}
    shared = banded.groupBy("band").agg(*[value.alias(name) for name, value in one_of.items()]).where("first < last")
    pairs = banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.explode(F.array_distinct(F.array(*one_of))).alias("b"))
    pairs = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("bands"))


def texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """doc_id and compressed text of the documents in ``pairs``."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        return texts.map(lambda text: packer.compress(text.encode()))

    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return with_words(docs).select("doc_id", packed("text").alias("packed")).join(paired, "doc_id", "left_semi")


def matching(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    @F.pandas_udf("boolean")
    def similar(ones: pd.Series, others: pd.Series) -> pd.Series:
        unpack = zstandard.ZstdDecompressor().decompress
        read = Memo(lambda packed: shingles(unpack(packed).decode()), most=64)
        return pd.Series([similarity(read[one], read[other]) >= SIMILARITY for one, other in zip(ones, others, strict=True)])

    of = lambda side: texts.select(F.col("doc_id").alias(side), F.col("packed").alias(f"text_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(similar("text_a", "text_b")).select("a", "b")


def in_split_bands(classes: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id and group of the documents that share a band with another group."""
    banded = classes.select(F.col("least").alias("doc_id"), "bands").join(texts, "doc_id", "left_semi").join(groups, "doc_id", "left")
    banded = banded.select("doc_id", F.coalesce("group", "doc_id").alias("group"), F.explode("bands").alias("band"))
    split = banded.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return banded.join(split, "band", "left_semi").select("doc_id", "group").distinct()


def outside(one: str, other: str) -> Column:
    """The least share of one text that is not in the other, if they have nothing in common before this shingle.

    It is at least what stands before.  The other text also has no more shingles than
    ``left`` for the ones of this text, so all beyond that number are outside, too.
    """
    beyond = F.col(f"size_{one}") - F.col(f"left_{other}")
    return F.greatest(F.col(f"before_{one}"), beyond * F.col(f"least_share_{one}"))


def may_match(one: str, other: str) -> Column:
    """Whether two texts can be similar enough, by what stands before a shingle of both.

    With shares u and v outside the other text, the similarity is at most
    (1 - u) (1 - v) / (1 - u v).
    """
    u, v = outside(one, other), outside(other, one)
    return (1 - u) * (1 - v) >= SIMILARITY * (1 - u * v) - ROUNDING


def across_groups(texts: DataFrame, grouped: DataFrame) -> DataFrame:
    """Pairs (a, b), b smaller, of different groups: all that are similar enough, and few others.

    The shingles of every text are put in one order, rare ones first.  What stands in
    two texts before the first shingle that they share is in one of them only, so they
    are paired at that shingle unless these parts are too large for a match.
    """

    @F.pandas_udf("shingle array<long>, share array<double>")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        found = (shingles(unpack(text).decode()) for text in texts)
        return pd.DataFrame([(hashes.view(np.int64), weights / weights.sum()) for hashes, weights in found], columns=["shingle", "share"])

    found = texts.join(grouped, "doc_id").select("doc_id", "group", F.xxhash64("packed").alias("version"), weighed("packed").alias("s"))
    whole = ["doc_id", "group", "version", F.size("s.shingle").alias("size"), F.array_min("s.share").alias("least_share")]
    found = found.select(*whole, F.explode(F.arrays_zip("s.shingle", "s.share")).alias("s"))
    found = written(found.select("*", "s.*").drop("s"), "shingles")
    # A shingle of one group only is in no pair, so it stands before all others.
    common = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
    common = common.where("low < high").select("shingle", "texts")
    from_last = Window.partitionBy("doc_id", "version").orderBy(F.desc("texts"), F.desc("shingle"))
    placed = found.join(common, "shingle").withColumn("before", 1 - F.sum("share").over(from_last)).withColumn("left", F.count(F.lit(1)).over(from_last))
    alike = ["group", "size", "least_share", "left"]
    placed = placed.where(F.col("before") <= 1 - SIMILARITY + ROUNDING).select("shingle", "doc_id", "before", *alike)
    placed = written(placed, "rare_shingles")

    # Members of one group never meet, and those with equally many shingles before and
    # behind this one meet others together.  In a match, one of the two parts before it
    # is no larger than if both were equal.
    first = placed.groupBy("shingle", *alike).agg(F.min("before").alias("before"))
    side = lambda table, name: table.select("shingle", *[F.col(column).alias(f"{column}_{name}") for column in table.columns if column != "shingle"])
    of_side = lambda name: ["shingle", *[f"{column}_{name}" for column in alike]]
    short = first.where(F.col("before") <= (1 - SIMILARITY) / (1 + SIMILARITY) + ROUNDING)
    met = side(short, "a").join(side(first, "b"), "shingle").where((F.col("group_a") != F.col("group_b")) & may_match("a", "b"))
    met = met.drop("before_a", "before_b")
    pairs = met.join(side(placed, "a"), of_side("a")).join(side(placed, "b"), of_side("b")).where(may_match("a", "b"))
    return pairs.select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct()


def linked(classes: DataFrame, pairs: DataFrame, texts: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id and group of the documents that matching pairs or ``known`` links connect.

    Each document is first compared with the one that it shares most bands with.  That
    connects most copies, and a pair inside one group cannot change the groups, so
    only pairs between different groups are compared after that: first those in
    ``pairs``, then all others in bands that still hold several groups.
    """
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("bands", -F.col("b"))).alias("b"))
    links = written(matching(best, texts).unionByName(known), "first_links")
    groups = components(links)
    group_of = lambda side: groups.select(F.col("doc_id").alias(side), F.col("group").alias(f"group_{side}"))
    rest = pairs.join(best, ["a", "b"], "left_anti").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    rest = rest.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    more = written(matching(rest, texts), "more_links")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = components(links)
    grouped = written(in_split_bands(classes, texts, groups), "split_bands")
    missed = written(across_groups(texts, grouped).join(pairs, ["a", "b"], "left_anti"), "missed_pairs")
    more = written(matching(missed, texts), "last_links")
    return groups if more.isEmpty() else components(links.unionByName(more))


def components(links: DataFrame) -> DataFrame:
    """doc_id and group (its smallest doc_id) of every linked document.

    In each round, every document passes the smallest id that it is linked to on to
    its larger neighbours, then on to its smaller ones; long chains become stars in a
    number of rounds that grows with the logarithm of their length.
    """
    least_of = lambda edges: edges.groupBy("a").agg(F.min("b").alias("least"))
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = written(edges, "links")
    while not are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = least_of(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        large = written(large, "links")
        least = least_of(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        edges = written(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("group")).distinct()
    )


def are_stars(edges: DataFrame) -> bool:
    """Whether each document has one link to a smaller one, which has none itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("e"))
    ends = ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return ends.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Group texts that are near copies of each other, directly or through others.

    Returns one row per doc_id: doc_id, group_id (the smallest doc_id of the group),
    group_size, kept (true for that smallest one).

    Texts match from a similarity of 0.8.  A null text, or one without words, is in a
    group of its own.  Rows that share a doc_id are one document, which matches if any
    of its texts does.  Rows with a null doc_id are never grouped and always kept.
    Other columns of ``docs`` are ignored.
    """
    bound_batches(docs.sparkSession)
    sketches = written(sketch(docs), "sketches")
    classes = sketches.groupBy("shingles").agg(F.min("doc_id").alias("least"), F.first("bands").alias("bands"))
    classes = written(classes, "classes")
    pairs = written(candidates(classes), "pairs")
    members = sketches.select("doc_id", "shingles").join(classes.select("shingles", "least"), "shingles")
    members = written(members.select("doc_id", "least"), "members")
    # An id with several texts links the classes of all of them.
    several = members.groupBy("doc_id").agg(F.min("least").alias("b"), F.max("least").alias("last")).where("b < last")
    known = members.join(several, "doc_id").where("least > b").select(F.col("least").alias("a"), "b")
    groups = linked(classes, pairs, written(texts_of(docs, pairs), "texts"), known).withColumnRenamed("doc_id", "least")
    groups = members.join(groups, "least", "left").select("doc_id", F.coalesce("group", "least").alias("group"))
    groups = written(groups.distinct(), "groups")

    # Written before the join, so that Spark can split the members of one group among tasks.
    sizes = written(groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size")), "sizes")
    groups = groups.join(sizes, "group")
    ids = docs.select("doc_id").where("doc_id is not null").distinct().join(groups, "doc_id", "left")
    found = ids.select(
        "doc_id", F.coalesce("group", "doc_id").alias("group_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")
    ).withColumn("kept", F.col("doc_id") == F.col("group_id"))
    alone = docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return found.unionByName(alone)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the documents that are near copies of a kept one."""
    dropped = find_near_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
