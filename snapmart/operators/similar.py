"""Set-similarity join: all pairs of texts that have most of their character groups in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.session import Staged

#: Texts with more pieces than this are found by single pieces, others by pairs of pieces.
FEW_PIECES = 200
#: Pieces are counted in so many groups, so that the counts stay small however many pieces there are.
GROUPS = 1 << 16


def pieces(text: Column, length: int = 3) -> Column:
    """The distinct runs of ``length`` characters in a text; a shorter text is its own only piece."""
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - length + 1), lambda i: F.substring(text, i, F.lit(length)))
    return F.when(F.length(text) < length, F.array(text)).otherwise(F.array_distinct(runs))


def _group(piece: Column) -> Column:
    return F.pmod(F.hash(piece), F.lit(GROUPS))


def _how_common(texts: DataFrame) -> Column:
    """One byte for each group of pieces, higher the more texts hold one of them."""
    held = texts.select(F.explode(pieces(F.col("text"))).alias("piece")).groupBy(_group(F.col("piece")).alias("group"))
    ranks = bytearray(GROUPS)
    for row in held.agg(F.least(F.lit(255), F.round(F.log2(F.count("*") + 1) * 8)).cast("int").alias("rank")).collect():
        ranks[row["group"]] = row["rank"]
    return F.lit(ranks)


def _keyed(sets: DataFrame, shared: Column, name: str) -> DataFrame:
    """The keys by which a text meets those with which it has ``shared`` pieces or more.

    A key is two of its first pieces, or one piece of a long text or of a text that has no other.
    """
    spare = F.col("size") - shared
    ones = sets.select("*", F.posexplode(F.slice("first", 1, spare + 2)).alias("i", "a"))
    after = F.when(F.col("size") <= FEW_PIECES, F.slice("first", F.col("i") + 2, F.greatest(spare + 1 - F.col("i"), F.lit(0)))).otherwise(F.array())
    alone = (F.col("size") == 1) | (F.col("size") > F.col("few")) & (F.col("i") <= spare)
    seconds = F.concat(after, F.when(alone, F.array(F.lit(None).cast("int"))).otherwise(F.array()))
    twos = ones.select("text_id", "size", "sketch", "i", "a", F.posexplode(seconds).alias("j", "b"))
    key = F.call_function("shiftleft", F.col("a").cast("long"), F.lit(32)).bitwiseXOR(F.coalesce("b", F.lit(0)).cast("long"))
    skipped = F.col("i") + F.when(F.col("b").isNull(), 0).otherwise(F.col("j"))
    return twos.select(key.alias("key"), F.struct("text_id", "size", "sketch", skipped.alias("skipped")).alias(name))


def _least_shared(least: float) -> Column:
    """Of the pieces of a text, a similar one has at least this many."""
    return F.ceil(F.col("size") * least - 1e-6).cast("int")


def possible_pairs(sets: DataFrame, least: float) -> DataFrame:
    """Pairs of ids of texts that may be similar: all that are, and few others unless texts are long."""
    # Two texts of these sizes need this many pieces in common; for the smaller of the two that is more of its own.
    both_need = lambda sizes: sizes * (least / (1 + least)) - 1e-6
    smaller, larger = _keyed(sets, F.ceil(both_need(F.col("size") * 2)).cast("int"), "one"), _keyed(sets, _least_shared(least), "other")
    # A text has many keys, so neither side is as small as its table looks.
    pairs = smaller.hint("merge").join(larger, "key").where("one.size < other.size or one.size = other.size and one.text_id < other.text_id")
    # Pieces left out before the first that two texts share are in one of them only; with too many of these it cannot be similar.
    sizes = F.col("one.size") + F.col("other.size")
    for text in ("one", "other"):
        pairs = pairs.where(F.col(f"{text}.size") - F.col(f"{text}.skipped") >= both_need(sizes))
    pairs = pairs.where(F.bit_count(F.col("one.sketch").bitwiseXOR(F.col("other.sketch"))) <= sizes - 2 * both_need(sizes))
    return pairs.select(F.least("one.text_id", "other.text_id").alias("a"), F.greatest("one.text_id", "other.text_id").alias("b")).distinct()


def similar_texts(texts: DataFrame, least: float = 0.8, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find all pairs of different texts whose pieces agree to ``least`` or more; ``least`` is above 0.5.

    The similarity is the number of pieces that both have, divided by the number
    that either has. Returns two tables: the distinct texts with a ``text_id``,
    and the pairs ``a``, ``b`` (ids, a < b) with their ``similarity``. Null texts
    are left out.

    Of the pieces of two such texts, sorted alike, the first few must share two.
    The rarest pieces are sorted to the front, so only texts with two rare
    pieces in common meet. Long texts would have too many such twos; they meet
    if they share one rare piece. Where two texts meet, sketches of 64 bits tell
    most of those apart that differ in too many pieces, so that hardly more than
    the similar pairs are stored and compared in full.
    """
    spark = texts.sparkSession
    distinct = texts.select(F.col(text_col).alias("text")).where("text is not null").distinct()
    known = Staged(spark, distinct.withColumn("text_id", F.monotonically_increasing_id()), "texts").df

    ranks = _how_common(known)
    rank = lambda piece: F.substring(ranks, _group(piece) + 1, F.lit(1))
    # A bit is set if an odd number of pieces falls on it: two sketches differ in no more bits than the texts do in pieces.
    bit = lambda piece: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(piece), F.lit(64)).cast("int"))
    sketch = F.aggregate("pieces", F.lit(0).cast("long"), lambda bits, piece: bits.bitwiseXOR(bit(piece)))
    # The first two pieces that similar texts share are among these.
    rarest = F.array_sort(F.transform("pieces", lambda piece: F.struct(rank(piece).alias("rank"), piece.alias("piece"))))
    sets = known.select("text_id", pieces(F.col("text")).alias("pieces"))
    sets = sets.select("text_id", F.size("pieces").alias("size"), sketch.alias("sketch"), rarest.alias("rarest"))
    first = F.transform(F.slice("rarest", 1, F.col("size") - _least_shared(least) + 2), lambda p: F.hash(p["piece"]))
    sets = sets.select("text_id", "size", "sketch", F.lit(FEW_PIECES * least).alias("few"), first.alias("first"))
    sets = Staged(spark, sets, "pieces").df

    candidates = possible_pairs(sets, least)
    compared = candidates.join(known.select(F.col("text_id").alias("a"), F.col("text").alias("_a")), "a")
    compared = compared.join(known.select(F.col("text_id").alias("b"), F.col("text").alias("_b")), "b")
    compared = compared.select("a", "b", pieces(F.col("_a")).alias("p"), pieces(F.col("_b")).alias("q"))
    both = F.size(F.array_intersect("p", "q"))
    compared = compared.select("a", "b", (both / (F.size("p") + F.size("q") - both)).alias("similarity"))
    return known, compared.where(F.col("similarity") >= least)
