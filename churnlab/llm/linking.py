"""From shared bucket keys to verified links: exact set comparison without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.components import FEW_LINKS, connected_components
from churnlab.llm.stored import stored

PAIRS_PER_MEMBER = 64
OUTLINE_WORDS = 4
BROADCAST_ROWS = 1_000_000
MORE_CENTRES = 8
LONG_SET = 400   # sets with more items fill their outline, so that it tells little
WIDE_WORDS = 32  # words of 64 bits in the outline of a long set


def tune_bands(hashes: int, similarity: float, recall: float) -> tuple[int, int]:
    """The most selective split of a signature into (bands, rows per band) which still brings two sets of the given
    similarity together with probability ``recall``."""
    fits = [r for r in range(1, hashes + 1) if 1 - (1 - similarity**r) ** (hashes // r) >= recall]
    if not fits:
        raise ValueError(f"{hashes} hashes cannot reach recall {recall} at similarity {similarity}")
    return hashes // max(fits), max(fits)


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b`` and any other columns) whose sets have a Jaccard similarity of at least ``percent`` hundredths.

    ``sets`` has ``id`` and ``items``, an array of distinct values. The set of ``a``, often the centre of very many
    pairs, is attached last, so its copies are never shuffled and a skewed join can be split.
    """
    b = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
    a = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    both = F.size("items_a") + F.size("items_b") - F.col("common")
    joined = pairs.join(b, "b").join(a, "a").withColumn("common", common)
    return joined.where(100 * F.col("common") >= percent * both).select(*pairs.columns)


def can_match(a: Column, b: Column, percent: int, places: int = 0) -> Column:
    """Whether two sets can be alike, told from their ``outlines`` (structs of ``n`` and ``bits``).

    Sets alike by ``percent`` hundredths differ in few items for their sizes, and each of these turns over at most one
    bit; so no pair that is alike is ever turned away by them.

    With ``places``, two bits for each place of the sets' signatures follow. A place differs with a chance of three quarters of the
    share of items not in common; four standard deviations above what is expected at ``percent``, the pair is turned away, which hits
    fewer than one alike pair in ten thousand.
    """
    def differing(i: int) -> Column:
        return a["bits"][i].bitwiseXOR(b["bits"][i])

    differ = F.greatest(F.abs(a["n"] - b["n"]), sum(F.bit_count(differing(i)) for i in range(OUTLINE_WORDS)))
    alike = (100 + percent) * differ <= (100 - percent) * (a["n"] + b["n"])
    if places:
        words, share = -(-places // 64), 0.75 * (100 - percent) / 100
        other = sum(F.bit_count(differing(OUTLINE_WORDS + i).bitwiseOR(differing(OUTLINE_WORDS + words + i))) for i in range(words))
        alike = alike & (other <= share * places + 4 * (places * share * (1 - share)) ** 0.5)
    return alike


def wide_outlines(sets: DataFrame) -> DataFrame:
    """``id`` and ``wide`` of every set with more than ``LONG_SET`` items: its size ``n`` and ``WIDE_WORDS`` words of ``bits``, each item
    turning over one bit."""
    rows = sets.where(F.size("items") > LONG_SET).select("id", "items", F.monotonically_increasing_id().alias("row"))
    hashes = rows.select("row", "id", F.size("items").alias("n"), F.explode("items").alias("item")).withColumn("h", F.xxhash64("item"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h").bitwiseAND(63).cast("int"))
    word = F.pmod(F.shiftright("h", 6), F.lit(WIDE_WORDS)).cast("int")
    words = hashes.groupBy("row", "id", "n", word.alias("word")).agg(F.bit_xor(bit).alias("bits"))
    found = words.groupBy("row", "id", "n").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(WIDE_WORDS - 1)), lambda w: F.coalesce(F.col("words")[w], F.lit(0).cast("long")))
    return found.select("id", F.struct("n", bits.alias("bits")).alias("wide"))


def without_unlike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without most of those whose sets are long and not alike, so that these sets need not be brought together.

    As in ``can_match``, two sets differ in at least as many items as bits; so no pair that is alike is dropped.
    """
    wide = stored(wide_outlines(sets))
    a, b = F.col("wide_a"), F.col("wide_b")
    bits = F.aggregate(F.zip_with(a["bits"], b["bits"], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    unlike = (100 + percent) * F.greatest(F.abs(a["n"] - b["n"]), bits) > (100 - percent) * (a["n"] + b["n"])
    joined = pairs.join(wide.select(F.col("id").alias("b"), F.col("wide").alias("wide_b")), "b", "left").join(
        wide.select(F.col("id").alias("a"), F.col("wide").alias("wide_a")), "a", "left")
    return joined.where(a.isNull() | b.isNull() | ~unlike).select(*pairs.columns).distinct()


def small_side(ids: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast only if a count shows that it is small."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def linked(buckets: DataFrame, outlines: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, places: int = 0,
           few_links: int = FEW_LINKS) -> DataFrame:
    """Links (``a``, ``b``) that connect all ids which verified pairs within common buckets connect. A link found later may name
    the smallest ids of two components instead of the pair that was compared.

    ``buckets`` has ``key`` and ``id``; ``outlines`` has ``id`` and ``outline`` of each set, see ``can_match``; ``sets_of`` gives
    the sets (``id``, ``items``) of a table of ids; ``few_links`` is that of ``connected_components``. Buckets with the same members count once.

    In the first turn every bucket compares one centre, the member with the smallest hash, with all others, so a large group of copies
    is connected by a number of comparisons proportional to its size. After that only members of different components are compared: all of them
    once their pairs are few for the number of members, before that each with ``MORE_CENTRES`` times as many centres in every turn. Centres
    leave the bucket after their turn. So each pair of a bucket is compared or already connected otherwise.
    """
    # Most keys stand alone. They are counted without their ids, and gone before anything else is shuffled.
    several = stored(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    shared = stored(buckets.join(small_side(several), "key"))
    keys = shared.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark")).dropDuplicates(["n", "mark"])
    members = stored(shared.join(keys.select("key"), "key").join(outlines, "id").select("key", "id", "outline", F.col("id").alias("root")))
    links = found = None
    for turn in count():
        if not turn:
            centres = members.groupBy("key").agg(F.min_by(F.struct("id", "outline"), F.struct(F.xxhash64("id", F.lit(0)), "id")).alias("centre")).select("key", "centre.*")
            tried, last = members, False
            centres = centres.withColumn("root", F.col("id"))
        else:
            # Only the new links are joined to the components found so far.
            if found is not None:
                merged = connected_components(found, few_links).select(F.col("id").alias("root"), F.col("root").alias("into"))
                members = members.join(merged, "root", "left").withColumn("root", F.coalesce("into", "root"))
            members = members.select("key", "id", "outline", "root")
            # Buckets which still hold members of different components, and how many pairs those make.
            parts = members.groupBy("key", "root").agg(F.count("*").alias("n"))
            open_ = parts.groupBy("key").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("same")).where("all * all > same")
            members = stored(members.join(open_, "key").withColumn("pairs", (F.col("all") - F.col("same") / F.col("all")) / 2))
            total, pairs = members.agg(F.count("*"), F.sum("pairs")).first()
            if not total:
                break
            last = pairs <= PAIRS_PER_MEMBER * total
            chosen = F.pmod(F.xxhash64("id", F.lit(turn)), F.col("all")) < MORE_CENTRES**turn
            if last:  # each row knows all buckets of its id, so that a pair is made in the first common one only
                members = stored(members.join(members.groupBy("id").agg(F.collect_set("key").alias("keys")), "id"))
            tried, centres = members, members if last else members.where(chosen)
        around = stored(centres.select("key", *[F.col(c).alias(f"{c}_a") for c in ("id", "outline", "root", *["keys"] * last)]))
        once = F.col("id_a") < F.col("id") if last else F.col("id_a") != F.col("id")
        pairs = tried.join(around, "key").where(once & (F.col("root") != F.col("root_a")) & can_match(F.col("outline"), F.col("outline_a"), percent, places))
        if last:
            pairs = pairs.where(F.array_min(F.array_intersect("keys", "keys_a")) == F.col("key"))
        ends = [F.struct(F.col("id").alias("id"), F.col("root").alias("root")), F.struct(F.col("id_a").alias("id"), F.col("root_a").alias("root"))]
        pairs = stored(pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct().select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b")))
        found = None
        if not pairs.isEmpty():
            wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
            sets = stored(sets_of(small_side(wanted)))
            if not places:
                pairs = without_unlike(pairs, sets, percent)
            proven = stored(alike(pairs, sets, percent))
            found = proven.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            links = found if links is None else links.union(found)
        if last:
            break
        if turn:
            members = members.where(~chosen)
    if links is None:
        none = buckets.select(F.col("id").alias("a"), F.col("id").alias("b"))
        return none.where(F.lit(False))
    return links
