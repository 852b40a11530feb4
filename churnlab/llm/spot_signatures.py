"""Document fingerprints from spot signatures: content words that follow common words, or each other where there are no
common ones. DataFrame functions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.linking import OUTLINE_WORDS, linked, small_side
from churnlab.llm.stored import stored
from churnlab.sources.tables import read_table

# Common words of English, German, French and Spanish. They start a signature and are never part of one otherwise.
COMMON = ("the of and to in is that for with was on be by this are as "
          "der die und den von zu das mit nicht ist auf für ein eine "
          "le la les et des du une que est pour dans qui par "
          "el los las y del se por con una para").split()
CHAIN = 2           # content words in a signature
STRETCH = 8         # so many content words without a common one start a signature by themselves
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"  # letters of scripts without word spaces
BUCKET_ROWS = 2000  # documents that one window sorts, until there are as many ranges as allowed
RANGE_SIDE = 32     # at most this many squared ranges of documents
GROUPS = 1 << 16    # groups of signatures whose frequency is told apart
RARE = 4096         # a group in fewer than one in so many documents counts as rare
LOOKED_UP = 2       # one in so many signatures is looked up in all documents


def spot_signatures(text: Column) -> Column:
    """The set of a text's signatures as a sorted array of hashes.

    A signature is a common word with the next ``CHAIN`` other words, letters lower-cased, punctuation and further
    common words skipped. Where ``STRETCH`` words in a row are not common, as in lists and in other languages, the first
    of them starts a signature, too; so an edit changes only the signatures around it, whatever the text. Letters of
    scripts without word spaces count as words. A text without any such place has all its runs of ``CHAIN`` + 1 words,
    and a shorter one has a single signature of all its words, also when it has none.
    """
    spaced = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    spaced = F.when(spaced.rlike(UNSPACED), F.regexp_replace(spaced, rf"(?<={UNSPACED})(?! )", " ")).otherwise(spaced)
    # Common words are marked once, so that the searches below tell them by one letter.
    words = F.regexp_replace(F.concat(F.lit(" "), spaced, F.lit("  ")), f" (?=(?:{'|'.join(COMMON)}) )", " =")
    common, other = "=[^ ]++", "[^= ][^ ]*+"
    after_common = f"{common}(?:(?: {common})*+ [^ ]++){{{CHAIN}}}"
    in_stretch = f"{other}(?: {other}){{{CHAIN}}}(?=(?: {other}){{{STRETCH - CHAIN - 1}}} )"

    def starts(words: Column, chain: str) -> Column:
        return F.regexp_extract_all(words, F.lit(f" (?=({chain}) )"), F.lit(1))

    def signatures(words: Column) -> Column:
        found = F.transform(starts(words, f"{after_common}|{in_stretch}"), lambda s: F.hash(F.regexp_replace(s, f" {common}", "")))
        runs = F.transform(starts(words, f"[^ ]++(?: [^ ]++){{{CHAIN}}}"), lambda s: F.hash(s))
        return once(found, lambda f: F.when(F.size(f) > 0, f).otherwise(once(runs, lambda r: F.when(
            F.size(r) > 0, r).otherwise(F.array(F.hash(F.trim(words)))))))

    return F.sort_array(F.array_distinct(once(words, signatures)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    return once(F.size(F.array_intersect(a, b)), lambda common: common / (F.size(a) + F.size(b) - common))


def outline_of(signatures: Column) -> Column:
    """A set's size and a few bits, each signature turning over one; sets can be told apart by these."""
    def in_word(word: int) -> Callable[[Column], Column]:
        return lambda s: F.pmod(F.shiftright(s, 6), F.lit(OUTLINE_WORDS)) == word

    bits = [F.aggregate(F.filter(signatures, in_word(w)), F.lit(0).cast("long"),
                        lambda a, s: a.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63))))
            for w in range(OUTLINE_WORDS)]
    return F.struct(F.size(signatures).alias("n"), F.array(*bits).alias("bits"))


def frequency_levels(sets: DataFrame) -> Column:
    """One byte for each of ``GROUPS`` groups of signatures: 0 for rare ones, and one more each time the frequency doubles.

    The table has a fixed size. Only groups that are not rare come to the driver.
    """
    group = F.pmod(F.xxhash64("s"), F.lit(GROUPS))
    counts = sets.select(F.explode("signatures").alias("s")).groupBy(group.alias("group")).count()
    levels = bytearray(GROUPS)
    for row in counts.where(F.col("count") * RARE >= 2 * sets.count()).withColumn("level", F.floor(F.log2(F.col("count")))).collect():
        levels[row["group"]] = row["level"]
    return F.lit(bytes(levels))


def unmatched(sets: DataFrame, percent: int, every: int = 1) -> DataFrame:
    """The ``doc_id`` of documents that no other can be alike by ``percent`` hundredths, as too many of their signatures occur nowhere else.

    A doc_id with several rows is never among them. Only one in ``every`` signatures is looked up: fewer documents are found then, but none wrongly.
    """
    looked_up = F.filter("signatures", lambda s: F.pmod(s, F.lit(every)) == 0) if every > 1 else F.col("signatures")
    alone = sets.select("doc_id", F.explode(looked_up).alias("s")).groupBy("s").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    sizes = sets.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.size("signatures")).alias("size"))
    return alone.groupBy("doc_id").agg(F.count("*").alias("alone")).join(sizes, "doc_id").where(
        (F.col("rows") == 1) & (100 * F.col("alone") > (100 - percent) * F.col("size"))).select("doc_id")


def near_copies(signed: DataFrame, percent: int = 80) -> DataFrame:
    """For documents (``doc_id``, ``signatures``) with a near copy: ``id`` and ``root``, the smallest doc_id reachable
    by links; the roots themselves are not listed.

    Sets are partitioned by length so that only those which can reach the similarity meet, and meet there through one
    of their first signatures, rare ones first: two sets alike by ``percent`` hundredths must share one of these, whatever the
    order. So signatures that very many documents have, as stock phrases do, bring hardly any of them together.
    """
    threshold, size = percent / 100, F.size("signatures")
    part = F.floor(F.log(size.cast("double")) / -math.log(threshold) + 1e-9)
    sets = signed.where("doc_id is not null")
    # Equal sets are told by 128 bits of hashes, so that the sets themselves are not shuffled.
    marks = sets.select("doc_id", F.xxhash64("signatures").alias("m1"), F.xxhash64(F.lit(1), "signatures").alias("m2"))
    copies = marks.groupBy("m1", "m2").agg(F.min("doc_id").alias("a"))
    same = stored(marks.join(copies, ["m1", "m2"]).select("a", F.col("doc_id").alias("b")).where("a <> b"))
    copied = same.select(F.col("b").alias("doc_id"))
    different = sets.join(small_side(copied), "doc_id", "left_anti")
    # A part of the signatures tells most documents without near copies. Only ids are joined to find the others, whose sets are stored
    # for all later steps.
    ids = marks.select("doc_id").join(copied, "doc_id", "left_anti").distinct()
    left = stored(ids.join(unmatched(different, percent, LOOKED_UP), "doc_id", "left_anti"))
    some = stored(sets.join(small_side(left), "doc_id", "left_semi"))
    left = stored(left.join(unmatched(some, percent), "doc_id", "left_anti"))
    one = stored(some.join(small_side(left), "doc_id", "left_semi"))
    levels = frequency_levels(one)

    def place(s: Column) -> Column:
        """A signature's level in the highest byte, then its hash; so plain numbers sort by rarity."""
        h = F.xxhash64(s)
        level = F.ascii(F.substring(levels, F.pmod(h, F.lit(GROUPS)).cast("int") + 1, F.lit(1)).cast("string"))
        return F.call_function("shiftleft", level.cast("long"), F.lit(56)).bitwiseOR(F.shiftrightunsigned(h, 8))

    def leading(order: Column, common: float) -> Column:
        """The first signatures, one of which is shared by all sets that have at least this part of the signatures in common."""
        return F.slice(order, F.lit(1), (size - F.ceil(size * common - 1e-9) + 1).cast("int"))

    # A set also stands in the partition above its own, where longer partners may be; of these it must have more in common.
    places = once(F.sort_array(F.transform("signatures", place)), lambda order: F.array(
        F.struct(part.alias("part"), leading(order, threshold).alias("lead")),
        F.struct((part + 1).alias("part"), leading(order, 2 * threshold / (1 + threshold)).alias("lead"))))
    buckets = one.select(F.col("doc_id").alias("id"), F.explode(places).alias("place"))
    buckets = stored(buckets.select("id", "place.part", F.explode("place.lead").alias("s")).select("id", F.xxhash64("part", "s").alias("key")))

    def sets_of(ids: DataFrame) -> DataFrame:
        return one.select(F.col("doc_id").alias("id"), F.col("signatures").alias("items")).join(ids, "id", "left_semi")

    outline = one.select(F.col("doc_id").alias("id"), outline_of(F.col("signatures")).alias("outline")).dropDuplicates(["id"])
    return connected_components(linked(buckets, outline, sets_of, percent, few_links=0).union(same), few_links=0)


def with_next(rows: DataFrame, columns: list[str], add: Callable[[DataFrame], DataFrame] = lambda placed: placed) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller doc_id; after the last row comes the first. Columns that ``add`` makes
    are not moved with the rows, but made where these are put in order.

    Rows are cut into ranges of doc_id of about ``BUCKET_ROWS``, or longer ones if those were more than ``RANGE_SIDE`` squared;
    the highest row of each range also stands at the end of the range above. Only the range limits and these ids, one per
    range, come to the driver. NULL ids come last.
    """
    ids = rows.select("doc_id")
    side = min(math.ceil(math.sqrt(ids.count() / BUCKET_ROWS)) or 1, RANGE_SIDE)
    limits = ids.agg(F.percentile_approx("doc_id", [i / side**2 for i in range(1, side**2)] or [0.5], 100 * side**2)).first()[0]
    limits = limits or [0]
    # Two short searches instead of one long: first the group of limits, then the limit within it.
    groups = [limits[i:i + side] for i in range(0, len(limits), side)]
    heads = F.array(*[F.lit(g[0]) for g in groups])
    which = F.size(F.filter(heads, lambda e: e <= F.col("doc_id")))
    within = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in [[], *groups]]).cast("array<array<long>>"), which + 1)
    bucket = which * (side + 1) + F.size(F.filter(within, lambda e: e <= F.col("doc_id")))
    top = sorted(ids.groupBy(bucket.alias("range")).agg(F.max("doc_id").alias("id")).collect(), key=lambda r: r["range"])
    guests = rows.sparkSession.createDataFrame(
        [(low.id, high["range"]) for low, high in zip(top, top[1:] + top[:1], strict=True)], "guest_id long, guest_of int")
    placed = rows.join(F.broadcast(guests), F.col("doc_id") == F.col("guest_id"), "left").withColumn("range", bucket)
    spots = F.array(F.struct(F.col("range").alias("at"), F.lit(False).alias("guest")),
                    F.struct(F.col("guest_of").alias("at"), F.lit(True).alias("guest")))
    placed = placed.withColumn("spot", F.explode(F.filter(spots, lambda s: s["at"].isNotNull())))
    placed = add(placed.select(*rows.columns, "spot.at", "spot.guest").repartition("at"))
    order = Window.partitionBy("at").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    following = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("not guest").drop("at", "guest")


def fingerprint(signatures: Column) -> Column:
    return F.array_join(signatures.cast("array<string>"), " ")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (NULL as empty) of every row; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def with_signatures(rows: DataFrame) -> DataFrame:
    return rows.withColumn("signatures", spot_signatures(F.col("text")))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (NULL as empty) and ``signatures`` of every row; other columns are ignored."""
    return with_signatures(texts(docs))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """For every document its fingerprint, and how far that survives an edit which replaces the last third of the text by the start
    of the next document: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document, and ``component_id``, the smallest doc_id among its near copies."""
    rows = with_next(texts(docs), ["text", "signatures"], with_signatures)
    n = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")),
                      F.substring("next_text", F.lit(1), F.floor(n / 3).cast("int")))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "signatures", "next_signatures")
    rows = rows.withColumn("edited_signatures", spot_signatures(F.col("edited")))
    rows = stored(rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "signatures", "edited_signatures",
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next")))
    roots = stored(near_copies(rows.select("doc_id", "signatures")).select(F.col("id").alias("doc_id"), "root"))
    return rows.join(small_side(roots), "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"), "near_edited", "near_next",
        F.coalesce("root", "doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints, resistance to edits and near copies of all documents."""
    return edit_resistance(read_table(spark, data_dir, "documents"))
