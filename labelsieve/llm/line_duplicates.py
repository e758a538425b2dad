"""Near-duplicate lines across documents, in DataFrame expressions.

A near copy differs in ``MAX_EDITS`` characters at most, or in one word of any
length. Cut a line into one segment more than there can be edits: at least one
segment then lies unchanged in a near copy, with no more edits on its left than
segments, and no more on its right. Segments of the first half are therefore looked
for near their place from the start, the others near their place from the end.
Lines of similar length use segments of the same size, so that they need no search
for each length. Lines that share a segment are compared. Both steps run over
characters and once more over words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelsieve.llm.worktables import WorkTables
from labelsieve.workspace import broadcast_if_small

MAX_EDITS = 3
MAX_WORD_EDITS = 1
# In lines of fewer words, a single one can carry most of what they say.
LEAST_WORDS = 6
# Shorter lines are left alone: headings and short sentences repeat by nature.
LEAST_CHARACTERS = 30


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without the lines of which an earlier line is a near copy (at most
    ``max_edits`` characters or one word differ), by document id, then place in the text; ``removed_lines`` holds the places of
    the lines taken out (from 0) and replaces a column of that name.

    Lines end at a line feed. A null text stays null. Null ids come first. Rows
    equal in id and text are one document, so neither takes lines from the other.
    """
    tables = WorkTables(docs.sparkSession, "line-duplicates")
    docs = docs.drop("removed_lines").withColumn("_row", F.xxhash64(id_column, text_column))
    lines = (
        docs.select(F.struct(F.col(id_column).alias("id"), F.col("_row").alias("row")).alias("doc"),
                    F.posexplode(F.split(text_column, "\n")).alias("place", "text"))
        .where(F.length(F.trim("text")) >= LEAST_CHARACTERS)
        .withColumn("line", F.unhex(F.md5("text"))))
    near = tables.keep(_near_copies(lines, max_edits, tables), "near").withColumn("near", F.lit(True))
    firsts = lines.groupBy("line").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))
    suspects = firsts.join(near, "line", "left").where("n > 1 or near")
    later = lines.select("line", "doc", "place").join(suspects, "line").where(
        F.coalesce("near", F.lit(False)) | (F.struct("doc", "place") != F.col("first")))
    removed = later.distinct().groupBy(F.col("doc.row").alias("_removed_row")).agg(F.sort_array(F.collect_list("place")).alias("removed_lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed_lines"))
    # Only the places are held in memory, so that texts stay unsorted.
    joined = docs.join(removed.hint("shuffle_hash"), F.col("_row") == F.col("_removed_row"), "left").withColumn("_lines", F.split(text_column, "\n"))
    text = F.when(F.col("removed_lines").isNull(), F.col(text_column)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n"))
    return joined.withColumn(text_column, text).withColumn(
        "removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>"))).drop("_row", "_removed_row", "_lines")


def words_of(text: Column) -> Column:
    """Splitting at single spaces gives the same where there is no other white space, and is cheaper."""
    odd = reduce(Column.__or__, [F.contains(text, F.lit(x)) for x in ("  ", "\t", "\n", "\v", "\f", "\r")])
    return F.when(odd, F.split(F.trim(text), r"\s+")).otherwise(F.split(F.trim(text), " "))


def shortest_alike(length: Column, max_edits: int, words: bool = False) -> Column:
    """The classes of length in which a line can meet its near copies, each named by the
    shortest length in it: that of the line and, if another, that of ``max_edits`` less."""
    least, width = (LEAST_WORDS, 2) if words else (LEAST_CHARACTERS, 8)

    def shortest(n: Column) -> Column:
        wide = F.when(n < least + 16 * width, width).otherwise(4 * width)
        return (least + F.floor((n - least) / wide) * wide).cast("int")

    return F.array_distinct(F.array(shortest(length), shortest(length - max_edits)))


def segment_places(max_edits: int) -> list[tuple[int, int, int, int, int]]:
    """Where a line may hold a segment of a near copy: the segment's number, whether its
    place counts from the end, how many segments and how many characters more lie between
    it and that end, and the characters that all segments leave free to shift."""
    slack = [min(i, max_edits - i) for i in range(max_edits + 1)]
    places = []
    for i, free in enumerate(slack):
        from_end = i > max_edits - i
        before = slack[i + 1 :] if from_end else slack[:i]
        # Both lines give free + 1 pieces, so that one of each meets at any shift up to ``free``.
        places += [(i, int(from_end), len(before), sum(before) + shift, sum(slack)) for shift in range(free + 1)]
    return places


def segment_key(text: Column, length: Column, shortest: Column, place: tuple[Column, ...], max_edits: int, words: bool = False) -> Column:
    """The key of what stands at one of the ``segment_places``, in a class of
    ``shortest_alike``. ``text`` is a string or, with ``words``, an array of words, of which an edit changes one."""
    i, from_end, segments, more, slack = place
    size = F.greatest(F.floor((shortest - slack) / (max_edits + 1)).cast("int"), F.lit(0))
    skipped = segments * size + more
    at = F.greatest(F.when(from_end == 1, length - skipped - size).otherwise(skipped) + 1, F.lit(1))
    if words:
        return F.xxhash64(shortest, i, F.slice(text, at, size))
    # With one byte for each character, the segment's place need not be counted out from the start.
    plain = F.octet_length(text) == length
    return F.xxhash64(shortest, i, F.when(plain, F.substring(text.cast("binary"), at, size)).otherwise(F.substring(text, at, size).cast("binary")))


def segment_keys(text: Column, max_edits: int, words: bool = False) -> list[Column]:
    """All keys of a line, some twice; two lines within ``max_edits`` share one."""
    length = F.size(text) if words else F.length(text)
    classes = shortest_alike(length, max_edits, words)
    return [segment_key(text, length, F.element_at(classes, end), tuple(F.lit(x) for x in place), max_edits, words)
            for end in (1, -1) for place in segment_places(max_edits)]


def _keyed(lines: DataFrame, max_edits: int) -> DataFrame:
    """``lines`` (text and others) once for each ``key`` of their characters and, if they
    have enough, of their words. Places are spread over rows first: one short
    expression then makes all keys, which Spark compiles far better than one for each.
    The places are the same for all lines, so that this loop is compiled too and copies no text."""
    names = ("of_words", "nth_class", "segment", "from_end", "segments", "more", "slack")
    places = F.array(*[
        F.struct(*[F.lit(x).alias(name) for x, name in zip((words, nth, *place), names)])
        for words, edits in ((False, max_edits), (True, MAX_WORD_EDITS)) for nth in (0, 1) for place in segment_places(edits)])
    measured = (
        lines.withColumns({"_length": F.length("text"), "_words": words_of(F.col("text"))})
        .withColumns({"_classes": shortest_alike(F.col("_length"), max_edits),
                      "_word_classes": shortest_alike(F.size("_words"), MAX_WORD_EDITS, words=True)}))
    of_words, nth, *at = [F.col(f"_place.{name}") for name in names]
    shortest = F.col("_shortest")
    spread = (
        measured.withColumn("_place", F.explode(places))
        .withColumn("_shortest", F.when(of_words, F.get("_word_classes", nth)).otherwise(F.get("_classes", nth)))
        # No line is shorter than the least length, so none waits in a class below it.
        .where(shortest >= F.when(of_words, LEAST_WORDS).otherwise(LEAST_CHARACTERS)))
    key = F.when(of_words, segment_key(F.col("_words"), F.size("_words"), shortest, at, MAX_WORD_EDITS, words=True)).otherwise(
        segment_key(F.col("text"), F.col("_length"), shortest, at, max_edits))
    return spread.select(*lines.columns, key.alias("key"))


def _near_copies(lines: DataFrame, max_edits: int, tables: WorkTables) -> DataFrame:
    """The lines that are near copies of another line that first stands earlier."""
    # Eight bytes are enough to tell that different lines meet.
    short = lines.withColumn("short", F.xxhash64("text"))
    keyed = _keyed(short.select("short", "text"), max_edits).select("short", "key")
    ends = keyed.groupBy("key").agg(F.min("short").alias("low"), F.max("short").alias("high"))
    shared = tables.keep(ends.where("low != high").select("key"), "shared-keys")
    met = tables.keep(keyed.join(broadcast_if_small(shared), "key", "left_semi").select("short").distinct(), "met")
    texts = short.join(broadcast_if_small(met), "short").groupBy("line").agg(
        F.min(F.struct("doc", "place")).alias("first"), F.min("text").alias("text"))
    # Near copies share many keys, but are compared at the least of them only.
    each = _keyed(texts, max_edits).join(broadcast_if_small(shared), "key", "left_semi")
    texts = tables.keep(each.groupBy("line").agg(
        F.min("first").alias("first"), F.min("text").alias("text"), F.array_sort(F.collect_set("key")).alias("keys"),
    ).withColumns({"letters": letter_parity(F.col("text")), "words": words_of(F.col("text"))}), "texts")
    each = texts.withColumn("key", F.explode("keys"))
    late, early = each.alias("late"), each.alias("early")
    return late.join(
        early,
        # Naming the line on both sides makes them the same table, which is then dealt out once.
        (F.col("late.key") == F.col("early.key")) & (F.col("early.line") != F.col("late.line")) & (F.col("early.first") < F.col("late.first"))
        & (F.col("late.key") == F.array_min(F.array_intersect(F.col("late.keys"), F.col("early.keys"))))
        & (((F.bit_count(F.col("late.letters").bitwiseXOR(F.col("early.letters"))) <= 2 * max_edits)
            & within_edits(F.col("late.text"), F.col("early.text"), max_edits))
           | ((F.least(F.size("late.words"), F.size("early.words")) >= LEAST_WORDS)
              & within_one_word(F.col("late.words"), F.col("early.words")))),
        "left_semi").select("line").distinct()


def letter_parity(text: Column) -> Column:
    """64 bits that tell which characters occur an odd number of times; an edit flips two at most."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(c), F.lit(64)))
    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(bit(c)))


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether at most ``max_edits`` insertions, deletions and substitutions of characters lead from a to b."""
    return (F.abs(F.length(a) - F.length(b)) <= max_edits) & (F.levenshtein(a, b, max_edits) >= 0)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two arrays of words are equal but for one word, changed, added or left out:
    behind the first place where they differ, the rest must be equal."""
    longer = F.size(a) - F.size(b)
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = lambda words, skip: F.slice(words, differs + F.when(skip, 1).otherwise(0), F.size(words) + 1)
    return (F.abs(longer) <= 1) & ((differs == 0) | (rest(a, longer >= 0) == rest(b, longer <= 0)))
