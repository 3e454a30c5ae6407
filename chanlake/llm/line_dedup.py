"""Lines that repeat an earlier line of any document, long ones but for a few typing errors.

Equal lines are found at any length, by their hash. Lines of MIN_LENGTH characters
or more also repeat those that they nearly equal.

That is an edit join in the way of segment partitions: every distinct line is cut into
MAX_EDITS + 1 even segments. Two lines within MAX_EDITS edits share a segment,
shifted by no more than the edits before and after it allow. So each line is
indexed by its length and segments, and probes, for every length up to MAX_EDITS
shorter, only the few substrings that can meet a segment. Pairs that meet, and
whose letters are alike enough for so few edits, are checked with a
banded edit distance.

All steps are column expressions and joins on hashes. Equal lines are one row
throughout the join, however often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake import session

MAX_EDITS = 2
MIN_LENGTH = 40  # of lines that repeat one they nearly equal; in shorter ones, two edits make another phrase
BROADCAST_ROWS = 500_000  # of rows with a few numbers each


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, line_key) of all lines but blank ones, which only part the others."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("line_key", F.xxhash64("line"))


def probe_places(max_edits: int) -> list[tuple[int, int, int]]:
    """(shorter, i, shift): where a line can meet segment ``i`` of a line that is ``shorter`` by so many characters."""
    edits = range(max_edits + 1)
    return [(shorter, i, shift) for shorter in edits for i in edits
            for shift in range(max(-i, shorter - max_edits + i), min(i, shorter + max_edits - i) + 1)]


def probe_keys(max_edits: int) -> Column:
    """A hash for each of ``probe_places``: of the other line's length, the segment's number and the characters there."""
    parts = max_edits + 1

    def key(wide: Column, place: Column) -> Column:
        length, i = F.octet_length(wide) / 4 - place["col1"], place["col2"]
        # The last segments take one character more each, until none is left over.
        size, longer = F.floor(length / parts), F.greatest(F.lit(0), length % parts + i - max_edits)
        start = F.greatest(F.lit(0), size * i + F.greatest(F.lit(0), longer - 1) + place["col3"])
        piece = F.substring(wide, (4 * start + 1).cast("int"), (4 * (size + F.least(longer, F.lit(1)))).cast("int"))
        return F.xxhash64(length.cast("int"), i, piece)

    places = F.array(*(F.struct(*map(F.lit, p)) for p in probe_places(max_edits)))
    # Four bytes a letter: a substring is then found without reading what is before it.
    return F.flatten(F.transform(F.array(F.encode("line", "UTF-32")), lambda wide: F.transform(places, lambda place: key(wide, place))))


def letter_counts() -> Column:
    """How often the line has each of sixteen frequent letters, modulo 16, four bits each."""
    count = lambda letter: F.octet_length("line") - F.octet_length(F.replace("line", F.lit(letter), F.lit("")))
    return sum(F.shiftleft((count(letter) % 16).cast("long"), 4 * i) for i, letter in enumerate("etnraioshdlucmwg"))


def count_distance(one: str, other: str) -> Column:
    """Sum of the differences between two ``letter_counts``; an edit adds two at most."""
    digit = lambda counts, i: F.shiftrightunsigned(counts, 4 * i).bitwiseAND(15)
    apart = [F.abs(digit(one, i) - digit(other, i)) for i in range(16)]
    return sum(F.least(x, 16 - x) for x in apart)


def near_lines(lines: DataFrame, texts: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs (a, b) of line_key, both ways round, whose lines differ by one to ``max_edits`` edits.

    ``lines``: distinct lines as line_key, ``letters`` (see ``letter_counts``) and ``keys`` (see ``probe_keys``);
    ``texts``: line_key and line, repeated or not.
    """
    # A line is indexed by its own segments, which are among the places that it probes.
    own = [F.get("keys", F.lit(n)) for n, (shorter, _, shift) in enumerate(probe_places(max_edits)) if shorter == shift == 0]
    index = lines.select(F.col("line_key").alias("a"), F.col("letters").alias("a_letters"), F.explode(F.array(*own)).alias("key"))
    probe = lines.select(F.col("line_key").alias("b"), F.col("letters").alias("b_letters"), F.explode("keys").alias("key"))
    alike = count_distance("a_letters", "b_letters") <= 2 * max_edits
    pairs = session.materialize_once(index.join(probe, "key").where((F.col("a") != F.col("b")) & alike).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
    texts = session.materialize_once(texts.select("line_key", "line").join(small(met), "line_key", "left_semi").distinct(), "met-lines")
    found = (pairs.join(texts.select(F.col("line_key").alias("a"), F.col("line").alias("one")), "a")
             .join(texts.select(F.col("line_key").alias("b"), F.col("line").alias("other")), "b")
             .where(F.levenshtein("one", "other", max_edits) >= 0).select("a", "b"))
    return found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))


def small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, written once, and marked for broadcast if there are at most ``most``."""
    rows = session.materialize_once(rows, "checked-size")
    return F.broadcast(rows) if rows.count() <= most else rows


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, line_no, first_doc_id, first_line_no) of each line that an earlier one equals or nearly equals.

    Earlier means a smaller doc_id, then a smaller line_no (from 0); the earliest such line is named. Lines
    under ``min_length`` characters repeat equal ones only, and blank lines none. Null texts have no lines; rows without doc_id are left out.
    Rows that repeat a doc_id count as copies of the same lines, of which none repeats another.
    """
    session.prepare(docs.sparkSession)
    every = text_lines(docs.where("doc_id is not null"))
    long = F.length("line") >= max(min_length, max_edits + 1)
    # Texts stay where they are; a line travels as its keys, which take less room than most lines.
    first = F.min(F.struct("doc_id", "line_no", "letters", "keys")).alias("first")
    lines = session.materialize_once(
        every.withColumns({"letters": F.when(long, letter_counts()), "keys": F.when(long, probe_keys(max_edits))}).groupBy("line_key")
        .agg(first, F.count("*").alias("times"))
        .select("line_key", "times", F.struct("first.doc_id", "first.line_no").alias("first"), "first.letters", "first.keys"), "lines")
    firsts = lines.select(F.col("line_key").alias("a"), F.col("first").alias("near"))
    near = near_lines(lines.where("keys is not null"), every.where(long), max_edits).join(firsts, "a").groupBy(F.col("b").alias("line_key")).agg(F.min("near").alias("near"))
    known = (lines.select("line_key", "times", "first").join(near, "line_key", "left").withColumn("first", F.least("first", "near"))
             .where("times > 1 or near is not null").select("line_key", "first"))
    here = F.struct("doc_id", "line_no")
    return (every.select("doc_id", "line_no", "line_key").join(small(known), "line_key")
            .where(here > F.col("first"))
            .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")))


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs``, all rows and columns, their texts without the lines that ``repeated_lines`` finds.

    A text that loses every line becomes empty.
    """
    gone = repeated_lines(docs, max_edits, min_length).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(small(gone), "doc_id", "left").withColumn("text", text).select(*docs.columns)
