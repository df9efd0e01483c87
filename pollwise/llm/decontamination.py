"""Benchmark passages inside documents, found by winnowed word fingerprints.

Of every run of ``WINDOW`` words only the least hash of its ``GRAM``-word groups is kept, in
documents and benchmark items alike, so any shared run of that length shares a fingerprint. Each match is
extended to the passages around it, which are compared by 64-bit hashes. All steps are DataFrame expressions,
and their work grows with the number of words, however often a word repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.frames import narrow, narrow_bytes, saved

WINDOW, GRAM = 10, 5
#: ASCII characters that are neither letters nor digits part words; all others belong to words. They are
#: listed one by one, which Java matches much faster than ranges.
_PARTING = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
BETWEEN, WORD = f"[{_PARTING}]+", f"[^{_PARTING}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; null for a null text."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), BETWEEN), "")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for each row, whatever use ``body`` makes of it."""
    return F.transform(F.array(value), body)[0]


def _runs(of: Column, size: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Merge each run of ``size`` elements into one, from two runs of half the size that may overlap."""
    if size == 1:
        return of
    half = (size + 1) // 2

    def pairs(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - (size - half), F.lit(0))
        return F.zip_with(F.slice(halves, 1, count), F.slice(halves, size - half + 1, count), lambda x, y: merge(x, y))

    return _bound(_runs(of, half, merge), pairs)


def _placed(of: Column, size: int) -> Column:
    """For each run of ``size`` words, its hash in the upper and its position in the lower half."""
    return F.transform(_hashes(of, size), lambda x, i: F.shiftleft(x, 32).bitwiseOR(i.cast("long")))


def fingerprints(of: Column) -> Column:
    """The winnowed fingerprints of an array of words, each with its position."""
    return F.array_distinct(_runs(_placed(of, GRAM), WINDOW - GRAM + 1, F.least))


def _hashes(of: Column, size: int) -> Column:
    """A 64-bit hash for each run of ``size`` words."""
    return _runs(F.transform(of, lambda word: F.xxhash64(word)), size, F.xxhash64)


def _covered(spans: Column) -> Column:
    """How many positions spans of (start, size) cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        return F.struct(
            F.greatest(seen["end"], end).alias("end"),
            (seen["total"] + F.greatest(end - F.greatest(seen["end"], span["start"]), F.lit(0))).alias("total"),
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["total"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the words of each document that stand in benchmark passages.

    ``benchmark`` has the columns item_id and text. A passage is any run of ten words of an item;
    an item with fewer words is one passage. Returns (doc_id, n_words, n_hit, items,
    contaminated), one row for each input row: ``items`` are the ids, as sorted text, of all items
    with a passage in the document. Passages of an item without an id count as hits, but ``items``
    can't name it. Null and wordless texts have no words and no hits, on either
    side. Rows that repeat an id are judged by their own texts. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("item_words"))
    items = saved(items.where("size(item_words) > 0").distinct())
    short = sorted(x[0] for x in items.select(F.size("item_words")).where(F.size("item_words") < WINDOW).distinct().collect())

    def sized(hashes: Column, size: int) -> Column:
        return F.transform(hashes, lambda x: F.struct(F.lit(size).alias("size"), x.alias("passage")))

    def by_size(of: Column, then: Callable[[Column, int], Column]) -> Column:
        chosen = F.when(F.size(of) >= WINDOW, then(of, WINDOW))
        for size in short:
            chosen = chosen.when(F.size(of) == size, then(of, size))
        return chosen

    # Every passage of an item by its hash, and the marks by which documents are found that may hold it.
    passages = saved(items.select("item", F.inline(by_size(F.col("item_words"), lambda of, n: sized(_hashes(of, n), n)))).distinct())
    known = items.select(F.inline(by_size(F.col("item_words"), lambda of, n: sized(fingerprints(of) if n == WINDOW else _placed(of, n), n))))
    known = saved(known.select("size", F.shiftright("passage", 32).alias("mark")).distinct())

    found = rows.select("row", F.explode(_bound(words(F.col("text")), lambda of: F.concat(fingerprints(of), *(_placed(of, n) for n in short)))).alias("mark"))
    found = found.select("row", F.shiftright("mark", 32).alias("mark"), F.col("mark").bitwiseAND(2**31 - 1).cast("int").alias("at"))
    found = found.join(narrow(known), "mark").groupBy("row").agg(F.collect_set(F.struct("at", "size")).alias("hits"))

    # A mark is extended to each passage around it: all that hold its words.
    def extended(of: Column) -> Column:
        def passage(size: int) -> Column:
            marks = F.filter("hits", lambda hit: hit["size"] == size)
            around = F.transform(marks, lambda hit: F.sequence(hit["at"] - (WINDOW - GRAM if size == WINDOW else 0), hit["at"]))
            starts = F.array_distinct(F.flatten(around))
            whole = _bound(_hashes(of, size), lambda hashes: F.transform(starts, lambda at: F.struct(at.alias("start"), F.lit(size).alias("size"), F.when(at >= 0, F.get(hashes, at)).alias("passage"))))
            return F.when(F.size(marks) > 0, whole).otherwise(F.array().cast("array<struct<start:int,size:int,passage:bigint>>"))

        return F.concat(*(passage(size) for size in [*short, WINDOW]))

    suspects = rows.join(narrow_bytes(saved(found)), "row").dropDuplicates(["row"]).select("row", F.inline(_bound(words(F.col("text")), extended)))
    spans = saved(suspects.where("passage is not null").join(narrow(saved(passages.select("size", "passage").distinct())), ["size", "passage"], "left_semi"))
    covered = spans.groupBy("row").agg(_covered(F.collect_list(F.struct("start", "size"))).cast("long").alias("n_hit"))
    named = spans.select("row", "size", "passage").distinct().join(narrow_bytes(passages), ["size", "passage"]).select("row", "item").distinct()
    hits = covered.join(named.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")), "row")
    counted = rows.select("doc_id", "row", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    joined = counted.join(narrow_bytes(saved(hits)), "row", "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
