"""Finds documents that hold benchmark questions, also with other numbers, names and units.

Texts are brought to a template: numbers, units after a number and names become typed
placeholders, the rest loses case and end punctuation. Windows of template words are hashed and
joined with those of the benchmark. A window that is mostly placeholders would match any list of
numbers or names, so it is hashed with the values themselves. Windows that match along one alignment form a run, and a run
counts only if its placeholders are filled consistently: wherever the question repeats a value, the
document must repeat one too. Only built-in expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.texts import WORD, broadcast_if_small, free_name, row_key, table
from floorline.session import work_root

#: Template words in a window, and how many of them must not be placeholders for other values to match.
WINDOW, LITERALS = 8, 4
#: Share of a question's windows that a document must hold.
LEAST_SHARE = 0.5
#: Benchmark windows are broadcast up to so many rows (about 8 MB); beyond, Spark shuffles both sides.
BROADCAST_ROWS = 200_000
NUMBER, UNIT, NAME = "‹number›", "‹unit›", "‹name›"
UNITS = (
    "km", "m", "cm", "mm", "miles", "mile", "feet", "foot", "inches", "inch", "yards", "kg", "g", "mg", "grams", "pounds",
    "pound", "ounces", "tons", "litres", "liters", "litre", "liter", "ml", "gallons", "seconds", "second", "minutes",
    "minute", "hours", "hour", "days", "day", "weeks", "week", "months", "month", "years", "year", "dollars", "dollar",
    "cents", "euros", "euro", "percent", "degrees",
)


END_PUNCTUATION = r"(?<=[^\x20\x09-\x0D])[.,;:!?]++(?=[\x20\x09-\x0D]|\z)"


def plain_words(text: Column) -> Column:
    """The words of a text without case and end punctuation, one for each entry of its template."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), END_PUNCTUATION, "")), F.lit(WORD), 0)


def template_words(text: Column) -> Column:
    """The template of a text as an array with one entry for each of its words (NULL text: empty)."""
    out = F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})[\p{L}'-]*+", NAME)
    out = F.regexp_replace(out, r"\d[^\x20\x09-\x0D]*+", NUMBER)
    out = F.regexp_replace(out, rf"({NUMBER}\s)(?:{'|'.join(UNITS)})(?![\p{{L}}\d])", f"$1{UNIT}")
    out = F.regexp_replace(out, END_PUNCTUATION, "")
    return F.regexp_extract_all(F.lower(out), F.lit(WORD), 0)


def windows(rows: DataFrame, size: int, *keep: str) -> DataFrame:
    """``keep, pos, hash`` for every run of ``size`` words, given the hashes of ``template`` and ``plain`` words.

    The template is hashed where enough of it are literal words, and the plain words elsewhere.
    """
    slots = F.array(*(F.xxhash64(F.lit(slot)) for slot in (NUMBER, UNIT, NAME)))
    run = lambda words: [F.get(words, F.col("pos") + i) for i in range(size)]
    literals = reduce(lambda a, b: a + b, [(~F.array_contains(slots, w)).cast("int") for w in run("template")])
    hashed = F.when(literals >= min(LITERALS, size), F.xxhash64(*run("template"))).otherwise(F.xxhash64(*run("plain")))
    return (
        rows.select(*keep, "template", "plain", F.posexplode("template").alias("pos", "_first"))
        .where(F.col("pos") <= F.size("template") - size)
        .select(*keep, "pos", hashed.alias("hash"))
    )


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, item_id, share, row_key`` for every document that holds a benchmark item.

    ``share`` is the part of the item's windows found in the document. Items shorter than a
    window are matched whole. NULL and empty texts
    match nothing. Repeated documents and items each count once. Other columns are not read.
    """
    work_root(docs.sparkSession)
    items = (
        benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
        .select("item_id", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("plain"))
        .withColumn("size", F.least(F.size("template"), F.lit(WINDOW)))
        .where("size > 0").checkpoint()
    )
    slots = F.array(*map(F.lit, (NUMBER, UNIT, NAME)))
    texts = docs.select(row_key().alias("row_key"), word_hashes(template_words(F.col("text"))).alias("template"), word_hashes(plain_words(F.col("text"))).alias("plain"))
    found = None
    for size in sorted(r["size"] for r in items.select("size").distinct().collect()):  # one to WINDOW sizes
        own = items.where(F.col("size") == size)
        hashes = own.select("item_id", *(word_hashes(F.col(c)).alias(c) for c in ("template", "plain")))
        item_windows = windows(hashes, size, "item_id").withColumnRenamed("pos", "item_pos").checkpoint()
        side = broadcast_if_small(item_windows, BROADCAST_ROWS)
        hits = windows(texts, size, "row_key").join(side, "hash").select("row_key", "pos", "item_id", "item_pos", F.lit(size).alias("size"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0.0).alias("share"), row_key().alias("row_key")).limit(0)
    hits = found.withColumn("shift", F.col("pos") - F.col("item_pos")).distinct().checkpoint()
    runs = hits.groupBy("row_key", "item_id", "shift").agg(F.min("item_pos").alias("first"), (F.max("item_pos") + F.max("size")).alias("end"))

    # Only runs over placeholders need the documents' own words again.
    span = lambda words, start: F.slice(words, start + 1, F.col("end") - F.col("first"))
    filled = runs.join(items, "item_id").where(F.arrays_overlap(span(F.col("template"), F.col("first")), slots))
    own_words = docs.select(row_key().alias("row_key"), F.col("text")).join(filled, "row_key")
    pairs = F.filter(
        F.arrays_zip(
            span(F.col("template"), F.col("first")).alias("kind"),
            span(F.col("plain"), F.col("first")).alias("asked"),
            span(template_words(F.col("text")), F.col("first") + F.col("shift")).alias("found"),
            span(plain_words(F.col("text")), F.col("first") + F.col("shift")).alias("given"),
        ),
        lambda p: F.array_contains(slots, p["kind"]) & (p["kind"] == p["found"]),
    )
    asked, both = F.transform("pairs", lambda p: F.struct(p["kind"], p["asked"])), F.transform("pairs", lambda p: F.struct(p["kind"], p["asked"], p["given"]))
    inconsistent = (
        own_words.select("row_key", "item_id", "shift", pairs.alias("pairs"))
        .where(F.size(F.array_distinct(asked)) < F.size(F.array_distinct(both)))
        .select("row_key", "item_id", "shift").distinct()
    )
    total = items.select("item_id", (F.size("template") - F.col("size") + 1).alias("windows")).groupBy("item_id").agg(F.max("windows").alias("windows"))
    leaks = (
        hits.join(inconsistent, ["row_key", "item_id", "shift"], "left_anti")
        .select("row_key", "item_id", "item_pos").distinct()
        .groupBy("row_key", "item_id").agg(F.count("*").alias("n"))
        .join(total, "item_id")
        .select("row_key", "item_id", (F.col("n") / F.col("windows")).alias("share"))
        .where(F.col("share") >= least_share)
    )
    return docs.select("doc_id", row_key().alias("row_key")).distinct().join(leaks, "row_key").select("doc_id", "item_id", "share", "row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    key = free_name(docs, "row_key")
    leaks = benchmark_leaks(docs, benchmark).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(leaks, key, "left_anti").select(*docs.columns)


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the share of each that was found."""
    return benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark")).select("doc_id", "item_id", "share")
