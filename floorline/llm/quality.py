"""Quality rules: counts of symbols and repetition, and how far a text is from its language's usual mix.

A document is described by two histograms, one over classes of characters and one over common
words. Each is compared with the references of all languages, the mean histograms of the corpus's
own documents, by Jensen-Shannon distance (0: alike, 1: nothing in common). Which words are common in
a language is learned from the corpus too. A text far from every
language is noise. Short texts have too few words for a histogram, so lengths guard both rules.
Only built-in expressions are used, and repetition is found inside each row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.llm.texts import WORD, table
from floorline.session import work_root

#: Common words taken for each language: those in most of its documents, and in LEAST_DOCUMENTS at least.
WORDS_PER_LANGUAGE, LEAST_DOCUMENTS = 8, 5
#: Words for each common one at most; a text with fewer common words has no histogram of them.
WORDS_PER_COMMON = 100
#: Classes of characters, as patterns: white space, capitals, digits, punctuation, symbols. The rest
#: are small letters and rarer signs.
CHARACTER_CLASSES = (r"[\x20\x09-\x0D]", "[A-ZÀ-ÖØ-Þ]", "[0-9]", "[.,;:!?]", "[#*$%&|<>]")
#: Words that make up a repeated passage.
PASSAGE = 3
#: Texts under LEAST_WORDS words fail; common words are only compared from COMPARED_WORDS on.
LEAST_WORDS, COMPARED_WORDS = 50, 200
#: Largest distances from the nearest language that are kept.
CHARACTER_DISTANCE, WORD_DISTANCE = 0.17, 0.75


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once a row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in passages of PASSAGE words that occur twice or more in the text.

    Each passage's hash gives its low bits to its position. Sorted, equal passages are neighbours,
    and their positions tell which words they cover.
    """

    def covered(ws: Column, bits: Column) -> Column:
        starts = F.slice(ws, 1, F.greatest(F.size(ws) - (PASSAGE - 1), F.lit(0)))
        hashed = F.transform(
            starts, lambda w, i: F.call_function("shiftleft", F.call_function("shiftrightunsigned", F.xxhash64(w, *(F.get(ws, i + k) for k in range(1, PASSAGE))), bits), bits).bitwiseOR(i.cast("long"))
        )
        same = lambda a, b: F.coalesce(F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0, F.lit(False))
        twice = let(F.sort_array(hashed), lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | ((i > 0) & same(x, F.get(s, i - 1)))))
        position = F.sort_array(F.transform(twice, lambda x: x - F.call_function("shiftleft", F.call_function("shiftrightunsigned", x, bits), bits)))
        new = let(position, lambda p: F.transform(p, lambda x, i: F.least(F.lit(PASSAGE), F.coalesce(F.get(p, i + 1) - x, F.lit(PASSAGE)))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(words, lambda ws: covered(ws, F.length(F.bin(F.size(ws).cast("long")))))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def common_words(docs: DataFrame) -> list[str]:
    """The common words of all languages together, counted over all documents that name their language."""
    words = docs.where(F.col("lang").isNotNull()).select("lang", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), 0))).alias("word"))
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("documents"), "word"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= WORDS_PER_LANGUAGE)
    return sorted({row["word"] for row in top.select("word").collect()})  # a few a language


def described(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Counts and histograms of every row; ``characters`` and ``common`` hold each bin's share (NULL: nothing counted)."""
    of_words = let(
        F.regexp_extract_all("text", F.lit(WORD), 0),
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            repeated_words(ws).alias("n_repeat_words"),
            F.array_join(F.filter(ws, lambda w: w.isin(*vocabulary)), "  ").alias("common"),
        ),
    )
    counts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "lang", F.length("text").alias("length"), of_words.alias("w"),
        F.array(*(F.regexp_count("text", F.lit(c)).cast("long") for c in CHARACTER_CLASSES)).alias("classes"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
    )
    common = F.concat(F.lit(" "), "w.common", F.lit(" "))
    found = lambda w: ((F.length(common) - F.length(F.replace(common, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("long")
    rest = F.col("length") - reduce(lambda a, b: a + b, (F.col("classes")[i] for i in range(len(CHARACTER_CLASSES))))
    return counts.select(
        "doc_id", "lang", "w.n_words", (F.col("length") - F.col("classes")[0]).alias("word_chars"), F.col("classes")[4].alias("n_symbols"),
        "n_dup_lines", "w.n_repeat_words", shares(F.concat("classes", F.array(rest))).alias("characters"), shares(F.array(*map(found, vocabulary)).cast("array<long>"), F.col("w.n_words") / WORDS_PER_COMMON).alias("common"),
    )


def shares(counts: Column, least: Column | None = None) -> Column:
    """Each count's part of their sum (NULL if that is zero or under ``least``)."""
    total = lambda cs: F.aggregate(cs, F.lit(0).cast("long"), lambda a, x: a + x)
    return let(counts, lambda cs: let(total(cs), lambda t: F.when((t > 0) if least is None else (t > 0) & (t >= least), F.transform(cs, lambda x: x / t))))


def language_references(rows: DataFrame, column: str, bins: int) -> list[list[float]]:
    """The mean histogram of each language over all its documents: one row a language reaches the driver."""
    means = rows.where(F.col("lang").isNotNull() & F.col(column).isNotNull()).groupBy("lang").agg(*(F.avg(F.col(column)[i]) for i in range(bins)))
    return [list(r)[1:] for r in means.orderBy("lang").collect()]


def shannon_distance(histogram: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance of an array of shares from a reference distribution (NULL without shares)."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(histogram, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    distance = F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))
    return F.when(histogram.isNotNull(), distance)  # greatest() alone would turn NULL into 0


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, rule results and distances of every row of ``docs``.

    ``base_failed``: under LEAST_WORDS words, or over half of them in repeated passages. ``kept``:
    not failed, and near enough to some language in its characters and, from COMPARED_WORDS words
    on, in its common words. A text with hardly any common word is as far as can be. Where no document has
    a language and a histogram, there is nothing to compare with and the rule is passed over. Lengths are in words. NULL and empty texts fail. Repeated rows each
    give a row. An empty table gives none. Only ``doc_id``, ``text`` and ``lang`` are read.
    """
    work_root(docs.sparkSession)
    vocabulary = common_words(docs)
    rows = described(docs, vocabulary).checkpoint()
    classes = len(CHARACTER_CLASSES) + 1
    word_references = language_references(rows, "common", len(vocabulary)) if vocabulary else []
    nearest = lambda column, references: reduce(lambda a, b: F.least(a, b), [shannon_distance(F.col(column), r) for r in references], F.lit(None).cast("double"))
    other_words = F.coalesce("word_distance", F.lit(1.0)) > WORD_DISTANCE if word_references else F.lit(False)
    far = (F.col("character_distance") > CHARACTER_DISTANCE) | ((F.col("n_words") >= COMPARED_WORDS) & other_words)
    return (
        rows.withColumn("character_distance", nearest("characters", language_references(rows, "characters", classes)))
        .withColumn("word_distance", nearest("common", word_references))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .drop("characters", "common", "lang")
    )


def run_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )
