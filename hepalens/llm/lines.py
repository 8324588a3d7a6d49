"""Line deduplication: copies of earlier lines, and lines one edit away from an earlier one.

One edit leaves one of a line's two halves as it was.  Each line is indexed by its
halves and looked up by the halves it would share with a line one character
shorter.  Lines that meet are compared by banded edit distance.  Where very many
lines share a half, the rest is divided further and further, until few lines meet or
a single character is left to differ, so no group of lines is compared pair by pair.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.checkpoints import checkpointed
from hepalens.operators.joins import join_small

#: In a shorter line, one edit makes a different statement, so only exact copies count.
NEAR_CHARS = 20

#: Lines that are compared pair by pair when they meet, and parts that a larger group's open range is cut into.
PAIRED_LINES = 24
PARTS = 8

_WHITE = " \t\n\x0b\x0c\r"


def _split_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document, number, place in the order of all lines, and digest."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    place = F.col("doc_id").cast("decimal(28,0)") * F.lit(10_000_000_000).cast("decimal(11,0)") + F.col("line_no")
    lines = lines.where(F.trim("line", F.lit(_WHITE)) != "")
    return lines.withColumn("place", place.cast("decimal(38,0)")).withColumn("id", F.unhex(F.md5("line")))


def _half_key(line: Column, length: Column, first: bool) -> Column:
    """A hash of the first or second half that a line shares with one of ``length`` characters."""
    half = F.floor(length / 2).cast("int")
    part = F.left(line, half) if first else F.right(line, length - half)
    return F.xxhash64(F.lit(first), length, part)


def _meetings(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that share a half with another one.

    All lines of a ``group`` agree on everything but the characters from ``low`` to
    ``high`` of ``length``; longer ones have one character more in between.
    """
    size, half = F.col("size"), lambda length: F.floor(length / 2).cast("int")
    entries = [
        F.struct(F.col(key).alias("group"), length.alias("length"), low.alias("low"), high.alias("high"))
        for key, length, low, high in (
            ("own_first", size, half(size), size),
            ("own_second", size, F.lit(0), half(size)),
            ("less_first", size - 1, half(size - 1), size - 1),
            ("less_second", size - 1, F.lit(0), half(size - 1)),
        )
    ]
    placed = distinct.where(size >= NEAR_CHARS).select("id", "place", F.explode(F.array(*entries)).alias("entry"))
    placed = placed.select("id", "place", "entry.*")
    shared = placed.groupBy("group").agg(F.count("*").alias("held")).where("held > 1").select("group")
    met = checkpointed(placed.join(shared, "group"))
    wanted = met.select(F.col("id").alias("met_id"), F.col("place").alias("met_place")).distinct()
    texts = join_small(lines.select("id", "place", "line"), wanted, [("id", "met_id"), ("place", "met_place")])
    # A repeated row of a document holds the same line in the same place.
    return met.join(texts.select("id", "line").dropDuplicates(["id"]), "id")


def _near_lines(met: DataFrame) -> DataFrame:
    """Digests (id) of the lines one edit away from an earlier one."""
    found = None
    met = checkpointed(met)
    while True:
        sizes = met.groupBy("group").agg(F.count("*").alias("held")).where("held > 1")
        met = checkpointed(met.join(sizes, "group"))
        few = met.where((F.col("held") <= PAIRED_LINES) & (F.col("high") - F.col("low") > 1))
        earlier = few.select("group", F.col("place").alias("earlier"), F.col("line").alias("other"))
        close = few.join(earlier, "group").where("earlier < place and levenshtein(line, other, 1) between 0 and 1")
        single = _one_character_left(met.where(F.col("high") - F.col("low") <= 1))
        near = checkpointed(close.select("id").unionByName(single).distinct())
        found = near if found is None else found.unionByName(near)
        many = met.where((F.col("held") > PAIRED_LINES) & (F.col("high") - F.col("low") > 1))
        if many.isEmpty():
            return found.distinct()
        met = checkpointed(_divided(many))


def _divided(met: DataFrame) -> DataFrame:
    """Each group's open range cut into parts, of which one holds the edit: lines agree on all others."""
    width = F.col("high") - F.col("low")
    parts = F.least(F.lit(PARTS), width)
    cut = met.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    low = (F.col("low") + F.floor(F.col("part") * width / parts)).cast("int")
    high = (F.col("low") + F.floor((F.col("part") + 1) * width / parts)).cast("int")
    before = F.substring("line", F.col("low") + 1, low - F.col("low"))
    after = F.left(F.right("line", F.col("length") - high), F.col("high") - high)
    return cut.select(
        F.xxhash64("group", "part", before, after).alias("group"),
        "length",
        low.alias("low"),
        high.alias("high"),
        "id",
        "place",
        "line",
    )


def _one_character_left(met: DataFrame) -> DataFrame:
    """Groups that differ in one character: lines of equal length are one edit apart.

    A longer line has two characters there, and is one edit from the line that has either.
    """
    longer = F.length("line") > F.col("length")
    open_characters = F.substring("line", F.col("low") + 1, F.when(longer, 2).otherwise(1))
    met = met.withColumn("longer", longer).withColumn("open", open_characters)
    by_length = met.where("not longer").groupBy("group").agg(F.min("place").alias("first"))
    equal = met.where("not longer").join(by_length, "group").where("place > first").select("id")
    letters = met.withColumn("letter", F.explode(F.array_distinct(F.split("open", ""))))
    firsts = letters.groupBy("group", "letter").agg(
        F.min(F.when(F.col("longer"), F.col("place"))).alias("longer_first"),
        F.min(F.when(~F.col("longer"), F.col("place"))).alias("shorter_first"),
    )
    firsts = firsts.where("longer_first is not null and shorter_first is not null")
    other = F.when(F.col("longer"), F.col("shorter_first")).otherwise(F.col("longer_first"))
    return equal.unionByName(letters.join(firsts, ["group", "letter"]).where(F.col("place") > other).select("id"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines that repeat earlier ones; adds n_lines and n_dropped.

    Lines are ordered by doc_id, then by their place in the text.  A line goes if an
    equal line stands earlier, or, from ``NEAR_CHARS`` characters on, one that a single
    inserted, deleted or replaced character makes equal.  Lines without a word stay.
    ``n_lines`` counts lines with a word.  A null text stays null; rows without a
    doc_id keep all lines.  Repeated rows of one doc_id are one document.  Columns of
    ``docs`` that are already called n_lines or n_dropped are replaced.
    """
    lines = _split_lines(docs)
    size = F.char_length("line")
    keyed = lines.select(
        "id",
        "place",
        size.alias("size"),
        _half_key(F.col("line"), size, True).alias("own_first"),
        _half_key(F.col("line"), size, False).alias("own_second"),
        _half_key(F.col("line"), size - 1, True).alias("less_first"),
        _half_key(F.col("line"), size - 1, False).alias("less_second"),
    )
    same = [F.first(c).alias(c) for c in ("size", "own_first", "own_second", "less_first", "less_second")]
    distinct = keyed.where("place is not null").groupBy("id").agg(
        F.min("place").alias("place"), F.max("place").alias("last"), *same
    )
    distinct = checkpointed(distinct)
    near = _near_lines(_meetings(distinct, lines)).withColumn("near", F.lit(True))
    repeated = distinct.select("id", F.col("place").alias("first"), "last").join(near, "id", "left")
    repeated = repeated.where("last > first or near").select("id", "first", "near")
    dropped = lines.select("id", "place", "doc_id", "line_no").join(repeated, "id").where("place > first or near")
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))

    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(kept_columns).join(dropped.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    parts = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_dropped"))
    text = F.concat_ws("\n", F.transform(kept, lambda k: F.get(parts, k)))
    worded = F.size(F.filter(parts, lambda x: F.trim(x, F.lit(_WHITE)) != ""))
    return joined.select(
        *[F.when(F.col("_dropped").isNull(), F.col(c)).otherwise(text).alias(c) if c == "text" else F.col(c) for c in kept_columns],
        F.when(F.col("text").isNull(), 0).otherwise(worded).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_repeated_lines(docs.select("doc_id", "text"))
