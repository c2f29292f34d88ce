"""Removal of repeated runs of lines, found by winnowing over line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.rows import checkpointed, row_key

MIN_WORDS = 50


def line_windows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Windows: from each line the fewest lines down, and from each line the fewest lines up, with `min_words` words.

    The two kinds together cover every line of a run of `min_words` words without leaving it. A
    window that is of both kinds is listed once.

    Columns: key, line_no, last_line, run (hash of all the lines of the window), mark (least
    line hash of the window) and mark_line. What a window holds depends on its own lines only,
    so two copies of a run of `min_words` words have an equal window and select an equal mark.
    """
    lines = (
        docs.select(row_key(id_col, text_col).alias("key"), F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("line_no", "line"))
        .withColumn("line", F.trim("line"))
        .where("line != ''")
        .select(
            "key",
            "line_no",
            F.xxhash64("line").alias("line_hash"),
            (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"),
        )
        .repartition("key")
        .dropDuplicates(["key", "line_no"])
    )
    by_line = Window.partitionBy("key").orderBy("line_no")
    placed = lines.withColumn("after", F.sum("words").over(by_line)).withColumn("before", F.col("after") - F.col("words"))
    down = Window.partitionBy("key").orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    up = Window.partitionBy("key").orderBy("after").rangeBetween(1 - min_words, Window.currentRow)
    window = lambda over: F.struct(
        F.min("line_no").over(over).alias("line_no"),
        F.max("line_no").over(over).alias("last_line"),
        F.sum("words").over(over).alias("n_words"),
        F.xxhash64(F.collect_list("line_hash").over(over)).alias("run"),
        F.min(F.struct("line_hash", "line_no")).over(over).alias("mark"),
    )
    both = placed.select("key", "words", window(down).alias("down"), window(up).alias("up"))
    # A window up that is long enough without its last line is not the shortest one down.
    only_up = F.col("up.n_words") - F.col("words") >= min_words
    return (
        both.select("key", F.explode(F.array("down", F.when(only_up, F.col("up")))).alias("window"))
        .where(F.col("window.n_words") >= min_words)
        .select("key", "window.line_no", "window.last_line", "window.run", F.col("window.mark.line_hash").alias("mark"), F.col("window.mark.line_no").alias("mark_line"))
    )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of runs of whole lines: key, and runs as an array of (first, last) line numbers.

    The marks are the fingerprints. A mark that stands at one place only has no copy, and its
    windows go no further. From a shared mark the match is extended up and down the text,
    window by window, as long as the window also stands at an earlier place; neighbouring
    windows merge into one run. The place with the least (id, line number) is the first and
    stays. Each window meets its first place, never every other copy.
    """
    windows = checkpointed(line_windows(docs, id_col, text_col, min_words))
    place = lambda line: F.struct("key", F.col(line).alias("line_no"))
    shared = windows.groupBy("mark").agg(F.min(place("mark_line")).alias("a"), F.max(place("mark_line")).alias("b")).where("a != b").select("mark")
    extended = windows.join(shared, "mark")
    first = extended.groupBy("run").agg(F.min(place("line_no")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = extended.join(first, "run").where(place("line_no") != F.col("first")).select("key", "line_no", "last_line")

    above = Window.partitionBy("key").orderBy("line_no", "last_line").rowsBetween(Window.unboundedPreceding, -1)
    down_to_here = Window.partitionBy("key").orderBy("line_no", "last_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        later.withColumn("opens", F.coalesce(F.col("line_no") > F.max("last_line").over(above) + 1, F.lit(True)).cast("int"))
        .withColumn("nth", F.sum("opens").over(down_to_here))
        .groupBy("key", "nth")
        .agg(F.min("line_no").alias("first"), F.max("last_line").alias("last"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with every later copy of a run of lines cut from the text, plus n_lines and removed_runs.

    A run counts from `min_words` words, where words stand between single spaces. Lines are
    compared without spaces at their ends; blank lines are not compared, and those inside a
    removed run go with it. A text that has nothing to remove stays as it is, null included; a
    text that consists of copies only becomes empty. Rows with equal id and text are one text
    and get the same result. Columns named n_lines or removed_runs are replaced.
    """
    kept = docs.drop("n_lines", "removed_runs")
    others = F.struct(*[c for c in kept.columns if c != text_col])
    rows = kept.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), others.alias("row"))
    joined = rows.join(repeated_runs(docs, id_col, text_col, min_words), "key", "left")
    lines = F.split("text", "\n")
    inside = lambda i: F.exists("runs", lambda run: i.between(run["first"], run["last"]))
    cleaned = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, lambda _, i: ~inside(i)), "\n"))
    return joined.select(
        *[cleaned.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in kept.columns],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce("runs", F.array().cast("array<struct<first:int,last:int>>")).alias("removed_runs"),
    )
