"""Deleting repeated runs of lines, in DataFrame operations alone.

Each line gets an id, and each document becomes a sequence of line ids.  A suffix
array over all sequences is built by prefix doubling: suffixes ranked by their
first 2^k lines are ranked by 2^(k+1) lines from the pair (own rank, rank 2^k
lines on).  Suffixes that agree on their first m lines form one interval of the
array, so an interval with two suffixes is a repeated run of m lines.  Of every
repeated run with enough words, all copies but the first are deleted.

A line that occurs once ends every repeated run, so only repeated lines enter the
array.  A run is repeated exactly if each of its shortest stretches with enough
words is; ranking stops as soon as those stretches are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.rows import column, opened, renamed
from streamlens.session import checkpoint_root

#: Pieces into which the followers of one rank are cut while ranking.
PIECES = 256
BEFORE = (Window.unboundedPreceding, -1)


def line_positions(docs: DataFrame) -> DataFrame:
    """The lines with words of each document (doc, own, text): where they stand, their ids and word counts."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    return docs.select("doc", "own", F.posexplode(F.filter(lines, lambda x: F.regexp_like(x["line"], F.lit(r"\S")))).alias("seq", "x")).select(
        "doc", "own", "seq", "x.line_no", F.xxhash64("x.line").alias("id"), F.crc32(F.col("x.line").cast("binary")).alias("id2"),
        F.regexp_count("x.line", F.lit(r"\S+")).alias("words"))


def ranked(positions: DataFrame, rank: str, then: str) -> DataFrame:
    """``positions`` with ``rank`` refined by ``then``: suffixes of one rank are put in the order of ``then``.

    A rank is the number of suffixes that sort before, so the new rank is the old
    one plus the suffixes of that rank with a smaller ``then``.  Equal pairs are
    counted first, and a rank with very many followers is summed in pieces.
    """
    pairs = positions.groupBy(rank, then).agg(F.count("*").alias("n")).withColumn("piece", F.pmod(F.shiftright(then, 20), F.lit(PIECES)))
    pieces = pairs.groupBy(rank, "piece").agg(F.sum("n").alias("m")).select(
        rank, "piece", F.coalesce(F.sum("m").over(Window.partitionBy(rank).orderBy("piece").rowsBetween(*BEFORE)), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy(rank, "piece").orderBy(then).rowsBetween(*BEFORE)), F.lit(0))
    refined = pairs.withColumn("within", within).join(pieces, [rank, "piece"]).select(
        rank, then, (F.col(rank) + F.col("before") + F.col("within")).alias("refined"))
    return positions.join(refined, [rank, then]).drop(rank, then).withColumnRenamed("refined", rank)


def first_ranks(positions: DataFrame) -> DataFrame:
    """Repeated lines with ``rank``, the number of repeated lines with a smaller id."""
    uses = positions.groupBy("id", "id2").agg(F.count("*").alias("n")).where("n > 1").withColumn("piece", F.shiftright("id", 48))
    pieces = uses.groupBy("piece").agg(F.sum("n").alias("m")).select(  # 65,536 rows at most
        "piece", F.coalesce(F.sum("m").over(Window.orderBy("piece").rowsBetween(*BEFORE)), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("piece").orderBy("id", "id2").rowsBetween(*BEFORE)), F.lit(0))
    ranks = uses.withColumn("within", within).join(pieces, "piece").select("id", "id2", (F.col("before") + F.col("within")).alias("rank"))
    return positions.join(ranks, ["id", "id2"]).drop("id", "id2")


def stretches(positions: DataFrame, min_words: int) -> DataFrame:
    """From each line on, and up to each line, the shortest stretch of adjoining repeated lines with ``min_words`` words.

    Per stretch: doc, own, its first seq, its length in lines, and its first and last line number.
    """
    run = Window.partitionBy("doc", "own", "run")
    spans = positions.withColumn("run", F.col("seq") - F.row_number().over(Window.partitionBy("doc", "own").orderBy("seq")))
    spans = spans.withColumn("to_word", F.sum("words").over(run.orderBy("seq"))).withColumn("from_word", F.col("to_word") - F.col("words"))
    on, back = run.orderBy("from_word").rangeBetween(0, min_words - 1), run.orderBy("to_word").rangeBetween(1 - min_words, 0)
    onward = spans.select("doc", "own", F.col("seq").alias("start"), F.count("*").over(on).alias("length"), F.col("line_no").alias("first_line"),
                          F.max("line_no").over(on).alias("last_line"), (F.max("to_word").over(on) - F.col("from_word")).alias("reached"))
    backward = spans.select("doc", "own", F.min("seq").over(back).alias("start"), F.count("*").over(back).alias("length"), F.min("line_no").over(back).alias("first_line"),
                            F.col("line_no").alias("last_line"), (F.col("to_word") - F.min("from_word").over(back)).alias("reached"))
    return onward.union(backward).where(F.col("reached") >= min_words).drop("reached").distinct()


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document (doc, own), the maximal runs of lines to delete: an array of (from_line, to_line), in order."""
    checkpoint_root(docs.sparkSession)
    positions = first_ranks(line_positions(docs)).distinct().checkpoint()
    wanted = stretches(positions, min_words).checkpoint()
    longest = wanted.agg(F.max("length")).first()[0] or 0
    positions = positions.select("doc", "own", "seq", "rank")
    named, reach = None, 1
    while reach <= longest:
        # The interval of a stretch of reach to 2 * reach - 1 lines: the ranks of its first and of its last reach lines.
        here = wanted.where(F.col("length").between(reach, 2 * reach - 1)).withColumn("seq", F.col("start"))
        here = same_document(here, positions.withColumnRenamed("rank", "head")).withColumn("seq", F.col("start") + F.col("length") - reach)
        here = same_document(here, positions.withColumnRenamed("rank", "tail")).drop("seq")
        named = here if named is None else named.union(here)
        if 2 * reach <= longest:
            onward = F.lead("rank", reach, -1).over(Window.partitionBy("doc", "own", "run").orderBy("seq"))
            runs = positions.withColumn("run", F.col("seq") - F.row_number().over(Window.partitionBy("doc", "own").orderBy("seq")))
            positions = ranked(runs.withColumn("onward", onward).drop("run"), "rank", "onward").select("doc", "own", "seq", "rank").checkpoint()
        reach *= 2
    if named is None:
        named = wanted.withColumns({"head": F.lit(0).cast("long"), "tail": F.lit(0).cast("long")})
    place = F.struct("doc", "own", "start")
    interval = ["length", "head", "tail"]
    first = named.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    later = named.join(first, interval).where(place > F.col("first")).select(
        "doc", "own", "start", (F.col("start") + F.col("length")).alias("end"), "first_line", "last_line").distinct()
    by_line = Window.partitionBy("doc", "own").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(by_line.rowsBetween(*BEFORE)), F.lit(False)).cast("int")
    maximal = later.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    maximal = maximal.groupBy("doc", "own", "run").agg(F.min("first_line").alias("from_line"), F.max("last_line").alias("to_line"))
    return maximal.groupBy("doc", "own").agg(F.sort_array(F.collect_list(F.struct("from_line", "to_line"))).alias("runs"))


def same_document(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on (doc, own, seq) where a null doc equals a null doc; ``own`` alone already spreads the rows."""
    right = right.select(F.col("doc").alias("_doc"), F.col("own").alias("_own"), F.col("seq").alias("_seq"), *[c for c in right.columns if c not in ("doc", "own", "seq")])
    return left.join(right, (F.col("own") == F.col("_own")) & (F.col("seq") == F.col("_seq")) & F.col("doc").eqNullSafe(F.col("_doc"))).drop("_doc", "_own", "_seq")


def without_runs(text: Column, runs: Column) -> Column:
    """``text`` without the lines of ``runs``."""
    lines = F.split(text, "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["to_line"] + 1))
    ends = F.concat(F.transform(runs, lambda r: r["from_line"]), F.array(F.size(lines)))
    return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")


def dedup_lines(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without later copies of repeated line runs of ``min_words`` words or more, and with ``lines_deleted``.

    The first copy, by doc_id and place, stays.  Blank lines between deleted
    lines go too; they neither make nor break a run.  Repeated rows (equal id and text) are one
    document and are treated alike; a null id sorts first.  Null and empty texts
    stay as they are.  A text whose every line is deleted becomes empty.
    """
    source = renamed(docs)
    key, body = column(docs, doc_id), column(docs, text)
    own = F.xxhash64(key, body)
    runs = repeated_runs(source.select(F.col(key).alias("doc"), own.alias("own"), F.col(body).alias("text")), min_words)
    joined = source.withColumn("own", own).join(runs.withColumnRenamed("own", "_own"), (F.col("own") == F.col("_own")) & F.col(key).eqNullSafe(F.col("doc")), "left")
    deleted = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["to_line"] - r["from_line"] + 1), F.lit(0))
    out = joined.withColumn("lines_deleted", deleted).withColumn(body, F.when(F.col("runs").isNull(), F.col(body)).otherwise(without_runs(F.col(body), F.col("runs"))))
    return opened(out, docs, ["lines_deleted"])
