"""Drop lines whose template recurs across documents, with DataFrame functions only.

Lines descend a tree of fixed depth: first by their number of tokens, then by
their leading tokens. In a leaf, digits are generalised, and one more field may
vary: a line stands under a template for each later token, with that token left
open, and a longer line under both halves of what is left of it. A template
that enough documents have is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.llm.segments import document_key
from vireo.session import cut_lineage
from vireo.sources import table_path

#: Documents that make a template recurring.
MIN_DOCUMENTS = 5
#: Leading tokens that lead to a leaf; a shorter line has a leaf of its own.
LEADING_TOKENS = 3
#: Tokens after the leading ones from which one of them may vary.
OPEN_TOKENS = 3
#: Tokens after the leading ones from which a line stands under both halves.
HALVED_TOKENS = 12


def _tokens(line: Column) -> Column:
    return F.split(F.regexp_replace(F.trim(line), "[0-9]+", "0"), " +")


def _templates(line: Column, tokens: Column) -> Column:
    """The templates that a line stands under, as hashes."""
    n = F.size(tokens)
    leaf = lambda branch, start, length: F.xxhash64(
        n, F.lit(branch), F.slice(tokens, 1, LEADING_TOKENS), F.slice(tokens, start, length)
    )
    rest = n - LEADING_TOKENS
    half = F.floor(rest / 2).cast("int")
    without = lambda i: F.xxhash64(n, i, F.slice(tokens, 1, i), F.slice(tokens, i + 2, n))
    return (
        F.when((n < LEADING_TOKENS) & ~line.rlike(r"[^\s\p{Z}]"), F.array().cast("array<bigint>"))
        .when(rest < OPEN_TOKENS, F.array(leaf(0, F.lit(LEADING_TOKENS + 1), F.greatest(rest, F.lit(0)))))
        .when(rest < HALVED_TOKENS, F.transform(F.sequence(F.lit(LEADING_TOKENS), n - 1), without))
        .otherwise(F.array(leaf(1, F.lit(LEADING_TOKENS + 1), half), leaf(2, half + LEADING_TOKENS + 1, rest - half)))
    )


def _lines_of_copies(hits: DataFrame, min_documents: int) -> DataFrame:
    """Places of recurring lines that recur as part of a whole text: ``doc``, ``text_key``, ``place``.

    Looks at texts that are ``mostly`` recurring lines. Two lines hold together
    if enough documents, or half of those with the one, have them next to each
    other. Boilerplate, of one line or several, ends where its last line is
    followed by something else in most documents; a copy goes on to the ends of
    the text, or to an edit, where the other copies go on. A line that enough
    documents with mostly other text have is boilerplate in copies as well.
    """
    near = lambda solid, i: F.get(solid, i)["line"]
    solid = F.col("solid")
    sides = hits.select(
        "doc", "text_key", "mostly",
        F.explode(
            F.transform(solid, lambda x, i: F.struct(x["place"], x["drop"], x["line"], near(solid, i - 1).alias("before"), near(solid, i + 1).alias("after")))
        ).alias("x"),
    ).where("x.drop").select(
        "doc", "text_key", "mostly", "x.place", "x.line",
        F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(f"x.{c}").alias("next")) for i, c in enumerate(("before", "after"))])).alias("y"),
    ).select("doc", "text_key", "mostly", "place", "line", "y.side", "y.next")
    pairs = (
        sides.where("next is not null").select("doc", "text_key", "line", "side", "next").distinct()
        .groupBy("line", "side", "next").agg(F.count("*").alias("n"))
    )
    usual = pairs.groupBy("line", "side").agg(
        F.sum("n").alias("total"),
        (
            (2 * F.sum(F.when(F.col("n") < min_documents, F.col("n")).otherwise(0)) > F.sum("n")) & (2 * F.max("n") < F.sum("n"))
        ).alias("ends"),
    )
    breaks = (
        pairs.where(F.col("n") < min_documents).join(usual.hint("rebalance"), ["line", "side"])
        .where("2 * n < total").select("line", "side", "next", "ends")
    )
    common = (
        sides.where("not mostly and side = 0").select("line", "doc", "text_key").distinct()
        .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("line")
    )
    text = Window.partitionBy("doc", "text_key")
    broken = F.col("ends").isNotNull()
    return (
        sides.where("mostly").join(breaks, ["line", "side", "next"], "left")
        # A break before a line starts a stretch with it, a break after it the next one.
        .withColumn("stretch", F.sum(broken.cast("int")).over(text.orderBy("place", "side")) - (broken & (F.col("side") == 1)).cast("int"))
        .withColumn("alone", F.max(broken).over(text) & ~F.max(F.col("next").isNotNull() & ~broken).over(text))
        .withColumn("framed", F.max(F.coalesce("ends", F.lit(False))).over(Window.partitionBy("doc", "text_key", "stretch")))
        .where("side = 0 and not alone and not framed")
        .join(common.hint("rebalance"), "line", "left_anti")
        .select("doc", "text_key", "place")
    )


def without_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines whose template at least ``min_documents`` documents have.

    Returns the columns of ``docs`` with the new ``text``, followed by
    ``n_lines`` and ``n_dropped``. Lines end at line feeds. Blank
    lines always stay. So do lines that recur only because the text around
    them does, in a document that is mostly recurring lines: that is a copy of
    other documents, also an edited one, and is for the duplicate search to
    settle.

    A null text stays null and has no lines. Rows that repeat a ``doc_id``
    with another text are documents of their own; rows equal in both count
    once. ``docs`` may have any other columns, except ``n_lines`` and
    ``n_dropped``.
    """
    lines = cut_lineage(
        docs.select(*document_key(), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .withColumn("tokens", _tokens(F.col("line")))
        .select(
            "doc", "text_key", "place", F.length("line").alias("chars"),
            _templates(F.col("line"), F.col("tokens")).alias("templates"),
        ),
        "lines",
    )
    under = lines.select("doc", "text_key", "place", F.explode("templates").alias("template"))
    recurring = (
        under.select("template", "doc", "text_key").distinct().groupBy("template").count().where(F.col("count") >= min_documents)
    )
    # Dealt out on their own, the templates let Spark split the lines of a very
    # common one over several tasks.
    found = under.join(recurring.select("template").hint("rebalance"), "template").select("doc", "text_key", "place").distinct()
    hits = cut_lineage(
        lines.select("doc", "text_key", "place", "chars", F.when(F.size("templates") > 0, F.xxhash64("templates")).alias("line"))
        .distinct()
        .join(found.withColumn("drop", F.lit(True)), ["doc", "text_key", "place"], "left")
        .groupBy("doc", "text_key")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", F.col("drop").isNotNull().alias("drop"), "line"))).alias("lines"),
            F.count("drop").alias("n_dropped"),
            (2 * F.sum(F.when(F.col("drop"), F.col("chars"))) > F.sum("chars")).alias("mostly"),
        )
        .where("n_dropped > 0")
        .select(
            "doc", "text_key", "mostly", F.col("lines.drop").alias("flags"),
            F.filter("lines", lambda x: x["line"].isNotNull()).alias("solid"),
        ),
        "recurring-lines",
    )
    spared = _lines_of_copies(hits, min_documents)
    weighed = (
        hits.where("mostly").select("doc", "text_key", F.posexplode("flags").alias("place", "drop"))
        .join(spared.withColumn("spared", F.lit(True)), ["doc", "text_key", "place"], "left")
        .groupBy("doc", "text_key")
        .agg(F.array_sort(F.collect_list(F.struct("place", (F.col("drop") & F.col("spared").isNull()).alias("drop")))).alias("lines"))
        .select("doc", "text_key", F.col("lines.drop").alias("flags"))
    )
    flags = (
        hits.where("not mostly").select("doc", "text_key", "flags").union(weighed)
        .withColumn("n_dropped", F.size(F.filter("flags", lambda drop: drop)))
        .where("n_dropped > 0")
    )
    row, found_flags = docs.alias("row"), flags.alias("found")
    doc, text_key = (F.coalesce("row.doc_id", F.lit(-(2**63))), F.xxhash64("row.text"))
    joined = row.join(found_flags, (doc == F.col("found.doc")) & (text_key == F.col("found.text_key")), "left")
    split = F.split("row.text", "\n")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.get("found.flags", i)), "\n")
    text = F.when(F.col("found.n_dropped").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.coalesce("found.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_boilerplate(spark, data_dir: str) -> DataFrame:
    """All ``documents`` without recurring lines."""
    cleaned = without_recurring_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")
