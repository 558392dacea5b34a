"""Mix document sources to target weights, with DataFrame operations only.

Every document has a fixed pseudo-random cell (a hash of its id and text). A source that may
use a fraction of its words takes the documents whose cell lies under a threshold. The
threshold comes from histograms of words by cell prefix: the first finds the prefix in which
the budget runs out, the next looks only at the documents under that prefix, and so on. No
documents are sorted, and a source holding most rows costs no more than its share.

Thresholds are kept for each power of two of the document size. The document on each
threshold is taken or left, from the largest sizes to the smallest, so that errors cancel.
Where a source is still short or over by more than its smaller documents hold, their budgets
take up the difference and their thresholds are found anew. What remains open is less than one
of the smallest documents, even where some are huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

#: Cells have LEVELS * BITS bits; each histogram resolves BITS of them.
LEVELS, BITS = 3, 14
#: Documents with a threshold of their own: a source, and the bits of the size.
GROUP = ["source", "size_class"]
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _prefix(level: int) -> Column:
    """The part of the cell that the histograms up to ``level`` resolve."""
    return F.shiftright("cell", BITS * (LEVELS - 1 - level))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take from each source: columns source, source_size, target.

    ``sizes`` has one row per source. Sources in code-point order (NULL last) weigh
    ``weights``, repeating, and share the total size. No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight. All targets are then
    min(cap, weight * level) for one level, which is found by adding sources in the order in
    which a rising level fills them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(by_name) - 1) % len(weights) + 1,
    )
    fills = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, onwards = (
        fills.rowsBetween(Window.unboundedPreceding, -1),
        fills.rowsBetween(Window.currentRow, Window.unboundedFollowing),
    )
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / F.sum("weight").over(onwards),
        )
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return levels.withColumn("common", level["level"]).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("weight") * F.col("common"), "cap")).alias("target"),
    )


def _same(a: DataFrame, b: DataFrame, *names: str) -> list[Column]:
    return [a[n].eqNullSafe(b[n]) for n in names]


def _fill(measured: DataFrame, histogram: DataFrame, budgets: DataFrame, most: int) -> DataFrame:
    """Fill the ``budget`` of each source and size class as closely as whole documents can.

    Returns source, size_class, ``copies`` of every document, the cell ``below`` which one more
    is taken, and the words ``taken`` by both.
    """
    smaller = Window.partitionBy("source").orderBy("size_class").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.floor(F.coalesce(F.try_divide("budget", "class_size"), "ratio"))
    budgets = stored(
        budgets.select(
            *GROUP, "budget", whole.alias("copies"),
            (F.col("budget") - whole * F.col("class_size")).alias("rest"),
            # What the smaller documents can still add, and what they can give up.
            F.coalesce(F.sum(most * F.col("class_size") - F.col("budget")).over(smaller), F.lit(0.0)).alias("more"),
            F.coalesce(F.sum("budget").over(smaller), F.lit(0.0)).alias("less"),
        ),
        "mix-budgets",
    )
    open_cells = budgets.where(F.col("copies") < most).select(*GROUP, "rest", "more", "less")
    running = Window.partitionBy(*GROUP).orderBy("prefix")
    for level in range(LEVELS):
        if level:
            inside = measured.join(
                open_cells,
                _same(measured, open_cells, *GROUP) + [_prefix(level - 1) == open_cells["prefix"]],
            )
            histogram = inside.groupBy(
                measured["source"], measured["size_class"], _prefix(level).alias("prefix")
            ).agg(F.sum("size").alias("words"))
            open_cells = open_cells.drop("prefix", "words")
        counted = histogram.withColumn("before", F.sum("words").over(running) - F.col("words"))
        open_cells = stored(
            counted.join(open_cells, _same(counted, open_cells, *GROUP))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select(
                counted["source"], counted["size_class"], "prefix", "words",
                (F.col("rest") - F.col("before")).alias("rest"), "more", "less",
            ),
            "mix-boundary",
        )
    # The running shortage decides, from large documents to small, whether the last cell is taken.
    last_cells = F.sort_array(
        F.collect_list(
            F.struct("size_class", "prefix", F.col("words").cast("double").alias("words"), "rest", "more", "less")
        ),
        asc=False,
    )

    def error(short: Column, cell: Column) -> Column:
        """What smaller documents can't make up for, then what they would have to."""
        return F.struct(F.greatest(short - cell["more"], -short - cell["less"], F.lit(0.0)), F.abs(short))

    def decide(done: Column, cell: Column) -> Column:
        left = done["short"] + cell["rest"]
        take = error(left - cell["words"], cell) < error(left, cell)
        return F.struct(
            F.when(take, left - cell["words"]).otherwise(left).alias("short"),
            F.concat(done["taken"], F.array(take)).alias("taken"),
        )

    nothing = F.struct(F.lit(0.0).alias("short"), F.expr("cast(array() as array<boolean>)").alias("taken"))
    ends = (
        open_cells.groupBy("source")
        .agg(last_cells.alias("cells"))
        .withColumn("taken", F.aggregate("cells", nothing, decide, lambda done: done["taken"]))
        .select("source", F.explode(F.arrays_zip("cells", "taken")).alias("end"))
        .select(
            "source", F.col("end.cells.size_class").alias("size_class"),
            (F.col("end.cells.prefix") + F.col("end.taken").cast("long")).alias("below"),
            (F.col("end.cells.rest") - F.col("end.taken").cast("long") * F.col("end.cells.words")).alias("short"),
        )
    )
    return budgets.join(ends, _same(budgets, ends, *GROUP), "left").select(
        budgets["source"], budgets["size_class"], "copies",
        F.coalesce("below", F.lit(0)).alias("below"),
        (F.col("budget") - F.coalesce("short", F.lit(0.0))).alias("taken"),
    )


def _thresholds(measured: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """For each source and size class: whole copies, and the cell under which one more is taken."""
    histogram = stored(
        measured.groupBy(*GROUP, _prefix(0).alias("prefix")).agg(F.sum("size").alias("words")),
        "mix-histogram",
    )
    sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumn(
        "ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    totals = histogram.groupBy(*GROUP).agg(F.sum("words").alias("class_size"))
    classes = stored(
        totals.join(targets, _same(totals, targets, "source")).select(
            totals["source"], "size_class", "class_size", "source_size", "target", "ratio",
            (F.col("ratio") * F.col("class_size")).alias("budget"),
        ),
        "mix-classes",
    )
    fixed = ["source", "size_class", "class_size", "source_size", "target", "ratio"]
    filled = _fill(measured, histogram, classes, most)
    found = stored(
        classes.join(filled, _same(classes, filled, *GROUP)).select(
            *[classes[n] for n in fixed], "copies", "below", "taken", F.lit(64).alias("settled")
        ),
        "mix-found",
    )
    # Documents of ``settled`` bits and more keep their thresholds. It falls with every pass.
    source = Window.partitionBy("source")
    while True:
        short = found.withColumn("short", F.col("target") - F.sum("taken").over(source)).withColumn(
            "room",
            F.when(F.col("short") > 0, most * F.col("class_size") - F.col("taken")).otherwise(F.col("taken")),
        )
        moving = stored(
            short.where("size_class < settled and pow(2, size_class) - 1 <= abs(short) and room >= 1")
            .withColumn("part", F.least(F.lit(1.0), F.abs("short") / F.sum("room").over(source)))
            .select(
                *GROUP, "class_size", "ratio", F.max("size_class").over(source).alias("settled"),
                (F.col("taken") + F.signum("short") * F.col("room") * F.col("part")).alias("budget"),
            ),
            "mix-moving",
        )
        if moving.isEmpty():
            return found.select(*GROUP, "source_size", "target", "copies", "below")
        filled = _fill(measured, histogram, moving, most)
        settled = moving.groupBy("source").agg(F.max("settled").alias("now_settled"))
        again = found.join(filled, _same(found, filled, *GROUP), "left").select(
            *[found[n] for n in fixed], "settled",
            *[F.coalesce(filled[n], found[n]).alias(n) for n in ("copies", "below", "taken")],
        )
        found = stored(
            again.join(settled, _same(again, settled, "source"), "left").select(
                *[again[n] for n in fixed], "copies", "below", "taken",
                F.coalesce("now_settled", again["settled"]).alias("settled"),
            ),
            "mix-found",
        )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs doc_id, text and source. Returns one row per document: ``document`` (a
    struct of all its columns, so no name can clash), ``size`` in words, ``source_size``,
    ``target`` in words, and ``copies``, from 0 to ``most``. The copies times sizes of a
    source add up to its target, but for less than one of its smallest documents. Where a huge
    document is left out or taken whole, smaller ones enter more or less often to make up for it.

    NULL and empty texts have size 0. NULL is a source of its own. Rows with equal doc_id
    and text share their decision. Reruns over the same rows agree, in any order of rows. An
    empty table gives an empty result.
    """
    cell = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * BITS)
    size = word_count(F.col("text"))
    rows = docs.select(
        F.struct("*").alias("document"), F.col("source"), size.alias("size"), cell.alias("cell")
    ).withColumn("size_class", F.length(F.bin("size")))
    measured = stored(rows.select("source", "size", "size_class", "cell"), "mix-sizes")
    limits = stored(_thresholds(measured, weights, most), "mix-thresholds")
    joined = rows.join(
        limits,
        rows["source"].eqNullSafe(limits["source"]) & (rows["size_class"] == limits["size_class"]),
    )
    return joined.select(
        "document", "size", "source_size", "target",
        (F.col("copies") + (F.col("cell") < F.col("below")).cast("long")).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    return (
        mix_sources(docs, weights, most)
        .select("document", F.explode(F.expr("array_repeat(0, copies)")))
        .select("document.*")
    )
