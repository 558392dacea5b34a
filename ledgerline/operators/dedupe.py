"""Latest-version selection over the append-only raw transaction log.

The raw log keeps every version a load appended: sheet loads re-append the whole tab,
corrections repeat an id later, and retried batches duplicate rows. The curated table keeps
one survivor per exact raw id: the latest ``_ingested_at``, then the greatest ``_source``,
then the greatest raw input columns in contract order (code-point order, NULL lowest).

The survivor is picked with a grouped ``max`` over a struct of the ordering columns. Struct
comparison is field by field with NULL lowest, which is exactly the rule.

Spark sorts rows for such an aggregate, and does so before a shuffle too, where a task may hold
more rows than its memory. Jobs over the whole log therefore deal the rows out by id first and
sort them once, in small partitions. Only ids with very many rows, which would fill a partition,
are aggregated before the shuffle: each then sends at most one row per input partition.

Dealing rows out needs no memory up to a number of parts, because a task then writes each row
straight to its part. With more parts it gathers its rows first and spills them if they are many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import trim_spaces
from ledgerline.schemas import INPUT_COLUMNS

RAW_COLUMNS = INPUT_COLUMNS + ["_source", "_ingested_at"]

# Ordering of versions of one id: later load first, then source, then the raw fields.
_ORDER_FIELDS = ["_ingested_at", "_source"] + INPUT_COLUMNS

_ROW_UID = "_row_uid"

#: What rows are dealt out by, where rows of several ids are to meet.
NEAR = "_near"

#: What is known of an id before new rows of it are judged; NULL in rows that say nothing of it.
KNOWN = "_known"

#: Ids are counted in this many groups. One with more rows than ``_MANY`` has an id with many.
_GROUPS = 1 << 16
_MANY = 1_000_000

#: A part that rows are dealt into should have at least so many of them, and may have so many.
_PART_ROWS = (50_000, 1_500_000)


def has_key(df: DataFrame) -> Column:
    """Rows with a usable id: not NULL and not only U+0020 spaces."""
    return F.col("transaction_id").isNotNull() & (trim_spaces("transaction_id") != "")


def _winner_struct(extra: list[Column] | None = None) -> Column:
    return F.struct(*[F.col(c) for c in _ORDER_FIELDS], *(extra or []))


def by_id(
    raw: DataFrame,
    job: Callable[[DataFrame], DataFrame],
    job_of_many: Callable | None = None,
    repeating: DataFrame | None = None,
) -> DataFrame:
    """``job`` over all rows, for a job that looks at each transaction id by itself.

    Rows come to it dealt out by id, so it needs no other shuffle. Those of ids with very many
    rows stay where they are and go through ``job_of_many`` (``job`` by default).

    With a column ``_near`` rows are dealt out by that. Ids that differ only in outer spaces must
    share its value, and the job may look at them together.

    ``repeating`` are the rows among which ids repeat, if the others are costly to read for a count.
    There should be no more of the others than of these.
    """
    near = NEAR in raw.columns
    group = F.pmod(F.xxhash64(trim_spaces("transaction_id") if near else "transaction_id"), F.lit(_GROUPS))
    counts = (raw if repeating is None else repeating).groupBy(group.alias("_group")).count()
    total, most = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    key, rows = NEAR if near else "transaction_id", total if repeating is None else 2 * total
    if most <= _MANY:
        return job(dealt_out(raw, key, rows))
    many = F.broadcast(counts.where(F.col("count") > _MANY).select("_group"))
    few = dealt_out(raw.join(many, group == F.col("_group"), "left_anti"), key, rows)
    return job(few).unionByName((job_of_many or job)(raw.join(many, group == F.col("_group"), "left_semi")))


def dealt_out(raw: DataFrame, key: str, rows: int) -> DataFrame:
    """``raw``, of about so many ``rows``, dealt out by ``key`` without a spill before the shuffle.

    There are ``spark.sql.shuffle.partitions`` parts. If Spark can't write to so many directly, it
    gets as many as it can, unless they would be too large to sort.
    """
    conf, (least, most) = raw.sparkSession.conf, _PART_ROWS
    wanted = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or conf.get("spark.sql.shuffle.partitions")
    direct = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if int(wanted) <= direct or rows > direct * most:
        return raw.repartition(key)
    return raw.repartition(max(1, min(direct, rows // least)), key)


def latest_among(rows: DataFrame) -> DataFrame:
    """``latest_per_transaction`` for rows of a load, or others that are few or costly to read twice.

    The columns ``_near`` and ``_known`` are kept if there are such.
    """
    keyed = rows.where(has_key(rows))
    near, known = ([c for c in rows.columns if c == name] for name in (NEAR, KNOWN))
    best = keyed.groupBy("transaction_id", *near).agg(
        F.max(_winner_struct()).alias("w"), *[F.first(c, ignorenulls=True).alias(c) for c in known]
    )
    return best.select(*[F.col(f"w.{c}").alias(c) for c in RAW_COLUMNS], *near, *known)


def kept_beside(latest: DataFrame) -> list[str]:
    """The columns that a shape of latest rows has to keep beside its own."""
    return [c for c in latest.columns if c in (NEAR, KNOWN)]


def latest_per_transaction(raw: DataFrame) -> DataFrame:
    """One row per exact raw transaction id: its latest version, all eleven raw columns."""
    return by_id(raw.where(has_key(raw)), latest_among)


def shaped_latest(raw: DataFrame, shape: Callable[[DataFrame], DataFrame], near: Column | None = None) -> DataFrame:
    """``shape`` over the latest rows, for a shape that compares ids without their outer spaces.

    Raw rows are dealt out once, by ``near`` (the trimmed id by default), and ``shape`` needs no
    shuffle of its own if it keeps the column ``_near`` and groups by it too.
    """
    keyed = raw.where(has_key(raw)).withColumn(NEAR, trim_spaces("transaction_id") if near is None else near)
    return by_id(keyed, lambda rows: shape(latest_among(rows))).drop(NEAR)


def superseded_versions(raw: DataFrame) -> DataFrame:
    """Every raw row that loses the dedupe: all keyed rows minus one copy of each survivor.

    The input must be a deterministic scan (such as a Parquet table): ids with very many rows
    are told apart by their rows' positions in it.
    """
    latest_first = Window.partitionBy("transaction_id").orderBy(*[F.col(c).desc_nulls_last() for c in _ORDER_FIELDS])

    def losers(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_place", F.row_number().over(latest_first)).where("_place > 1").select(*RAW_COLUMNS)

    keyed = raw.where(has_key(raw)).withColumn(_ROW_UID, F.monotonically_increasing_id())
    return by_id(keyed, losers, _losers_of_many)


def _losers_of_many(keyed: DataFrame) -> DataFrame:
    """The rows that lose the dedupe, without gathering the rows of an id in one task.

    The survivor's row id is the smallest among exact copies of the winning version. Losers are
    an anti join on that id, whose keys are spread evenly however skewed transaction ids are.
    """
    winners = keyed.groupBy("transaction_id").agg(
        F.max(_winner_struct([(-F.col(_ROW_UID)).alias("neg_uid")])).alias("w")
    )
    kept = winners.select((-F.col("w.neg_uid")).alias(_ROW_UID))
    return keyed.join(kept, _ROW_UID, "left_anti").select(*RAW_COLUMNS)


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Profile ids held by more than one raw row: rows, loads, distinct versions, sources.

    Blank ids are included. Versions compare the nine input columns with NULL equal to NULL.
    """

    def profile(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("transaction_id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("_ingested_at").alias("loads"),
            F.countDistinct(F.struct(*INPUT_COLUMNS)).alias("versions"),
            F.countDistinct("_source").alias("sources"),
        )
        return counts.where(F.col("row_count") > 1)

    def profile_repeated(rows: DataFrame) -> DataFrame:
        # Distinct counts copy each row several times; most ids have a single one.
        held = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
        return profile(rows.withColumn("_held", held).where("_held > 1").drop("_held"))

    return by_id(raw, profile_repeated, profile)


def trimmed_id_collisions(raw: DataFrame) -> DataFrame:
    """Trimmed ids reached by two or more distinct raw ids, with those raw ids sorted.

    One of them must have outer spaces, so only ids that equal such an id are gathered.
    """
    ids = raw.where(has_key(raw)).select("transaction_id").distinct()
    ids = ids.withColumn("trimmed", trim_spaces("transaction_id"))
    spaced = ids.where("transaction_id != trimmed").select("trimmed")
    return (
        ids.join(spaced, "trimmed", "left_semi")
        .groupBy("trimmed")
        .agg(F.array_sort(F.collect_list("transaction_id")).alias("raw_ids"))
        .where(F.size("raw_ids") >= 2)
        .select(F.col("trimmed").alias("transaction_id"), "raw_ids")
    )


def load_states(raw: DataFrame) -> DataFrame:
    """The row ``w`` that the dedupe would keep of each id and load, and whether it starts a version.

    A state with the same input columns as the one before starts none; a value that returns
    later does.
    """
    states = raw.where(has_key(raw)).groupBy("transaction_id", "_ingested_at").agg(F.max(_winner_struct()).alias("w"))
    in_time = Window.partitionBy("transaction_id").orderBy("_ingested_at")
    content = F.struct(*[F.col(f"w.{c}").alias(c) for c in INPUT_COLUMNS])
    before = states.withColumn("content", content).withColumn("before", F.lag("content").over(in_time))
    return before.select("transaction_id", "_ingested_at", "w", (~F.col("content").eqNullSafe(F.col("before"))).alias("starts"))


def transaction_history(raw: DataFrame) -> DataFrame:
    """Every version of each transaction, with the time from and until which it was current.

    At each load time an id's state is the row the dedupe would keep of that load. ``valid_to``
    is NULL for the current version.
    """
    return by_id(raw.where(has_key(raw)), _history)


def _history(raw: DataFrame) -> DataFrame:
    in_time = Window.partitionBy("transaction_id").orderBy("_ingested_at")
    return load_states(raw).where("starts").select(
        "transaction_id",
        F.row_number().over(in_time).cast("bigint").alias("version_no"),
        *[F.col(f"w.{c}").alias(c) for c in INPUT_COLUMNS if c != "transaction_id"],
        F.col("w._source").alias("_source"),
        F.col("_ingested_at").alias("valid_from"),
        F.lead("_ingested_at").over(in_time).alias("valid_to"),
    )
