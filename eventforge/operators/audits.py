"""Data-quality audits of the landed tables and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import numbers, payload, times
from eventforge.operators import messages as msg
from eventforge.operators import quantiles
from eventforge.operators import sequences as seq
from eventforge.operators.sequences import BUCKET

UNPARSABLE = "(unparsable)"


def field_mismatch(table: DataFrame, table_name: str) -> DataFrame:
    """Rows per stored column that disagree (null-safe) with the same key of
    the stored raw event; rows whose raw event is not a JSON object count
    under '(unparsable)'.  One pass over the table: each row yields one flag
    per column, which a single aggregation sums."""
    et = model.by_table(table_name)
    stored = [c for c in et.columns if c not in ("raw_event", "timestamp")]
    keys = [("User-Agent" if c == "User_Agent" else c) for c in stored]
    parsed = payload.parse(F.col("raw_event"), keys)
    rows = msg.parse_once(table.select(*stored, "raw_event"), parsed, "j")
    ok = payload.is_object(F.col("j"))
    flags = [F.when(ok, ~F.col(c).eqNullSafe(F.col("j").getField(k))).otherwise(F.lit(False)).alias(c)
             for c, k in zip(stored, keys)]
    flags.append((~ok).alias(UNPARSABLE))
    names = [*stored, UNPARSABLE]
    counts = rows.select(*flags).agg(*[F.count_if(F.col(f"`{n}`")).alias(n) for n in names])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("rows")) for n in names
    ])).alias("m")).select("m.*")
    return (stacked.where(F.col("rows") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows"))


def rule_violation(table_name: str):
    """The first validation rule a landed row breaks, as a column (NULL when none)."""
    if table_name == "horse_purchases":
        size, speed, qty = F.col("size"), F.col("speed"), F.col("quantity")
        return (F.when(~F.coalesce(size.isin(*model.HORSE_SIZES), F.lit(False)), F.lit("bad_size"))
                .when(~numbers.is_validation_number(speed), F.lit("speed_not_numeric"))
                .when(numbers.is_negative_number(speed), F.lit("speed_negative"))
                .when(~numbers.is_validation_number(qty), F.lit("quantity_not_numeric"))
                .when(numbers.is_negative_number(qty), F.lit("quantity_negative")))
    if table_name == "guild_actions":
        return F.when(~F.coalesce(F.col("action").isin(*model.GUILD_ACTIONS), F.lit(False)),
                      F.lit("bad_action"))
    raise ValueError(table_name)


def rule_violations(table: DataFrame, table_name: str) -> DataFrame:
    """Failing rows of one landed table per first failing rule."""
    reason = rule_violation(table_name)
    return (table.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "reason", "rows"))


def undeclared_keys(table: DataFrame, table_name: str) -> DataFrame:
    """Top-level raw-event keys the table does not declare, with the rows holding each."""
    et = model.by_table(table_name)
    declared = ["event_type", *model.HEADER_KEYS, *et.fields]
    keys = F.map_keys(F.from_json(F.col("raw_event"), "map<string,string>"))
    rows = table.select(F.explode(F.array_distinct(keys)).alias("json_key"))
    return (rows.where(~F.col("json_key").isin(*declared))
            .groupBy("json_key").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "json_key", "rows"))


def offset_ranges(messages: DataFrame, block: int | None = None) -> DataFrame:
    """Per partition: offset range, messages, missing offsets and gaps.

    A gap is a maximal run of absent offsets.  Offsets are cut into blocks of
    ``block``; gaps inside a block are found by comparing each offset with the
    one before it in the block, and gaps between blocks by comparing each
    block's first offset with the previous block's last.  Only the offsets are
    shuffled, once, and a partition holding much of the topic still spreads
    over many tasks; the per-block summary has one row per block.
    """
    fixed = None if block is None else seq.number_bucket(F.col("offset"), block)
    rows = seq.bucketed(messages.select("partition", "offset"), ["partition"], [F.col("offset")], fixed)
    w = seq.local_window(["partition"], [F.col("offset")])
    inside = rows.withColumn("_gap", (F.col("offset") - F.lag("offset").over(w)) > 1)
    blocks = inside.groupBy("partition", BUCKET).agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_gap")).alias("inner_gaps"))
    prev_hi = F.lag("hi").over(Window.partitionBy("partition").orderBy(BUCKET))
    blocks = blocks.withColumn("_edge_gap", F.coalesce((F.col("lo") - prev_hi) > 1, F.lit(False)))
    out = blocks.groupBy("partition").agg(
        F.min("lo").alias("first_offset"), F.max("hi").alias("last_offset"),
        F.sum("n").alias("messages"),
        (F.sum("inner_gaps") + F.count_if(F.col("_edge_gap"))).alias("gaps"))
    return out.select(
        "partition", "first_offset", "last_offset", F.col("messages").cast("bigint"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).cast("bigint").alias("missing"),
        F.col("gaps").cast("bigint"))


def late_share_by_day(messages: DataFrame, block: int | None = None) -> DataFrame:
    """Per UTC day on which messages were created: how many, how many of them arrived
    late, their share, and their median lateness (NULL when none was late)."""
    late = late_messages(messages, block).select(times.utc_day(F.col("timestamp")).alias("day"), "lateness_seconds")
    all_days = messages.groupBy(times.utc_day(F.col("timestamp")).alias("day")).agg(F.count("*").alias("messages"))
    counts = late.groupBy("day").agg(F.count("*").alias("late"))
    medians = quantiles.interpolated(late, ["day"], "lateness_seconds", {"median_lateness_seconds": 0.5})
    joined = all_days.join(counts, "day", "left").join(medians, "day", "left").withColumn("late", F.coalesce("late", F.lit(0)))
    return joined.select("day", "messages", F.col("late").cast("bigint").alias("late_messages"),
                         (F.col("late") / F.col("messages")).alias("late_share"), "median_lateness_seconds")


def late_messages(messages: DataFrame, block: int | None = None) -> DataFrame:
    """Messages older than some message at a lower offset of the same partition.

    The running maximum is taken inside blocks of ``block`` offsets and carried
    across blocks from a per-block summary, so a partition holding much of the
    topic is still spread over many tasks.
    """
    fixed = None if block is None else seq.number_bucket(F.col("offset"), block)
    rows = seq.bucketed(messages.select("partition", "offset", "timestamp"), ["partition"], [F.col("offset")], fixed)
    w = seq.local_window(["partition"], [F.col("offset")]).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.max("timestamp").over(w))
    rows = seq.with_prior(rows, ["partition"], {"_prior": ("max", F.max("timestamp"))})
    max_earlier = F.greatest(F.col("_local"), F.col("_prior"))
    late = rows.withColumn("_max", max_earlier).where(F.col("timestamp") < F.col("_max"))
    return late.select("partition", "offset", "timestamp",
                       times.seconds_between(F.col("_max"), F.col("timestamp")).alias("lateness_seconds"))


def sent_vs_landed(messages: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: messages routed to it, rows it holds, and the difference."""
    sent = (msg.dispositions(messages).groupBy("disposition").agg(F.count(F.lit(1)).alias("sent"))
            .withColumnRenamed("disposition", "table_name"))
    counts = None
    for name, df in landed.items():
        c = df.agg(F.count(F.lit(1)).alias("landed")).select(F.lit(name).alias("table_name"), "landed")
        counts = c if counts is None else counts.unionByName(c)
    out = counts.join(sent, "table_name", "left")
    return out.select("table_name", F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
                      "landed", (F.col("landed") - F.coalesce("sent", F.lit(0))).cast("bigint").alias("difference"))


def repeated_rows(table: DataFrame, table_name: str) -> DataFrame:
    """Rows that have an identical copy in the same table.

    A landing job restarted without its checkpoint lands some messages twice,
    and load tests send identical purchases; nothing tells the two apart, so
    this sizes the problem and removes nothing.  Grouping on every column is
    combined inside each task first, so a burst of identical rows costs one
    partial row per task.
    """
    groups = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    ).select(F.lit(table_name).alias("table_name"),
             F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
             F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
             F.col("repeated_groups").cast("bigint"))
