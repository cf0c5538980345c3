"""Data quality checks: orphaned foreign keys, id gaps and late-arriving plays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.functions.modes import get_variant_attribute, score_table_name
from tempoboard.functions.plays import has_time
from tempoboard.operators.ordering import OrderedGroups, max_preceding
from tempoboard.operators.selections import (
    create_variants_df,
    create_dimension_df,
    union_by_name,
)
from tempoboard.rules import DAY, HALF_HOUR, WEEK

# Lateness bands and their inclusive upper bounds in seconds; anything beyond is "later".
LATENESS_BANDS = {"on_time": 0, "half_hour": HALF_HOUR, "day": DAY, "week": WEEK}

# Ids are unique, so a block of ids differing only in their lowest N bits has at most 2**N rows.
_ARRIVAL_BLOCK_BITS = 14
_WORD_BITS = 6
_MERGE_LEVEL_BITS = (25, 44, 63)


def count_orphans(
    children: dict[tuple[str, str], DataFrame],
    parent: DataFrame,
    key: str,
    *extra_keys: str
) -> DataFrame:
    """Count the null and orphaned values of foreign keys that reference ``parent``'s ``key``.

    ``children`` maps (table name, foreign key column) to that table's DataFrame. ``extra_keys``
    are additional join columns that form a unique key together with ``key``. Each table is
    reduced to its distinct values before the join.
    """
    foreign_keys = union_by_name(
        df.select(
            F.lit(fk_index).alias("link"), F.col(column).alias("value"), *extra_keys
        )
        for fk_index, ((_, column), df) in enumerate(children.items())
    )
    value_counts = foreign_keys.groupBy(foreign_keys.columns).agg(
        F.count("*").alias("n")
    )
    parent_keys = parent.select(
        F.col(key).alias("value"), *extra_keys, F.lit(True).alias("found")
    )
    joined = value_counts.join(parent_keys, ["value", *extra_keys], "left")
    fk_dimension = create_dimension_df(
        parent.sparkSession, "link", range(len(children))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n"))))

    is_orphan = F.col("value").isNotNull() & F.col("found").isNull()
    count_values = F.count_distinct if extra_keys else F.count
    table_name, column_name = (
        F.lit(list(names))[F.col("link")] for names in zip(*children)
    )
    return (
        union_by_name([joined, fk_dimension])
        .groupBy("link")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            F.zeroifnull(F.sum("n")).alias("total_rows"),
            count_rows_where(F.col("value").isNull()).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            count_values(F.when(is_orphan, F.col("value"))).alias("orphan_values"),
        )
        .drop("link")
    )


def _summarize_id_ranges(serials: DataFrame) -> DataFrame:
    """Return the first and last serial, the serial count and gap statistics for each ``rx``.

    Serials are packed into 64-bit bitmaps before the shuffle. These are then merged
    hierarchically into longer ranges, each built from at most 2**19 shorter ones.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("serial", 64).cast("int")
    )
    bit_string = F.btrim(F.bin(F.bit_or(bit)), F.lit("0"))
    inner_gaps = F.regexp_extract_all(bit_string, F.lit("0+"), 0)
    id_ranges = serials.groupBy(
        "rx", F.shiftright("serial", _WORD_BITS).alias("stretch")
    ).agg(
        F.min("serial").alias("first"),
        F.max("serial").alias("last"),
        F.count("*").alias("present"),
        F.array_size(inner_gaps).alias("gaps"),
        F.length(F.array_max(inner_gaps)).alias("longest_gap"),
    )
    window = Window.partitionBy("rx", "stretch").orderBy("first")
    for bits in _MERGE_LEVEL_BITS:
        id_ranges = (
            id_ranges.withColumn("stretch", F.shiftright("first", bits))
            .withColumn("between", F.col("first") - F.lag("last").over(window) - 1)
            .groupBy("rx", "stretch")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("present").alias("present"),
                (F.sum("gaps") + F.count_if(F.col("between") > 0)).alias("gaps"),
                F.max(F.greatest("longest_gap", "between")).alias("longest_gap"),
            )
        )
    return id_ranges


def reconcile_score_counters(plays: DataFrame, catalog_counts: DataFrame) -> DataFrame:
    """Reconcile the counts from ``totals.get_catalog_counts`` with the stored rows.

    Legacy rows have ids assigned before the table's counter was moved to its offset.
    """
    offset = get_variant_attribute(lambda variant: variant.id_offset)
    is_legacy = F.col("id") < offset
    stored_counts = plays.groupBy("rx").agg(
        F.count("*").alias("stored_rows"), F.count_if(is_legacy).alias("legacy_rows")
    )
    id_ranges = _summarize_id_ranges(
        plays.where(~is_legacy).select("rx", (F.col("id") - offset).alias("serial"))
    )
    measures = {
        "id_count": F.col("last") + 1,
        "stored_rows": F.col("stored_rows"),
        "legacy_rows": F.col("legacy_rows"),
        "gaps": F.col("gaps"),
        "missing_ids": F.col("last") - F.col("first") - F.col("present") + 1,
        "longest_gap": F.col("longest_gap"),
    }
    return (
        create_variants_df(plays.sparkSession)
        .join(catalog_counts, "rx", "left")
        .join(stored_counts, "rx", "left")
        .join(id_ranges, "rx", "left")
        .select(
            score_table_name(),
            "catalog_count",
            *[F.zeroifnull(measure).alias(name) for name, measure in measures.items()],
        )
    )


def with_arrival_time(plays: DataFrame) -> DataFrame:
    """Keep timestamped plays and add ``arrived_at``, the running maximum of ``time`` in id order.

    The running maximum is computed within blocks of consecutive ids, each seeded with the maximum
    of all earlier blocks.
    """
    block_keys = ["rx", "block"]
    timed_plays = plays.where(has_time()).withColumn(
        "block", F.shiftright("id", _ARRIVAL_BLOCK_BITS)
    )
    block_max_times = timed_plays.groupBy(block_keys).agg(F.max("time").alias("newest"))
    ordered_blocks = OrderedGroups.of(block_max_times, ["rx"], ["block"])
    blocks = ordered_blocks.running(newest_before=max_preceding(F.col("newest"))).rows

    running_window = (
        Window.partitionBy(block_keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    arrived_at = F.greatest("newest_before", F.max("time").over(running_window))
    return timed_plays.join(blocks, block_keys).select(
        *plays.columns, arrived_at.alias("arrived_at")
    )


def build_late_play_report(plays: DataFrame) -> DataFrame:
    """Count plays by how far they lag behind the newest play that arrived before them."""
    bands = [
        F.when(F.col("lateness") <= bound, name)
        for name, bound in LATENESS_BANDS.items()
    ]
    return (
        with_arrival_time(plays)
        .withColumn("lateness", F.col("arrived_at") - F.col("time"))
        .groupBy(score_table_name(), F.coalesce(*bands, F.lit("later")).alias("band"))
        .agg(F.count("*").alias("plays"), F.max("lateness").alias("max_lateness"))
    )
