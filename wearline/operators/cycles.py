"""Which cycles each engine has recorded, and the remaining-life labels that follow from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.functions.columns import clip_upper
from wearline.operators.readings import deduplicate_readings
from wearline.partitioning import (
    build_id_tiers,
    filter_non_null_keys,
    running,
    spread,
    get_top_n_per_group,
)
from wearline.sources.schemas import FEATURES
from wearline.storage import checkpoint_dataframe, staged

_WORD = "shiftright(cycle_no, 6)"
_BIT = "shiftleft(1L, cycle_no & 63)"
_LOWER_BITS = "~shiftleft(-1L, cycle_no & 63)"
_MASK_COLUMNS = ("word", "mask", "n_rows", "n_before")

# Engine-level columns reach an engine's rows in blocks of 2^12 cycles, so a long history joins in parallel.
_BLOCK_BITS = 12

# The most raw rows of one mask's 64 cycles that may meet in a task before their repeats are dropped.
DUPLICATE_SKEW_THRESHOLD = 10_000


def build_cycle_bitmasks(telemetry: DataFrame) -> DataFrame:
    """The set of each engine's cycles, as one bit mask per 64 cycles, with the raw rows behind each mask.

    Masks merge on the map side, which removes repeats and shuffles up to 64 times fewer rows than ``distinct``.
    """
    return telemetry.groupBy("engine_id", F.expr(f"{_WORD} AS word")).agg(
        F.expr(f"bit_or({_BIT}) AS mask"),
        F.expr("max(cycle_no) AS last_cycle"),
        F.expr("count(*) AS n_rows"),
    )


def build_cycle_index(telemetry: DataFrame) -> DataFrame:
    """:func:`recorded_cycles` with the engine's ``lifetime``, ``n_readings`` and readings before each mask.

    Windows see masks, not readings: about three for a usual engine. A very long history is cut into stretches of 2^12
    masks, and only their totals, at most 2^13, meet in one task.
    """
    stretch = ["engine_id", "stretch"]
    masks = build_cycle_bitmasks(telemetry).withColumn(
        "stretch", F.shiftright("word", 12)
    )
    # With these filters both branches below need the same rows and columns, and so share one scan.
    masks = filter_non_null_keys(masks, *stretch, "mask", "last_cycle").filter(
        "n_rows > 0"
    )
    size = F.bit_count("mask")
    history = Window.partitionBy("engine_id").orderBy("stretch")
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = masks.groupBy(*stretch).agg(
        F.sum(size).alias("n"), F.max("last_cycle").alias("last_cycle")
    )
    totals = stretches.select(
        *stretch,
        (F.sum("n").over(history) - F.col("n")).alias("n_earlier"),
        F.sum("n").over(whole).alias("n_readings"),
        F.max("last_cycle").over(whole).alias("lifetime"),
    )
    n_before = (
        F.col("n_earlier")
        + F.sum(size).over(Window.partitionBy(*stretch).orderBy("word"))
        - size
    )
    return masks.join(totals, stretch).select(
        "engine_id",
        "word",
        "mask",
        "n_rows",
        n_before.alias("n_before"),
        "n_readings",
        "lifetime",
    )


def get_indexed_engines(index: DataFrame) -> DataFrame:
    """One row per engine of a :func:`cycle_index`, with its ``lifetime`` and ``n_readings``."""
    return index.filter("n_before = 0").drop(*_MASK_COLUMNS)


def explode_cycle_index(index: DataFrame) -> DataFrame:
    """One row per recorded cycle of a :func:`cycle_index`; ``position`` counts an engine's readings from 0."""
    cycles = spread(index, "engine_id", "word").withColumn(
        "cycle_no", F.expr("explode(sequence(word * 64, word * 64 + 63))")
    )
    return _with_position(cycles.filter(f"mask & {_BIT} <> 0"))


def index_readings(telemetry: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The valid readings with their ``position`` and their engine's columns of the index, such as ``lifetime``.

    ``index`` is a checkpointed :func:`cycle_index`, possibly of only some engines. Readings are wide, so the join
    and the choice of the valid reading share one shuffle. Only if the index shows a crowd of repeats, which would
    all meet in one task, are the repeats dropped in a shuffle of their own.
    """
    index = (
        checkpoint_dataframe(build_cycle_index(telemetry)) if index is None else index
    )
    joined = (
        deduplicate_if_skewed(telemetry, index)
        .withColumn("word", F.expr(_WORD))
        .join(index, ["engine_id", "word"])
    )
    return _with_position(
        get_top_n_per_group(joined, ["engine_id", "word", "cycle_no"], ["reading_id"])
    )


def deduplicate_if_skewed(telemetry: DataFrame, index: DataFrame) -> DataFrame:
    """The valid readings if a checkpointed :func:`cycle_index` shows a crowd of repeats, and else all raw rows."""
    return (
        deduplicate_readings(telemetry)
        if index.selectExpr(f"max(n_rows) > {DUPLICATE_SKEW_THRESHOLD}").first()[0]
        else telemetry
    )


def materialize_indexed_readings(
    telemetry: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """:func:`indexed_readings` in the shared folder, for jobs that fit a scaler first and then read the rows again."""
    return staged(
        index_readings(
            telemetry.select("engine_id", "cycle_no", "reading_id", *FEATURES), index
        )
    )


def _with_position(rows: DataFrame) -> DataFrame:
    position = F.expr(f"n_before + bit_count(mask & {_LOWER_BITS})")
    return rows.withColumn("position", position).drop(*_MASK_COLUMNS)


def lifetimes(telemetry: DataFrame, *by: str) -> DataFrame:
    """Each engine's largest cycle, which is its lifetime if it ran to failure. Rows with a null key are skipped."""
    return (
        filter_non_null_keys(telemetry, *by, "engine_id")
        .groupBy(*by, "engine_id")
        .agg(F.expr("max(cycle_no) AS lifetime"))
    )


def compute_engine_sizes(telemetry: DataFrame) -> DataFrame:
    """Each engine's ``lifetime`` and ``n_readings``, the number of its distinct cycles."""
    return (
        build_cycle_bitmasks(telemetry)
        .groupBy("engine_id")
        .agg(
            F.expr("max(last_cycle) AS lifetime"),
            F.expr("sum(bit_count(mask)) AS n_readings"),
        )
    )


def join_engines(rows: DataFrame, engines: DataFrame) -> DataFrame:
    """Attach an engine table with a ``lifetime`` column; rows of other engines or past that lifetime drop out."""
    blocks = engines.withColumn(
        "_block", F.expr(f"explode(sequence(0, shiftright(lifetime, {_BLOCK_BITS})))")
    )
    return (
        rows.withColumn(
            "_block", F.expr(f"shiftright(greatest(cycle_no, 0), {_BLOCK_BITS})")
        )
        .join(blocks, ["engine_id", "_block"])
        .filter("cycle_no <= lifetime")
        .drop("_block")
    )


def with_rul(rows: DataFrame, cycle: str = "cycle_no", cap: int = RUL_CAP) -> DataFrame:
    """Add ``rul``, the cycles left until ``lifetime``, at most ``cap``."""
    return rows.withColumn("rul", F.expr(clip_upper(f"lifetime - {cycle}", cap)))


def label_cycles(index: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """The label of every recorded cycle in the :func:`cycle_index` of run-to-failure telemetry."""
    return with_rul(explode_cycle_index(index), cap=cap).select(
        "engine_id", "cycle_no", "lifetime", "rul"
    )


def label_readings(
    telemetry: DataFrame, index: DataFrame | None = None, cap: int = RUL_CAP
) -> DataFrame:
    """:func:`indexed_readings` of run-to-failure telemetry, with ``rul``."""
    return with_rul(index_readings(telemetry, index), cap=cap)


def audit_histories(telemetry: DataFrame) -> DataFrame:
    """Count, per engine, the ways in which its history departs from cycles 1 to n, each sent once and in order."""
    readings = telemetry.groupBy("engine_id", "reading_id", "cycle_no").agg(
        F.expr("count(*) AS n_copies")
    )
    arrivals = running(
        readings,
        "newest_before",
        "max",
        "cycle_no",
        by=["engine_id"],
        order=["reading_id"],
        tiers=build_id_tiers("reading_id"),
    )
    tallies = arrivals.groupBy("engine_id").agg(
        F.expr("sum(n_copies) AS n_rows"),
        F.expr("count(*) AS n_sent"),
        F.expr("min(cycle_no) AS first_cycle"),
        F.expr("count_if(newest_before > cycle_no) AS late_readings"),
    )
    return (
        tallies.join(compute_engine_sizes(telemetry), "engine_id")
        .selectExpr(
            "engine_id",
            "n_rows",
            "n_readings AS n_cycles",
            "first_cycle",
            "lifetime AS last_cycle",
            "lifetime - n_readings AS lost_cycles",
            "n_rows - n_sent AS repeated_rows",
            "n_sent - n_readings AS superseded_readings",
            "late_readings",
        )
        .withColumn(
            "is_sound",
            F.expr("lost_cycles = 0 AND n_rows = n_cycles AND late_readings = 0"),
        )
    )
