"""Growing a small seed log into large, repeatable test logs.

Every choice is driven by a hash of a seed and the row, never by rand(), so
equal parameters give equal lines whatever the partitioning. Rows are spread
with a distributed ``spark.range`` grid joined to the seed, not with a
driver-side loop, and exact counts come from dense ranks, not from limits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import (
    ip_step, parse_log_time, reassign_method, render_log_line, repeatable_hash, shift_hour,
)
from logmill.operators.ids import with_dense_ids
from logmill.operators.sampling import lowest_by_hash
from logmill.sinks.staging import stage
from logmill.schemas import LOG_FIELDS

# Rows per partition of the step grid.
GRID_ROWS_PER_PARTITION = 1_000_000


def duplicates_for(n: int, pct: int) -> int:
    """Number of repeated lines in a log of ``n`` lines with ``pct`` percent repeats."""
    return n * pct // 100


def advance(fields: DataFrame, k: Column, seed: int) -> DataFrame:
    """Advance each row ``k`` steps; step 0 leaves the row as it is.

    The address is stepped k times, the time moved k hours and, for k > 0,
    the method re-drawn from GET, POST and HEAD by a hash of the row and k.
    """
    choice = repeatable_hash(seed, *[F.col(c) for c in LOG_FIELDS], k)
    moved = {
        "client_ip": F.when(k == 0, F.col("client_ip")).otherwise(ip_step(F.col("client_ip"), k)),
        "time_token": F.when(k == 0, F.col("time_token")).otherwise(shift_hour(F.col("time_token"), k)),
        "request_line": F.when(k == 0, F.col("request_line"))
                         .otherwise(reassign_method(F.col("request_line"), choice)),
    }
    return fields.select(
        *[c for c in fields.columns if c not in LOG_FIELDS],
        *[moved.get(c, F.col(c)).alias(c) for c in LOG_FIELDS],
    )


def step_grid(spark: SparkSession, n_seeds: int, steps: int) -> DataFrame:
    """(seed_idx, k) for every seed index below ``n_seeds`` and k below ``steps``."""
    total = n_seeds * steps
    parts = max(spark.sparkContext.defaultParallelism, -(-total // GRID_ROWS_PER_PARTITION))
    return spark.range(0, total, 1, parts).select(
        (F.col("id") % n_seeds).alias("seed_idx"),
        (F.col("id") / F.lit(n_seeds)).cast("long").alias("k"),
    )


def number_seeds(seeds: DataFrame) -> DataFrame:
    """``seeds`` with a dense ``seed_idx``, stored.

    Spark knows the size of a stored table. It then sends a small seed to the tasks of the step grid
    instead of the grid to the one task that reads the seed.
    """
    return stage(with_dense_ids(seeds, id_col="seed_idx"), "seed-rows")


def check_steps(seed_fields: DataFrame, steps: int) -> None:
    """Reject step counts that move a seed time past the year 9999, which log times cannot print."""
    latest = seed_fields.agg(F.max(parse_log_time(F.regexp_replace("time_token", r"^\[", "")))).first()[0]
    if latest is not None and steps - 1 > (dt.datetime.max - latest) // dt.timedelta(hours=1):
        raise ValueError(f"{steps} hourly steps from {latest} go past the year 9999; use more seed rows or fewer lines")


def advance_seed_rows(seed_fields: DataFrame, steps: int, seed: int = 0) -> DataFrame:
    """Every seed row (with its line_no) advanced by k = 0 .. steps-1."""
    if steps < 1:
        raise ValueError("steps must be at least 1")
    spark = seed_fields.sparkSession
    indexed = number_seeds(seed_fields.select("line_no", *LOG_FIELDS))
    n_seeds = indexed.count()
    check_steps(indexed, steps)
    grid = step_grid(spark, n_seeds, steps).join(indexed, "seed_idx")
    return advance(grid, F.col("k"), seed).select("line_no", "k", *LOG_FIELDS)


def check_seed(seed_fields: DataFrame) -> DataFrame:
    """Distinct seed rows; an empty seed or a seed time that does not parse is rejected."""
    seeds = seed_fields.select(*LOG_FIELDS).distinct()
    stats = seeds.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(parse_log_time(F.regexp_replace("time_token", r"^\[", "")).isNull()).alias("bad"),
    ).first()
    if stats["n"] == 0:
        raise ValueError("the seed log is empty")
    if stats["bad"]:
        raise ValueError(f"{stats['bad']} seed rows have a time that does not parse")
    return seeds


def render(fields: DataFrame) -> DataFrame:
    """Other columns plus ``line``: the fields written back as a log line."""
    others = [c for c in fields.columns if c not in LOG_FIELDS]
    return fields.select(*others, render_log_line(*[F.col(c) for c in LOG_FIELDS]).alias("line"))


def amplify_round(seed_fields: DataFrame, seed: int = 0) -> DataFrame:
    """One growth round: advance every tenth row of a repeatable shuffle one step.

    Rows at shuffle positions 10, 20, ... (counted from 0) are advanced one
    step and added; exact duplicates are dropped, so the result holds every
    input row once and between n and n + (n - 1) div 10 rows.
    """
    rows = seed_fields.select(*LOG_FIELDS).distinct()
    cols = [F.col(c) for c in LOG_FIELDS]
    ranked = with_dense_ids(rows.withColumn("_h", repeatable_hash(seed, *cols)),
                            [F.col("_h"), *cols], id_col="_rank")
    chosen = ranked.where((F.col("_rank") > 0) & (F.col("_rank") % 10 == 0)).select(*LOG_FIELDS)
    return rows.unionByName(advance(chosen, F.lit(1), seed)).distinct()


def choose_with_repeats(lines: DataFrame, n: int, pct: int, seed: int) -> DataFrame:
    """Exactly ``n`` lines from distinct ``lines``: n - d once or twice, d of them twice.

    The n - d lines with the lowest hashes of seed and line are kept, and the d lowest get a second
    copy. The result is sorted by a hash of line and copy, a repeatable shuffle. ``lines`` is read
    several times, so it should be a stored table.
    """
    d = duplicates_for(n, pct)
    hashed = lines.select("line", repeatable_hash(seed, F.col("line")).alias("_h"))
    copies = (lowest_by_hash(hashed, n - d, "_h", "line").select("line", F.lit(0).alias("_copy"))
              .unionByName(lowest_by_hash(hashed, d, "_h", "line").select("line", F.lit(1).alias("_copy"))))
    return copies.orderBy(repeatable_hash(seed + 1, F.col("line"), F.col("_copy"))).select("line")


def amplify_lines(seed_fields: DataFrame, n: int, pct: int = 15, seed: int = 0) -> DataFrame:
    """Grow the seed into exactly ``n`` lines, ``n - d`` of them distinct.

    Each line is a seed row advanced k >= 0 steps. The step count starts at
    ceil((n - d) / seeds) and doubles while collisions leave too few
    distinct lines; only the distinct count travels to the driver.
    """
    d = duplicates_for(n, pct)
    if d > n - d:
        raise ValueError(f"{d} repeats cannot be drawn from {n - d} distinct lines")
    seeds = check_seed(seed_fields)
    indexed = number_seeds(seeds)
    n_seeds = indexed.count()
    target = n - d
    steps = max(1, -(-target // n_seeds))
    spark = seed_fields.sparkSession
    while True:
        check_steps(indexed, steps)
        grid = step_grid(spark, n_seeds, steps).join(indexed, "seed_idx")
        # Staged once: counted here and ranked below without being recomputed.
        candidates = stage(render(advance(grid, F.col("k"), seed)).select("line").distinct(),
                           "grown-lines")
        if target == 0 or candidates.count() >= target:
            break
        steps *= 2
    return choose_with_repeats(candidates, n, pct, seed)


def sample_with_duplicates(lines: DataFrame, n: int, pct: int = 15, seed: int = 0) -> DataFrame:
    """Exactly ``n`` lines drawn from the distinct non-blank input lines, ``d`` repeated.

    Lines compare as exact text. Asking for more distinct lines than exist,
    or for more repeats than distinct lines, is rejected.
    """
    d = duplicates_for(n, pct)
    if d > n - d:
        raise ValueError(f"{d} repeats cannot be drawn from {n - d} distinct lines")
    text = F.col("line")
    distinct = stage(lines.where(text.isNotNull() & (F.length(F.btrim(text, F.lit(" "))) > 0)).select("line").distinct(),
                     "distinct-lines")
    available = distinct.count()
    if n - d > available:
        raise ValueError(f"{n - d} distinct lines asked for, {available} available")
    return choose_with_repeats(distinct, n, pct, seed)
