"""Order statistics and ranks over large columns without a global sort.

A global ``row_number`` or an exact ``percentile`` puts every value in one
task. These helpers instead cut the value range into buckets at approximate
quantiles (``percentile_approx``, one partial-aggregated pass), count the
buckets, and sort values inside each bucket only. Buckets hold a bounded
share of the rows; a bucket of one repeated value is never sorted or
gathered, its ranks are emitted as ranges. Exact order statistics narrow a
band around each wanted rank with counts that verify every step.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.ml.feature import Bucketizer

#: Rank accuracy of ``percentile_approx`` (relative rank error 1 / accuracy).
APPROX_ACCURACY = 10000
#: Target rows per bucket when ranking exactly.
ROWS_PER_BUCKET = 200_000
#: A band of candidate values this small is sorted directly.
BAND_ROWS = 50_000


def _boundaries(df: DataFrame, col: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(col, probs, APPROX_ACCURACY).alias("b")).first()
    values = [float(v) for v in row["b"] or [] if v is not None and not math.isnan(v)]
    # A value at several quantiles fills a bucket of its own, which is never sorted.
    repeated = {math.nextafter(a, math.inf) for a, b in zip(values, values[1:]) if a == b}
    return sorted({*values, *repeated} - {math.inf, -math.inf})


def bucketize(df: DataFrame, col: str, bounds: list[float], out: str = "bucket") -> DataFrame:
    """Add ``out``, the index of the value range ``col`` falls into."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf, *bounds, math.inf]
    return (Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep")
            .transform(df)
            .withColumn(out, F.col(out).cast("int")))


def _rank_ranges(spark, buckets: list[tuple[int, int, float]], chunk: int = 1_000_000) -> DataFrame:
    """``rank, value`` rows for runs of one repeated value, emitted from
    ``(first rank, count, value)`` triples in chunks spread over many tasks."""
    rows = []
    for first, cnt, value in buckets:
        start, end = first, first + cnt - 1
        while start <= end:
            stop = min(end, start + chunk - 1)
            rows.append((start, stop, float(value)))
            start = stop + 1
    ranges = spark.createDataFrame(rows, "first long, last long, value double")
    parts = max(1, min(len(rows), spark.sparkContext.defaultParallelism))
    return (ranges.repartition(parts)
            .select(F.explode(F.sequence("first", "last")).alias("rank"), "value"))


def exact_sorted_values(df: DataFrame, col: str, n: int | None = None) -> DataFrame:
    """``rank, value``: the sorted values of ``col`` with ranks 1..n.

    Buckets cut at approximate quantiles hold a bounded number of distinct
    values; each is sorted by a window within its own task. A bucket made of
    one repeated value (a value a third of all rows may share) is never
    sorted or gathered: its ranks are emitted as ranges across tasks.
    """
    spark = df.sparkSession
    df = df.where(F.col(col).isNotNull()).select(col)
    n = df.count() if n is None else n
    if n == 0:
        return spark.createDataFrame([], "rank long, value double")
    bounds = _boundaries(df, col, max(1, math.ceil(n / ROWS_PER_BUCKET)))
    tagged = bucketize(df, col, bounds)
    stats = (tagged.groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("cnt"), F.min(col).alias("lo"), F.max(col).alias("hi"))
             .collect())
    before, running = {}, 0
    for r in sorted(stats, key=lambda r: r["bucket"]):
        before[r["bucket"]] = running
        running += r["cnt"]
    tied = [(before[r["bucket"]] + 1, r["cnt"], r["lo"]) for r in stats if r["lo"] == r["hi"]]
    mixed = [(r["bucket"], before[r["bucket"]]) for r in stats if r["lo"] != r["hi"]]
    parts = []
    if mixed:
        # One row per bucket: a table whose size is fixed by the bucket count.
        offsets = F.broadcast(spark.createDataFrame(mixed, "bucket int, before long"))
        within = Window.partitionBy("bucket").orderBy(col)
        parts.append(tagged.join(offsets, "bucket").select(
            (F.col("before") + F.row_number().over(within)).cast("long").alias("rank"),
            F.col(col).cast("double").alias("value")))
    if tied:
        parts.append(_rank_ranges(spark, tied))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_sorted_values(df: DataFrame, col: str, max_rank_error: float = 0.001) -> DataFrame:
    """``rank, value``: n ranks with a non-decreasing value for each.

    The value at rank i lies between the exact sorted values at ranks
    ``i - max_rank_error * n`` and ``i + max_rank_error * n``. Each bucket
    contributes its count of ranks at its smallest value, so no row is
    sorted; large buckets are emitted in chunks spread over many tasks.
    """
    spark = df.sparkSession
    df = df.where(F.col(col).isNotNull()).select(col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = _boundaries(df, col, max(1, math.ceil(2 / max_rank_error)))
        per_bucket = (bucketize(df, col, bounds).groupBy("bucket")
                      .agg(F.min(col).alias("value"), F.count(F.lit(1)).alias("cnt")).collect())
    finally:
        df.unpersist()
    runs, running = [], 0
    for r in sorted(per_bucket, key=lambda r: r["bucket"]):
        runs.append((running + 1, r["cnt"], r["value"]))
        running += r["cnt"]
    if not runs:
        return spark.createDataFrame([], "rank long, value double")
    return _rank_ranges(spark, runs)


def kth_smallest(df: DataFrame, col: str, ks: list[int]) -> dict[int, float]:
    """Exact k-th smallest values (1-based) of ``col`` for every k in ``ks``.

    Each k keeps a band ``[lo, hi]`` known to hold its value and the count
    of values below the band. Approximate quantiles inside the band narrow
    it, and counts verify every step, so the answer is exact; once a band
    holds at most ``BAND_ROWS`` values it is sorted by a distributed top-k.
    """
    df = df.where(F.col(col).isNotNull()).select(col)
    result: dict[int, float] = {}
    # k -> (lo, hi, rank of the k-th value inside the band, window widening)
    state = {k: (None, None, k, 1.0) for k in sorted(set(ks))}
    band_rows = {k: None for k in state}  # rows in each band, once counted

    def band(lo, hi) -> Column:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) <= hi)
        return cond

    for _ in range(64):
        if not state:
            break
        keys = list(state)
        unknown = [k for k in keys if band_rows[k] is None]
        if unknown:
            sizes = df.agg(*[F.count_if(band(*state[k][:2])).alias(f"n{k}") for k in unknown]).first()
            for k in unknown:
                band_rows[k] = sizes[f"n{k}"]
        open_keys = []
        for k in keys:
            lo, hi, r, _w = state[k]
            m = band_rows[k]
            if m <= BAND_ROWS:
                # A distributed top-r of at most BAND_ROWS values; one row returns.
                kth = df.where(band(lo, hi)).orderBy(col).offset(r - 1).limit(1).first()
                result[k] = float(kth[col])
                del state[k]
            else:
                open_keys.append((k, m))
        if not open_keys:
            continue
        guesses = {}
        aggs = []
        for k, m in open_keys:
            lo, hi, r, widen = state[k]
            eps = widen * (4.0 / APPROX_ACCURACY + BAND_ROWS / m / 4)
            q_lo, q_hi = max(0.0, r / m - eps), min(1.0, r / m + eps)
            aggs.append(F.percentile_approx(F.when(band(lo, hi), F.col(col)), [q_lo, q_hi],
                                            APPROX_ACCURACY).alias(f"q{k}"))
        row = df.agg(*aggs).first()
        checks = []
        for k, _m in open_keys:
            lo, hi, r, _w = state[k]
            g_lo, g_hi = row[f"q{k}"]
            guesses[k] = (g_lo, g_hi)
            checks += [F.count_if(band(lo, hi) & (F.col(col) < g_lo)).alias(f"b{k}"),
                       F.count_if(band(lo, hi) & (F.col(col) <= g_lo)).alias(f"bl{k}"),
                       F.count_if(band(lo, hi) & (F.col(col) < g_hi)).alias(f"bu{k}"),
                       F.count_if(band(lo, hi) & (F.col(col) <= g_hi)).alias(f"u{k}")]
        counted = df.agg(*checks).first()
        for k, _m in open_keys:
            lo, hi, r, widen = state[k]
            g_lo, g_hi = guesses[k]
            below, upto_lo = counted[f"b{k}"], counted[f"bl{k}"]
            below_hi, upto = counted[f"bu{k}"], counted[f"u{k}"]
            if below < r <= upto_lo:
                # The k-th value is one of the copies of the lower guess.
                result[k] = float(g_lo)
                del state[k]
            elif below_hi < r <= upto:
                result[k] = float(g_hi)
                del state[k]
            elif below < r <= upto and (g_lo, g_hi) != (lo, hi):
                state[k] = (g_lo, g_hi, r - below, 1.0)
                band_rows[k] = upto - below
            elif below < r <= upto:
                # No progress: the window spans the whole band, so narrow it.
                state[k] = (lo, hi, r, widen / 4)
            else:
                state[k] = (lo, hi, r, widen * 4)
    if state:
        raise RuntimeError("order statistic search did not converge")
    return result


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics.

    The quantile at q is position ``(n - 1) q + 1`` of the sorted values.
    The single column is persisted (memory, then disk) for the few passes of
    the band search and released afterwards.
    """
    values = df.where(F.col(col).isNotNull()).select(col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = values.agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"),
                         F.max(col).alias("hi")).first()
        n = row["n"]
        if n == 0:
            return [None for _ in probs]
        plan, needed = [], set()
        for q in probs:
            h = (n - 1) * q + 1
            lo = int(math.floor(h))
            hi = min(n, lo + 1)
            needed.update({lo, hi})
            plan.append((lo, hi, h - lo))
        known = {1: float(row["lo"]), n: float(row["hi"])}
        known.update(kth_smallest(values, col, sorted(needed - set(known))))
        return [known[lo] + frac * (known[hi] - known[lo]) for lo, hi, frac in plan]
    finally:
        values.unpersist()
