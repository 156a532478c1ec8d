"""What meters' consumption is used for: reports, bills, peaks, faults, weather and daily shapes.

All of it rests on increments: a key's first reading adds nothing, a rise adds
its difference, and after a drop the new reading counts from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import is_usable, utc_day
from meterflow.operators.asof import as_of_join
from meterflow.operators.ordered import ordered_scan
from meterflow.operators.quality import canonical_name

MINUTE_MS = 60_000
DAY_MINUTES = 1440
ORDER = ("timestamp", "seq")


def increment(value: Column, previous: Column, has_previous: Column) -> Column:
    """What a reading adds to consumption."""
    return F.when(~has_previous, F.lit(0.0)).when(value >= previous, value - previous).otherwise(value)


def with_increments(readings: DataFrame, keys: Sequence[str], with_next: bool = False) -> DataFrame:
    """Usable readings with their ``increment``, and ``has_next`` if asked for."""
    scanned = ordered_scan(readings.filter(is_usable()), keys, ORDER, values=["value"], with_next=with_next)
    return scanned.withColumn("increment", increment(F.col("value"), F.col("prev_value"), F.col("has_prev")))


def consumption_report(readings: DataFrame) -> DataFrame:
    """Consumption and readings of every counter, with subtotals.

    Counters are readings whose name, without surrounding white space and in
    upper case, ends in TOTAL.  One row per ``measurement``, and per
    measurement and day, device, or both; ``device_id`` and ``day`` are null
    where a row covers all of them.  Subtotals add up the rows per device and
    day, not the readings again.
    """
    counters = readings.withColumn("measurement", canonical_name("name")).filter(F.col("measurement").endswith("TOTAL"))
    finest = (with_increments(counters, ("device_id", "measurement")).groupBy("measurement", "device_id", utc_day("timestamp").alias("day"))
              .agg(F.sum("increment").alias("consumption"), F.count(F.lit(1)).alias("readings")))
    m, device, day = F.col("measurement"), F.col("device_id"), F.col("day")
    return finest.groupingSets([[m], [m, day], [m, device], [m, device, day]], m, device, day).agg(
        F.sum("consumption").alias("consumption"), F.sum("readings").alias("readings"))


def billing_corrections(readings: DataFrame, key: str = "tag") -> DataFrame:
    """Daily consumption as known when the day ended (``billed``), and as it is now (``actual``).

    A reading is known on a day if it was received before the day's end.  A
    day that had no reading by then was billed 0.  ``late_readings`` counts
    the readings of a day received after its end.
    """
    rows = readings.filter(is_usable()).withColumn("day", utc_day("timestamp")).withColumn(
        "received", utc_day(F.unix_millis("received_at")))
    late = F.col("received") > F.col("day")
    actual = with_increments(rows, (key,)).groupBy(key, "day").agg(F.sum("increment").alias("actual"), F.count_if(late).alias("late_readings"))

    # Numbers alone are aggregated by hash; rows kept as structs would all be sorted once more.
    first, last = ~F.col("has_prev"), ~F.col("has_next")
    in_time = with_increments(rows.filter(~late), (key, "day"), with_next=True).groupBy(key, "day").agg(
        F.sum("increment").alias("inside"), F.max(F.when(first, F.col("value"))).alias("first"),
        *[F.max(F.when(last, F.col(c))).alias(f"last_{c}") for c in (*ORDER, "value")])
    in_time = in_time.select(key, "day", "inside", "first", F.struct(*[F.col(f"last_{c}").alias(c) for c in (*ORDER, "value")]).alias("last"))
    # Late readings are known from the day they came.
    came = rows.filter(F.coalesce(late, F.lit(True))).groupBy(key, F.greatest(F.date_add("day", 1), "received").alias("day")).agg(
        F.max(F.struct(*ORDER, "value")).alias("came"))
    both = actual.unionByName(in_time, allowMissingColumns=True).unionByName(came, allowMissingColumns=True).groupBy(key, "day").agg(
        *[F.max(c).alias(c) for c in ("actual", "late_readings", "inside", "first", "last", "came")])
    # One row per key and day at most.
    days = Window.partitionBy(key).orderBy("day")
    earlier = F.greatest(F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.max("came").over(days))
    known = both.withColumn("before", earlier["value"]).filter(F.col("actual").isNotNull())
    billed = F.col("inside") + increment(F.col("first"), F.col("before"), F.col("before").isNotNull())
    return known.select(key, "day", F.coalesce(billed, F.lit(0.0)).alias("billed"), "actual", "late_readings")


def peak_demand(readings: DataFrame, key: str = "tag", minutes: int = 15) -> DataFrame:
    """The highest consumption per UTC day in any span of ``minutes`` that starts at a full minute.

    An increment is spread evenly over the time since the previous reading.
    Consumption up to a moment is then a line with bends at the readings, and
    that of a span can only peak at the full minutes next to a bend at one of
    its ends, or at an end of the day.  Only these are looked up, so a long
    gap costs no more than a short one.  Days without a reading have no row.
    """
    clean = readings.filter(is_usable())

    def start(minute: Column, read: bool = False) -> Column:
        return F.struct(minute.cast("long").alias("minute"), F.lit(read).alias("read"))

    minute = F.floor(F.col("timestamp") / MINUTE_MS)
    midnight = F.floor(F.col("minute") / DAY_MINUTES) * DAY_MINUTES
    near = [start(F.col("minute"), True), start(midnight), start(midnight + DAY_MINUTES - 1),
            *(start(F.col("minute") + i) for i in (1, -minutes, 1 - minutes))]
    starts = clean.select(key, minute.alias("minute")).distinct().select(key, F.explode(F.array(*near)).alias("x"))
    starts = starts.groupBy(key, F.col("x.minute").alias("minute")).agg(F.max("x.read").alias("read"))
    ends = F.explode(F.array(*[F.struct(((F.col("minute") + i) * MINUTE_MS).alias("at"), F.lit(sign).alias("sign")) for i, sign in ((0, -1.0), (minutes, 1.0))]))
    ends = starts.withColumn("x", ends).select(key, "minute", "read", "x.at", "x.sign")
    # Both the scan and the join by time are cut into segments by these, so rows are counted once, and before they are put in order.
    times = clean.select(key, "timestamp").union(ends.select(key, "at"))

    def step(cur: dict, prev: dict, has_prev: Column) -> Column:
        return increment(cur["value"], prev["value"], has_prev)

    scanned = ordered_scan(clean.select(key, *ORDER, "value"), (key,), ORDER, values=["value", "timestamp"], step=step, with_next=True, sized_by=times)
    following = increment(F.col("next_value"), F.col("value"), F.col("has_next"))
    rate = F.when(F.col("next_timestamp") > F.col("timestamp"), following / (F.col("next_timestamp") - F.col("timestamp")))
    # Of readings at one time, the last one counts.
    bends = scanned.select(key, "timestamp", F.col("running").alias("used"), F.coalesce(rate, F.lit(0.0)).alias("rate"),
                           (~F.col("has_next") | (F.col("next_timestamp") > F.col("timestamp"))).alias("last"))
    found = as_of_join(ends, bends, (key,), ts="at", order=("last",), before=True, sized_by=times)
    used = F.coalesce(F.col("latest.used") + F.col("latest.rate") * (F.col("at") - F.col("latest.timestamp")), F.lit(0.0))
    spans = found.groupBy(key, "minute").agg(F.sum(F.col("sign") * used).alias("used"), F.max("read").alias("read"))
    day = F.date_from_unix_date(F.floor(F.col("minute") / DAY_MINUTES).cast("int")).alias("day")
    peaks = spans.groupBy(key, day).agg(F.max("used").alias("peak"), F.max_by("minute", "used").alias("minute"), F.max("read").alias("read"))
    return peaks.filter("read").select(key, "day", "peak", F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("peak_start"))


def whole_hours(load: DataFrame, key: str = "tag") -> DataFrame:
    """Hours of ``totals.hourly_load`` with a reading, without each key's first and last hour, which are partial."""
    every = Window.partitionBy(key)
    hour = F.col("hour_start")
    inside = load.withColumn("_from", F.min(hour).over(every)).withColumn("_to", F.max(hour).over(every))
    return inside.filter((hour > F.col("_from")) & (hour < F.col("_to")) & (F.col("readings") > 0)).drop("_from", "_to")


def energy_signature(load: DataFrame, temperatures: DataFrame, key: str = "tag") -> DataFrame:
    """The line that fits a key's hourly consumption to the outdoor temperature: ``hours``, ``slope`` and ``base``.

    ``temperatures`` has ``hour_start`` and ``temperature``, one row per hour.
    Keys whose hours all have one temperature are left out.
    """
    both = whole_hours(load, key).join(temperatures, "hour_start")
    y, x = "consumption", "temperature"
    fitted = both.groupBy(key).agg(F.count(F.lit(1)).alias("hours"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("base"),
                                   (F.min(x) < F.max(x)).alias("_fits"))
    return fitted.filter("_fits").drop("_fits")


def level_shifts(load: DataFrame, key: str = "tag", least_change: float = 0.1) -> DataFrame:
    """The hour at which each key's hourly consumption moved to another level.

    Hours are split once, so that squared differences from the mean of each
    part are least; running sums give every split's means in one pass.  Of
    equal splits, the earliest counts.  Keys whose means differ by no more than
    ``least_change`` of the larger one have no row.  A key has one row per
    hour, however many readings there were.
    """
    every, ahead = Window.partitionBy(key), Window.partitionBy(key).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    # Sums of differences from the mean stay small, and so exact.
    x = whole_hours(load, key).withColumn("mean", F.avg("consumption").over(every)).withColumn("hours", F.count(F.lit(1)).over(every))
    off = F.col("consumption") - F.col("mean")
    x = x.withColumn("total", F.sum(off * off).over(every)).withColumn("earlier", F.count(F.lit(1)).over(ahead)).withColumn("sum", F.sum(off).over(ahead))
    x = x.withColumn("rest", F.sum(off).over(every) - F.col("sum")).filter("earlier > 0").withColumn("later", F.col("hours") - F.col("earlier"))
    x = x.withColumn("gain", F.col("sum")**2 / F.col("earlier") + F.col("rest")**2 / F.col("later"))
    # Equal splits differ by rounding.
    best = F.max("gain").over(every) - 1e-11 * F.col("total")
    x = x.filter("hours > 1").withColumn("best", best).filter("gain >= best").groupBy(key).agg(
        F.min_by(F.struct("hour_start", (F.col("mean") + F.col("sum") / F.col("earlier")).alias("before"),
                          (F.col("mean") + F.col("rest") / F.col("later")).alias("after"), "hours"), "hour_start").alias("x"))
    x = x.select(key, F.col("x.hour_start").alias("shift_hour"), "x.before", "x.after", "x.hours")
    return x.filter(F.abs(F.col("before") - F.col("after")) > least_change * F.greatest(F.abs("before"), F.abs("after")))


def load_shapes(load: DataFrame, key: str = "tag") -> DataFrame:
    """Per key, the share of its consumption that falls in each UTC hour of the day: ``shape``, 24 numbers.

    Only counters count: keys that end in TOTAL, whatever their case and
    trailing white space.  Keys without consumption, or with a negative share,
    are left out.
    """
    counters = load.filter(canonical_name(key).endswith("TOTAL"))
    hour = F.pmod(F.floor(F.unix_seconds("hour_start") / 3600), F.lit(24))
    sums = counters.groupBy(key).agg(F.sum("consumption").alias("whole"), *[
        F.sum(F.when(hour == h, F.col("consumption")).otherwise(0.0)).alias(f"h{h}") for h in range(24)])
    shape = F.array(*[F.col(f"h{h}") / F.col("whole") for h in range(24)]).alias("shape")
    return sums.filter("whole != 0").select(key, shape).filter(F.forall("shape", lambda share: share >= 0))


def _square(shape: Column, centre: Column) -> Column:
    """Squared distance of two lists of numbers."""
    return F.aggregate(F.zip_with(shape, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, square: total + square)


def _nearest(shapes: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``shapes`` with the number of the nearest centre and the squared distance from it."""
    squares = [F.struct(_square(F.col("shape"), F.array(*map(F.lit, c))).alias("square"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    return shapes.withColumn("_x", F.array_min(F.array(*squares))).select(*shapes.columns, "_x.cluster", "_x.square")


def cluster_shapes(shapes: DataFrame, clusters: int = 4, most_rounds: int = 200) -> tuple[DataFrame, DataFrame]:
    """Group equally long lists of numbers (``shape``) by k-means.

    Starts from shapes that lie far from one another, so that a rerun gives
    the same groups, and moves each centre to the mean of its group until
    nothing changes.  A group that loses all its shapes starts again from the
    shape farthest from its centre.  Returns ``shapes`` with ``cluster`` and
    ``distance`` from the centre, and the centres; fewer different shapes than
    ``clusters`` give as many groups.
    """
    def farthest(centres: list[list[float]]) -> list[float] | None:
        found = _nearest(shapes, centres).filter("square > 0").agg(F.max(F.struct("square", "shape")).alias("x")).first().x
        return found and found.shape

    first = shapes.agg(F.min("shape")).first()[0]
    centres = [] if first is None else [first]
    while 0 < len(centres) < clusters and (another := farthest(centres)):
        centres.append(another)
    if not centres:
        return (shapes.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")),
                shapes.select(F.lit(0).alias("cluster"), F.col("shape").alias("centre")))
    mean = F.array(*[F.avg(F.col("shape")[i]) for i in range(len(first))]).alias("centre")
    for _ in range(most_rounds):
        moved = {r.cluster: r.centre for r in _nearest(shapes, centres).groupBy("cluster").agg(mean).collect()}
        if len(moved) < len(centres):
            moved[next(i for i in range(len(centres)) if i not in moved)] = farthest([*moved.values()])
            moved = dict(enumerate(moved.values()))
        before, centres = centres, [moved[i] for i in range(len(moved))]
        if max(abs(a - b) for x, y in zip(before, centres) for a, b in zip(x, y)) < 1e-12 and len(before) == len(centres):
            break
    found = _nearest(shapes, centres).withColumn("distance", F.sqrt("square")).drop("square")
    return found, shapes.sparkSession.createDataFrame([*enumerate(centres)], "cluster int, centre array<double>")
