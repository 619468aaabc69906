"""Demand questions the cash-machine star exists to answer.

Every measure counts *transactions*: distinct feed records over the 34 feed
columns, so a record delivered twice counts once.  Amounts are summed per
currency; there is no exchange rate in the feed.

All functions take landed feed records and return a DataFrame; the
aggregations run partially on the map side before any shuffle, so a busy
machine or a heavily repeated record does not load one task with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import WEEKDAY_NAMES, event_hour, month_number, weekday_of
from starmart.functions.geo import haversine_km
from starmart.functions.text import with_normal_form
from starmart.operators.lookup import fits_broadcast
from starmart.sources.feed import FEED_COLUMNS, SITE_COLUMNS, distinct_record_values, distinct_records

SITE_OUT = ["location", "streetname", "street_number", "zipcode", "lat", "lon"]


def _site_renamed(df: DataFrame) -> list[Column]:
    return [F.col(s).alias(o) for s, o in zip(SITE_COLUMNS, SITE_OUT)]


def transactions(landed: DataFrame, *columns: str | Column) -> DataFrame:
    """Distinct feed records over the 34 feed columns, with only ``columns`` of them if named."""
    return distinct_record_values(landed, *columns) if columns else distinct_records(landed)


def with_event_hour(df: DataFrame, name: str = "event_hour") -> DataFrame:
    return df.withColumn(name, event_hour("year", "month", "day", "hour"))


def hour_index(ts) -> Column:
    """Hours since 1970-01-01 00:00 of a timestamp without zone (zone-free)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(c)).cast("long") * F.lit(24) + F.hour(c).cast("long")


def _count() -> Column:
    return F.count(F.lit(1))


def atm_activity(landed: DataFrame) -> DataFrame:
    """Per machine member: transactions, those while inactive, those with an error code."""
    t = transactions(landed)
    return (
        t.groupBy(F.col("atm_id").alias("atm_number"), "atm_manufacturer", *_site_renamed(t))
        .agg(
            _count().alias("transactions"),
            F.count_if(F.col("atm_status") == "Inactive").alias("inactive"),
            F.count_if(F.col("message_code").isNotNull()).alias("errors"),
        )
    )


def location_demand(landed: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest sites by transactions, with the number of machines serving each."""
    t = transactions(landed)
    # Per site and machine first, then per site: machines are counted
    # exactly without expanding rows for a distinct count.
    per_machine = t.groupBy(*_site_renamed(t), "atm_id").agg(_count().alias("__n"))
    per_site = per_machine.groupBy(*SITE_OUT).agg(
        F.sum("__n").cast("long").alias("transactions"), F.count("atm_id").alias("machines")
    )
    order = [F.col("transactions").desc()] + [F.col(c).asc_nulls_first() for c in SITE_OUT]
    top = per_site.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *SITE_OUT,
        "transactions",
        "machines",
    )


def weather_demand(landed: DataFrame) -> DataFrame:
    """Per site and weather group: transactions, hours seen with that weather, and their ratio."""
    t = transactions(landed)
    g = t.groupBy(*_site_renamed(t), "weather_main").agg(
        _count().alias("transactions"),
        F.count_distinct(F.struct("year", "month", "day", "weekday", "hour")).alias("hours"),
    )
    return g.withColumn("per_hour", F.col("transactions") / F.col("hours"))


def time_profile(landed: DataFrame) -> DataFrame:
    """Transactions and amount per year, month number, hour of day and currency."""
    t = transactions(landed)
    return t.groupBy(
        "year", month_number("month").alias("month_number"), "hour", "currency"
    ).agg(
        _count().alias("transactions"),
        F.sum(F.col("transaction_amount").cast("decimal(20,3)")).cast("decimal(20,3)").alias("amount"),
    )


def weekday_weekend(landed: DataFrame) -> DataFrame:
    """Weekdays against weekends: transactions, distinct days and transactions per day."""
    t = transactions(landed).where(F.col("weekday").isNotNull())
    kind = F.when(F.lower(F.trim("weekday")).isin("saturday", "sunday"), "weekend").otherwise("weekday")
    return (
        t.groupBy(kind.alias("day_type"))
        .agg(_count().alias("transactions"), F.count_distinct(F.struct("year", "month", "day")).alias("days"))
        .withColumn("per_day", F.col("transactions") / F.col("days"))
    )


def card_type_usage(landed: DataFrame) -> DataFrame:
    """Transactions and share of all transactions per card type."""
    # One row per card type, read for the total and for the shares of it.
    g = transactions(landed, "card_type").groupBy("card_type").agg(_count().alias("transactions")).cache()
    return g.withColumn("share", F.col("transactions") / g.select(F.sum("transactions")).scalar())


def valid_hour_transactions(landed: DataFrame, *columns: str | Column) -> DataFrame:
    """Distinct records with a machine number and a valid event hour.

    With ``columns``, only those, ``atm_id`` and ``event_hour`` are returned.
    """
    valid = F.col("atm_id").isNotNull() & F.col("event_hour").isNotNull()
    if columns:
        return transactions(with_event_hour(landed).where(valid), "atm_id", "event_hour", *columns)
    return with_event_hour(transactions(landed)).where(valid)


def hourly_atm_demand(landed: DataFrame) -> DataFrame:
    """Transactions and withdrawn amount per machine and event hour."""
    t = valid_hour_transactions(landed, "service", "currency", "transaction_amount")
    wd = F.col("service") == "Withdrawal"

    def amount(cur: str) -> Column:
        return F.coalesce(
            F.sum(F.when(wd & (F.col("currency") == cur), F.col("transaction_amount"))), F.lit(0.0)
        )

    return t.groupBy("atm_id", "event_hour").agg(
        _count().alias("transactions"), amount("DKK").alias("dkk_amount"), amount("EUR").alias("eur_amount")
    )


def daily_cash_withdrawn(landed: DataFrame) -> DataFrame:
    """Cash paid out per machine, day and currency (successful withdrawals)."""
    t = valid_hour_transactions(landed).where(
        (F.col("service") == "Withdrawal")
        & F.col("message_code").isNull()
        & F.col("transaction_amount").isNotNull()
    )
    return t.groupBy("atm_id", F.to_date("event_hour").alias("event_date"), "currency").agg(
        _count().alias("withdrawals"),
        F.sum(F.col("transaction_amount").cast("decimal(20,3)")).cast("decimal(20,3)").alias("amount"),
    )


def error_rate_by_manufacturer(landed: DataFrame) -> DataFrame:
    """Share of transactions with each error code per machine maker."""
    g = transactions(landed).groupBy("atm_manufacturer", "message_code").agg(_count().alias("n"))
    # One row per maker and code reaches this window, partitioned by maker.
    total = F.sum("n").over(Window.partitionBy("atm_manufacturer"))
    return (
        g.withColumn("transactions", total)
        .where(F.col("message_code").isNotNull())
        .select(
            "atm_manufacturer",
            "message_code",
            "transactions",
            F.col("n").alias("errors"),
            (F.col("n") / F.col("transactions")).alias("error_rate"),
        )
    )


def canonical_message(text) -> Column:
    """Trimmed message text; beyond 100 characters, cut at the first ';'."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when((F.length(t) > 100) & (F.instr(t, ";") > 0), F.substring_index(t, ";", 1)).otherwise(t)


def message_code_catalog(landed: DataFrame) -> DataFrame:
    """Error codes with the text forms seen for them (repeats counted)."""
    return landed.groupBy("message_code", F.lower(canonical_message("message_text")).alias("text_key")).agg(
        _count().alias("rows"),
        F.count_distinct("message_text").alias("raw_forms"),
        F.min("message_text").alias("example"),
    )


def top_error_atms(landed: DataFrame, k: int = 20, min_transactions: int = 100) -> DataFrame:
    """The k machines with the highest error rate among those with enough transactions."""
    t = transactions(landed).where(F.col("atm_id").isNotNull())
    g = (
        t.groupBy("atm_id")
        .agg(_count().alias("transactions"), F.count_if(F.col("message_code").isNotNull()).alias("errors"))
        .where(F.col("transactions") >= min_transactions)
        .withColumn("error_rate", F.col("errors") / F.col("transactions"))
    )
    order = [F.col("error_rate").desc(), F.col("atm_id").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "atm_id",
        "transactions",
        "errors",
        "error_rate",
    )


def machine_hours(landed: DataFrame, inactive_only: bool = False) -> DataFrame:
    """Distinct (atm_id, event_hour) of rows with a machine and a valid hour."""
    df = with_event_hour(landed).where(F.col("atm_id").isNotNull() & F.col("event_hour").isNotNull())
    if inactive_only:
        df = df.where(F.col("atm_status") == "Inactive")
    return df.select("atm_id", "event_hour").distinct()


def runs_of_hours(hours: DataFrame, key: str = "atm_id", ts: str = "event_hour") -> DataFrame:
    """Merge distinct hours per key into maximal runs of consecutive hours.

    Gaps and islands: an hour's index minus its rank within the key is
    constant along a run.  The window holds one row per distinct hour of a
    key, so its size is bounded by the calendar, not by transaction volume.
    """
    w = Window.partitionBy(key).orderBy(ts)
    return (
        hours.withColumn("__grp", hour_index(ts) - F.row_number().over(w))
        .groupBy(key, "__grp")
        .agg(F.min(ts).alias("start_hour"), F.max(ts).alias("end_hour"), _count().alias("hours"))
        .drop("__grp")
    )


def atm_status_intervals(landed: DataFrame) -> DataFrame:
    """Runs of consecutive hours in which a machine reported itself inactive."""
    return runs_of_hours(machine_hours(landed, inactive_only=True)).select(
        "atm_id", "start_hour", "end_hour", "hours"
    )


def atm_idle_gaps(landed: DataFrame) -> DataFrame:
    """Per machine, the longest stretch between consecutive active hours."""
    h = machine_hours(landed)
    w = Window.partitionBy("atm_id").orderBy("event_hour")
    prev = F.lag("event_hour").over(w)
    g = h.withColumn("__prev", prev).withColumn(
        "__gap", hour_index("event_hour") - hour_index(F.col("__prev"))
    )
    return (
        g.groupBy("atm_id")
        .agg(
            F.max("__gap").alias("longest_gap_hours"),
            F.min_by(
                "__prev", F.when(F.col("__gap").isNotNull(), F.struct(-F.col("__gap"), F.col("__prev")))
            ).alias("gap_start"),
            _count().alias("active_hours"),
        )
        .where(F.col("active_hours") >= 2)
        .select("atm_id", F.col("longest_gap_hours").cast("long"), "gap_start", "active_hours")
    )


def rolling_7day_demand(landed: DataFrame) -> DataFrame:
    """Per machine and day: transactions that day and over the seven days ending that day."""
    t = valid_hour_transactions(landed)
    d = t.groupBy("atm_id", F.to_date("event_hour").alias("event_date")).agg(_count().alias("day_count"))
    w = Window.partitionBy("atm_id").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    return d.withColumn("week_count", F.sum("day_count").over(w))


def demand_rank_in_city(landed: DataFrame) -> DataFrame:
    """Machines ranked within their weather city by transactions."""
    t = transactions(landed).where(F.col("atm_id").isNotNull() & F.col("weather_city_id").isNotNull())
    g = t.groupBy("weather_city_id", "atm_id").agg(_count().alias("transactions"))
    # A city can hold very many machines, so they are not ranked in one
    # window: the dense rank of a machine is the rank of its count among the
    # city's distinct counts, which are far fewer than its machines.
    levels = g.select("weather_city_id", "transactions").distinct()
    ranks = levels.withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy("weather_city_id").orderBy(F.col("transactions").desc())).cast("int"),
    )
    totals = g.groupBy("weather_city_id").agg(F.sum("transactions").alias("__total"))
    return (
        g.join(ranks, ["weather_city_id", "transactions"])
        .join(totals, "weather_city_id")
        .select(
            "weather_city_id",
            "atm_id",
            "transactions",
            "rank",
            (F.col("transactions") / F.col("__total")).alias("city_share"),
        )
    )


def month_over_month_change(landed: DataFrame) -> DataFrame:
    """Per normalised site name, monthly transactions and the change from the month before."""
    t = with_event_hour(transactions(landed)).where(F.col("event_hour").isNotNull())
    t = with_normal_form(t, "atm_location", "site").where(F.col("site").isNotNull())
    m = t.groupBy(
        "site", F.year("event_hour").alias("year"), F.month("event_hour").alias("month_number")
    ).agg(_count().alias("transactions"))
    idx = F.col("year") * 12 + F.col("month_number") - 1
    w = Window.partitionBy("site").orderBy(idx)
    prev_idx, prev_n = F.lag(idx).over(w), F.lag("transactions").over(w)
    out = m.withColumn(
        "previous", F.when(prev_idx == idx - 1, prev_n).otherwise(F.lit(0)).cast("long")
    ).withColumn(
        "change_pct",
        F.when(
            F.col("previous") != 0,
            F.lit(100.0) * (F.col("transactions") - F.col("previous")) / F.col("previous"),
        ),
    )
    return out.select(
        "site", F.col("year").cast("int"), F.col("month_number").cast("int"), "transactions", "previous", "change_pct"
    )


def currency_mix_by_location(landed: DataFrame) -> DataFrame:
    """Per site, the share of transactions in each (trimmed, upper-cased) currency."""
    t = transactions(landed)
    g = t.groupBy(*_site_renamed(t), F.upper(F.trim("currency")).alias("currency")).agg(
        _count().alias("transactions")
    )
    site = Window.partitionBy(*SITE_OUT)
    return g.withColumn("share", F.col("transactions") / F.sum("transactions").over(site))


def temperature_band_demand(landed: DataFrame) -> DataFrame:
    """Average transactions per machine-hour by 5-degree Celsius temperature band."""
    t = valid_hour_transactions(landed)
    mh = t.groupBy("atm_id", "event_hour").agg(_count().alias("n"), F.min("temp").alias("temp"))
    band = (F.floor((F.col("temp") - F.lit(273.15)) / F.lit(5)) * 5).cast("int")
    return (
        mh.where(F.col("temp").isNotNull())
        .groupBy(band.alias("band_celsius"))
        .agg(_count().alias("machine_hours"), F.sum("n").cast("long").alias("transactions"))
        .withColumn("per_hour", F.col("transactions") / F.col("machine_hours"))
    )


def rain_effect_on_demand(landed: DataFrame) -> DataFrame:
    """Per site, transactions per observed hour when it rains against when it is dry."""
    t = with_event_hour(transactions(landed)).where(F.col("event_hour").isNotNull())
    sh = t.groupBy(*_site_renamed(t), "event_hour").agg(
        _count().alias("n"),
        F.max(F.when(F.col("rain_3h") > 0, 1).otherwise(0)).alias("wet"),
        F.count("weather_id").alias("obs"),
    )
    cond = F.when(F.col("wet") == 1, "wet").when(F.col("obs") > 0, "dry")
    return (
        sh.withColumn("condition", cond)
        .where(F.col("condition").isNotNull())
        .groupBy(*SITE_OUT, "condition")
        .agg(_count().alias("hours"), F.sum("n").cast("long").alias("transactions"))
        .withColumn("per_hour", F.col("transactions") / F.col("hours"))
    )


def demand_cube(landed: DataFrame) -> DataFrame:
    """Transactions and amount with every subtotal over maker, weather city and weekday."""
    t = transactions(landed)
    return (
        t.cube("atm_manufacturer", "weather_city_name", "weekday")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            _count().alias("transactions"),
            F.sum("transaction_amount").alias("amount"),
        )
        .select("atm_manufacturer", "weather_city_name", "weekday", "grouping_level", "transactions", "amount")
    )


def hour_weekday_pivot(landed: DataFrame) -> DataFrame:
    """Transactions by hour of day (rows) and calendar weekday (columns), all 24 hours."""
    t = with_event_hour(transactions(landed)).where(F.col("event_hour").isNotNull())
    p = (
        t.withColumn("__wd", weekday_of("event_hour"))
        .groupBy(F.hour("event_hour").alias("hour"))
        .pivot("__wd", WEEKDAY_NAMES)
        .agg(_count())
    )
    spark = landed.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(p, "hour", "left")
    return out.select(
        "hour", *[F.coalesce(F.col(d), F.lit(0)).cast("long").alias(d) for d in WEEKDAY_NAMES]
    )


def withdrawal_values(landed: DataFrame) -> DataFrame:
    """Distinct withdrawal records with machine, currency and amount present."""
    paid = landed.where(
        F.col("atm_id").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("transaction_amount").isNotNull()
        & (F.col("service") == "Withdrawal")
    )
    return transactions(paid, "atm_id", "currency", "transaction_amount", event_hour().alias("event_hour"))


def _pdisc(p: float) -> Column:
    return F.expr(f"percentile_disc({p}) within group (order by transaction_amount)")


def amount_percentiles_by_atm(landed: DataFrame) -> DataFrame:
    """Exact (non-interpolated) median and upper percentiles per machine and currency."""
    v = withdrawal_values(landed)
    return v.groupBy("atm_id", "currency").agg(
        _count().alias("n"),
        _pdisc(0.5).alias("p50"),
        _pdisc(0.9).alias("p90"),
        _pdisc(0.99).alias("p99"),
    )


def amount_outliers(landed: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Withdrawals more than ``sigmas`` population deviations above their machine's mean."""
    v = withdrawal_values(landed)
    stats = v.groupBy("atm_id", "currency").agg(
        F.avg("transaction_amount").alias("__mean"), F.stddev_pop("transaction_amount").alias("__sd")
    )
    # One row per machine and currency: broadcast after a size check, so the
    # busiest machine's rows never meet in one join task.
    stats = stats.cache()  # the size check computes it; the join reuses it
    if fits_broadcast(stats):
        stats = F.broadcast(stats)
    j = v.join(stats, ["atm_id", "currency"], "inner")
    return j.where(
        (F.col("__sd") > 0) & (F.col("transaction_amount") > F.col("__mean") + F.lit(sigmas) * F.col("__sd"))
    ).select(
        "atm_id",
        "currency",
        "event_hour",
        "transaction_amount",
        ((F.col("transaction_amount") - F.col("__mean")) / F.col("__sd")).alias("z"),
    )


def atm_weather_station_distance(landed: DataFrame) -> DataFrame:
    """Distance from each site's coordinates to the weather station reported with it."""
    cols = ["atm_lat", "atm_lon", "weather_city_id", "weather_lat", "weather_lon"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    g = landed.where(cond).groupBy(*cols).agg(_count().alias("rows"))
    return g.select(
        *cols, haversine_km("atm_lat", "atm_lon", "weather_lat", "weather_lon").alias("distance_km"), "rows"
    )


def demand_anomaly_hours(landed: DataFrame, sigmas: float = 3.0, min_hours: int = 4) -> DataFrame:
    """Machine-hours far above the machine's usual level for that weekday and hour."""
    # One row per machine and hour, read for the usual levels and compared with them.
    h = hourly_atm_demand(landed).select("atm_id", "event_hour", "transactions").cache()
    h = h.withColumn("__wd", F.dayofweek("event_hour")).withColumn("__hod", F.hour("event_hour"))
    # The deviation comes from whole numbers, so that it does not depend on the order of the rows.
    n, total, squares = _count(), F.sum("transactions"), F.sum(F.col("transactions") * F.col("transactions"))
    base = h.groupBy("atm_id", "__wd", "__hod").agg(
        F.avg("transactions").alias("baseline_mean"), (F.sqrt(n * squares - total * total) / n).alias("__sd"), n.alias("__n")
    )
    base = base.cache()  # the size check computes it; the join reuses it
    if fits_broadcast(base):
        base = F.broadcast(base)
    j = h.join(base, ["atm_id", "__wd", "__hod"], "inner")
    return j.where(
        (F.col("__n") >= min_hours)
        & (F.col("__sd") > 0)
        & (F.col("transactions") > F.col("baseline_mean") + F.lit(sigmas) * F.col("__sd"))
    ).select(
        "atm_id",
        "event_hour",
        "transactions",
        "baseline_mean",
        ((F.col("transactions") - F.col("baseline_mean")) / F.col("__sd")).alias("z"),
    )



def machine_outage_hours(landed: DataFrame, usual_share: float = 0.9, min_slots: int = 4) -> DataFrame:
    """Hours a machine was silent although it is almost always active then.

    For each machine, every calendar hour from its first to its last active
    hour is generated; a weekday-and-hour slot is usual when the machine was
    active in at least ``usual_share`` of that slot's hours (over at least
    ``min_slots`` of them).  Silent hours in usual slots are listed with the
    slot's share.  The calendar per machine is bounded by its time span, not
    by its transaction volume.
    """
    active = machine_hours(landed).withColumn("__a", F.lit(1))
    span = active.groupBy("atm_id").agg(F.min("event_hour").alias("__lo"), F.max("event_hour").alias("__hi"))
    cal = span.select(
        "atm_id", F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 HOUR"))).alias("event_hour")
    )
    cal = cal.join(active, ["atm_id", "event_hour"], "left").withColumn(
        "__slot", F.struct(F.dayofweek("event_hour").alias("wd"), F.hour("event_hour").alias("hod"))
    )
    slots = cal.groupBy("atm_id", "__slot").agg(
        F.count(F.lit(1)).alias("__n"), F.count("__a").alias("__on")
    ).withColumn("usual_share", F.col("__on") / F.col("__n"))
    usual = slots.where((F.col("__n") >= min_slots) & (F.col("usual_share") >= usual_share))
    return (
        cal.where(F.col("__a").isNull())
        .join(usual, ["atm_id", "__slot"], "inner")
        .select("atm_id", "event_hour", "usual_share")
    )
