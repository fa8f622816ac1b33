"""Calendar helpers: date spines, ``yyyyMMdd`` keys, calendar attributes and holidays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Brazil's fixed-date national holidays as (month, day): New Year, Tiradentes, Labour Day,
# Independence Day, Our Lady of Aparecida, All Souls' Day, Republic Day, Christmas.
BRAZIL_FIXED_HOLIDAYS = [(1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)]


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"),
                             F.expr("interval 1 day"))).alias(name))


def date_key(col: Column | str) -> Column:
    """A timestamp or date formatted as the ``yyyyMMdd`` text key of the calendar."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd")


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus) as a date."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = F.pmod(h + l_ - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def brazil_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Default holiday table (``holiday_date``): fixed national holidays plus Good Friday."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    fixed = years.crossJoin(spark.createDataFrame(BRAZIL_FIXED_HOLIDAYS, "month int, day int")).select(
        F.make_date("year", "month", "day").alias("holiday_date"))
    good_friday = years.select(F.date_sub(easter_sunday(F.col("year")), 2).alias("holiday_date"))
    return fixed.unionByName(good_friday).distinct()


def calendar_attributes(df: DataFrame, col: str = "full_date") -> DataFrame:
    """Adds the calendar columns of the date dimension (Monday = 1, full English names)."""
    d = F.col(col)
    return df.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        (F.weekday(d) + 1).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("fiscal_year"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).alias("is_weekend"),
        *[F.col(c) for c in df.columns if c != col],
    )


def flag_holidays(df: DataFrame, holidays: DataFrame, col: str = "full_date",
                  holiday_col: str = "holiday_date") -> DataFrame:
    """Adds ``is_holiday`` (1/0) by a join to a holiday table (small, broadcast)."""
    h = holidays.select(F.col(holiday_col).alias("_hd")).distinct().withColumn("_hit", F.lit(1))
    joined = df.join(F.broadcast(h), F.col(col) == F.col("_hd"), "left")
    return joined.withColumn("is_holiday", F.coalesce(F.col("_hit"), F.lit(0))).drop("_hd", "_hit")


def in_last_days(col: Column | str, days: int, as_of: str | dt.date) -> Column:
    """True when the date is later than ``as_of`` minus ``days`` (no upper bound)."""
    c = F.col(col) if isinstance(col, str) else col
    return c > F.date_sub(F.lit(str(as_of)).cast("date"), days)
