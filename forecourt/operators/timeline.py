"""What follows from the order of events at a site: outdated prices, open tickets and shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import trimmed_upper
from forecourt.operators.lines import ITEM_ARRAY
from forecourt.operators.quality import ISO_WITH_ZONE, content_fingerprint
from forecourt.schema import FUEL_LINE_TYPE, SALE_TYPES

DAY_SECONDS = 86_400
#: The name that pay-at-pump tickets have in place of a cashier's.
OUTDOOR = "OUTDOOR"


def instant(date: Column | str = "trans.trHeader.date") -> Column:
    """The header date as an instant if it has an offset or Z, else NULL."""
    date = F.col(date) if isinstance(date, str) else date
    return F.when(date.rlike(ISO_WITH_ZONE), F.try_to_timestamp(date))


def _first_copies(rows: DataFrame) -> DataFrame:
    """Drops rows of re-sent copies: of equal content (``copy``) at a site the smallest ``_id`` stays."""
    first = rows.groupBy("site_id", "copy").agg(F.min("_id").alias("_id"))
    return rows.join(first.select("_id"), "_id", "left_semi").drop("copy")


def with_previous(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds ``previous``, the latest ``at`` and its ``value`` among earlier rows with the same keys.

    There is one row for each combination of ``keys`` and ``at``. Keys are split by day,
    so that a busy site doesn't end up in one task. The first row of a day gets its
    predecessor from a list of each day's last rows.
    """
    own = F.struct("at", value)
    days = rows.withColumn("day", F.floor(F.unix_seconds("at") / DAY_SECONDS))
    inside = Window.partitionBy(*keys, "day").orderBy("at")
    across = Window.partitionBy(*keys).orderBy("day")
    last = days.groupBy(*keys, "day").agg(F.max(own).alias("last")).withColumn("before", F.lag("last").over(across)).drop("last")
    found = days.withColumn("previous", F.lag(own).over(inside)).join(last, [*keys, "day"])
    return found.withColumn("previous", F.coalesce("previous", "before")).drop("day", "before")


def stale_fuel_prices(txns: DataFrame) -> DataFrame:
    """Each fuel sale with its price and the one that the site charged last before it.

    A price is ``stale`` if it differs from the last one but was charged at an earlier
    moment within 24 hours: a pump that missed the change. Re-sent copies count once.
    """
    lines = F.arrays_zip(*[F.col(f"{ITEM_ARRAY}.{path}").alias(name) for name, path in [("kind", "type"), ("product", "trlFuel.fuelProd.value"), ("volume", "trlFuel.fuelVolume"), ("amount", "trlLineTot")]])
    sales = txns.where(F.col("trans.type").isin(*SALE_TYPES)).select("_id", "site_id", instant().alias("at"), content_fingerprint().alias("copy"), lines.alias("lines"))
    fuel = F.exists("lines", lambda x: x.kind == FUEL_LINE_TYPE)
    sales = _first_copies(sales.where(F.col("at").isNotNull() & fuel))
    each = sales.select("_id", "site_id", "at", F.posexplode("lines").alias("place", "l")).select("_id", "site_id", "at", (F.col("place") + 1).alias("line"), "l.*")
    each = each.where((F.col("kind") == FUEL_LINE_TYPE) & F.col("product").isNotNull() & (F.col("amount") > 0) & (F.col("volume") > 0))
    each = each.withColumn("price", F.round(F.col("amount") / F.col("volume"), 2).cast("decimal(18,2)"))

    keys = ["site_id", "product"]
    moments = with_previous(each.groupBy(*keys, "at").agg(F.max("price").alias("highest")), keys, "highest")
    same = each.select(*keys, "price", "at").distinct().withColumn("known", F.lit(True))
    same = with_previous(same, [*keys, "price"], "known").select(*keys, "price", "at", F.col("previous.at").alias("same_at"))
    out = each.join(moments, [*keys, "at"]).join(same, [*keys, "price", "at"])
    recent = F.unix_micros("at") - F.unix_micros("same_at") <= DAY_SECONDS * 1_000_000
    return out.select(
        "_id",
        "line",
        "site_id",
        F.col("product").alias("FuelProductDesc"),
        F.col("at").alias("sold_at"),
        "price",
        F.col("previous.at").alias("last_sold_at"),
        F.col("previous.highest").alias("last_price"),
        F.coalesce((F.col("price") != F.col("previous.highest")) & recent, F.lit(False)).alias("stale"),
    )


def tickets_open_at_once(txns: DataFrame, sites: DataFrame) -> DataFrame:
    """The largest number of tickets that were open at one moment of each site's local days, and the first such moment.

    A ticket is open from its header date for its duration, and closed at the end. It
    counts on every day that it touches. Re-sent copies count once.
    """
    duration = F.col("trans.trHeader.duration")
    known = txns.where(duration > 0).select("_id", "site_id", F.unix_micros(instant()).alias("start"), duration.alias("seconds"), content_fingerprint().alias("copy"))
    tickets = _first_copies(known.where(F.col("start").isNotNull()))

    hours, minutes = (F.regexp_extract("utc_offset", r"^[+-]?(\d+):(\d+)$", k).cast("bigint") for k in (1, 2))
    shift = F.when(F.col("utc_offset").startswith("-"), -1).otherwise(1) * (hours * 3600 + minutes * 60) * 1_000_000
    local = tickets.join(sites.select("site_id", shift.alias("shift")), "site_id")
    local = local.select("site_id", "shift", (F.col("start") + F.col("shift")).alias("start"), (F.col("start") + F.col("shift") + F.col("seconds") * 1_000_000).alias("end"))
    day = DAY_SECONDS * 1_000_000
    days = F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))
    each = local.select("*", F.explode(days).alias("day"))
    opens = F.struct(F.greatest("start", F.col("day") * day).alias("at"), F.lit(1).alias("change"))
    closes = F.when(F.col("end") < (F.col("day") + 1) * day, F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    events = each.select("site_id", "shift", "day", F.inline(F.array_compact(F.array(opens, closes))))
    # Tickets that end when others start cancel out before anything is counted.
    events = events.groupBy("site_id", "shift", "day", "at").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("site_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = events.withColumn("open", F.sum("change").over(running))
    best = counts.groupBy("site_id", "day", "shift").agg(F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("best"))
    return best.select(
        "site_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("best.open").alias("peak"),
        F.timestamp_micros(-F.col("best.earliest") - F.col("shift")).alias("peak_at"),
    )


def cashier_tickets(txns: DataFrame) -> DataFrame:
    """Time and cashier of each ticket that a cashier made: ``site_id, cashier, at``."""
    cashier = trimmed_upper(F.col("trans.trHeader.cashier.value"))
    tickets = txns.select("site_id", cashier.alias("cashier"), instant().alias("at"))
    return tickets.where(F.col("at").isNotNull() & (F.col("cashier") != "") & (F.col("cashier") != OUTDOOR))


def cashier_shifts(txns: DataFrame, gap: str = "2 hours") -> DataFrame:
    """When each cashier's shifts began and ended, judged by their tickets.

    A shift goes on as long as each ticket follows the one before by at most ``gap``. It
    works on a stream as well; its state then keeps all shifts, so that late documents can
    still extend or join them.
    """
    tickets = cashier_tickets(txns)
    shifts = tickets.groupBy("site_id", "cashier", F.session_window("at", gap).alias("shift")).agg(
        F.min("at").alias("shift_start"), F.max("at").alias("shift_end"), F.count("*").alias("tickets")
    )
    return shifts.select("site_id", "cashier", "shift_start", "shift_end", "tickets")


_KEPT = f"""
kept AS (SELECT _id, site_id, trans, CAST(trans.trHeader.date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, trans ORDER BY _id) AS copy FROM txn_docs)
  WHERE copy = 1 AND regexp_matches(trans.trHeader.date, '{ISO_WITH_ZONE}'))
"""

STALE_FUEL_PRICES_SQL = f"""
WITH {_KEPT},
each AS (SELECT _id, site_id, ts, unnest(range(1, len(trans.trLines.trLine) + 1)) AS line, unnest(trans.trLines.trLine) AS l
  FROM kept WHERE trans.type IN ('sale', 'network sale')),
priced AS (SELECT _id, line, site_id, l.trlFuel.fuelProd.value AS product, ts,
    -- Half up, in whole thousandths, so that no double rounds it first.
    CAST((CAST(l.trlLineTot * 100 AS HUGEINT) * 2000 + CAST(l.trlFuel.fuelVolume * 1000 AS HUGEINT))
      // (2 * CAST(l.trlFuel.fuelVolume * 1000 AS HUGEINT)) AS DECIMAL(18, 2)) / 100 AS price
  FROM each WHERE l.type = 'postFuel' AND l.trlFuel.fuelProd.value IS NOT NULL AND l.trlLineTot > 0 AND l.trlFuel.fuelVolume > 0),
moments AS (SELECT site_id, product, ts, max(price) AS highest FROM priced GROUP BY ALL),
lasts AS (SELECT *, lag(ts) OVER w AS last_at, lag(highest) OVER w AS last_price FROM moments WINDOW w AS (PARTITION BY site_id, product ORDER BY ts))
SELECT p._id, p.line, p.site_id, p.product AS FuelProductDesc, p.ts AS sold_at, p.price,
  m.last_at AS last_sold_at, m.last_price,
  coalesce(p.price <> m.last_price AND EXISTS (SELECT 1 FROM priced q WHERE q.site_id = p.site_id AND q.product = p.product
    AND q.price = p.price AND q.ts < p.ts AND q.ts >= p.ts - INTERVAL 24 HOUR), FALSE) AS stale
FROM priced p JOIN lasts m ON p.site_id = m.site_id AND p.product = m.product AND p.ts = m.ts
"""

TICKETS_OPEN_AT_ONCE_SQL = f"""
WITH {_KEPT},
tickets AS (SELECT k.site_id, ts + to_minutes(shift) AS s, s + to_seconds(trans.trHeader.duration) AS e, shift
  FROM kept k JOIN (SELECT site_id, CAST(utc_offset[1] || '1' AS INT) * (CAST(utc_offset[2:3] AS INT) * 60 + CAST(utc_offset[5:6] AS INT)) AS shift FROM sites) USING (site_id)
  WHERE trans.trHeader.duration > 0),
each AS (SELECT *, unnest(range(date_trunc('day', s)::TIMESTAMP, e, INTERVAL 1 DAY)) AS day FROM tickets),
starts AS (SELECT DISTINCT site_id, day, shift, greatest(s, day) AS ts FROM each),
counts AS (SELECT a.site_id, a.day, a.shift, a.ts, count(*) AS open FROM starts a JOIN each b ON a.site_id = b.site_id AND a.day = b.day AND b.s <= a.ts AND b.e > a.ts GROUP BY ALL)
SELECT site_id, CAST(day AS DATE) AS day, max(open) AS peak, arg_max(ts, (open, -epoch_us(ts))) - to_minutes(any_value(shift)) AS peak_at FROM counts GROUP BY site_id, day
"""

CASHIER_SHIFTS_SQL = f"""
WITH tickets AS (SELECT site_id, upper(trim(trans.trHeader.cashier.value, ' \t\n\r')) AS cashier, TRY_CAST(trans.trHeader.date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
  FROM txn_docs WHERE regexp_matches(trans.trHeader.date, '{ISO_WITH_ZONE}')),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 2 HOUR, TRUE) AS first FROM tickets
  WHERE cashier NOT IN ('', 'OUTDOOR') WINDOW w AS (PARTITION BY site_id, cashier ORDER BY ts)),
numbered AS (SELECT *, sum(first::INT) OVER (PARTITION BY site_id, cashier ORDER BY ts ROWS UNBOUNDED PRECEDING) AS shift FROM marked)
SELECT site_id, cashier, min(ts) AS shift_start, max(ts) AS shift_end, count(*) AS tickets FROM numbered GROUP BY site_id, cashier, shift
"""
