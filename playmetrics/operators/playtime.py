"""Play time and sessions from registrations, logins and logouts.

For a player and game day, take the day's events of type 1, 2 and 3 ordered
by ``(ts, log_file, line_no)``.  Each registration or login opens a span that
lasts until the next event of the list, or until midnight when it is the
last.  A logout that comes first closes a span opened at the day's start.
Other logouts add nothing.  So a day's play time never leaves [0, 24 h],
whether or not logins and logouts alternate.

Distribution.  A plain window over (day, player) would put all of a very
busy account's events for a day into one task.  Instead the day is cut into
buckets of ``bucket_seconds``:

1. a window over (day, player, bucket) finds each event's successor inside
   its bucket and sums those spans;
2. each bucket is summarised by its first and last event, and a second
   window over (day, player), holding at most one row per bucket, links the
   last event of a bucket to the first event of the next non-empty bucket.

Both steps are exact; the first is spread over many tasks for a hot player
and the second handles at most ``86400 / bucket_seconds`` rows per group.

The legacy report's figure (``*_compat``) is a signed sum instead: logout
times minus registration and login times, corrected by the day's bounds when
the first event in file order is a logout or the last is not.  Unpaired
events leave epoch-sized remainders in it; it is kept for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.config import PLAYTIME_BUCKET_SECONDS
from playmetrics.functions.events import ACTIVE_TYPES, LOGOUT, SESSION_TYPES
from playmetrics.functions.ratios import round_ratio
from playmetrics.functions.timecols import day_end_ms, day_start_ms
from playmetrics.operators.activity import daily_activity, player_days
from playmetrics.operators.filters import filter_play_hours

MIDNIGHT = "midnight"


def _session_events(events: DataFrame, bucket_seconds: int) -> DataFrame:
    t_ms = F.unix_millis("ts")
    return events.where(F.col("event_type").isin(*SESSION_TYPES)).select(
        "day",
        "player",
        "event_type",
        "log_file",
        "line_no",
        t_ms.alias("t_ms"),
        F.floor((t_ms - day_start_ms(F.col("day"))) / F.lit(bucket_seconds * 1000)).alias("bucket"),
    )


def _order_key() -> list:
    return [F.col("t_ms"), F.col("log_file"), F.col("line_no")]


def _within_bucket(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """Events with the time of their successor in the same bucket (or null)."""
    w = Window.partitionBy("day", "player", "bucket").orderBy(*_order_key())
    return _session_events(events, bucket_seconds).withColumn("next_ms", F.lead("t_ms").over(w))


def _bucket_links(within: DataFrame) -> DataFrame:
    """One row per bucket, with the start of the next non-empty bucket.

    Columns: day, player, bucket, first_ms, first_type, last_ms, last_type,
    inner_ms (spans that end inside the bucket), next_first_ms, is_first.
    """
    order = F.struct(*_order_key())
    opens = F.col("event_type").isin(*ACTIVE_TYPES)
    buckets = within.groupBy("day", "player", "bucket").agg(
        F.min("t_ms").alias("first_ms"),
        F.min_by("event_type", order).alias("first_type"),
        F.max("t_ms").alias("last_ms"),
        F.max_by("event_type", order).alias("last_type"),
        F.sum(F.when(opens & F.col("next_ms").isNotNull(), F.col("next_ms") - F.col("t_ms")).otherwise(0)).alias(
            "inner_ms"
        ),
    )
    w = Window.partitionBy("day", "player").orderBy("bucket")
    return buckets.withColumn("next_first_ms", F.lead("first_ms").over(w)).withColumn(
        "is_first", F.lag("bucket").over(w).isNull()
    )


def _link_ms():
    """Span from a bucket's last event to the next bucket (or midnight)."""
    end = F.coalesce(F.col("next_first_ms"), day_end_ms(F.col("day")))
    return F.when(F.col("last_type").isin(*ACTIVE_TYPES), end - F.col("last_ms")).otherwise(0)


def _lead_ms():
    """Span from the day's start to a leading logout."""
    return F.when(
        F.col("is_first") & (F.col("first_type") == LOGOUT), F.col("first_ms") - day_start_ms(F.col("day"))
    ).otherwise(0)


def player_play_time(events: DataFrame, bucket_seconds: int = PLAYTIME_BUCKET_SECONDS) -> DataFrame:
    """``day, player, play_ms`` for every player-day with a type 1, 2 or 3 event."""
    links = _bucket_links(_within_bucket(events, bucket_seconds))
    return links.groupBy("day", "player").agg(
        F.sum(F.col("inner_ms") + _link_ms() + _lead_ms()).cast("long").alias("play_ms")
    )


def player_sessions(events: DataFrame, bucket_seconds: int = PLAYTIME_BUCKET_SECONDS) -> DataFrame:
    """One row per counted span: ``day, player, start_ts, end_ts, start_kind, duration_ms``.

    ``start_kind`` is the opening event code, or ``midnight`` for the span
    that a leading logout closes.  Durations of a player-day sum to its
    play time.
    """
    within = _within_bucket(events, bucket_seconds)
    inner = within.where(F.col("event_type").isin(*ACTIVE_TYPES) & F.col("next_ms").isNotNull()).select(
        "day", "player", F.col("t_ms").alias("start_ms"), F.col("next_ms").alias("end_ms"),
        F.col("event_type").alias("start_kind"),
    )
    links = _bucket_links(within)
    # Each bucket yields at most two spans: from its last event onward, and
    # from midnight to a leading logout.  Both come out of one pass.
    candidates = F.array(
        F.struct(
            F.col("last_type").isin(*ACTIVE_TYPES).alias("keep"),
            F.col("last_ms").alias("start_ms"),
            F.coalesce(F.col("next_first_ms"), day_end_ms(F.col("day"))).alias("end_ms"),
            F.col("last_type").alias("start_kind"),
        ),
        F.struct(
            (F.col("is_first") & (F.col("first_type") == LOGOUT)).alias("keep"),
            day_start_ms(F.col("day")).alias("start_ms"),
            F.col("first_ms").alias("end_ms"),
            F.lit(MIDNIGHT).alias("start_kind"),
        ),
    )
    crossing = (
        links.select("day", "player", F.explode(candidates).alias("s"))
        .where(F.col("s.keep"))
        .select("day", "player", "s.start_ms", "s.end_ms", "s.start_kind")
    )
    spans = inner.unionByName(crossing)
    return spans.select(
        "day",
        "player",
        F.timestamp_millis("start_ms").alias("start_ts"),
        F.timestamp_millis("end_ms").alias("end_ts"),
        "start_kind",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
    )


def player_play_time_compat(events: DataFrame) -> DataFrame:
    """The legacy report's signed play-time sum per player-day.

    Logout times minus registration and login times (epoch ms); minus the
    day's start when the first event in file order is a logout, plus the next
    midnight when the last one is not.  A plain aggregate, combined map-side.
    """
    t_ms = F.unix_millis("ts")
    order = F.struct("log_file", "line_no")
    signed = F.when(F.col("event_type") == LOGOUT, t_ms).otherwise(-t_ms)
    sums = (
        events.where(F.col("event_type").isin(*SESSION_TYPES))
        .groupBy("day", "player")
        .agg(
            F.sum(signed).alias("signed_ms"),
            F.min_by("event_type", order).alias("first_type"),
            F.max_by("event_type", order).alias("last_type"),
        )
    )
    play = (
        F.col("signed_ms")
        - F.when(F.col("first_type") == LOGOUT, day_start_ms(F.col("day"))).otherwise(0)
        + F.when(F.col("last_type") != LOGOUT, day_end_ms(F.col("day"))).otherwise(0)
    )
    return sums.select("day", "player", play.cast("long").alias("play_ms"))


def average_play_hours_from(events: DataFrame, play: DataFrame, max_hours: int = 24) -> DataFrame:
    """``day, total_hours, dau, avg_hours`` for every day with an event.

    Player-days above ``max_hours`` are left out (there is no lower bound).
    The average divides by the day's active players, rounded half away from
    zero to two decimals, and is null when nobody was active.
    """
    kept = filter_play_hours(play, max_hours)
    totals = kept.groupBy("day").agg(F.sum("play_ms").alias("total_ms"))
    activity = daily_activity(player_days(events)).select("day", "dau")
    joined = activity.join(totals, "day", "left").withColumn("total_ms", F.coalesce("total_ms", F.lit(0)))
    return joined.select(
        "day",
        (F.col("total_ms") / F.lit(3_600_000.0)).alias("total_hours"),
        "dau",
        round_ratio(F.col("total_ms"), F.col("dau") * F.lit(3_600_000)).alias("avg_hours"),
    )


def average_play_hours(events: DataFrame, max_hours: int = 24) -> DataFrame:
    """Average daily play hours per active player."""
    return average_play_hours_from(events, player_play_time(events), max_hours)


def average_play_hours_compat(events: DataFrame, max_hours: int = 24) -> DataFrame:
    """The legacy report's average, from the signed sums (negative values stay in)."""
    return average_play_hours_from(events, player_play_time_compat(events), max_hours)


def peak_online_players(events: DataFrame, bucket_seconds: int = PLAYTIME_BUCKET_SECONDS) -> DataFrame:
    """Most players online at once per day, and the earliest instant it happens.

    A player's spans within a day never overlap, so online players equal
    open spans.  Span starts and ends become +1/-1 changes that are first
    summed per (day, instant) -- at most one row per second of the day --
    before a running sum per day finds the peak.
    """
    spans = player_sessions(events, bucket_seconds).where(F.col("duration_ms") > 0)
    changes = spans.select("day", F.col("start_ts").alias("at"), F.lit(1).alias("delta")).unionByName(
        spans.select("day", F.col("end_ts").alias("at"), F.lit(-1).alias("delta"))
    )
    per_instant = changes.groupBy("day", "at").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    online = per_instant.withColumn("online", F.sum("delta").over(w))
    return online.groupBy("day").agg(
        F.max("online").cast("long").alias("peak"),
        F.min_by("at", F.struct(-F.col("online"), F.col("at"))).alias("peak_at"),
    )


def approx_play_time_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of play time per day.

    ``percentile_approx`` keeps a bounded sketch per day, so the rank error is
    at most about ``1 / accuracy`` of the day's rows.
    """
    play = player_play_time(events)
    q = F.percentile_approx("play_ms", [0.5, 0.9], accuracy)
    return play.groupBy("day").agg(F.count(F.lit(1)).alias("players"), q.alias("q")).select(
        "day",
        "players",
        F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p90_ms"),
    )



# Session length bands: label and lower bound in minutes, shortest first.
SESSION_BANDS = [
    ("<1m", 0),
    ("1-10m", 1),
    ("10-30m", 10),
    ("30-60m", 30),
    ("1-2h", 60),
    ("2-4h", 120),
    (">=4h", 240),
]


def session_length_distribution(events: DataFrame, bucket_seconds: int = PLAYTIME_BUCKET_SECONDS) -> DataFrame:
    """Sessions per day and length band, with their total minutes.

    Long unbroken sessions stand out as idle bots.  Only spans with a
    positive duration count; each band holds durations from its lower bound
    up to the next band's.
    """
    spans = player_sessions(events, bucket_seconds).where(F.col("duration_ms") > 0)
    band = F.lit(SESSION_BANDS[0][0])
    for label, low in SESSION_BANDS[1:]:
        band = F.when(F.col("duration_ms") >= F.lit(low * 60_000), F.lit(label)).otherwise(band)
    return spans.groupBy("day", band.alias("band")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("player").alias("players"),
        (F.sum("duration_ms") / F.lit(60_000.0)).alias("minutes"),
    )
