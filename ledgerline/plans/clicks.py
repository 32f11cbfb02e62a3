"""Clickstream: ingest, quarantine, abandoned carts and activity analytics.

Raw lines come in two layouts, chosen per row by the field count: the wide
9-field layout (``event_time,event_type,product_id,category_id,
category_code,brand,price,user_id,user_session``) and the narrow 7- or
8-field layout (``event_id,event_time,user_id,event_type,product_id,
category,price``).  A valid event has an accepted event time and a price
that is empty (0.0) or a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import double_or_null, exact_sum, finite, merged_sum, rounded_total
from ledgerline.functions.times import parse_event_time
from ledgerline.operators import aggregates as agg
from ledgerline.operators.joins import join_lookup, size_checked_broadcast
from ledgerline.operators.reports import first_n
from ledgerline.operators.windows import merge_sessions, sliding_window_aggregate, with_window_labels
from ledgerline.plans.common import materialize
from ledgerline.session import scratch_root, use_utc
from ledgerline.sources.lines import read_fact_lines
from ledgerline.sources.records import field, n_fields, split_records

HEADER_PREFIXES = ("event_time", "event_id")
# Field positions of each output column in the wide and the narrow layout.
WIDE = {"event_time": 0, "event_type": 1, "product_id": 2, "category": 4, "price": 6, "user_id": 7}
NARROW = {"event_time": 1, "event_type": 3, "product_id": 4, "category": 5, "price": 6, "user_id": 2}
WIDE_MIN, NARROW_MIN = 9, 7

TEXT_FIELDS = ("user_id", "event_type", "product_id", "category")
EVENT_COLUMNS = ["file", "line_no", "event_time", "event_ts", "user_id", "event_type", "product_id", "category", "price"]
# What most jobs need: who did what and when, and what carts hold.
ACTIVITY_COLUMNS = ["event_ts", "user_id", "event_type"]
CART_COLUMNS = [*ACTIVITY_COLUMNS, "product_id", "price"]
WINDOW = "30 minutes"


def parse_click_lines(lines: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Every data line with its parsed fields and ``reject_reason``.

    Of the text fields only those named are decoded.

    ``reject_reason`` is NULL for a valid event, else ``short``,
    ``bad_time`` or ``bad_price`` (the first that applies).

    Parsing runs in two steps behind generator barriers: each field is
    decoded once, then the time and price are parsed from the decoded text.
    """
    records = split_records(lines, HEADER_PREFIXES)
    n = n_fields()

    def pick(name: str) -> Column:
        text = field(F.when(n >= WIDE_MIN, F.lit(WIDE[name])).otherwise(F.lit(NARROW[name])))
        return F.lower(text) if name == "event_type" else text

    texts = materialize(
        records,
        list(lines.columns),
        [
            n.alias("n_fields"),
            pick("event_time").alias("event_time"),
            pick("price").alias("_price_text"),
            *[pick(name).alias(name) for name in text_fields],
        ],
    )
    price_text = F.col("_price_text")
    typed = materialize(
        texts,
        texts.columns,
        [parse_event_time(F.col("event_time")).alias("event_ts"), double_or_null(price_text).alias("_price")],
    )
    price = F.when(F.col("_price_text") == "", F.lit(0.0)).otherwise(finite(F.col("_price")))
    parsed = typed.select(
        *lines.columns, "n_fields", "event_time", "event_ts", *text_fields, price.alias("price")
    )
    reason = (
        F.when(F.col("n_fields") < NARROW_MIN, F.lit("short"))
        .when(F.col("event_ts").isNull(), F.lit("bad_time"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
    )
    return parsed.withColumn("reject_reason", reason)


def valid_events(lines: DataFrame, columns: Sequence[str] = tuple(EVENT_COLUMNS)) -> DataFrame:
    """The given columns of valid events, with ``landed_at`` kept when the input has it."""
    extra = ["landed_at"] if "landed_at" in lines.columns else []
    parsed = parse_click_lines(lines, [c for c in columns if c in TEXT_FIELDS])
    return parsed.filter(F.col("reject_reason").isNull()).select(*columns, *extra)


def click_events(spark: SparkSession, tables_dir: str, columns: Sequence[str] = tuple(EVENT_COLUMNS)) -> DataFrame:
    use_utc(spark)
    return valid_events(read_fact_lines(spark, tables_dir, "click_lines"), columns)


# ---------------------------------------------------------------- ingest

def ingest_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clickstream events with UTC event times, one row per valid line."""
    return click_events(spark, tables_dir).select(*EVENT_COLUMNS)


def rejected_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the data lines the clickstream ingest drops, with the reason."""
    use_utc(spark)
    parsed = parse_click_lines(read_fact_lines(spark, tables_dir, "click_lines"), ())
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "file", "line_no", "line", F.col("reject_reason").alias("reason")
    )


def duplicate_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines delivered more than once, with their count and first position.

    Lines are first grouped by a 64-bit hash of their trimmed text, which
    shuffles only hashes and counts; only lines whose hash repeats are then
    grouped by their exact text, so hash collisions cannot merge lines.
    """
    from ledgerline.operators.dedupe import repeated_lines

    lines = read_fact_lines(spark, tables_dir, "click_lines")
    return repeated_lines(lines, HEADER_PREFIXES)


# ---------------------------------------------------------------- abandoned carts

def detect_abandoned_carts(events: DataFrame, window: str = WINDOW, with_sequence: bool = True) -> DataFrame:
    """User windows holding a cart event and no purchase.

    One ``groupBy(user, window)`` computes all statistics; everything but the
    product set and the event sequence aggregates partially before the shuffle.
    """
    grouped = events.groupBy("user_id", F.window("event_ts", window).alias("window")).agg(
        *agg.cart_aggregates(with_sequence=with_sequence)
    )
    minutes = int(_window_seconds(window) // 60)
    out = with_window_labels(agg.abandoned(grouped)).select(
        "user_id",
        "window_start",
        "window_end",
        F.lit(minutes).cast("int").alias("window_duration_minutes"),
        "cart_items_count",
        rounded_total(F.col("_cart_value"), 2).alias("total_abandoned_value"),
        "abandoned_products",
        *(["session_events_sequence"] if with_sequence else []),
    )
    return out


def _window_seconds(window: str) -> int:
    amount, unit = window.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(amount) * scale[unit.rstrip("s")]


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User 30-minute windows with a cart event and no purchase."""
    return detect_abandoned_carts(click_events(spark, tables_dir, CART_COLUMNS))


def converted_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User 30-minute windows with both a cart event and a purchase."""
    events = click_events(spark, tables_dir, [*ACTIVITY_COLUMNS, "price"])
    grouped = events.groupBy("user_id", F.window("event_ts", WINDOW).alias("w")).agg(
        *agg.cart_aggregates(with_products=False, with_sequence=False)
    )
    return grouped.filter((F.col("cart_items_count") > 0) & (F.col("_purchases") > 0)).select(
        "user_id",
        F.col("w.start").alias("window_start"),
        "cart_items_count",
        rounded_total(F.col("_cart_value"), 2).alias("cart_value"),
        F.col("_purchases").alias("purchases"),
        rounded_total(F.col("_purchase_value"), 2).alias("purchase_value"),
    )


def abandoned_cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of abandoned user-windows and their total value."""
    carts = detect_abandoned_carts(click_events(spark, tables_dir, CART_COLUMNS), with_sequence=False)
    return agg.grand_totals(carts, "total_abandoned_value", "abandoned_windows", "total_value")


def first_abandoned_carts(spark: SparkSession, tables_dir: str, count: int = 6) -> DataFrame:
    """The first abandoned carts by window start, highest value first within a window."""
    carts = abandoned_carts(spark, tables_dir)
    return first_n(carts, [F.col("window_start"), F.col("total_abandoned_value").desc(), F.col("user_id")], count)


def abandoned_breakdown(events: DataFrame, by: str) -> DataFrame:
    """Cart events of abandoned user-windows, counted and valued per ``by`` value.

    Cart and purchase events are aggregated per ``(user, window, by)`` on the
    map side first; whether the whole user-window holds a purchase is then a
    window sum over those few aggregated rows, so a busy user-window is never
    gathered in one task.
    """
    et = F.col("event_type")
    cart = agg.is_cart(et)
    relevant = events.filter(cart | agg.is_purchase(et))
    per = relevant.groupBy("user_id", F.window("event_ts", WINDOW).alias("window"), by).agg(
        F.count_if(cart).alias("cart_events"),
        exact_sum(F.when(cart, F.col("price"))).alias("_value"),
        F.count_if(agg.is_purchase(et)).alias("_purchases"),
    )
    per = per.withColumn("_window_purchases", F.sum("_purchases").over(Window.partitionBy("user_id", "window")))
    return per.filter((F.col("_window_purchases") == 0) & (F.col("cart_events") > 0))


def abandoned_cart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product of each abandoned cart, with its cart events and value."""
    per_product = abandoned_breakdown(click_events(spark, tables_dir, CART_COLUMNS), "product_id")
    return with_window_labels(per_product).select(
        "user_id", "window_start", "product_id", "cart_events", rounded_total(F.col("_value"), 2).alias("value")
    )


def recovered_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each abandoned cart, and whether and when its user bought any of its products afterwards.

    Windows are aligned, so a purchase follows a cart exactly when it falls in a
    later window.  Events are reduced to one row per user, window and product, and
    the next purchase is a running minimum over these rows, without a join.
    """
    et = F.col("event_type")
    cart, purchase = agg.is_cart(et), agg.is_purchase(et)
    events = click_events(spark, tables_dir, CART_COLUMNS).where(cart | purchase)
    per = events.groupBy("user_id", F.window("event_ts", WINDOW).alias("window"), "product_id").agg(
        F.count_if(cart).alias("_carts"),
        exact_sum(F.when(cart, F.col("price"))).alias("_value"),
        F.min(F.when(purchase, F.col("event_ts"))).alias("_bought"),
    )
    later = Window.partitionBy("user_id", "product_id").orderBy(F.col("window.start").desc())
    per = per.withColumn("_next", F.min("_bought").over(later.rowsBetween(Window.unboundedPreceding, -1)))
    carts = per.groupBy("user_id", "window").agg(
        F.sum("_carts").alias("cart_items_count"), F.count("_bought").alias("_purchases"),
        merged_sum("_value").alias("_value"),
        F.min(F.when(F.col("_carts") > 0, F.col("_next"))).alias("recovered_at"),
        F.sort_array(F.collect_set(F.when((F.col("_carts") > 0) & F.col("_next").isNotNull(), F.col("product_id")))).alias(
            "recovered_products"
        ),
    )
    return with_window_labels(agg.abandoned(carts)).select(
        "user_id", "window_start", rounded_total(F.col("_value"), 2).alias("total_abandoned_value"),
        F.col("recovered_at").isNotNull().alias("recovered"), "recovered_at", "recovered_products",
    )


def top_abandoned_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The products left in the most abandoned carts, ranked."""
    carts = detect_abandoned_carts(click_events(spark, tables_dir, CART_COLUMNS), with_sequence=False)
    counts = carts.select(F.explode("abandoned_products").alias("product_id")).groupBy("product_id").agg(
        F.count("*").alias("abandoned_windows")
    )
    order = [F.col("abandoned_windows").desc(), F.col("product_id")]
    top = first_n(counts, order, k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "product_id", "abandoned_windows")


def user_abandonment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, abandoned windows, cart items and value over the whole clickstream."""
    carts = detect_abandoned_carts(click_events(spark, tables_dir, CART_COLUMNS), with_sequence=False)
    return carts.groupBy("user_id").agg(
        F.count("*").alias("abandoned_windows"),
        F.sum("cart_items_count").alias("cart_items"),
        rounded_total(exact_sum(F.col("total_abandoned_value")), 2).alias("total_value"),
        F.min("window_start").alias("first_window_start"),
    )


def abandonment_rate_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, user-windows with a cart, how many were abandoned, and the share."""
    events = click_events(spark, tables_dir, [*ACTIVITY_COLUMNS, "price"])
    grouped = events.groupBy("user_id", F.window("event_ts", WINDOW).alias("w")).agg(
        *agg.cart_aggregates(with_products=False, with_sequence=False)
    )
    with_cart = grouped.filter(F.col("cart_items_count") > 0)
    daily = with_cart.groupBy(F.to_date(F.col("w.start")).alias("day")).agg(
        F.count("*").alias("cart_windows"), F.count_if(F.col("_purchases") == 0).alias("abandoned_windows")
    )
    return daily.withColumn("abandonment_rate", F.col("abandoned_windows") / F.col("cart_windows"))


def abandoned_value_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandoned cart value per product category and UTC day of the window start."""
    per_category = abandoned_breakdown(click_events(spark, tables_dir, [*ACTIVITY_COLUMNS, "category", "price"]), "category")
    return per_category.groupBy(F.to_date(F.col("window.start")).alias("day"), "category").agg(
        F.sum("cart_events").alias("cart_events"),
        rounded_total(merged_sum("_value"), 2).alias("abandoned_value"),
    )


def daily_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who carted items but bought nothing on a UTC day."""
    events = click_events(spark, tables_dir, CART_COLUMNS)
    grouped = events.groupBy("user_id", F.to_date("event_ts").alias("day")).agg(
        *agg.cart_aggregates(with_sequence=False)
    )
    return agg.abandoned(grouped).select(
        "user_id", "day", "cart_items_count",
        rounded_total(F.col("_cart_value"), 2).alias("total_abandoned_value"), "abandoned_products",
    )


# ---------------------------------------------------------------- sessions

def session_groups(events: DataFrame, gap_seconds: int, products: Column, *, statistics: dict[str, Column]) -> GroupedData:
    """Gap-based sessions per user, as groups of rows with ``first``, ``last``, ``product`` and ``statistics``.

    Events are reduced to one fragment per user and window, and fragments are
    merged into sessions.  Each fragment is then spread over one row per distinct
    value of ``products``, so that no task gathers a long session; only the first
    of these rows carries the statistics.
    """
    fragments = events.groupBy("user_id", F.window("event_ts", f"{gap_seconds} seconds").alias("_w")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        F.collect_set(products).alias("_products"), *(c.alias(name) for name, c in statistics.items()),
    )
    spread = merge_sessions(fragments, "user_id", gap_seconds).select("*", F.posexplode_outer("_products").alias("_i", "product"))
    once = F.coalesce(F.col("_i"), F.lit(0)) == 0
    return spread.select(
        "user_id", "session_id", "first", "last", "product", *(F.when(once, F.col(name)).alias(name) for name in statistics)
    ).groupBy("user_id", "session_id")


def _session_bounds(gap_seconds: int) -> list[Column]:
    end = F.max("last") + F.make_dt_interval(secs=F.lit(gap_seconds))
    return [F.min("first").alias("session_start"), end.alias("session_end")]


def user_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Gap-based user sessions with their bounds, size and distinct products."""
    sessions = session_groups(
        click_events(spark, tables_dir, ["event_ts", "user_id", "product_id"]), gap_seconds, F.col("product_id"), statistics={"events": F.count("*")}
    )
    return sessions.agg(
        *_session_bounds(gap_seconds), F.sum("events").alias("event_count"),
        F.count_distinct("product").alias("distinct_products"),
    ).drop("session_id")


def session_abandoned_carts(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Abandoned carts detected over gap-based sessions instead of fixed windows."""
    et = F.col("event_type")
    cart = agg.is_cart(et)
    sessions = session_groups(
        click_events(spark, tables_dir, CART_COLUMNS), gap_seconds, F.when(cart, F.col("product_id")),
        statistics={
            "carts": F.count_if(cart), "bought": F.count_if(agg.is_purchase(et)),
            "value": exact_sum(F.when(cart, F.col("price"))),
        },
    )
    grouped = sessions.agg(
        *_session_bounds(gap_seconds), F.sum("carts").alias("cart_items_count"), F.sum("bought").alias("_purchases"),
        merged_sum("value").alias("_cart_value"), F.sort_array(F.collect_set("product")).alias("abandoned_products"),
    )
    return agg.abandoned(grouped).select(
        "user_id", "session_start", "session_end", "cart_items_count",
        rounded_total(F.col("_cart_value"), 2).alias("total_abandoned_value"), "abandoned_products",
    )


# ---------------------------------------------------------------- activity

def user_sliding_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, event, cart and purchase counts over 2-hour windows sliding every 30 minutes."""
    events = click_events(spark, tables_dir, ACTIVITY_COLUMNS)
    et = F.col("event_type")
    return sliding_window_aggregate(
        events, ["user_id"], "event_ts", 7200, 1800,
        {"events": F.count("*"), "cart_events": F.count_if(agg.is_cart(et)), "purchases": F.count_if(agg.is_purchase(et))},
        {"events": "sum", "cart_events": "sum", "purchases": "sum"},
    )


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, views, cart events, purchases and distinct users."""
    events = click_events(spark, tables_dir, ["user_id", "event_type", "product_id"])
    et = F.col("event_type")
    return events.groupBy("product_id").agg(
        F.count_if(et == agg.VIEW_TYPE).alias("views"),
        F.count_if(agg.is_cart(et)).alias("cart_events"),
        F.count_if(agg.is_purchase(et)).alias("purchases"),
        F.count_distinct("user_id").alias("users"),
    )


def user_window_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events of each user and 30-minute window as one ordered list."""
    events = click_events(spark, tables_dir, CART_COLUMNS)
    grouped = events.groupBy("user_id", F.window("event_ts", WINDOW).alias("w")).agg(
        F.count("*").alias("event_count"),
        agg.ordered_list(["event_ts", "event_type", "product_id", "price"], "events"),
    )
    return grouped.select("user_id", F.col("w.start").alias("window_start"), "event_count", "events")


def user_window_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and 30-minute window: size, distinct types, first and last type, time span.

    First and last come from ``min``/``max`` over ``(event_ts, event_type)``
    structs, which aggregate partially, so the group never has to be gathered.
    """
    events = click_events(spark, tables_dir, ACTIVITY_COLUMNS)
    order = F.struct(F.col("event_ts").alias("t"), F.col("event_type").alias("e"))
    grouped = events.groupBy("user_id", F.window("event_ts", WINDOW).alias("w")).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("event_type").alias("distinct_types"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    span = (F.unix_micros(F.col("_last.t")) - F.unix_micros(F.col("_first.t"))) / F.lit(1_000_000.0)
    return grouped.select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "event_count", "distinct_types",
        F.col("_first.e").alias("first_event_type"), F.col("_last.e").alias("last_event_type"),
        span.alias("span_seconds"),
    )


def click_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts and exact distinct users per 30-minute window and event type."""
    events = click_events(spark, tables_dir, ACTIVITY_COLUMNS)
    return events.groupBy(F.window("event_ts", WINDOW).start.alias("window_start"), "event_type").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )


# Sketch size of the distinct-user estimate: 2^14 registers, about 0.8% error;
# below a few thousand values the sketch keeps exact coupons.
HLL_LG_K = 14


def approx_distinct_users_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per 30-minute window, from mergeable HLL sketches.

    Sketches aggregate partially on the map side and merge exactly, so the
    shuffle carries one small sketch per window and task.  User ids are
    prefixed so the empty id is counted as a user too.
    """
    events = click_events(spark, tables_dir, ["event_ts", "user_id"])
    user = F.concat(F.lit("u:"), F.col("user_id"))
    grouped = events.groupBy(F.window("event_ts", WINDOW).start.alias("window_start")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg(user, HLL_LG_K).alias("_sketch")
    )
    return grouped.select("window_start", "events", F.hll_sketch_estimate("_sketch").alias("users_approx"))


def conversion_funnel_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, events and distinct viewers, carters and buyers."""
    events = click_events(spark, tables_dir, ACTIVITY_COLUMNS)
    et = F.col("event_type")
    steps = {"viewers": et == agg.VIEW_TYPE, "carters": agg.is_cart(et), "buyers": agg.is_purchase(et)}
    # One row per day and user, so that no event is copied for the distinct counts.
    users = events.groupBy(F.to_date("event_ts").alias("day"), "user_id").agg(
        F.count("*").alias("events"), *(F.bool_or(took).alias(name) for name, took in steps.items())
    )
    return users.groupBy("day").agg(
        F.sum("events").alias("events"),
        *(F.count_if(F.col(name) & F.col("user_id").isNotNull()).alias(name) for name in steps),
    )


# ---------------------------------------------------------------- lateness audit

def newest_before_each_file(events: DataFrame, block: str = "1 day") -> DataFrame:
    """Per file, the latest event time among all files that landed before it.

    Files are ordered by ``(landed_at, file)``.  The running maximum is
    computed without a single global partition: files are grouped into
    blocks of landing time, a running maximum runs inside each block, and
    only one row per block goes through the serial prefix over blocks.
    Batch input only.
    """
    per_file = events.groupBy("file", "landed_at").agg(F.max("event_ts").alias("_newest"))
    per_file = per_file.withColumn("_block", F.window("landed_at", block).start)
    # One row per file, stored once in the shared checkpoint folder so the
    # size checks below read it instead of re-reading every event.
    scratch_root(events.sparkSession)
    per_file = per_file.checkpoint(eager=True)
    inside = Window.partitionBy("_block").orderBy("landed_at", "file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_within", F.max("_newest").over(inside))
    blocks = per_file.groupBy("_block").agg(F.max("_newest").alias("_block_newest"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before_block", F.max("_block_newest").over(earlier)).select("_block", "_before_block")
    joined = per_file.join(size_checked_broadcast(blocks), "_block")
    newest = F.greatest(F.col("_within"), F.col("_before_block"))
    return joined.select("file", newest.alias("newest_before"))


def late_click_events(spark: SparkSession, tables_dir: str, delay_seconds: int = 900) -> DataFrame:
    """Events that landed more than ``delay_seconds`` behind events already received."""
    events = click_events(spark, tables_dir, ["file", "line_no", "event_ts"])
    newest = newest_before_each_file(events)
    joined = join_lookup(events, newest, ["file"], "inner")
    lag = (F.unix_micros("newest_before") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return joined.filter(lag > delay_seconds).select(
        "file", "line_no", "event_ts", "newest_before", lag.alias("lag_seconds")
    )


# ---------------------------------------------------------------- outputs

def write_abandoned_carts(carts: DataFrame, destinations: list[str]) -> DataFrame:
    """Write one abandoned-cart result as JSON Lines to every destination.

    The result is computed once and checkpointed, then each destination
    receives the same rows; the checkpointed result is returned.
    """
    from ledgerline.sinks.files import write_fanout

    return write_fanout(carts, destinations)


def abandoned_carts_two_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandoned carts computed once and written to two fresh destinations."""
    from ledgerline.session import fresh_path

    carts = abandoned_carts(spark, tables_dir)
    return write_abandoned_carts(carts, [fresh_path(spark, "abandoned-carts-a"), fresh_path(spark, "abandoned-carts-b")])
