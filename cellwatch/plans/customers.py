"""Join calls to customers. The resulting reports contain no phone numbers or names."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.privacy import daily_pseudonym
from cellwatch.operators.ranking import first_per_key
from cellwatch.plans.silver import CDR_FEED, is_congestion_drop, is_duration_null

UNKNOWN_PLAN = "UNKNOWN"
CALLER_PATTERN = r"CALLER: (\+[0-9]+)"


def get_latest_subscriber_per_msisdn(subscribers: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer, then to the latest of those per MSISDN."""
    latest_first = [F.desc("record_seq")]
    latest = first_per_key(
        subscribers.dropna(subset="customer_id"), ["customer_id"], latest_first
    )
    return first_per_key(latest.dropna(subset="msisdn"), ["msisdn"], latest_first)


def aggregate_daily_experience_by_plan(
    raw_calls: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Count callers, calls, null durations and congestion drops per day and tariff plan.

    A day's pseudonyms match if and only if their MSISDNs do, so the join runs in the raw layer,
    which already holds the customer records. Joining to the silver table instead would require
    hashing every customer once per day.
    """
    agg_exprs = {
        "total_calls": F.count("*"),
        "null_durations": F.count_if(is_duration_null()),
        "congestion_drops": F.count_if(is_congestion_drop()),
    }
    # Pre-aggregate to one row per caller and day so that bulk senders do not skew the join.
    daily_usage = (
        replace(CDR_FEED, phone_numbers=())
        .clean(raw_calls)
        .groupBy("event_date", F.col("caller_msisdn").alias("msisdn"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return (
        daily_usage.join(
            get_latest_subscriber_per_msisdn(subscribers).select("msisdn", "plan_name"),
            "msisdn",
            "left",
        )
        .fillna({"plan_name": UNKNOWN_PLAN})
        .groupBy("event_date", "plan_name")
        .agg(
            F.count("*").alias("active_subscribers"),
            *[F.sum(name).alias(name) for name in agg_exprs]
        )
    )


def summarize_drops_before_care_calls(
    transcripts: DataFrame, calls: DataFrame, lookback_days: int = 7, secret: str = ""
) -> DataFrame:
    """Count the caller's recent calls and congestion drops for each transcript.

    The window covers ``lookback_days`` up to and including the transcript date. ``worst_cell`` is
    the cell with the most drops. ``linked`` is false if the transcript lacks an MSISDN or a date.
    The MSISDN is pseudonymized for each day in the window, so ``secret`` must match the one used to
    clean the calls.
    """
    contact_keys = ["msisdn", "file_date"]
    caller_day_keys = ["caller_msisdn_hashed", "event_date"]
    contacts = transcripts.select(
        F.col("source_file").alias("path"),
        "file_date",
        F.nullif(F.regexp_extract("raw_text", CALLER_PATTERN, 1), F.lit("")).alias(
            "msisdn"
        ),
    )
    lookback_dates = F.array(
        *[F.date_sub("file_date", offset) for offset in range(lookback_days)]
    )
    pseudonym = daily_pseudonym(F.col("msisdn"), F.col("event_date"), secret)
    contact_pseudonyms = (
        contacts.select(contact_keys)
        .dropna()
        .distinct()
        .withColumn("event_date", F.explode(lookback_dates))
        .withColumn("caller_msisdn_hashed", pseudonym)
    )
    daily_usage = calls.groupBy(*caller_day_keys, "cell_tower_id").agg(
        F.count("*").alias("calls"), F.count_if(is_congestion_drop()).alias("drops")
    )
    drops = F.col("drops")
    agg_exprs = [F.sum("calls").alias("calls"), F.sum(drops).alias("drops")]
    most_drops_first = F.when(drops > 0, F.struct(-drops, "cell_tower_id"))
    contact_metrics = (
        contact_pseudonyms.join(daily_usage, caller_day_keys)
        .groupBy(*contact_keys, "cell_tower_id")
        .agg(*agg_exprs)
        .groupBy(contact_keys)
        .agg(
            *agg_exprs, F.min_by("cell_tower_id", most_drops_first).alias("worst_cell")
        )
    )
    is_linked = F.isnotnull("msisdn") & F.isnotnull("file_date")
    return contacts.join(contact_metrics, contact_keys, "left").select(
        "path",
        "file_date",
        is_linked.alias("linked"),
        F.when(is_linked, F.zeroifnull("calls")).alias("recent_calls"),
        F.when(is_linked, F.zeroifnull(drops)).alias("congestion_drops"),
        "worst_cell",
    )
