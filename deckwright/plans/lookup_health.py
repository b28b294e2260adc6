"""Enrichment run monitoring: missing and pending lookups, retry outcomes and list drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwright.functions.numbers import coalesce_zero
from deckwright.operators.joins import skew_join
from deckwright.operators.ranking import top_k
from deckwright.plans.cards import filter_commander_cards
from deckwright.plans.responses import (
    filter_by_fields,
    latest_run_id,
    explode_list_entries,
    get_lookup_name,
    get_latest_successful_responses,
    get_response_outcomes,
    recency_key,
)
from deckwright.sources.provider import INITIAL_BACKOFF_SECONDS, HTTP_OK, MAX_ATTEMPTS


def find_missing_lookups(
    cards: DataFrame, responses: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return commander fields with no successful response in any run, with the latest reason."""
    attempt_stats = (
        get_response_outcomes(filter_by_fields(responses, fields))
        .distinct()
        .groupBy(F.col("commander_name").alias("name"), "field")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("good").alias("answered"),
            F.max_by("http_status", recency_key()).alias("last_status"),
        )
    )
    expected = filter_commander_cards(cards, "name").withColumn(
        "field", F.explode(F.lit(list(fields)))
    )
    reason = (
        F.when(F.col("attempts").isNull(), "never_requested")
        .when(F.col("last_status").isNull(), "timeout")
        .when(F.col("last_status") == HTTP_OK, "bad_body")
        .otherwise("http_error")
        .alias("reason")
    )
    return (
        skew_join(expected, attempt_stats, ["name", "field"], "left")
        .filter(~F.col("answered").eqNullSafe(True))
        .select(
            "oracle_id",
            "field",
            "name",
            coalesce_zero("attempts"),
            reason,
            "last_status",
        )
    )


def plan_lookups(cards: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the calls a full run makes, one row per commander name and lookup."""
    names = filter_commander_cards(cards, "name").select(
        F.col("name").alias("commander_name")
    )
    lookups = F.lit([get_lookup_name(field) for field in fields])
    return names.dropna().distinct().withColumn("lookup", F.explode(lookups))


def owed_lookups(
    cards: DataFrame, responses: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the latest run's incomplete calls, with any fallback response from an earlier run."""
    in_latest_run = F.col("in_run")
    succeeded = F.col("good")
    progress = (
        get_response_outcomes(filter_by_fields(responses, fields))
        .distinct()
        .withColumn("in_run", F.col("run_id") == latest_run_id(responses))
        .groupBy("commander_name", "lookup")
        .agg(
            F.count_if(in_latest_run).alias("attempts_made"),
            F.bool_or(in_latest_run & succeeded).alias("done"),
            F.max(F.when(~in_latest_run & succeeded, recency_key()))[
                "response_id"
            ].alias("fallback_response_id"),
        )
    )
    state = (
        F.when(F.zeroifnull("attempts_made") == 0, "not_started")
        .when(F.col("attempts_made") < MAX_ATTEMPTS, "retry")
        .otherwise("exhausted")
        .alias("state")
    )
    return (
        plan_lookups(cards, fields)
        .join(progress, ["commander_name", "lookup"], "left")
        .filter(~F.col("done").eqNullSafe(True))
        .select(
            "commander_name",
            "lookup",
            coalesce_zero("attempts_made"),
            state,
            "fallback_response_id",
        )
    )


def summarize_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Count first-attempt successes, successes after retry and failures per run and lookup."""
    calls = (
        get_response_outcomes(responses)
        .distinct()
        .groupBy("run_id", "lookup", "commander_name")
        .agg(
            F.count("*").alias("tries"),
            F.bool_or("good").alias("answered"),
            F.bool_or(F.col("good") & (F.col("attempt") == 1)).alias("at_once"),
        )
    )
    succeeded = F.col("answered")
    succeeded_first_attempt = F.col("at_once")
    return calls.groupBy("run_id", "lookup").agg(
        F.count("*").alias("calls"),
        F.sum("tries").alias("attempts"),
        F.count_if(succeeded_first_attempt).alias("first_try"),
        F.count_if(succeeded & ~succeeded_first_attempt).alias("recovered"),
        F.count_if(~succeeded).alias("failed"),
        F.count_if(F.col("tries") > MAX_ATTEMPTS).alias("over_limit"),
    )


def audit_retry_backoff(
    responses: DataFrame, initial_backoff: float = INITIAL_BACKOFF_SECONDS
) -> DataFrame:
    """Summarize retry delays and retry policy violations per run and attempt.

    The expected backoff is `initial_backoff` seconds after the first attempt and doubles with each
    retry. If an attempt has multiple responses, the earliest timestamp is used.
    """
    attempt_keys = ["run_id", "commander_name", "lookup", "attempt"]
    # Emit each response twice: for its own attempt, and as the predecessor of the next attempt.
    is_current = F.col("step") == 0
    requested_micros = F.unix_micros("requested_at")
    delay_micros = F.min(F.when(is_current, requested_micros)) - F.min(
        F.when(~is_current, requested_micros)
    )
    retries = (
        get_response_outcomes(responses)
        .withColumn("step", F.explode(F.lit([0, 1])))
        .withColumn("attempt", F.try_add("attempt", "step"))
        .filter(F.col("attempt") > 1)
        .groupBy(*attempt_keys)
        .agg(
            (delay_micros / 1e6).alias("wait"),
            F.bool_or(F.when(is_current, F.col("good"))).alias("succeeded"),
            F.bool_or(~is_current & F.col("good")).alias("needless"),
        )
        .filter(F.col("succeeded").isNotNull())
    )
    expected_backoff = initial_backoff * F.pow(F.lit(2), F.col("attempt") - 2)
    return retries.groupBy("run_id", "attempt").agg(
        F.count("*").alias("retries"),
        F.count_if("succeeded").alias("succeeded"),
        F.count_if("needless").alias("needless"),
        F.count_if(F.col("wait") < expected_backoff).alias("too_early"),
        F.min("wait").alias("shortest_wait"),
        F.max("wait").alias("longest_wait"),
    )


def compute_list_drift(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the cards that entered, left or stayed in each list between its two latest fetches."""
    list_keys = ["commander_name", "lookup"]
    fetches = get_latest_successful_responses(
        filter_by_fields(responses, fields), "run_id"
    )
    last_two_fetches = (
        top_k(fetches, list_keys, [F.desc("run_id")], 2, "age")
        .withColumn("fetches", F.count("*").over(Window.partitionBy(*list_keys)))
        .filter(F.col("fetches") == 2)
    )
    is_latest = F.col("age") == 1
    status = (
        F.when(F.every(is_latest), "entered")
        .when(F.every(~is_latest), "left")
        .otherwise("stayed")
    )
    return (
        explode_list_entries(last_two_fetches, *list_keys, "age")
        .filter(F.col("name").isNotNull())
        .groupBy(*list_keys, F.col("name").alias("card_name"))
        .agg(
            status.alias("status"),
            F.max(F.when(~is_latest, F.col("synergy"))).alias("old_synergy"),
            F.max(F.when(is_latest, F.col("synergy"))).alias("new_synergy"),
        )
        .withColumn("synergy_change", F.col("new_synergy") - F.col("old_synergy"))
    )
