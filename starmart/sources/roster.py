"""Daily crew-roster fetches, decoded, with a fixed fallback roster when a fetch fails.

A roster envelope is ``{"message", "number", "people": [{"craft", "name"}]}``.
When the fetch failed (no status or not 200), the body is not valid JSON, or
``number`` or ``people`` is missing or null, the whole envelope is replaced by
the fallback roster: its people, and their count as the number. The declared
number is never compared with the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import greeting_message, whole_json

PEOPLE = "array<struct<craft:string,name:string>>"


def envelopes(responses: DataFrame) -> DataFrame:
    """Per fetch: seq, used_fallback, and the body's number and people when it did not fire."""
    body = F.when(F.col("status") == 200, whole_json(F.col("body")))
    number = F.try_variant_get(body, "$.number", "int")
    people = F.try_variant_get(body, "$.people", PEOPLE)
    decoded = responses.select("seq", number.alias("number"), people.alias("people"))
    fired = F.col("number").isNull() | F.col("people").isNull()
    return decoded.select("seq", fired.alias("used_fallback"), "number", "people")


def with_fallback(responses: DataFrame, fallback_crew: DataFrame) -> DataFrame:
    """One row per fetch: seq, used_fallback, number, people_count."""
    env = envelopes(responses)
    size = fallback_crew.agg(F.count(F.lit(1)).cast("int").alias("_crew"))
    return env.join(F.broadcast(size), how="inner", on=F.lit(True)).select(
        "seq",
        "used_fallback",
        F.when(F.col("used_fallback"), F.col("_crew")).otherwise(F.col("number")).alias("number"),
        F.when(F.col("used_fallback"), F.col("_crew")).otherwise(F.size("people")).cast("int").alias("people_count"),
    )


def people(responses: DataFrame, fallback_crew: DataFrame) -> DataFrame:
    """One row per person on each fetch's roster: seq, name, craft (fallback people when it fired)."""
    env = envelopes(responses)
    own = env.where(~F.col("used_fallback")).select("seq", F.inline("people")).select("seq", "name", "craft")
    fired = env.where("used_fallback").select("seq")
    # Every failed fetch gets the whole fixed crew.
    substituted = fired.crossJoin(fallback_crew.select("name", "craft"))
    return own.unionByName(substituted)


def messages(roster_people: DataFrame) -> DataFrame:
    """Add the greeting message of every person."""
    return roster_people.withColumn("message", greeting_message(F.col("name"), F.col("craft")))
