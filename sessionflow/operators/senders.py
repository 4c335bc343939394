"""Users who send a large share of all messages, found with a sketch of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.json_fields import JSON_OPTIONS, is_json_number, is_object, json_text_only
from sessionflow.operators.messages import parse_messages


def _whole_number(name: str) -> Column:
    """The digits of a JSON integer as they stand in the message; null for other numbers."""
    written = F.from_json(F.col("value"), f"`{name}` STRING", JSON_OPTIONS)[name]
    return F.when(written.rlike(r"^-?[0-9]+\z"), written)


def heavy_senders(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """One row: ``total``, the messages that name a user, and ``senders``, an array of
    ``user_id, messages`` of the users with at least ``share`` of them, most messages first.

    Works on a table and, as a running aggregate, on a stream. Whatever the number of users,
    a sketch keeps only the frequent ones, about ``80 / share`` of them. A user's messages
    are never estimated too low, and too high by at most a twentieth of ``share`` of the
    total and never more than 0.05 % of it. So every user with ``share`` is listed, and none
    with less than 0.95 times that. Ids are text or JSON integers; messages without one don't count.
    """
    error = min(0.0005, share / 20)
    # A sketch that tracks n users is off by 3.5 / n of the total at most.
    tracked, listed = math.ceil(4 / error), math.ceil(1.1 / share) + 1
    parsed = parse_messages(raw.select("value"), ("user_id",)).where(is_object(F.col("_parsed")))
    user = F.col("_parsed")["user_id"]
    users = parsed.select(F.when(is_json_number(user), _whole_number("user_id")).otherwise(json_text_only(user)).alias("user_id"))
    counted = users.where(F.col("user_id").isNotNull()).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k_accumulate(user_id, {tracked})").alias("sketch"))
    frequent = F.expr(f"approx_top_k_estimate(sketch, {listed})")
    senders = F.transform(frequent, lambda x: F.struct(x["item"].alias("user_id"), x["count"].alias("messages")))
    return counted.select("total", F.filter(senders, lambda x: x["messages"] >= share * F.col("total")).alias("senders"))
