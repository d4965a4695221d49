"""How likely ongoing studies are to be terminated, going by how studies with the same traits ended.

A trait is a study's sponsor, its type, one of its conditions or a kind of its
interventions, without case and padding. The terminated share of the ended
studies with a trait is drawn towards the overall share as if ``PRIOR_STUDIES``
average studies had that trait too, so rare traits say little. What a trait says is the
difference in log-odds to the overall share; a study's conditions, and its kinds
of intervention, count as their average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import condition_tokens, name_normal_form, split_keep_empty, strip_white

ONGOING = ["recruiting", "active, not recruiting", "not yet recruiting", "enrolling by invitation", "suspended"]
PRIOR_STUDIES = 50


def _plain(text: Column) -> Column:
    return F.lower(strip_white(text))


def _traits() -> Column:
    """An array of ``trait, value, weight``; the weights of one kind of trait add up to 1."""

    def named(trait: str, values: Column) -> Column:
        known = F.array_distinct(F.filter(values, lambda value: value.isNotNull() & (value != "")))
        weight = 1 / F.size(known)
        listed = F.transform(known, lambda value: F.struct(F.lit(trait).alias("trait"), value.alias("value"), weight.alias("weight")))
        return F.coalesce(listed, F.array().cast("array<struct<trait: string, value: string, weight: double>>"))

    kinds = F.filter(split_keep_empty("interventions", ","), lambda piece: piece.contains(":"))
    return F.concat(
        named("sponsor", F.array(name_normal_form("sponsor"))),
        named("type", F.array(_plain(F.col("type")))),
        named("condition", F.transform(condition_tokens("conditions"), _plain)),
        named("intervention", F.transform(kinds, lambda piece: _plain(F.substring_index(piece, ":", 1)))),
    )


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def termination_risk(current: DataFrame, prior_studies: float = PRIOR_STUDIES) -> DataFrame:
    """``id, status, risk, trait, value, trait_share`` for every ongoing study among one row per study.

    ``risk`` is between 0 and 1. ``trait`` and ``value`` name what raises it most, and ``trait_share`` tells
    which share of the ended studies with that trait was terminated; all three are NULL where nothing
    raises it. Completed and terminated studies count as ended. Without any, every risk is 0.5.
    """
    rows = current.select("id", "status", _plain(F.col("status")).alias("state"), _traits().alias("traits"))
    ended = rows.where(F.col("state").isin("completed", "terminated"))
    terminated = F.count_if(F.col("state") == "terminated")
    # Half a study each way keeps the share off 0 and 1.
    overall = ended.agg((terminated + 0.5) / (F.count(F.lit(1)) + 1)).first()[0]
    known = (
        ended.select("state", F.explode("traits").alias("one"))
        .groupBy("one.trait", "one.value")
        .agg(F.count(F.lit(1)).alias("n"), terminated.alias("terminated"))
    )
    drawn = (F.col("terminated") + prior_studies * overall) / (F.col("n") + prior_studies)
    known = known.select(
        "trait", "value", (F.col("terminated") / F.col("n")).alias("share"), (_log_odds(drawn) - _log_odds(F.lit(overall))).alias("says")
    )
    ongoing = rows.where(F.col("state").isin(ONGOING)).select("id", "status", F.explode_outer("traits").alias("one"))
    says = F.col("one.weight") * F.col("says")
    found = (
        ongoing.select("id", "status", "one", F.col("one.trait").alias("trait"), F.col("one.value").alias("value"))
        .join(known, ["trait", "value"], "left")
        .groupBy("id", "status")
        .agg(
            F.coalesce(F.sum(says), F.lit(0.0)).alias("total"),
            F.max(F.when(says > 0, F.struct(says.alias("says"), "trait", "value", "share"))).alias("most"),
        )
    )
    risk = 1 / (1 + F.exp(-(F.col("total") + _log_odds(F.lit(overall)))))
    return found.select("id", "status", risk.alias("risk"), "most.trait", "most.value", F.col("most.share").alias("trait_share"))
