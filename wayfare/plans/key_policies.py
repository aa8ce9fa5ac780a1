"""Arrivals load with a chosen treatment of unlisted codes, per foreign key.

A code that its code table doesn't list can drop the record, stop the load, or count
as another, listed code (say "other").  NULL codes are dropped under the first and stay
NULL under the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.contracts import IMMIGRATION
from wayfare.functions import round_int
from wayfare.operators.quality import counts_long
from wayfare.plans.loads import INT_COLUMNS, CodeBook, latest_by_month, typed_arrivals
from wayfare.plans.warehouse import LIST_OF_TABLE, ValidationError, Warehouse, missing_code_tables, number_violations, validate, violations
from wayfare.sources.raw import RawSources

DROP, FAIL = "drop", "fail"
REPORT = "immigration_key_report"
LIST_OF_KEY = {fk.column: LIST_OF_TABLE[fk.parent] for fk in IMMIGRATION.foreign_keys}


@dataclass(frozen=True)
class Default:
    """Unlisted values count as ``code``, which must itself be listed."""

    code: str | int


Policy = str | Default
POLICIES: dict[str, Policy] = dict.fromkeys(LIST_OF_KEY, FAIL) | {"i94addr": Default("99"), "i94cit": DROP}


def complete_policies(given: dict[str, Policy] | None, codes: CodeBook) -> dict[str, Policy]:
    """``given`` over the usual policies; unknown columns, policies or default codes raise an error."""
    policies = POLICIES | (given or {})
    for column, policy in policies.items():
        if column not in LIST_OF_KEY or not (policy in (DROP, FAIL) or isinstance(policy, Default)):
            raise ValueError(f"no such key policy: {column}: {policy!r}")
        if isinstance(policy, Default) and codes.table(LIST_OF_KEY[column]).where(F.col("code") == policy.code).isEmpty():
            raise ValidationError(f"the default code {policy.code!r} of {column} is not listed")
    return policies


def mark_listed(rows: DataFrame, codes: CodeBook) -> DataFrame:
    """Add ``_listed_<column>`` for every foreign key: true, or NULL if its value isn't listed."""
    for column, name in LIST_OF_KEY.items():
        listed = codes.dim(name).select(F.col("code").alias("_code"), F.lit(True).alias(f"_listed_{column}"))
        rows = rows.join(listed, F.col(column) == F.col("_code"), "left").drop("_code")
    return rows


def _kept(policies: dict[str, Policy]) -> Column:
    kept = F.lit(True)
    for column, policy in policies.items():
        if policy == DROP:
            kept = kept & F.col(f"_listed_{column}").isNotNull()
    return kept


def _unlisted(column: str) -> Column:
    return F.col(column).isNotNull() & F.col(f"_listed_{column}").isNull()


def apply_policies(typed: DataFrame, codes: CodeBook, policies: dict[str, Policy]) -> DataFrame:
    """The records that no policy drops, with default codes in place; failing values stay for the checks to find."""
    replaced = {c: F.when(_unlisted(c), F.lit(p.code)).otherwise(F.col(c)) for c, p in policies.items() if isinstance(p, Default)}
    return mark_listed(typed, codes).where(_kept(policies)).withColumns(replaced).select(typed.columns)


def key_report(raw: DataFrame, codes: CodeBook, policies: dict[str, Policy]) -> DataFrame:
    """``column, policy, dropped, replaced``: what each policy did to the current records.

    A record that several columns drop counts for each of them.  Only the codes of the
    latest delivery are aggregated, so repeated deliveries never meet in one task.
    """
    latest = F.max_by(F.struct(*LIST_OF_KEY), F.struct("received_at", "extract_file"))
    current = raw.groupBy("cicid").agg(latest.alias("keys")).select(
        *[(round_int(f"keys.{c}") if c in INT_COLUMNS else F.col(f"keys.{c}")).alias(c) for c in LIST_OF_KEY]
    )
    counts: dict[tuple[str, ...], Column] = {}
    for column, policy in policies.items():
        name = f"default({policy.code})" if isinstance(policy, Default) else policy
        dropped = F.col(f"_listed_{column}").isNull() if policy == DROP else F.lit(False)
        replaced = _kept(policies) & _unlisted(column) if isinstance(policy, Default) else F.lit(False)
        counts[column, name, "dropped"] = F.count_if(dropped)
        counts[column, name, "replaced"] = F.count_if(replaced)
    found = counts_long(mark_listed(current, codes), counts, ("column", "policy", "what"), "records")
    return found.groupBy("column", "policy").pivot("what", ["dropped", "replaced"]).agg(F.sum("records"))


def load_arrivals_by_key_policy(
    spark: SparkSession, source_dir: str, policies: dict[str, Policy] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Write ``immigration`` with unlisted codes treated by ``policies``; returns the written rows.

    By default an unlisted destination state counts as 99 (other), an unlisted citizenship drops
    the record, and any other unlisted code stops the load, which then leaves the old rows.  Dropped records and
    replaced codes are counted per column in ``immigration_key_report``.
    """
    wh, src = Warehouse.at(spark, warehouse), RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    policies = complete_policies(policies, codes)
    rows = apply_policies(typed_arrivals(latest_by_month(src.arrivals), marked=True), codes, policies)
    staged = {
        IMMIGRATION.name: wh.stage(IMMIGRATION.name, rows, together=True),
        REPORT: wh.files.write(REPORT, key_report(src.arrivals, codes, policies).coalesce(1)),
    }
    facts = wh.candidate(IMMIGRATION.name, staged[IMMIGRATION.name])
    validate([number_violations(wh, staged), violations(IMMIGRATION, facts, codes)])
    wh.switch(staged | missing_code_tables(wh, codes))
    return facts
