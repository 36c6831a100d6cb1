"""Data-quality rules with three actions: ``fail`` stops the run, ``drop`` removes violators,
``warn`` keeps them. All rules are counted on the same input in one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import Row


class ExpectationFailed(ValueError):
    """A ``fail`` rule was violated; nothing downstream may be published."""


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str  # 'fail', 'drop' or 'warn'

    def passes(self) -> Column:
        """True only when the predicate is true; a NULL predicate is a violation."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def expectation_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule, action, passed, failed``, from one aggregation over ``df``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.passes()).alias(f"_f{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"_f{i}").alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return totals.select(F.col("_rows"), per_rule.alias("m")).select(
        F.col("m.rule").alias("rule"),
        F.col("m.action").alias("action"),
        (F.col("_rows") - F.col("m.failed")).alias("passed"),
        F.col("m.failed").cast("bigint").alias("failed"),
    )


def check_fail_rules(metrics_rows: Sequence, rules: Sequence[Rule]) -> None:
    """Raise :class:`ExpectationFailed` when any ``fail`` rule has violations."""
    actions = {r.name: r.action for r in rules}
    for row in metrics_rows:
        if actions.get(row["rule"]) == "fail" and row["failed"] > 0:
            raise ExpectationFailed(f"expectation {row['rule']} failed on {row['failed']} rows")


def apply_expectations(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list]:
    """Count every rule on ``df``, fail on ``fail`` rules, and return the rows the ``drop`` rules
    keep together with the collected metrics (one small row per rule)."""
    metrics = expectation_metrics(df, rules).collect()
    check_fail_rules(metrics, rules)
    return keep_passing(df, rules), metrics


def write_checked(df: DataFrame, rules: Sequence[Rule], path: str, metrics_path: str) -> None:
    """Write the rows of ``df`` that the ``drop`` rules keep to the new folder ``path``, counting every
    rule on all rows in the same pass. The counts are added to the table at ``metrics_path``, also when
    a ``fail`` rule is broken; then this raises, and the caller publishes nothing."""
    seen = Observation()
    counts = [F.count_if(~r.passes()).alias(r.name) for r in rules]
    keep_passing(df.observe(seen, F.count(F.lit(1)).alias("_rows"), *counts), rules).write.mode("errorifexists").parquet(path)
    failed = seen.get
    metrics = [Row(rule=r.name, action=r.action, passed=failed["_rows"] - failed[r.name], failed=failed[r.name]) for r in rules]
    table = df.sparkSession.createDataFrame(metrics, "rule string, action string, passed long, failed long")
    table.withColumn("run_at", F.localtimestamp()).write.mode("append").parquet(metrics_path)
    check_fail_rules(metrics, rules)


def with_fail_guard(df: DataFrame, rules: Sequence[Rule], within: Column | None = None) -> DataFrame:
    """``df`` that fails when read if a row breaks a ``fail`` rule. The rows are checked where they
    pass by, so the input is read once; a failed task keeps a written table from being committed.

    With ``within``, only its rows are kept and checked. Spark may run a filter ahead of others, so
    the scope and the rules share one condition: a row outside can never raise."""
    guard = F.lit(True)
    for r in rules:
        if r.action == "fail":
            broken = F.raise_error(F.lit(f"expectation {r.name} failed")).cast("boolean")
            guard = F.when(r.passes(), guard).otherwise(broken)
    return df.filter(guard if within is None else F.when(within, guard).otherwise(F.lit(False)))


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """``df`` that fails when read if it has no row (a lazy form of :func:`require_non_empty`)."""
    guard = df.agg(F.count(F.lit(1)).alias("_n")).select(
        F.coalesce(F.when(F.col("_n") == 0, F.raise_error(F.lit(message))).cast("boolean"), F.lit(True)).alias("_ok")
    )
    return df.crossJoin(F.broadcast(guard)).filter(F.col("_ok")).drop("_ok")


def keep_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every ``drop`` rule."""
    for r in rules:
        if r.action == "drop":
            df = df.filter(r.passes())
    return df


def violations(df: DataFrame, rules: Sequence[Rule], carry: Sequence[str]) -> DataFrame:
    """One row per (input row, broken rule) with ``rule`` and ``action`` and the ``carry`` columns.
    A single pass: each row carries an array of the rules it breaks, which is exploded."""
    broken = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    r.passes().alias("ok"),
                )
                for r in rules
            ]
        ),
        lambda x: ~x["ok"],
    )
    return df.select(*carry, F.explode(broken).alias("_v")).select(
        *carry, F.col("_v.rule").alias("rule"), F.col("_v.action").alias("action")
    )


def require_non_empty(df: DataFrame, message: str) -> None:
    """Raise ``ValueError`` when ``df`` has no row (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(message)
