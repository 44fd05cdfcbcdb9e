"""Data quality rules, evaluated in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.operators.columns import get_missing_columns
from yardline.session import log

ALL_MATCH = "matched = checked"
ANY_MATCHES = "matched > 0"


@dataclass(frozen=True)
class QualityRule:
    """A row-level condition with a pass criterion based on how many rows satisfy it.

    ``condition`` and ``among`` are Column or SQL predicates; null counts as false. ``passes`` is a SQL
    predicate over the counts ``checked`` (rows satisfying ``among``) and ``matched`` (rows satisfying both).
    """

    name: str
    condition: Column | str = "true"
    passes: str = ALL_MATCH
    among: Column | str = "true"


def check_rules(
    df: DataFrame,
    rules: Sequence[QualityRule],
    required: Sequence[str] = (),
    table: str = "The table",
) -> DataFrame:
    """Return one result row per rule: rule, checked, matched and passed. All rules run even if one fails.

    Missing required columns are logged as a warning and treated as null.
    """
    missing_cols = get_missing_columns(df, required)
    if missing_cols:
        log.warning("%s lacks the required columns %s.", table, ", ".join(missing_cols))
        df = df.withColumns({name: F.lit(None) for name in missing_cols})
    count_exprs = [
        F.struct(
            F.count_if(_to_column(rule.among)).alias("checked"),
            F.count_if(_to_column(rule.among) & _to_column(rule.condition)).alias(
                "matched"
            ),
        ).alias(rule.name)
        for rule in rules
    ]
    when_clauses = " ".join(f"WHEN '{rule.name}' THEN {rule.passes}" for rule in rules)
    results_df = (
        df.agg(*count_exprs)
        .unpivot([], None, "rule", "counts")
        .select("rule", "counts.*")
    )
    return results_df.selectExpr("*", f"CASE rule {when_clauses} END AS passed")


def _to_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition
