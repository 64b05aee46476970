"""Named data quality rules. Each rule is a SQL predicate, and a null result counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

type Rules = Mapping[str, str]

FAILED_RULES = "failed_rules"


def violates_rule(predicate: str) -> Column:
    """Return whether a row fails the rule. The result is never null."""
    return expr(f"({predicate}) IS NOT TRUE")


def passes_all_rules(rules: Rules) -> Column:
    """Return whether a row passes all rules. The result is never null."""
    return ~violates_rule(
        " AND ".join(f"({predicate})" for predicate in rules.values()) or "TRUE"
    )


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the failed rules in alphabetical order."""
    return concat_ws(
        ",", *(when(violates_rule(rules[name]), name) for name in sorted(rules))
    )


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop rows that fail any rule."""
    return df.filter(passes_all_rules(rules))


def get_quarantined_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that ``expect_or_drop`` drops, with a ``failed_rules`` column."""
    return df.filter(~passes_all_rules(rules)).withColumn(
        FAILED_RULES, failed_rules(rules)
    )


def rule_metrics(df: DataFrame, rules: Rules, group_column: str) -> DataFrame:
    """For each group and rule, count the rows that pass, fail, and fail only that rule."""
    failure_flags = {
        f"_fails_{i}": violates_rule(rule) for i, rule in enumerate(rules.values())
    }
    failure_count = sum(col(flag).cast("int") for flag in failure_flags)
    metrics = [
        struct(
            lit(name).alias("rule_name"),
            count_if(~col(flag)).alias("passed_rows"),
            count_if(flag).alias("failed_rows"),
            count_if(col(flag) & (failure_count == 1)).alias("only_failure_rows"),
        )
        for name, flag in zip(rules, failure_flags, strict=True)
    ]
    return (
        df.withColumns(failure_flags)
        .groupBy(group_column)
        .agg(array(*metrics).alias("metrics"))
        .select(group_column, inline("metrics"))
    )
