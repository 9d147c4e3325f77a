"""Field rule checks: enums, compact dates, 64-bit integers and full-match patterns.

The rule catalogue is configuration (one row per rule, a few dozen at most),
so it is read on the driver and compiled into ONE aggregation over the table:
each rule contributes a ``checked`` and a ``violations`` counter. Regular
expressions become literals, compiled once per task. A catalogue of very many
rules takes several such aggregations of ``RULES_AT_ONCE`` rules each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.functions import compact_date
from keyfeed.functions.util import quote_name

RULES_AT_ONCE = 500

_INT64 = r"^-?[0-9]+\z"


def _full_match(pattern: str) -> str:
    # \z pins the end so that '$' cannot match before a trailing newline.
    return f"^(?:{pattern})\\z"


def _violates(rule: str, value: Column, allowed, pattern, date_format) -> Column:
    """True when one non-NULL item breaks the rule."""
    if rule == "one_of":
        return ~value.isin(*(allowed or []))
    if rule == "date":
        fmt = date_format or "yyyyMMdd"
        ok = compact_date(value) if fmt == "yyyyMMdd" else F.try_to_date(value, fmt)
        return ok.isNull()
    if rule == "int64":
        return ~(value.rlike(_INT64) & (F.length(value) > 0) & value.try_cast("bigint").isNotNull())
    if rule == "pattern":
        if pattern is None:
            # Nothing can match a missing pattern, as nothing is one of an empty list.
            return F.lit(True)
        return ~value.rlike(_full_match(pattern))
    raise ValueError(f"unknown rule kind: {rule!r}")


def _string_elements(cell: Column) -> Column:
    """The cell as an array of strings when it is a JSON array holding only strings and nulls, else NULL."""
    v = F.try_parse_json(cell)
    t = F.schema_of_variant(v)
    strings_only = t.isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(strings_only, F.try_variant_get(v, "$", "array<string>"))


def _counts(table: DataFrame, rules: list) -> DataFrame:
    """How many values each rule checked and found in violation: (rule_id, checked, violations)."""
    aggs = []
    for r in rules:
        cell = F.col(quote_name(r["field"]))
        if r["per_element"]:
            elems = _string_elements(cell)
            items = F.filter(elems, lambda e: e.isNotNull())
            bad = F.size(F.filter(items, lambda e: _violates(r["rule"], e, r["allowed"], r["pattern"], r["date_format"])))
            checked = F.when(cell.isNull(), 0).when(elems.isNull(), 1).otherwise(F.size(items))
            violations = F.when(cell.isNull(), 0).when(elems.isNull(), 1).otherwise(bad)
            counts = [F.sum(checked), F.sum(violations)]
        else:
            broken = _violates(r["rule"], cell, r["allowed"], r["pattern"], r["date_format"])
            counts = [F.count_if(cell.isNotNull()), F.count_if(cell.isNotNull() & broken)]
        aggs += [counts[0].alias(f"r{r['rule_id']}__checked"), counts[1].alias(f"r{r['rule_id']}__bad")]
    parts = ", ".join(f"{r['rule_id']}L, `r{r['rule_id']}__checked`, `r{r['rule_id']}__bad`" for r in rules)
    return table.agg(*aggs).selectExpr(f"stack({len(rules)}, {parts}) as (rule_id, checked, violations)")


def field_conformance(table: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule's field, checked values and violations; 0 for fields that the table lacks."""
    columns = set(table.columns)
    present = [r for r in rules.collect() if r["field"] in columns]
    out = rules.select("rule_id", "field")
    zero = F.lit(0).cast("bigint")
    if not present:
        return out.withColumns({"checked": zero, "violations": zero})
    blocks = [present[i : i + RULES_AT_ONCE] for i in range(0, len(present), RULES_AT_ONCE)]
    counts = reduce(DataFrame.unionByName, [_counts(table, block) for block in blocks])
    # Both sides have one row per rule; this join never touches table rows.
    joined = out.join(counts, "rule_id", "left")
    return joined.select(
        "rule_id",
        "field",
        F.coalesce(F.col("checked").cast("bigint"), zero).alias("checked"),
        F.coalesce(F.col("violations").cast("bigint"), zero).alias("violations"),
    )
