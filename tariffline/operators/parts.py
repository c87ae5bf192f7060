"""Spare-part exclusion by the catalog's per-company text and price rules."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline.operators.filters import catalog_companies
from tariffline.sources.catalog import read_model_catalog


def company_part_rules(catalog: DataFrame) -> DataFrame:
    """Per catalog company, the array of its non-neutral (pattern, min price) rules.

    A rule on any catalog row applies to the whole company. Companies without
    rules get an empty array, so they still count as catalog companies.
    """
    cat = read_model_catalog(catalog).where(F.col("company").isNotNull())
    rule = F.struct(F.col("catalog_order").alias("order"), F.col("parts_pattern").alias("p"),
                    F.col("min_price").alias("m"))
    active = (F.col("parts_pattern") != "") | (F.col("min_price") != 0)
    rules_list = F.filter(F.collect_list(F.when(active, rule)), lambda r: r.isNotNull())
    return (cat.groupBy(F.col("company").alias("Competitor"))
            .agg(F.array_sort(rules_list).alias("_rules")))


def _drops(rule, text, price):
    has_p = rule["p"] != ""
    has_m = rule["m"] != 0
    hit = F.regexp_like(text, rule["p"])
    both = has_p & has_m & hit & F.coalesce(price < rule["m"], F.lit(False))
    only_m = ~has_p & has_m & F.coalesce(price <= rule["m"], F.lit(False))
    only_p = has_p & ~has_m & hit
    return F.coalesce(both | only_m | only_p, F.lit(False))


def _joined(patterns: set[str]) -> list[str]:
    """Patterns that find what any of the given ones finds; those that number or name groups stay alone."""
    alone = {p for p in patterns if re.search(r"\\[1-9k]|\(\?<[^=!]", p)}
    rest = sorted(patterns - alone)
    return [*sorted(alone), *(["|".join(f"(?:{p})" for p in rest)] if rest else [])]


def part_condition(catalog: DataFrame, text: Column, price: Column) -> tuple[list[str], Column]:
    """The catalog's companies, and whether any rule of the row's company marks a spare part.

    A company's patterns are joined into one per price limit and stand in the plan as constants, so each is
    compiled once a task and not once a row. The rules come to the driver: they are part of the catalog sheet.
    """
    companies, condition = [], F.lit(False)
    for company, found in company_part_rules(catalog).collect():
        companies.append(company)
        limits, hits = {r.m for r in found if not r.p}, []
        if limits:
            hits.append(price <= max(limits))
        for limit in sorted({r.m for r in found if r.p}):
            matches = [F.regexp_like(text, F.lit(p)) for p in _joined({r.p for r in found if r.p and r.m == limit})]
            either = reduce(or_, matches)
            hits.append((price < limit) & either if limit else either)
        if hits:
            condition = F.when(F.col("Competitor") == company, F.coalesce(reduce(or_, hits), F.lit(False))).otherwise(condition)
    return companies, condition


def flag_parts(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``_is_part``: true when any rule of the row's company marks it a spare part.

    Rows of competitors the catalog does not list are removed. Patterns are
    case-sensitive regular expressions searched anywhere in the description;
    prices are the truncated EUR unit prices.
    """
    text = F.coalesce(F.col("Detailed_Description"), F.lit(""))
    companies, condition = part_condition(catalog, text, F.col("Euros_Unit_Price"))
    return df.where(F.col("Competitor").isin(companies)).withColumn("_is_part", condition)


def quarantine_parts(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows the parts rules drop, with the first dropping rule in sheet order.

    Adds ``rule_order`` (the catalog row carrying the rule), ``parts_pattern``
    and ``min_price``; ``''`` and 0 mark an unset half of the rule.
    """
    rules_by_company = F.broadcast(company_part_rules(catalog))  # one row a company
    text = F.coalesce(F.col("Detailed_Description"), F.lit(""))
    price = F.col("Euros_Unit_Price")
    first = F.get(F.filter("_rules", lambda r: _drops(r, text, price)), 0)
    parts = flag_parts(df, catalog).where("_is_part").drop("_is_part")  # only these are tried rule by rule
    return (parts.join(rules_by_company, "Competitor", "inner").withColumn("_first", first)
            .withColumns({"rule_order": F.col("_first")["order"], "parts_pattern": F.col("_first")["p"],
                          "min_price": F.col("_first")["m"]})
            .drop("_rules", "_first"))


def exclude_parts(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep catalog-company rows that no parts rule drops."""
    return flag_parts(df, catalog).where(~F.col("_is_part")).drop("_is_part")


def split_parts(df: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined part rows) of the catalog companies."""
    flagged = flag_parts(df, catalog)
    return (flagged.where(~F.col("_is_part")).drop("_is_part"),
            flagged.where(F.col("_is_part")).drop("_is_part"))


__all__ = ["catalog_companies", "company_part_rules", "flag_parts", "exclude_parts", "split_parts",
           "quarantine_parts"]
