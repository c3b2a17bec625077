"""The quality report: violations of every data-quality rule per layer and table.

Row rules are counted with one aggregation per table (``count_if`` per rule,
then unpivoted), key rules with one grouped aggregation, and referential rules
with anti joins, so each table is read once per rule family.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.operators import checks as ck
from starhouse.operators.joins import unmatched_rows
from starhouse.operators.versions import keep_latest
from starhouse.plans import silver as sv
from starhouse.plans.checks import OLDEST_BIRTHDATE, SALES_DATE_COLUMNS

REPORT_COLUMNS = ["layer", "table_name", "rule", "violations"]


def _date_rules() -> dict[str, Callable[[dt.datetime], Column]]:
    rules = {}
    for c, short in zip(SALES_DATE_COLUMNS, ["order_dt", "ship_dt", "due_dt"]):
        rules[f"{short}_invalid"] = lambda as_of, c=c: ck.int_date_offends(c)
        rules[f"{short}_unparseable"] = lambda as_of, c=c: ck.int_date_unparseable(c)
    return rules


def row_rules(layer: str) -> dict[str, dict[str, Callable[[dt.datetime], Column]]]:
    """Per table, the row rules of a layer: rule name -> (as_of -> offending-row condition)."""
    rules = {
        "crm_cust_info": {
            "whitespace": lambda as_of: ck.has_edge_spaces("cst_firstname") | ck.has_edge_spaces("cst_lastname"),
        },
        "crm_prd_info": {
            "whitespace": lambda as_of: ck.has_edge_spaces("prd_nm"),
            "cost_negative_or_null": lambda as_of: ck.negative_or_null("prd_cost"),
            "line_null": lambda as_of: F.col("prd_line").isNull(),
            "date_order": lambda as_of: ck.ends_before_start("prd_start_dt", "prd_end_dt"),
        },
        "crm_sales_details": {
            "amount_inconsistent": lambda as_of: fn.amount_inconsistent("sls_sales", "sls_quantity", "sls_price"),
        },
        "erp_cust_az12": {
            "bdate_out_of_range": lambda as_of: ck.date_out_of_range("bdate", OLDEST_BIRTHDATE, as_of),
        },
    }
    if layer == "bronze":
        rules["crm_sales_details"] = {**_date_rules(), **rules["crm_sales_details"]}
    return rules


def count_row_rules(layer: str, table: str, df: DataFrame, rules: dict, as_of: dt.datetime) -> DataFrame:
    """(layer, table_name, rule, violations) for row rules, in one pass over ``df``."""
    names = list(rules)
    wide = df.agg(*[F.count_if(F.coalesce(rules[r](as_of), F.lit(False))).alias(r) for r in names])
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in names])).alias("x")
    )
    return stacked.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "x.rule", "x.violations")


def count_key_rule(layer: str, table: str, df: DataFrame, key: str, rule: str = "key_duplicate_or_null") -> DataFrame:
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    offending = F.col("k").isNull() | (F.col("n") > 1)
    return per_key.agg(F.coalesce(F.sum(F.when(offending, F.col("n"))), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def layer_report(
    layer: str, tables: dict[str, DataFrame], as_of: dt.datetime, extra_rules: dict | None = None
) -> DataFrame:
    """Quality rows of the bronze or silver layer.

    ``extra_rules`` adds rules: {table: {rule name: as_of -> offending-row Column}}.
    """
    rules_by_table = row_rules(layer)
    for table, rules in (extra_rules or {}).items():
        rules_by_table[table] = {**rules_by_table.get(table, {}), **rules}
    parts = [count_key_rule(layer, "crm_cust_info", tables["crm_cust_info"], "cst_id")]
    for table, rules in rules_by_table.items():
        parts.append(count_row_rules(layer, table, tables[table], rules, as_of))
    return _union(parts)


def gold_report(dim_products: DataFrame, dim_customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Grain of the product dimension and referential integrity of the fact."""
    grain = (
        dim_products.groupBy("product_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("gold").alias("layer"), F.lit("dim_products").alias("table_name"), F.lit("product_grain").alias("rule"), "violations")
    )

    def missing(rule: str, key: str, dim: DataFrame) -> DataFrame:
        # Rows are counted per key first, so that a customer with very many sales is one row of the join.
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphans = unmatched_rows(per_key, per_key[key], dim.select(key), dim[key])
        return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
            F.lit("gold").alias("layer"), F.lit("fact_sales").alias("table_name"), F.lit(rule).alias("rule"), "violations"
        )

    return _union(
        [grain, missing("fact_missing_product", "product_key", dim_products), missing("fact_missing_customer", "customer_key", dim_customers)]
    )


def quality_report(
    bronze: dict[str, DataFrame],
    silver: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    as_of: dt.datetime,
    extra_rules: dict[str, dict] | None = None,
) -> DataFrame:
    """Violations of every rule per (layer, table_name, rule); zero violations are listed too.

    ``extra_rules`` maps a layer ('bronze' or 'silver') to additional row rules
    in the form taken by ``layer_report``; each is counted in the same pass as
    the built-in rules of its table.
    """
    extra_rules = extra_rules or {}
    return _union(
        [
            layer_report("bronze", bronze, as_of, extra_rules.get("bronze")),
            layer_report("silver", silver, as_of, extra_rules.get("silver")),
            gold_report(gold["dim_products"], gold["dim_customers"], gold["fact_sales"]),
        ]
    )


# -- bronze against silver ----------------------------------------------------------------------

COMPARED_RULES = {
    "name_whitespace": ("crm_cust_info", lambda as_of: ck.has_edge_spaces("cst_firstname") | ck.has_edge_spaces("cst_lastname")),
    "cost": ("crm_prd_info", lambda as_of: ck.negative_or_null("prd_cost")),
    "date_order": ("crm_prd_info", lambda as_of: ck.ends_before_start("prd_start_dt", "prd_end_dt")),
    "bdate_range": ("erp_cust_az12", lambda as_of: ck.date_out_of_range("bdate", OLDEST_BIRTHDATE, as_of)),
    "amount": ("crm_sales_details", lambda as_of: fn.amount_inconsistent("sls_sales", "sls_quantity", "sls_price")),
}


def bronze_vs_silver(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """(rule, bronze_violations, silver_violations): which defects the cleaning removed and which remain."""
    parts = []
    for layer, tables in (("bronze", bronze), ("silver", silver)):
        parts.append(count_key_rule(layer, "crm_cust_info", tables["crm_cust_info"], "cst_id", "customer_key"))
        by_table: dict[str, dict] = {}
        for rule, (table, cond) in COMPARED_RULES.items():
            by_table.setdefault(table, {})[rule] = cond
        for table, rules in by_table.items():
            parts.append(count_row_rules(layer, table, tables[table], rules, as_of))
    long = _union(parts)
    return long.groupBy("rule").agg(
        F.sum(F.when(F.col("layer") == "bronze", F.col("violations"))).cast("long").alias("bronze_violations"),
        F.sum(F.when(F.col("layer") == "silver", F.col("violations"))).cast("long").alias("silver_violations"),
    )


# -- what the cleaning changed ------------------------------------------------------------------


def _changes(table: str, df: DataFrame, pairs: dict[str, tuple[Column, Column]]) -> DataFrame:
    aggs = []
    for col, (b, s) in pairs.items():
        aggs += [
            F.count_if(b.isNotNull() & s.isNotNull() & (b != s)).alias(f"{col}__changed"),
            F.count_if(b.isNotNull() & s.isNull()).alias(f"{col}__nulled"),
            F.count_if(b.isNull() & s.isNotNull()).alias(f"{col}__filled"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__changed").cast("long").alias("changed"),
                F.col(f"{c}__nulled").cast("long").alias("nulled"),
                F.col(f"{c}__filled").cast("long").alias("filled"),
            )
            for c in pairs
        ]
    )
    return wide.select(F.explode(rows).alias("x")).select(
        F.lit(table).alias("table_name"), "x.column_name", "x.changed", "x.nulled", "x.filled"
    )


def repair_summary(bronze: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Per silver column: values the cleaning changed, set to NULL or filled.

    Cleaning is row-preserving (customers: the kept row), so each bronze value
    is compared with its cleaned value in the same projection; no join is needed.
    """
    cust = keep_latest(bronze["crm_cust_info"].where(F.col("cst_id").isNotNull()), ["cst_id"], sv.customer_version_order())
    b = F.col
    parts = [
        _changes(
            "crm_cust_info",
            cust,
            {c: (b(c), fn.trim_spaces(c)) for c in ["cst_firstname", "cst_lastname"]},
        ),
        _changes("crm_prd_info", bronze["crm_prd_info"], {"prd_cost": (b("prd_cost"), F.coalesce(b("prd_cost"), F.lit(0)))}),
        _changes(
            "crm_sales_details",
            bronze["crm_sales_details"],
            {
                "sls_sales": (b("sls_sales"), fn.repaired_sales("sls_sales", "sls_quantity", "sls_price")),
                "sls_price": (b("sls_price"), fn.repaired_price("sls_sales", "sls_quantity", "sls_price")),
                **{c: (b(c), fn.date_as_int(fn.int_to_date(c))) for c in SALES_DATE_COLUMNS},
            },
        ),
        _changes(
            "erp_cust_az12",
            bronze["erp_cust_az12"],
            {"cid": (b("cid"), fn.strip_prefix("cid", "NAS")), "bdate": (b("bdate"), fn.not_after("bdate", as_of))},
        ),
        _changes("erp_loc_a101", bronze["erp_loc_a101"], {"cid": (b("cid"), fn.remove_char("cid", "-"))}),
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reference SQL (DuckDB dialect) -------------------------------------------------------------

_DATE_RULES_SQL = {}
for _c, _short in zip(SALES_DATE_COLUMNS, ["order_dt", "ship_dt", "due_dt"]):
    _DATE_RULES_SQL[f"{_short}_invalid"] = f"{_c} IS NULL OR {_c} NOT BETWEEN 19000101 AND 20500101"
    _DATE_RULES_SQL[f"{_short}_unparseable"] = (
        f"{_c} BETWEEN 19000101 AND 20500101 AND try_strptime(CAST({_c} AS VARCHAR), '%Y%m%d') IS NULL"
    )

AMOUNT_RULE_SQL = (
    "sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 "
    "OR sls_price <= 0 OR sls_sales != sls_quantity * sls_price"
)
NAME_WHITESPACE_SQL = "cst_firstname != trim(cst_firstname, ' ') OR cst_lastname != trim(cst_lastname, ' ')"
BDATE_RULE_SQL = "bdate < DATE '1924-01-01' OR bdate > DATE '2026-07-01'"


def row_rules_sql(layer: str) -> dict[str, dict[str, str]]:
    rules = {
        "crm_cust_info": {"whitespace": NAME_WHITESPACE_SQL},
        "crm_prd_info": {
            "whitespace": "prd_nm != trim(prd_nm, ' ')",
            "cost_negative_or_null": "prd_cost < 0 OR prd_cost IS NULL",
            "line_null": "prd_line IS NULL",
            "date_order": "prd_end_dt < prd_start_dt",
        },
        "crm_sales_details": {"amount_inconsistent": AMOUNT_RULE_SQL},
        "erp_cust_az12": {"bdate_out_of_range": BDATE_RULE_SQL},
    }
    if layer == "bronze":
        rules["crm_sales_details"] = {**_DATE_RULES_SQL, **rules["crm_sales_details"]}
    return rules


def _key_rule_sql(layer: str, relation: str, rule: str = "key_duplicate_or_null") -> str:
    return f"""SELECT '{layer}' AS layer, 'crm_cust_info' AS table_name, '{rule}' AS rule,
CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT cst_id AS k, count(*) AS n FROM {relation} GROUP BY cst_id) t"""


def _row_rule_sql(layer: str, table: str, relation: str, rule: str, cond: str) -> str:
    return f"""SELECT '{layer}' AS layer, '{table}' AS table_name, '{rule}' AS rule,
CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) AS violations FROM {relation}"""


def _silver_relations() -> dict[str, str]:
    return {
        "crm_cust_info": f"({sv.SILVER_CUSTOMERS_SQL}) s",
        "crm_prd_info": f"({sv.SILVER_PRODUCTS_SQL}) s",
        "crm_sales_details": f"({sv.SILVER_SALES_SQL}) s",
        "erp_cust_az12": f"({sv.SILVER_DEMOGRAPHICS_SQL}) s",
        "erp_loc_a101": f"({sv.SILVER_LOCATIONS_SQL}) s",
        "erp_px_cat_g1v2": f"({sv.SILVER_CATEGORIES_SQL}) s",
    }


def _layer_report_sql(layer: str, relations: dict[str, str]) -> list[str]:
    parts = [_key_rule_sql(layer, relations["crm_cust_info"])]
    for table, rules in row_rules_sql(layer).items():
        parts += [_row_rule_sql(layer, table, relations[table], r, c) for r, c in rules.items()]
    return parts


def _quality_report_sql() -> str:
    from starhouse.plans import gold as gd

    bronze = {t: t for t in _silver_relations()}
    gold_parts = [
        f"""SELECT 'gold' AS layer, 'dim_products' AS table_name, 'product_grain' AS rule,
CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations
FROM (SELECT product_number, count(*) AS n FROM ({gd.DIM_PRODUCTS_SQL}) d GROUP BY product_number) t""",
        f"""SELECT 'gold', 'fact_sales', 'fact_missing_product', CAST(count(*) AS BIGINT) FROM ({gd.FACT_SALES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM ({gd.DIM_PRODUCTS_SQL}) d WHERE d.product_key = f.product_key)""",
        f"""SELECT 'gold', 'fact_sales', 'fact_missing_customer', CAST(count(*) AS BIGINT) FROM ({gd.FACT_SALES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM ({gd.DIM_CUSTOMERS_SQL}) d WHERE d.customer_key = f.customer_key)""",
    ]
    return " UNION ALL ".join(
        _layer_report_sql("bronze", bronze) + _layer_report_sql("silver", _silver_relations()) + gold_parts
    )


QUALITY_REPORT_SQL = _quality_report_sql()

# Rows of the quality report: one per (layer, table, rule).
QUALITY_REPORT_ROWS = sum(1 + sum(len(r) for r in row_rules_sql(layer).values()) for layer in ("bronze", "silver")) + 3

_COMPARED_RULES_SQL = {
    "name_whitespace": ("crm_cust_info", NAME_WHITESPACE_SQL),
    "cost": ("crm_prd_info", "prd_cost < 0 OR prd_cost IS NULL"),
    "date_order": ("crm_prd_info", "prd_end_dt < prd_start_dt"),
    "bdate_range": ("erp_cust_az12", BDATE_RULE_SQL),
    "amount": ("crm_sales_details", AMOUNT_RULE_SQL),
}


def _bronze_vs_silver_sql() -> str:
    parts = []
    for layer, relations in (("bronze", {t: t for t in _silver_relations()}), ("silver", _silver_relations())):
        parts.append(_key_rule_sql(layer, relations["crm_cust_info"], "customer_key"))
        parts += [_row_rule_sql(layer, t, relations[t], r, c) for r, (t, c) in _COMPARED_RULES_SQL.items()]
    long = " UNION ALL ".join(parts)
    return f"""SELECT rule, CAST(sum(violations) FILTER (WHERE layer = 'bronze') AS BIGINT) AS bronze_violations,
CAST(sum(violations) FILTER (WHERE layer = 'silver') AS BIGINT) AS silver_violations
FROM ({long}) t GROUP BY rule"""


BRONZE_VS_SILVER_CHECKS_SQL = _bronze_vs_silver_sql()


def _changes_sql(table: str, relation: str, pairs: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
CAST(count(*) FILTER (WHERE ({b}) IS NOT NULL AND ({s}) IS NOT NULL AND ({b}) != ({s})) AS BIGINT) AS changed,
CAST(count(*) FILTER (WHERE ({b}) IS NOT NULL AND ({s}) IS NULL) AS BIGINT) AS nulled,
CAST(count(*) FILTER (WHERE ({b}) IS NULL AND ({s}) IS NOT NULL) AS BIGINT) AS filled
FROM {relation}"""
        for c, (b, s) in pairs.items()
    )


def _date_int_sql(c: str) -> str:
    return (
        f"CAST(strftime(CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN "
        f"CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END, '%Y%m%d') AS INTEGER)"
    )


_KEPT_CUSTOMERS_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC
  NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
  cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn FROM crm_cust_info WHERE cst_id IS NOT NULL) r
  WHERE rn = 1) k"""
_REPAIRED_SALES_SQL = (
    "CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price) "
    "THEN sls_quantity * abs(sls_price) ELSE sls_sales END"
)
_REPAIRED_PRICE_SQL = (
    "CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) "
    "ELSE sls_price END"
)

SILVER_REPAIR_SUMMARY_SQL = " UNION ALL ".join(
    [
        _changes_sql(
            "crm_cust_info",
            _KEPT_CUSTOMERS_SQL,
            {c: (c, f"trim({c}, ' ')") for c in ["cst_firstname", "cst_lastname"]},
        ),
        _changes_sql("crm_prd_info", "crm_prd_info", {"prd_cost": ("prd_cost", "coalesce(prd_cost, 0)")}),
        _changes_sql(
            "crm_sales_details",
            "crm_sales_details",
            {
                "sls_sales": ("sls_sales", _REPAIRED_SALES_SQL),
                "sls_price": ("sls_price", _REPAIRED_PRICE_SQL),
                **{c: (c, _date_int_sql(c)) for c in SALES_DATE_COLUMNS},
            },
        ),
        _changes_sql(
            "erp_cust_az12",
            "erp_cust_az12",
            {
                "cid": ("cid", "CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END"),
                "bdate": ("bdate", "CASE WHEN bdate > DATE '2026-07-01' THEN NULL ELSE bdate END"),
            },
        ),
        _changes_sql("erp_loc_a101", "erp_loc_a101", {"cid": ("cid", "replace(cid, '-', '')")}),
    ]
)
