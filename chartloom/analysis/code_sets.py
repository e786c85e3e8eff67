"""Frequent itemset mining over extracted diagnosis codes."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.codes import case_codes
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each `codes` itemset with each code in `rest`, keeping the subsequent codes as the new `rest`."""
    return itemsets.selectExpr("*", "posexplode(rest) AS (place, code)").selectExpr(
        "array_append(codes, code) AS codes",
        "slice(rest, place + 2, size(rest)) AS rest",
        "patients",
    )


def _prune_infrequent(itemsets: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Filter each `rest` array to the codes that extend `codes` to a frequent itemset."""
    extensions = frequent_itemsets.groupBy("codes").agg(
        F.expr("collect_list(ending) AS endings")
    )
    with_extensions = lookup_join(itemsets, extensions, ["codes"], "inner")
    return with_extensions.selectExpr(
        "codes", "array_intersect(rest, endings) AS rest", "patients"
    )


def find_frequent_itemsets(
    codes: DataFrame,
    max_size: int = 4,
    min_patients: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return itemsets of 2 to `max_size` codes that meet both `min_patients` and `min_support`, with their lift.

    Support is the fraction of patients with the itemset. Only frequent itemsets are extended, one code at a time
    (Apriori), which avoids enumerating every combination for a patient with thousands of codes. MLlib's FP-growth
    has no itemset size limit, so a few similar long charts would make its cost exponential.
    """
    patient_codes = materialize(
        case_codes(codes).select("patient_id", "icd10_code").distinct(), "held-codes"
    )
    num_patients = patient_codes.select("patient_id").distinct().count()
    is_frequent = (
        f"patients >= {max(min_patients, math.ceil(num_patients * min_support))}"
    )
    frequent_codes = materialize(
        patient_codes.groupBy("icd10_code")
        .agg(F.expr("count(*) AS patients"))
        .filter(is_frequent),
        "single-codes",
    )

    frequent_patient_codes = lookup_join(
        patient_codes, frequent_codes, ["icd10_code"], "left_semi"
    )
    baskets = frequent_patient_codes.groupBy("patient_id").agg(
        F.expr("sort_array(collect_list(icd10_code)) AS rest")
    )
    basket_counts = baskets.groupBy("rest").agg(
        F.expr("count(*) AS patients"), F.expr("CAST(array() AS ARRAY<STRING>) codes")
    )
    itemsets = materialize(basket_counts, "baskets")

    levels = []
    for _ in range(2, max_size + 1):
        itemsets = _extend_itemsets(itemsets)
        candidates = itemsets.selectExpr("codes", "explode(rest) AS ending", "patients")
        candidate_counts = candidates.groupBy("codes", "ending").agg(
            F.expr("sum(patients) AS patients")
        )
        levels.append(
            materialize(candidate_counts.filter(is_frequent), "frequent-sets")
        )
        itemsets = _prune_infrequent(itemsets, levels[-1])

    frequent_itemsets = reduce(DataFrame.unionByName, levels).selectExpr(
        "array_append(codes, ending) AS codes", "patients"
    )
    items = frequent_itemsets.selectExpr("*", "explode(codes) AS icd10_code")
    code_support = frequent_codes.selectExpr(
        "icd10_code", f"patients / {num_patients} AS share"
    )
    expected_support = (
        items.join(code_support, "icd10_code")
        .groupBy("codes", "patients")
        .agg(F.product("share").alias("chance"))
    )
    return expected_support.selectExpr(
        "array_join(codes, ',') AS code_set",
        "bigint(size(codes)) AS set_size",
        "patients",
        f"patients / {num_patients} / chance AS lift",
    )
