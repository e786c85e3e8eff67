"""Compare approximate and iterative jobs with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from chartloom.analysis.bootstrap import bootstrap_f1_intervals
from chartloom.analysis.code_sets import find_frequent_itemsets
from chartloom.analysis.hierarchy import build_lineages
from chartloom.analysis.monitoring import estimate_patients_per_code
from chartloom.plans.auditing.jobs import approx_patients_per_code
from chartloom.plans.combining.jobs import weighted_consensus
from chartloom.plans.diagnosing.jobs import bootstrap_f1_interval, code_outcomes
from chartloom.plans.preparing.jobs import approx_token_quantiles
from tests.support import run_sql_definition, run_sql, make_source_df, collect_tuples

CODES_SCHEMA = "experiment_id string, patient_id string, icd10_code_normalized string"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_token_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    token_counts = defaultdict(list)
    for row in run_sql(
        data_dir, "SELECT * FROM batched_events b WHERE b.batched_events IS NOT NULL"
    ):
        for period in (f"{row['loaded_at']:%Y-%m}", "all"):
            token_counts[period].append(len(row["batched_events"]) / 4)
    rows = approx_token_quantiles(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(token_counts)
    for period, count, max_tokens, *estimates in rows:
        sorted_counts = sorted(token_counts[period])
        assert (count, max_tokens) == (len(sorted_counts), sorted_counts[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = max(math.floor((q - 0.005) * count), 1)
            high = min(math.ceil((q + 0.005) * count), count)
            assert sorted_counts[low - 1] <= estimate <= sorted_counts[high - 1]


def test_approx_patients_per_code_is_close_to_exact_count(spark, data_dir):
    patients = defaultdict(list)
    for row in run_sql_definition(data_dir, "extracted_codes"):
        for period in (
            (f"{row['extracted_at']:%Y-%m}", "all")
            if row["icd10_code_normalized"]
            else ()
        ):
            patients[row["icd10_code_normalized"], period].append(row["patient_id"])
    rows = approx_patients_per_code(spark, data_dir).collect()
    assert len(rows) == len(patients)
    for code, period, occurrences, estimate in rows:
        assert occurrences == len(patients[code, period])
        assert estimate == pytest.approx(len(set(patients[code, period])), rel=0.05)


def test_merged_sketches_count_distinct_patients(spark):
    codes_df = spark.range(300_000).selectExpr(
        "'e' AS experiment_id",
        "string(id div 3) AS patient_id",
        "'A01' AS icd10_code_normalized",
        "make_timestamp_ntz(2025, int(1 + id % 3), 1, 0, 0, 0) AS extracted_at",
    )
    estimates = [
        row.approx_patients for row in estimate_patients_per_code(codes_df).collect()
    ]
    assert estimates == pytest.approx([100_000] * 4, rel=0.03)


def test_weighted_consensus_matches_reference_implementation(spark, data_dir):
    supporters = defaultdict(set)
    voters = defaultdict(set)
    for row in run_sql_definition(data_dir, "case_codes"):
        supporters[row["patient_id"], row["icd10_code"]].add(row["experiment_id"])
        voters[row["patient_id"]].add(row["experiment_id"])
    weights = dict.fromkeys(set().union(*voters.values()), 1.0)
    for _ in range(11):
        support = {
            c: sum(map(weights.get, supporters[c]))
            / sum(map(weights.get, voters[c[0]]))
            for c in supporters
        }
        for experiment_id in weights:
            prediction_support = [
                support[c] for c in supporters if experiment_id in supporters[c]
            ]
            weights[experiment_id] = (
                2
                * sum(prediction_support)
                / (
                    len(prediction_support)
                    + sum(
                        support[c] for c in supporters if experiment_id in voters[c[0]]
                    )
                )
            )
    expected = [
        (*c, len(supporters[c]), pytest.approx(support[c], rel=1e-9))
        for c in sorted(supporters)
    ]
    assert collect_tuples(weighted_consensus(spark, data_dir)) == expected


def test_bootstrap_intervals_match_case_resampling(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    cases = defaultdict(list)
    for row in run_sql_definition(data_dir, "case_counts"):
        cases[row["experiment_id"]].append(
            (2 * row["tp"], 2 * row["tp"] + row["fp"] + row["fn"])
        )
    rows = bootstrap_f1_interval(spark, data_dir).collect()
    assert {row.experiment_id: row.cases for row in rows} == {
        experiment_id: len(f1_terms) for experiment_id, f1_terms in cases.items()
    }
    for row in rows:
        numerators, denominators = np.array(cases[row.experiment_id]).T
        sample_indices = np.random.default_rng(0).integers(
            row.cases, size=(20_000, row.cases)
        )
        low, high = np.quantile(
            numerators[sample_indices].sum(axis=1)
            / denominators[sample_indices].sum(axis=1),
            [0.025, 0.975],
        )
        assert row.micro_f1 == numerators.sum() / denominators.sum()
        assert (row.f1_low, row.f1_high) == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )


def test_bootstrap_intervals_ignore_row_order(spark, awkward_dir):
    outcomes_df = code_outcomes(spark, awkward_dir)
    intervals = collect_tuples(bootstrap_f1_intervals(outcomes_df))
    assert intervals == collect_tuples(
        bootstrap_f1_intervals(outcomes_df.repartition(5, "icd10_code"))
    )
    assert all(low == f1 == high for _, cases, f1, low, high in intervals if cases == 1)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample("ABCDEFGHIJ", rng.randint(1, 7))) for _ in range(40)
    ] + [list("ABCDE")] * 3
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in combinations(basket, size)
    )
    total = len(baskets)
    expected = [
        (
            ",".join(codes),
            len(codes),
            n,
            pytest.approx(n / total / math.prod(counts[c,] / total for c in codes)),
        )
        for codes, n in sorted(counts.items())
        if len(codes) > 1 and n >= 3
    ]
    rows = [
        ("e", str(patient_id), code)
        for patient_id, basket in enumerate(baskets)
        for code in [*basket, basket[0], ""]
    ]
    assert (
        collect_tuples(
            find_frequent_itemsets(spark.createDataFrame(rows, CODES_SCHEMA))
        )
        == expected
    )


def test_patient_with_every_code_does_not_cause_combinatorial_explosion(spark):
    rows = [
        ("e", patient_id, f"C{n}")
        for n in range(600)
        for patient_id in ("everything", f"a{n}", f"b{n}")
    ]
    assert (
        find_frequent_itemsets(spark.createDataFrame(rows, CODES_SCHEMA)).count() == 0
    )


def test_lineages_handle_deep_hierarchies_and_cycles(spark):
    parents = {f"chain {n}": f"chain {n + 1}" for n in range(70)}
    parents |= {f"loop {n}": f"loop {(n + 1) % 7}" for n in range(7)}
    catalog_df = make_source_df(
        spark,
        "code_catalog",
        ({"icd10_code": c, "parent_code": p} for c, p in parents.items()),
    )
    lengths = {
        row.icd10_code: len(row.lineage) for row in build_lineages(catalog_df).collect()
    }
    assert lengths == {f"chain {n}": 70 - n for n in range(70)} | {
        f"loop {n}": 7 for n in range(7)
    }
