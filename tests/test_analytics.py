"""Analyses against brute-force versions on made-up rows, and the shape of their plans."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tierflow.operators.cube import cube_totals
from tierflow.operators.graph import linked_groups
from tierflow.operators.matching import near_texts
from tierflow.operators.quality import find_spelling_mismatches
from tierflow.operators.ranking import band_of, band_starts
from tierflow.plans import analytics, checks


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_duplicate_candidates_equal_a_comparison_of_all_pairs(spark, max_edits):
    rng = random.Random(3)
    first, last = ["Ana", "Añá", "Jo", "Maria", "Mária", "李"], ["Li", "Lee", "Leé", "Garcia", "Garzia", "O"]
    people, born, default_date = [], [], dt.date(1900, 1, 1)
    for i in range(150):
        name = [rng.choice(first), rng.choice(last)]
        for _ in range(rng.randrange(3)):  # typing errors: a letter more, fewer or other
            k, at = rng.randrange(2), rng.randrange(4)
            name[k] = name[k][:at] + rng.choice(["", "x", "é"]) + name[k][at + rng.randrange(2):]
        people.append((i, f"K{i}", name[0] if i % 40 else None, name[1]))
        for _ in range(1 + (i % 10 == 0)):
            born.append((f"K{i}", default_date if i % 3 == 0 else dt.date(1990, 1, 1 + rng.randrange(3))))
    born += [("K1", None), ("unknown", default_date)]
    customers = spark.createDataFrame(people, "cst_id long, cst_key string, cst_firstname string, cst_lastname string")
    got = _bag(analytics.duplicate_customer_candidates(
        customers, spark.createDataFrame(born, "cid string, bdate date"), max_edits))
    dates = {i: {d for c, d in born if c == key and d} for i, key, _, _ in people}
    expected = Counter()
    for (i, _, f1, l1), (j, _, f2, l2) in itertools.combinations([p for p in people if p[2] and p[3]], 2):
        n = _edits(f"{f1} {l1}".lower(), f"{f2} {l2}".lower())
        if n <= max_edits and dates[i] & dates[j]:
            expected[i, j, min(dates[i] & dates[j]), n] += 1
    assert len(expected) > 50 and got == expected


def test_near_names_meet_without_sending_all_of_them_to_every_executor(spark):
    people = spark.createDataFrame([("d", "ana li"), ("d", "anna li"), ("e", "ana li"), ("d", None)], "born string, name string")
    near = near_texts(people, "born", "name")
    assert _bag(near) == Counter([("d", "ana li", "anna li", 1)])
    # The shortened names are many times the input, whatever size Spark expects from the few names here.
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [left" in plan and "BroadcastHashJoin [left" not in plan


def test_cube_equals_brute_force_and_never_expands_rows(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 2024, 2025]), rng.choice([None, "a", "b"]), rng.choice([None, 5, -1]),
             rng.choice([None, "o1", "o2", "o3"]), rng.randrange(4)) for _ in range(80)]
    df = spark.createDataFrame(rows, "year int, country string, amount int, ord string, cust int")
    out = cube_totals(df, ["year", "country"], {"total": "amount"}, {"orders": "ord", "customers": "cust"})
    expected = Counter()
    for level in ((), (0,), (1,), (0, 1)):
        cells = {}
        for r in rows:
            cells.setdefault(tuple(r[k] if k in level else None for k in (0, 1)), []).append(r)
        for cell, held in cells.items():
            amounts = [r[2] for r in held if r[2] is not None]
            expected["+".join(("year", "country")[k] for k in level), *cell, sum(amounts) if amounts else None,
                     len({r[3] for r in held} - {None}), len({r[4] for r in held}), len(held)] += 1
    assert _bag(out) == expected
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
    assert cube_totals(df.limit(0), ["year"], {"total": "amount"}, {"orders": "ord"}).count() == 0


def test_together_counts_and_lift(spark):
    rows = [("o1", "a"), ("o1", "b"), ("o1", "a"), ("o2", "a"), ("o3", None), (None, "b"), ("o4", "b"), ("o4", "a"), ("o5", "c")]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    assert _bag(analytics.products_bought_together(sales)) == Counter([("a", "b", 2, 3, 2, 2 * 4 / (3 * 2))])


@pytest.mark.parametrize("values", [[], [None], [None, None, 3], [1] * 7 + [2], list(range(11)), [5, None, 5, 7, 9, 9, 9, -2]])
def test_bands_equal_shares_of_smaller_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(3)
    got = _bag(df.select("v", band_of("v", band_starts(df, "v", 5))))
    def worse(v):
        return sum(v is not None and (w is None or w < v) for w in values)
    assert got == Counter((v, 1 + 5 * worse(v) // len(values)) for v in values)


def test_spelling_mismatches_in_every_relation(spark):
    def keys(name, *values):
        return spark.createDataFrame([(v,) for v in values], f"{name} string")

    raw = keys("cid", "NASkc1", "nasKC1", "kc1  ", "KC1", " KC1", None, "NASNASKC1", "NAS", "KC9\t")
    silver = {
        "crm_cust_info": keys("cst_key", "KC1", "KC2 ", "KC2", None, "KC9"),
        "erp_loc_a101": keys("cid", "kc2", "kc2", "KC2", "KC2  ", None),
        "crm_prd_info": spark.createDataFrame([("ca_tn", "AB-1"), ("CA_TN", "ab-1"), (None, None), ("CA_TN ", "X")],
                                              "cat_id string, prd_key string"),
        "erp_px_cat_g1v2": keys("id", "CA_TN", "CA_TN", None),
        "crm_sales_details": keys("sls_prd_key", "Ab-1", "AB-1 ", "AB-1", "x", " x", None, "Ab-1"),
    }
    assert _bag(checks.key_spelling_mismatches(silver, raw)) == Counter([
        ("demographics", "kc1", "KC1", 1), ("demographics", "nasKC1", "KC1", 1), ("demographics", "kc1  ", "KC1", 1),
        ("locations", "kc2", "KC2", 2), ("locations", "kc2", "KC2 ", 2),
        ("locations", "KC2  ", "KC2", 1), ("locations", "KC2  ", "KC2 ", 1),
        ("categories", "ca_tn", "CA_TN", 1), ("categories", "CA_TN ", "CA_TN", 1),
        ("sales", "Ab-1", "AB-1", 2), ("sales", "Ab-1", "ab-1", 2), ("sales", "AB-1 ", "AB-1", 1),
        ("sales", "AB-1 ", "ab-1", 1), ("sales", "x", "X", 1)])
    assert find_spelling_mismatches(raw.limit(0), "cid", raw, "cid").count() == 0


def test_linked_groups_follow_chains_of_any_length(spark):
    rng = random.Random(7)
    order = rng.sample(range(200), 200)
    links = [*zip(order[:90], order[1:91]), (order[95], order[96]), (order[96], order[97]), (order[97], order[95]),
             (order[99], order[99]), (order[96], order[95])]
    expected = Counter([(n, min(order[:91])) for n in order[:91]] + [(n, min(order[95:98])) for n in order[95:98]])
    assert _bag(linked_groups(spark.createDataFrame(links, "x long, y long"), "x", "y")) == expected
    assert linked_groups(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_merged_customers_count_orders_once_per_person(spark):
    customers = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "cst_id long")
    pairs = spark.createDataFrame([(2, 3), (3, 5)], "customer_id_a long, customer_id_b long")
    sales = spark.createDataFrame(
        [(2, "o1", 5), (5, "o1", None), (5, "o2", 7), (3, None, 1), (1, "o3", 2), (1, "o3", 2), (9, "o9", 9), (None, "o1", 9)],
        "sls_cust_id long, sls_ord_num string, sls_sales int")
    assert _bag(analytics.merge_duplicate_customers(customers, pairs, sales)) == Counter(
        [(1, 1, 1, 1, 2, 4), (4, 4, 1, 0, 0, 0), *[(i, 2, 3, 2, 4, 13) for i in (2, 3, 5)]])


def test_late_arrivals_by_file_and_delay(spark):
    name = "source_crm/sales_details_20240401_000001.csv"
    rows = [(name, "o1", 20240301), (name, "o1", 20240301), (name, None, 20240301), (name, "O1", 20240301),
            (name, "o1", 20240302), (name, "o2", 20240303), (name, "o3", 20240230), (name, "o4", 20230401),
            ("source_crm/sales_details_20241301_0.csv", "o1", 20200101)]
    lines = spark.createDataFrame(rows, "file_name string, sls_ord_num string, sls_order_dt int")
    day = dt.date(2024, 4, 1)
    assert _bag(checks.late_order_arrivals(lines)) == Counter(
        [(name, day, 31, 2, 4), (name, day, 30, 1, 1), (name, day, 366, 1, 1)])
