"""The shared star schema: groups of customers are large enough, and nothing personal is left."""

from collections import Counter, defaultdict

import pytest

from tests.conftest import tables_dir
from tierflow import jobs
from tierflow.operators.anonymity import assign_alias, hide_in_groups
from tierflow.plans.anonymous import ATTRIBUTES, GIVEN_UP, publish_anonymous_star
from tierflow.session import new_run_dir
from tierflow.sources.storage import Warehouse


def _expected(customers, facts, k):
    """Published attributes, lines and revenue of each customer row, worked out row by row."""
    lines, revenue = Counter(), Counter()
    for f in facts:
        lines[f.customer_key] += 1
        revenue[f.customer_key] += f.sales_amount or 0
    left = [(c.customer_key, c.customer_id, {
        "country": c.country, "gender": c.gender, "marital_status": c.marital_status,
        "birth_decade": c.birthdate and c.birthdate.year // 10 * 10}) for c in customers]
    out = []
    for lost in (None, *GIVEN_UP):
        people = defaultdict(set)
        for _, person, shown in left:
            if lost:
                shown[lost] = None
            people[tuple(shown.values())].add(person)
        out += [(*shown.values(), lines[key], revenue[key]) for key, _, shown in left if len(people[tuple(shown.values())]) >= k]
        left = [row for row in left if len(people[tuple(row[2].values())]) < k]
    return Counter(out), len(left)


@pytest.mark.parametrize("table_set, k", [("sf0.001", 10), ("odd", 10), ("odd", 40)])
def test_equals_row_by_row_result_and_holds_nothing_personal(spark, table_set, k):
    folder = tables_dir(table_set)
    s = jobs._silver(spark, folder, jobs.REPORTING_DATE)
    products, customers = jobs._dims(s, spark)
    root = new_run_dir(spark, "anonymous")
    wh = Warehouse(spark, root, prefix=f"a{root.rsplit('-', 1)[-1]}_")
    rows = publish_anonymous_star(wh, s["crm_sales_details"], products, customers, k).collect()
    facts = jobs.gold.fact_sales(s["crm_sales_details"], products, customers).collect()
    expected, unpublished = _expected(customers.collect(), facts, k)
    assert Counter(tuple(r)[1:] for r in rows) == expected
    assert sorted(r.alias_key for r in rows) == list(range(1, len(rows) + 1))
    assert customers.count() == len(rows) + unpublished
    assert wh.read("shared", "sales").count() == len(facts)
    assert wh.read("shared", "customers").columns == ["alias_key", *ATTRIBUTES]
    assert not {"customer_key", "customer_id", "customer_number"} & set(wh.read("shared", "sales").columns)


def test_groups_give_up_attributes_among_themselves_only(spark):
    rows = [(i, "a", "x") for i in range(3)] + [(3, "a", None), (3, "a", None), (4, "a", "y"), (5, None, "x"), (None, "a", "x")]
    df = spark.createDataFrame(rows, "person int, place string, kind string")
    hidden, left = hide_in_groups(df, ["place", "kind"], ["kind"], "person", 3)
    # Two people of place "a" are left after the first step: too few, though three more live there.
    assert Counter(map(tuple, hidden.collect())) == Counter([(0, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x")])
    assert Counter(map(tuple, left.collect())) == Counter([(3, "a", None), (3, "a", None), (4, "a", None), (5, None, None)])
    hidden, left = hide_in_groups(df.limit(0), ["place", "kind"], ["kind"], "person", 3)
    assert hidden.count() == left.count() == 0


def test_aliases_follow_neither_the_key_nor_an_earlier_release(spark):
    df = spark.range(200).withColumnRenamed("id", "key")
    first, second = ({r.key: r.alias for r in assign_alias(df, "alias", "key").collect()} for _ in range(2))
    assert sorted(first.values()) == sorted(second.values()) == list(range(1, 201))
    in_order = {k: k + 1 for k in range(200)}
    assert first != second and first != in_order and second != in_order
