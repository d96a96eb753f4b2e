"""The stratified split's exact quotas and the approximate counts' error bounds."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickpulse.operators.evaluate import grouped_roc_auc
from clickpulse.operators.split import split_quotas, stratified_split
from clickpulse.plans import analytics as pa
from clickpulse.plans import labelled as pl
from tests.conftest import data_folder, duck


@given(st.dictionaries(st.integers(0, 3), st.integers(0, 500), min_size=1, max_size=4))
def test_quotas_share_training_rows_by_largest_remainder(counts):
    train = split_quotas(counts, 0.2)
    n = sum(counts.values())
    if n == 0:
        return
    m = n - math.ceil(n / 5)
    assert sum(train.values()) == m
    for c, k in counts.items():
        share = m * k / n
        assert math.floor(share) <= train[c] <= math.floor(share) + 1
        assert train[c] <= k


@settings(max_examples=5, deadline=None)
@given(n0=st.integers(0, 40), n1=st.integers(1, 60), parts=st.integers(1, 9))
def test_split_is_exact_and_ignores_partitioning(spark, n0, n1, parts):
    rows = [(i, 0) for i in range(n0)] + [(1000 + i, 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "enrollment_id long, dropout int")
    a = {r["enrollment_id"]: r["split"] for r in stratified_split(df).collect()}
    b = {r["enrollment_id"]: r["split"] for r in stratified_split(df.repartition(parts)).collect()}
    assert a == b and len(a) == n0 + n1
    train = split_quotas({0: n0, 1: n1} if n0 else {1: n1}, 0.2)
    for label, n in ((0, n0), (1, n1)):
        got = sum(1 for k, s in a.items() if s == "train" and (k >= 1000) == (label == 1))
        assert got == train.get(label, 0)


@pytest.mark.parametrize("rows_per_bucket", [7, 100, 100_000])
def test_split_membership_does_not_depend_on_buckets(spark, rows_per_bucket):
    folder = data_folder("sf0.01")
    rows = pl.labelled(spark, folder).select("enrollment_id", "dropout")
    got = {r["enrollment_id"]: r["split"] for r in stratified_split(rows, rows_per_bucket=rows_per_bucket).collect()}
    want = {k: s for k, _, s in duck(folder).execute(pl.STRATIFIED_SPLIT_SQL).fetchall()}
    assert got == want


def within(estimate, exact, rel=0.05, exact_below=20):
    if exact <= exact_below:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01", "sf0.1"])
def test_approximate_distincts_are_within_bounds(spark, folder_name):
    folder = data_folder(folder_name)
    con = duck(folder)
    learners = dict(
        con.execute("SELECT course_id, count(DISTINCT username) FROM enrollments GROUP BY course_id").fetchall()
    )
    for r in pa.approx_distinct_learners_job(spark, folder).collect():
        assert within(r["learners"], learners[r["course_id"]])
    objects = dict(
        con.execute("SELECT enrollment_id, count(DISTINCT object) FROM activity_log GROUP BY enrollment_id").fetchall()
    )
    for r in pa.approx_distinct_objects_job(spark, folder).collect():
        assert within(r["distinct_objects_touched"], objects[r["enrollment_id"]])
    keys = con.execute("SELECT count(DISTINCT enrollment_id), count(*) FROM activity_log").fetchone()
    row = pa.approx_key_coverage_job(spark, folder).first()
    assert row["row_count"] == keys[1]
    assert within(row["distinct_enrollment_ids"], keys[0], exact_below=0)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_binned_auc_is_close_to_exact(spark, folder_name):
    folder = data_folder(folder_name)
    exact = duck(folder).execute(pl.ROC_AUC_SQL).fetchone()
    row = pl.approx_roc_auc_job(spark, folder).first()
    assert (row["positives"], row["negatives"]) == (exact[1], exact[2])
    assert abs(row["auc"] - exact[0]) <= 0.01



@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("buckets", [1, 7, 4096])
def test_grouped_auc_matches_brute_force(spark, folder_name, buckets):
    folder = data_folder(folder_name)
    scored = pl.scored_with_stand_in(spark, folder).join(
        pl.labelled(spark, folder).select("enrollment_id", "course_id"), "enrollment_id"
    )
    got = {r["course_id"]: (r["positives"], r["negatives"], r["auc"]) for r in grouped_roc_auc(scored, "course_id", buckets=buckets).collect()}
    sql = f"""WITH {pl.SCORED_CTE},
    s AS (SELECT sc.*, l.course_id FROM scored sc JOIN labelled l USING (enrollment_id)),
    pairs AS (
      SELECT p.course_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
      FROM s p JOIN s n ON p.course_id IS NOT DISTINCT FROM n.course_id AND p.dropout = 1 AND n.dropout = 0
      GROUP BY p.course_id
    ),
    sizes AS (SELECT course_id, count(*) FILTER (WHERE dropout = 1) AS pos, count(*) FILTER (WHERE dropout = 0) AS neg FROM s GROUP BY course_id)
    SELECT z.course_id, z.pos, z.neg, CASE WHEN z.pos > 0 AND z.neg > 0 THEN coalesce(w.wins, 0) / (z.pos * z.neg) END
    FROM sizes z LEFT JOIN pairs w ON w.course_id IS NOT DISTINCT FROM z.course_id"""
    want = {r[0]: (r[1], r[2], r[3]) for r in duck(folder).execute(sql).fetchall()}
    assert got.keys() == want.keys()
    for k, (p, n, auc) in want.items():
        assert got[k][:2] == (p, n)
        assert (auc is None and got[k][2] is None) or got[k][2] == pytest.approx(auc, abs=1e-12)
