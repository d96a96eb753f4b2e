"""Jobs over labelled enrollments: joins, the split, weights and evaluation with a
fixed stand-in score, each with a SQL statement of the same result.

The stand-in score 1.5 / (1 + total_events) needs no model, has ties and
reaches every risk band, so the evaluation and banding code can be checked
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import predicted_label
from clickpulse.operators import analytics as an
from clickpulse.operators import evaluate as ev
from clickpulse.operators.features import activity_summary
from clickpulse.operators.labels import dropout_label_text, label_join_coverage, labelled_features
from clickpulse.operators.model import input_array
from clickpulse.operators.profile import null_counts
from clickpulse.operators.scoring import risk_bands
from clickpulse.operators.split import class_weights, stratified_split
from clickpulse.operators.cutoff import early_dropout_rate_by_active_days
from clickpulse.plans.features import EARLY_CUTOFFS_CTE, EARLY_DAYS, ENGAGEMENT_FEATURES_CTE
from clickpulse.plans.store import feature_store
from clickpulse.schemas import FEATURE_STORE_COLUMNS, FEATURES
from clickpulse.sources.tables import read_table

LABELLED_FEATURES_CTE = f"""{ENGAGEMENT_FEATURES_CTE},
valid_labels AS (
  SELECT enrollment_id, min(dropout) AS dropout FROM dropout_truth
  WHERE dropout IN (0, 1) GROUP BY enrollment_id HAVING min(dropout) = max(dropout)
),
labelled AS (
  SELECT f.*, v.dropout FROM features f JOIN valid_labels v ON v.enrollment_id = f.enrollment_id
)"""

LABELLED_FEATURES_SQL = f"""WITH {LABELLED_FEATURES_CTE}
SELECT {", ".join(f'"{c}"' for c in FEATURE_STORE_COLUMNS)}, dropout FROM labelled"""

TRAINING_MATRIX_SQL = f"""WITH {LABELLED_FEATURES_CTE}
SELECT enrollment_id, dropout,
  [{", ".join(f'coalesce(CASE WHEN isnan("{c}"::DOUBLE) THEN 0 ELSE "{c}"::DOUBLE END, 0)' for c in FEATURES)}] AS features
FROM labelled"""

DROPOUT_LABEL_TEXT_SQL = """SELECT enrollment_id, dropout,
  CASE WHEN dropout = 1 THEN 'Dropped Out' WHEN dropout = 0 THEN 'Retained' END AS dropout_label
FROM dropout_truth"""

NULL_COUNTS_SQL = f"""WITH {LABELLED_FEATURES_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f' OR isnan("{c}")' if c == "events_per_active_day" else "")
    + ")::BIGINT AS missing FROM labelled"
    for c in (*FEATURE_STORE_COLUMNS, "dropout")
)

SPLIT_CTE = f"""{LABELLED_FEATURES_CTE},
class_counts AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE dropout = 0) AS n0, count(*) FILTER (WHERE dropout = 1) AS n1
  FROM labelled
),
base AS (
  SELECT n, n0, n1, n - (n + 4) // 5 AS m FROM class_counts
),
shares AS (
  SELECT n, n0, n1, m,
    CASE WHEN n = 0 THEN 0 ELSE (m * n0) // n END AS b0, CASE WHEN n = 0 THEN 0 ELSE (m * n0) % n END AS r0,
    CASE WHEN n = 0 THEN 0 ELSE (m * n1) // n END AS b1, CASE WHEN n = 0 THEN 0 ELSE (m * n1) % n END AS r1
  FROM base
),
quotas AS (
  SELECT n0, n1,
    b0 + CASE WHEN m - b0 - b1 >= 1 AND r0 >= r1 THEN 1 ELSE 0 END AS train0,
    b1 + CASE WHEN m - b0 - b1 >= 1 AND r1 > r0 THEN 1 ELSE 0 END AS train1
  FROM shares
),
ranked AS (
  SELECT enrollment_id, dropout,
    row_number() OVER (PARTITION BY dropout ORDER BY md5('42:' || enrollment_id::VARCHAR), enrollment_id) AS rn
  FROM labelled
),
split AS (
  SELECT r.enrollment_id, r.dropout,
    CASE WHEN r.rn <= (CASE WHEN r.dropout = 0 THEN q.n0 - q.train0 ELSE q.n1 - q.train1 END)
      THEN 'test' ELSE 'train' END AS split
  FROM ranked r, quotas q
)"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT enrollment_id, dropout, split FROM split"

CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_CTE},
t AS (SELECT count(*) FILTER (WHERE dropout = 0 AND split = 'train') AS n0,
             count(*) FILTER (WHERE dropout = 1 AND split = 'train') AS n1 FROM split)
SELECT 0 AS dropout, n0::BIGINT AS train_rows, 1.0::DOUBLE AS weight FROM t
UNION ALL
SELECT 1, n1::BIGINT, CASE WHEN n1 = 0 THEN NULL ELSE n0 / n1 END FROM t"""

SCORED_CTE = f"""{LABELLED_FEATURES_CTE},
scored AS (
  SELECT enrollment_id, dropout, 1.5 / (1 + total_events) AS score,
    CASE WHEN 1.5 / (1 + total_events) > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM labelled
)"""

PREDICTED_LABELS_SQL = f"WITH {SCORED_CTE} SELECT enrollment_id, dropout, score, predicted FROM scored"

ROC_AUC_SQL = f"""WITH {SCORED_CTE},
by_score AS (
  SELECT score, count(*) FILTER (WHERE dropout = 1) AS pos, count(*) FILTER (WHERE dropout = 0) AS neg
  FROM scored GROUP BY score
),
cum AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score
),
totals AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (below + neg / 2.0)) AS wins FROM cum)
SELECT CASE WHEN p > 0 AND n > 0 THEN wins / (p * n) END::DOUBLE AS auc,
  coalesce(p, 0)::BIGINT AS positives, coalesce(n, 0)::BIGINT AS negatives
FROM totals"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTE},
cells AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.actual, c.predicted, count(s.enrollment_id)::BIGINT AS rows
FROM cells c LEFT JOIN scored s ON s.dropout = c.actual AND s.predicted = c.predicted
GROUP BY c.actual, c.predicted"""


def _class_report_sql(prediction: str) -> str:
    return f"""WITH {SCORED_CTE},
c AS (
  SELECT count(*) FILTER (WHERE dropout = 0 AND {prediction} = 0) AS tn,
         count(*) FILTER (WHERE dropout = 0 AND {prediction} = 1) AS fp,
         count(*) FILTER (WHERE dropout = 1 AND {prediction} = 0) AS fn,
         count(*) FILTER (WHERE dropout = 1 AND {prediction} = 1) AS tp
  FROM scored
),
m AS (
  SELECT tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tn + tp) / (tn + fp + fn + tp) END AS acc
  FROM c
),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN n = 0 THEN 0 ELSE s0 / n END AS w0, CASE WHEN n = 0 THEN 0 ELSE s1 / n END AS w1
  FROM m
)
SELECT '0' AS class_label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM f"""


CLASS_REPORT_SQL = _class_report_sql("predicted")
BASELINE_REPORT_SQL = _class_report_sql("1")

RISK_BANDS_SQL = """WITH s AS (
  SELECT enrollment_id, 1.5 / (1 + count(*)) AS score FROM activity_log GROUP BY enrollment_id
),
p AS (SELECT enrollment_id, score, round_even(score * 100, 1) AS risk_pct FROM s)
SELECT enrollment_id, score, risk_pct, printf('%.1f%%', risk_pct) AS pct_label,
  CASE WHEN risk_pct >= 60 THEN 'high' WHEN risk_pct >= 30 THEN 'medium' ELSE 'low' END AS band,
  CASE WHEN risk_pct >= 60 THEN 'personal outreach' WHEN risk_pct >= 30 THEN 'automated nudge' ELSE 'none' END AS action
FROM p"""

LABEL_JOIN_COVERAGE_SQL = """WITH logged AS (SELECT DISTINCT enrollment_id FROM activity_log WHERE enrollment_id IS NOT NULL),
valid_labels AS (
  SELECT enrollment_id FROM dropout_truth WHERE dropout IN (0, 1) AND enrollment_id IS NOT NULL
  GROUP BY enrollment_id HAVING min(dropout) = max(dropout)
),
k AS (SELECT l.enrollment_id AS a, v.enrollment_id AS b FROM logged l FULL OUTER JOIN valid_labels v ON l.enrollment_id = v.enrollment_id)
SELECT count(a)::BIGINT AS logged, count(b)::BIGINT AS labelled,
  count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL)::BIGINT AS matched,
  count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL)::BIGINT AS log_only,
  count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL)::BIGINT AS label_only,
  (SELECT count(*) FILTER (WHERE dropout IS NULL OR dropout NOT IN (0, 1)) FROM dropout_truth)::BIGINT AS invalid_label_rows,
  (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT enrollment_id, dropout FROM dropout_truth)) FROM dropout_truth)::BIGINT AS repeated_label_rows
FROM k"""

DROPOUT_RATE_BY_COURSE_SQL = f"""WITH {LABELLED_FEATURES_CTE}
SELECT course_id, count(*)::BIGINT AS labelled, count(*) FILTER (WHERE dropout = 1)::BIGINT AS dropouts,
  count(*) FILTER (WHERE dropout = 1) / count(*) AS dropout_rate
FROM labelled GROUP BY course_id"""

DROPOUT_RATE_BY_ACTIVE_DAYS_SQL = """WITH days AS (
  SELECT enrollment_id, count(DISTINCT CAST("time" AS DATE))::BIGINT AS active_days FROM activity_log GROUP BY enrollment_id
),
valid_labels AS (
  SELECT enrollment_id, min(dropout) AS dropout FROM dropout_truth
  WHERE dropout IN (0, 1) GROUP BY enrollment_id HAVING min(dropout) = max(dropout)
)
SELECT active_days, count(*)::BIGINT AS labelled, count(*) FILTER (WHERE dropout = 1)::BIGINT AS dropouts,
  count(*) FILTER (WHERE dropout = 1) / count(*) AS dropout_rate
FROM days JOIN valid_labels USING (enrollment_id) GROUP BY active_days"""

EARLY_DROPOUT_RATE_BY_ACTIVE_DAYS_SQL = f"""WITH {EARLY_CUTOFFS_CTE},
early_days AS (
  SELECT l.enrollment_id, count(DISTINCT CAST(l."time" AS DATE))::BIGINT AS active_days
  FROM activity_log l JOIN cutoffs k ON k.enrollment_id = l.enrollment_id
  WHERE CAST(l."time" AS DATE) < k.cutoff
  GROUP BY l.enrollment_id
),
valid_labels AS (
  SELECT enrollment_id, min(dropout) AS dropout FROM dropout_truth
  WHERE dropout IN (0, 1) GROUP BY enrollment_id HAVING min(dropout) = max(dropout)
)
SELECT coalesce(d.active_days, 0) AS active_days, count(*)::BIGINT AS labelled,
  count(*) FILTER (WHERE v.dropout = 1)::BIGINT AS dropouts,
  count(*) FILTER (WHERE v.dropout = 1) / count(*) AS dropout_rate
FROM cutoffs k JOIN valid_labels v ON v.enrollment_id = k.enrollment_id
LEFT JOIN early_days d ON d.enrollment_id = k.enrollment_id
GROUP BY 1"""

RECENCY_BY_LABEL_SQL = f"""WITH {LABELLED_FEATURES_CTE}
SELECT dropout, days_before_course_end, count(*)::BIGINT AS enrollments FROM labelled GROUP BY 1, 2"""


def stand_in_score(total_events: str = "total_events") -> Column:
    """A fixed, model-free score: 1.5 / (1 + total_events)."""
    return F.lit(1.5) / (F.lit(1) + F.col(total_events)).cast("double")


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-store rows of enrollments with one valid label, plus `dropout`."""
    return labelled_features(feature_store(spark, folder), read_table(spark, folder, "dropout_truth"))


def scored_with_stand_in(spark: SparkSession, folder: str) -> DataFrame:
    return labelled(spark, folder).select(
        "enrollment_id", "dropout", stand_in_score().alias("score")
    ).withColumn("predicted", predicted_label("score"))


def labelled_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return labelled(spark, folder)


def training_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return labelled(spark, folder).select("enrollment_id", "dropout", input_array(FEATURES).alias("features"))


def dropout_label_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return dropout_label_text(read_table(spark, folder, "dropout_truth"))


def null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(labelled(spark, folder))


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(labelled(spark, folder).select("enrollment_id", "dropout"))


def class_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    return class_weights(stratified_split_job(spark, folder))


def predicted_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return scored_with_stand_in(spark, folder)


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(spark, scored_with_stand_in(spark, folder))


def approx_roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(spark, scored_with_stand_in(spark, folder), bins=1000)


def class_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return ev.class_report(scored_with_stand_in(spark, folder))


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion(scored_with_stand_in(spark, folder))


def baseline_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return ev.baseline_report(scored_with_stand_in(spark, folder))


def risk_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Band every logged enrollment by the stand-in score."""
    totals = activity_summary(read_table(spark, folder, "activity_log")).select("enrollment_id", "total_events")
    return risk_bands(totals.select("enrollment_id", stand_in_score().alias("score"))).select(
        "enrollment_id", "score", "risk_pct", "pct_label", "band", "action"
    )


def label_join_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return label_join_coverage(read_table(spark, folder, "activity_log"), read_table(spark, folder, "dropout_truth"))


def dropout_rate_by_course_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.dropout_rate_by(labelled(spark, folder), "course_id")


def dropout_rate_by_active_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.dropout_rate_by_active_days(
        read_table(spark, folder, "activity_log"), read_table(spark, folder, "dropout_truth")
    )


def early_dropout_rate_by_active_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dropout rate by active days in the first two weeks of the course, with
    learners who logged nothing early in the 0 group: how early the labels
    can be told apart."""
    return early_dropout_rate_by_active_days(
        read_table(spark, folder, "activity_log"),
        read_table(spark, folder, "enrollments"),
        read_table(spark, folder, "course_dates"),
        read_table(spark, folder, "dropout_truth"),
        EARLY_DAYS,
    )


def recency_by_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.recency_by_label(labelled(spark, folder))
