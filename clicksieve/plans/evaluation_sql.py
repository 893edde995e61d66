"""DuckDB reference queries for :mod:`clicksieve.plans.evaluation`."""

_SCORES_CTE = """
scores AS (
    SELECT model_version, eval_set, is_attributed AS label, if(score IS NULL OR isnan(score), 0, score) AS score
    FROM holdout_scores WHERE is_attributed IN (0, 1)
)"""

_CURVE_CTE = f"""{_SCORES_CTE},
curve AS (
    SELECT *, count(*) FILTER (label = 1) OVER above AS tp, count(*) FILTER (label = 0) OVER above AS fp,
        count(*) FILTER (label = 1) OVER whole AS p, count(*) FILTER (label = 0) OVER whole AS n,
        (rank() OVER below + count(*) OVER below) / 2 AS mid_rank
    FROM scores
    WINDOW whole AS (PARTITION BY model_version, eval_set),
        above AS (PARTITION BY model_version, eval_set ORDER BY score DESC),
        below AS (PARTITION BY model_version, eval_set ORDER BY score)
)"""

RANKING_QUALITY = f"""
WITH {_CURVE_CTE}
SELECT model_version, eval_set, p + n AS row_count, p AS positives,
    (sum(mid_rank * label) - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc,
    if(n > 0, avg(tp / (tp + fp)) FILTER (label = 1), NULL) AS average_precision,
    0.4 * roc_auc + 0.6 * average_precision AS composite, average_precision / (p / (p + n)) AS lift
FROM curve GROUP BY model_version, eval_set, p, n
"""

ROC_CURVE = f"""
WITH {_CURVE_CTE}
SELECT DISTINCT model_version, eval_set, score AS threshold, tp AS true_positives, fp AS false_positives,
    tp / nullif(p, 0) AS true_positive_rate, fp / nullif(n, 0) AS false_positive_rate
FROM curve
"""

PRECISION_RECALL_CURVE = f"""
WITH {_CURVE_CTE}
SELECT DISTINCT model_version, eval_set, score AS threshold, tp + fp AS flagged, tp / (tp + fp) AS "precision",
    tp / nullif(p, 0) AS recall
FROM curve
"""

_CONFUSION_COUNTS_TEMPLATE = """
    count(*) FILTER ({0} AND label = 1) AS tp, count(*) FILTER ({0} AND label = 0) AS fp,
    count(*) FILTER (NOT {0} AND label = 1) AS fn, count(*) FILTER (NOT {0} AND label = 0) AS tn"""
_RATE_COLUMNS = """
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

CONFUSION = f"""
WITH {_SCORES_CTE}
SELECT *, {_RATE_COLUMNS}, (recall + tn / greatest(tn + fp, 1)) / 2 AS balanced_accuracy
FROM (SELECT model_version, eval_set, {_CONFUSION_COUNTS_TEMPLATE.format("score >= 0.5845")} FROM scores GROUP BY ALL)
"""

CLASS_REPORT = f"""
WITH {_SCORES_CTE},
matrix AS (SELECT model_version, eval_set, {_CONFUSION_COUNTS_TEMPLATE.format("score > 0.5")} FROM scores GROUP BY ALL),
classes AS (
    SELECT model_version, eval_set, report_row, {_RATE_COLUMNS}, tp + fn AS support,
        (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (
        SELECT 'is_attributed' AS report_row, * FROM matrix
        UNION ALL SELECT 'is_not_attributed', model_version, eval_set, tn, fn, fp, tp FROM matrix
    )
)
FROM classes
UNION ALL
SELECT model_version, eval_set, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT model_version, eval_set, 'weighted_avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model_version, eval_set, accuracy
"""

_SWEEP_CTE = f"""{_SCORES_CTE},
points AS (
    SELECT model_version, point::INT AS point, lo + point * (hi - lo) / 299 AS threshold
    FROM (
        SELECT model_version, greatest(min(score) + 0.0001, 0.01) AS lo, least(max(score) - 0.0001, 0.99) AS hi,
            unnest(range(300)) AS point
        FROM scores WHERE eval_set = 'val' GROUP BY model_version
    )
),
sweep AS (
    SELECT model_version, point, threshold, {_RATE_COLUMNS}
    FROM (
        SELECT model_version, point, threshold, {_CONFUSION_COUNTS_TEMPLATE.format("score >= threshold")}
        FROM points JOIN scores USING (model_version) WHERE eval_set = 'val' GROUP BY ALL
    )
)"""

THRESHOLD_SWEEP = f"WITH {_SWEEP_CTE} SELECT * FROM sweep"

TUNED_THRESHOLDS = f"""
WITH {_SWEEP_CTE},
tuned AS (
    SELECT DISTINCT ON (model_version) model_version, if(f1 > 0, threshold, 0.5) AS threshold,
        "precision" >= 0.8 AND recall >= 0.8 AS meets_target, f1 AS val_f1
    FROM sweep ORDER BY meets_target DESC, f1 DESC, point
),
tested AS (
    SELECT model_version, {_RATE_COLUMNS}
    FROM (
        SELECT model_version, {_CONFUSION_COUNTS_TEMPLATE.format("score >= threshold")}
        FROM tuned JOIN scores USING (model_version) WHERE eval_set = 'test' GROUP BY ALL
    )
)
SELECT tuned.*, "precision" AS test_precision, recall AS test_recall, f1 AS test_f1
FROM tuned LEFT JOIN tested USING (model_version)
"""

CHAMPION_SELECTION = """
WITH settled AS (
    SELECT DISTINCT ON (run_id, metric, step) * FROM run_metrics WHERE isfinite(metric_value)
    ORDER BY logged_at DESC, metric_value DESC
),
epochs AS (
    SELECT run_id, step, 0.4 * roc.metric_value + 0.6 * pr.metric_value AS composite
    FROM settled roc JOIN settled pr USING (run_id, step) WHERE roc.metric = 'val_auc_roc' AND pr.metric = 'val_pr_auc'
),
checked AS (
    SELECT *, composite > greatest(0, max(composite) OVER (
        PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS improves
    FROM epochs
),
stops AS (
    SELECT run_id, coalesce(min(step) FILTER (idle = 10), max(step)) AS stop_epoch
    FROM (
        SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY step ROWS 9 PRECEDING) AS idle
        FROM checked
    )
    GROUP BY run_id
),
best AS (
    SELECT run_id, max(step) AS best_epoch, max(composite) AS best_composite
    FROM checked JOIN stops USING (run_id) WHERE improves AND step <= stop_epoch GROUP BY run_id
),
tests AS (
    SELECT DISTINCT ON (run_id) run_id, metric_value AS test_auc, logged_at
    FROM settled WHERE metric = 'test_auc_roc' ORDER BY step DESC
)
SELECT run_id, stop_epoch, best_epoch, best_composite, test_auc, coalesce(test_auc >= 0.70, false) AS promoted,
    run_id IN (SELECT run_id FROM tests WHERE test_auc >= 0.70 ORDER BY logged_at DESC, run_id DESC LIMIT 1) AS champion
FROM (SELECT DISTINCT run_id FROM run_metrics)
    LEFT JOIN stops USING (run_id) LEFT JOIN best USING (run_id) LEFT JOIN tests USING (run_id)
"""

_COORDINATES_CTE = """
coordinates AS (
    SELECT click_id, teacher_logit::DOUBLE AS logit, unnest(range(64))::INT AS dim,
        unnest(teacher_emb)::DOUBLE AS teacher, unnest(student_emb)::DOUBLE AS student
    FROM node_embeddings
    WHERE isfinite(teacher_logit) AND len(teacher_emb) = 64 AND len(student_emb) = 64
        AND len([x FOR x IN teacher_emb || student_emb IF isfinite(x)]) = 128
)"""

READOUTS = f"""
WITH {_COORDINATES_CTE},
affinities AS (
    SELECT *, sum(0.125 * x) OVER (PARTITION BY network, click_id) AS s
    FROM (UNPIVOT coordinates ON teacher, student INTO NAME network VALUE x)
)
SELECT network, dim, avg(x) AS mean_value, max(x) AS max_value, min(x) AS min_value,
    sum(weight * x) / sum(weight) AS weighted_value
FROM (SELECT *, exp(s - max(s) OVER (PARTITION BY network)) AS weight FROM affinities) GROUP BY network, dim
"""

_SPHERE_CTE = f"""{_COORDINATES_CTE},
center AS (SELECT dim, sign(avg(student)) * greatest(abs(avg(student)), 0.001) AS c FROM coordinates GROUP BY dim),
sphere AS (
    SELECT *, median(distance) OVER () AS radius, (distance - radius) * (distance + radius) AS anomaly_score,
        distance > radius AS outside
    FROM (
        SELECT click_id, logit, sqrt(sum((student - c) ** 2 ORDER BY dim)) AS distance
        FROM coordinates JOIN center USING (dim) GROUP BY ALL
    )
)"""

SPHERE_SCORES = f"WITH {_SPHERE_CTE} SELECT * EXCLUDE (logit) FROM sphere"

_LABEL_LOSSES_CTE = """
label_losses AS (
    SELECT label_group, count(*) AS row_count, avg(entropy) AS cross_entropy,
        avg(alpha * (1 - least(greatest(exp(-entropy), 1e-6), 0.999999)) ** 2 * entropy) AS focal_loss
    FROM (
        SELECT if(is_attributed = 1, 1, -1) * teacher_logit::DOUBLE AS z, if(is_attributed = 1, 0.75, 0.25) AS alpha,
            greatest(-z, 0) + ln(1 + exp(-abs(z))) AS entropy,
            unnest([if(is_attributed = 1, 'positive', 'negative'), 'all']) AS label_group
        FROM node_embeddings JOIN ad_clicks USING (click_id) WHERE isfinite(teacher_logit) AND is_attributed IN (0, 1)
    )
    GROUP BY label_group
)"""

LABEL_LOSSES = f"WITH {_LABEL_LOSSES_CTE} SELECT * FROM label_losses"

OBJECTIVE_TERMS = f"""
WITH {_SPHERE_CTE}, {_LABEL_LOSSES_CTE},
terms AS (
    SELECT count(*) AS row_count, max(radius) ** 2 + 2 * avg(greatest(anomaly_score, 0)) AS sphere_loss,
        (SELECT avg((student - teacher) ** 2) FROM coordinates) AS distill_loss,
        avg((s - t) ** 2) + 0.1 * (1 - sum(s * t) / sqrt(sum(s * s) * sum(t * t))) AS alignment_loss,
        (SELECT focal_loss FROM label_losses WHERE label_group = 'all') AS focal_loss
    FROM (
        SELECT *, least(greatest((1 + tanh(anomaly_score / 2)) / 2, 1e-5), 0.99999) AS s,
            least(greatest((1 + tanh(logit / 2)) / 2, 1e-5), 0.99999) AS t
        FROM sphere
    )
)
SELECT *, focal_loss + 0.01 * sphere_loss + 0.05 * distill_loss + 0.05 * alignment_loss AS total_loss FROM terms
"""
