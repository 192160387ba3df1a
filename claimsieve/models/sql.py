"""DuckDB reference queries for sampling, scaling and rule models, used to test Spark results."""

from __future__ import annotations

from claimsieve.features.sql import ALL_CLAIMS, MEASURED_CLAIMS, PROVIDER_FEATURES

PROVIDER_ROWS = f"""
    SELECT DISTINCT Provider, fraud AS PotentialFraud
    FROM ({MEASURED_CLAIMS})
    WHERE Provider IS NOT NULL"""

CLASS_BALANCE = f"""
    SELECT PotentialFraud, providers,
        providers / sum(providers) OVER () AS share,
        (sum(providers) OVER () - providers) / providers AS imbalance,
        row_number() OVER (ORDER BY providers DESC, PotentialFraud)::INT AS size_rank
    FROM (SELECT PotentialFraud, count(*) AS providers FROM ({PROVIDER_ROWS}) GROUP BY ALL)"""

_POSITIVE_WEIGHT_COLUMNS = ", ".join(
    f"if(PotentialFraud = 1, {weight * multiplier} * odds, 1) AS weight_{weight}_{multiplier}"
    for weight in (1, 10, 20)
    for multiplier in (1, 2)
)
CLASS_WEIGHTS = f"""
    SELECT Provider, PotentialFraud, everyone / (2 * own) AS balanced_weight, {_POSITIVE_WEIGHT_COLUMNS}
    FROM (
        SELECT *, count(*) OVER () AS everyone, count(*) OVER (PARTITION BY PotentialFraud) AS own,
            (everyone - own) / own AS odds
        FROM ({PROVIDER_ROWS}))"""

CLASS_CONTRAST = f"""
    SELECT feature,
        count(*) FILTER (feature_value <> 0) AS nonzero_rows,
        min(feature_value) AS min_value,
        max(feature_value) AS max_value,
        stddev_pop(feature_value) AS std_dev,
        avg(feature_value) FILTER (PotentialFraud = 1) AS mean_fraud,
        avg(feature_value) FILTER (PotentialFraud = 0) AS mean_other,
        nullif(corr(feature_value, PotentialFraud), 'NaN') AS correlation
    FROM ({PROVIDER_FEATURES})
    GROUP BY feature"""

SCALED_FEATURES = f"""
    SELECT Provider, PotentialFraud, feature,
        if(stddev_pop(feature_value) OVER all_rows = 0, 0,
            (feature_value - avg(feature_value) OVER all_rows)
                / stddev_pop(feature_value) OVER all_rows) AS feature_value
    FROM ({PROVIDER_FEATURES})
    WINDOW all_rows AS (PARTITION BY feature)"""

MINORITY_NEIGHBOURS = f"""
    WITH minority AS MATERIALIZED (
        SELECT Provider, list(feature_value ORDER BY feature) AS x
        FROM ({SCALED_FEATURES})
        WHERE PotentialFraud = (SELECT (avg(PotentialFraud) <= 0.5)::INT FROM ({PROVIDER_ROWS}))
        GROUP BY Provider)
    SELECT a.Provider,
        row_number() OVER (PARTITION BY a.Provider ORDER BY list_distance(a.x, b.x), b.Provider)
            ::INT AS neighbour_rank,
        b.Provider AS neighbour,
        list_distance(a.x, b.x) AS distance
    FROM minority a JOIN minority b ON a.Provider <> b.Provider
    QUALIFY neighbour_rank <= 5"""

PROVIDER_TOTALS = f"""
    SELECT Provider,
        count(*) AS claims,
        sum(Admitted)::BIGINT AS admissions,
        coalesce(sum(InscClaimAmtReimbursed), 0)::BIGINT AS reimbursed,
        coalesce(sum(DeductibleAmtPaid), 0)::BIGINT AS deductible,
        coalesce(sum(ClaimEndDt - ClaimStartDt), 0)::BIGINT AS claim_days,
        coalesce(sum(DischargeDt - AdmissionDt), 0)::BIGINT AS stay_days
    FROM ({ALL_CLAIMS})
    WHERE Provider IS NOT NULL
    GROUP BY Provider"""

RULE_FLAGS = f"""
    SELECT Provider, Model, total, (total > Threshold)::INT AS flag
    FROM (
        UNPIVOT ({PROVIDER_TOTALS}) ON COLUMNS(* EXCLUDE (Provider)) INTO NAME Measure VALUE total)
    JOIN rule_models USING (Measure)
    WHERE Threshold IS NOT NULL"""

MAJORITY_VOTE = f"""
    SELECT Provider,
        sum(flag)::INT AS votes,
        coalesce(string_agg(Model, ',' ORDER BY Model) FILTER (flag = 1), '') AS flagged_by,
        (avg(flag) >= 0.5)::INT AS Fraud_Flag,
        count(*)::INT AS Model_Count,
        '2025-07-01 18:05:09' AS Run_Timestamp
    FROM ({RULE_FLAGS})
    GROUP BY Provider"""

WORK_LIST = f"""
    SELECT Provider, votes, claims, patients, reimbursed,
        row_number() OVER by_money AS priority,
        sum(reimbursed) OVER by_money::BIGINT AS running_reimbursed
    FROM ({MAJORITY_VOTE})
    JOIN ({PROVIDER_TOTALS}) USING (Provider)
    JOIN (SELECT Provider, count(DISTINCT BeneID) AS patients FROM ({ALL_CLAIMS}) GROUP BY ALL)
        USING (Provider)
    WHERE Fraud_Flag = 1
    WINDOW by_money AS (ORDER BY reimbursed DESC, Provider)"""

LABELLED_PREDICTIONS = f"""
    SELECT Model, actual, fold, flag
    FROM (
        SELECT Provider, (PotentialFraud IS NOT DISTINCT FROM 'Yes')::INT AS actual,
            ntile(3) OVER (PARTITION BY actual ORDER BY Provider) - 1 AS fold
        FROM provider_labels SEMI JOIN ({ALL_CLAIMS}) USING (Provider))
    JOIN ({RULE_FLAGS}) USING (Provider)"""

CONFUSION_MATRICES = f"""
    SELECT Model, class AS actual,
        count(*) FILTER (cases.actual = class AND flag = 0) AS predicted_0,
        count(*) FILTER (cases.actual = class AND flag = 1) AS predicted_1
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({LABELLED_PREDICTIONS})) cases
    GROUP BY Model, class"""

CLASS_SCORES = f"""
    SELECT Model, class,
        avg((flag = actual)::INT) AS Accuracy,
        coalesce(avg((actual = class)::INT) FILTER (flag = class), 0) AS "Precision",
        coalesce(avg((flag = class)::INT) FILTER (actual = class), 0) AS Recall,
        2 * count(*) FILTER (flag = class AND actual = class)
            / greatest(sum((flag = class)::INT + (actual = class)::INT), 1) AS F1_Score,
        count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({LABELLED_PREDICTIONS}))
    GROUP BY Model, class"""

LEADERBOARD = f"""
    SELECT * EXCLUDE (class, support),
        row_number() OVER (ORDER BY F1_Score DESC, Model)::INT AS f1_rank
    FROM ({CLASS_SCORES})
    WHERE class = 1"""

CLASS_REPORTS = f"""
    WITH scores AS MATERIALIZED ({CLASS_SCORES})
    SELECT Model, class::VARCHAR AS report_row, "Precision", Recall, F1_Score, support FROM scores
    UNION ALL
    SELECT Model, 'accuracy', NULL, NULL, max(Accuracy), sum(support)::BIGINT
    FROM scores GROUP BY Model
    UNION ALL
    SELECT Model, 'macro avg', avg("Precision"), avg(Recall), avg(F1_Score), sum(support)::BIGINT
    FROM scores GROUP BY Model
    UNION ALL
    SELECT Model, 'weighted avg', wavg("Precision", support), wavg(Recall, support),
        wavg(F1_Score, support), sum(support)::BIGINT
    FROM scores GROUP BY Model"""

BEST_CANDIDATE = f"""
    SELECT Model,
        coalesce(max(f1) FILTER (fold = 0), 0) AS f1_fold0,
        coalesce(max(f1) FILTER (fold = 1), 0) AS f1_fold1,
        coalesce(max(f1) FILTER (fold = 2), 0) AS f1_fold2,
        sum(f1 ORDER BY f1) / 3 AS mean_f1,
        (row_number() OVER (ORDER BY mean_f1 DESC, Model) = 1)::INT AS is_best
    FROM (
        SELECT Model, fold, 2 * sum(flag * actual) / greatest(sum(flag + actual), 1) AS f1
        FROM ({LABELLED_PREDICTIONS})
        GROUP BY Model, fold)
    GROUP BY Model"""
