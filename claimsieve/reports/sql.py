"""DuckDB reference queries that the tests use to validate the Spark reports."""

from __future__ import annotations

from claimsieve.features.catalog import CODE_KEYS, MEASURES
from claimsieve.features.sql import (
    ALL_CLAIMS,
    JOINED_CLAIMS,
    MEASURED_CLAIMS,
    PROVIDER_FEATURES,
)
from claimsieve.sources.sql import UPLOADED_TABLES

_REIMBURSED = "coalesce(sum(InscClaimAmtReimbursed), 0)::BIGINT"

JOIN_LOSSES = f"""
    SELECT Admitted,
        CASE WHEN b = 0 AND p = 0 THEN 'no_match' WHEN b = 0 THEN 'no_beneficiary'
            WHEN p = 0 THEN 'no_label' WHEN b = 1 AND p = 1 THEN 'kept' ELSE 'multiplied'
        END AS outcome,
        count(*) AS claims,
        {_REIMBURSED} AS reimbursed,
        sum(b * p)::BIGINT AS joined_rows,
        coalesce(sum(b * p * InscClaimAmtReimbursed), 0)::BIGINT AS joined_reimbursed
    FROM (
        SELECT *,
            (SELECT count(*) FROM beneficiary WHERE BeneID IS NOT DISTINCT FROM c.BeneID) AS b,
            (SELECT count(*) FROM provider_labels WHERE Provider IS NOT DISTINCT FROM c.Provider)
                AS p
        FROM ({ALL_CLAIMS}) c)
    GROUP BY ALL"""

DUPLICATE_KEYS = f"""
    SELECT source_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions
    FROM (
        SELECT 'beneficiary' AS source_name, BeneID AS key_value, t::VARCHAR AS content
        FROM beneficiary t
        UNION ALL SELECT 'provider_labels', Provider, t::VARCHAR FROM provider_labels t
        UNION ALL SELECT 'claims', ClaimID, t::VARCHAR
        FROM (SELECT * EXCLUDE (ReceivedAt) FROM ({ALL_CLAIMS})) t)
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1"""

DATE_PROBLEMS = f"""
    SELECT Provider,
        count(*) AS claims,
        count(*) FILTER (ClaimStartDt IS NULL OR ClaimEndDt IS NULL
            OR Admitted = 1 AND (AdmissionDt IS NULL OR DischargeDt IS NULL)) AS missing_dates,
        count(*) FILTER (ClaimEndDt < ClaimStartDt) AS ends_before_start,
        count(*) FILTER (DischargeDt < AdmissionDt) AS discharged_before_admission,
        count(*) FILTER (births = 0) AS unknown_birth,
        count(*) FILTER (ClaimStartDt > died) AS after_death
    FROM (
        SELECT *,
            (SELECT count(DOB) FROM beneficiary WHERE BeneID IS NOT DISTINCT FROM c.BeneID)
                AS births,
            (SELECT max(DOD) FROM beneficiary WHERE BeneID IS NOT DISTINCT FROM c.BeneID) AS died
        FROM ({ALL_CLAIMS}) c)
    WHERE Provider IS NOT NULL
    GROUP BY Provider"""

NULL_COUNTS = f"""
    SELECT column_name, sum(is_null)::BIGINT AS null_count, avg(is_null) AS null_share
    FROM (
        UNPIVOT (SELECT (COLUMNS(*) IS NULL)::INT FROM ({JOINED_CLAIMS}))
        ON COLUMNS(*) INTO NAME column_name VALUE is_null)
    GROUP BY column_name
    HAVING null_count > 0"""

PHYSICIANS = f"""
    SELECT physician,
        count(ClaimID) FILTER (AttendingPhysician = physician) AS attending_claims,
        count(ClaimID) FILTER (OperatingPhysician = physician) AS operating_claims,
        count(ClaimID) FILTER (OtherPhysician = physician) AS other_claims,
        {_REIMBURSED} AS reimbursed,
        count(DISTINCT Provider) AS providers,
        count(DISTINCT BeneID) AS patients,
        count(DISTINCT Provider) FILTER (PotentialFraud = 'Yes') AS fraud_providers
    FROM (
        SELECT *,
            unnest(list_distinct([AttendingPhysician, OperatingPhysician, OtherPhysician]))
                AS physician
        FROM ({JOINED_CLAIMS}))
    GROUP BY physician"""

PATIENTS = f"""
    WITH top AS (
        SELECT BeneID, Provider AS top_provider, {_REIMBURSED} AS top_provider_reimbursed
        FROM ({ALL_CLAIMS})
        WHERE Provider IS NOT NULL
        GROUP BY BeneID, Provider
        QUALIFY row_number()
            OVER (PARTITION BY BeneID ORDER BY top_provider_reimbursed DESC, Provider) = 1
    ), totals AS (
        SELECT BeneID,
            count(*) AS claims,
            sum(Admitted)::BIGINT AS admissions,
            count(DISTINCT Provider) AS providers,
            count(DISTINCT AttendingPhysician) AS attending_physicians,
            {_REIMBURSED} AS reimbursed,
            coalesce(sum(DischargeDt - AdmissionDt), 0)::BIGINT AS stay_days
        FROM ({ALL_CLAIMS})
        WHERE BeneID IS NOT NULL
        GROUP BY BeneID)
    SELECT * FROM totals LEFT JOIN top USING (BeneID)"""

CODE_TOTALS = f"""
    SELECT slot, code,
        count(*) AS claims,
        sum(fraud)::BIGINT AS fraud_claims,
        count(DISTINCT Provider) AS providers,
        {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in MEASURES)}
    FROM (UNPIVOT ({MEASURED_CLAIMS}) ON {", ".join(CODE_KEYS)} INTO NAME slot VALUE code)
    GROUP BY slot, code"""

REPEAT_BILLING = f"""
    SELECT Provider, BeneID, AttendingPhysician, ClmDiagnosisCode_1,
        count(DISTINCT ClaimID) AS distinct_claims,
        count(*) AS claim_rows,
        {_REIMBURSED} AS reimbursed,
        min(ClaimStartDt) AS first_start,
        max(ClaimStartDt) AS last_start
    FROM ({ALL_CLAIMS})
    WHERE (Provider || BeneID || AttendingPhysician || ClmDiagnosisCode_1) IS NOT NULL
    GROUP BY ALL
    HAVING distinct_claims > 1"""

TOP_DIAGNOSES = f"""
    SELECT Provider,
        row_number() OVER (PARTITION BY Provider ORDER BY claims DESC, ClmDiagnosisCode_1)::INT
            AS code_rank,
        ClmDiagnosisCode_1,
        claims,
        claims / sum(claims) OVER (PARTITION BY Provider) AS provider_share,
        sum(claims) OVER (PARTITION BY ClmDiagnosisCode_1) / sum(claims) OVER () AS overall_share
    FROM (
        SELECT Provider, ClmDiagnosisCode_1, count(*) AS claims
        FROM ({ALL_CLAIMS})
        WHERE Provider IS NOT NULL AND ClmDiagnosisCode_1 IS NOT NULL
        GROUP BY ALL)
    QUALIFY code_rank <= 5"""

PEER_COST = f"""
    SELECT Provider,
        count(*) AS compared_claims,
        sum(paid)::BIGINT AS reimbursed,
        sum(peer_paid / peers) AS expected,
        if(expected > 0, reimbursed / expected, NULL) AS cost_ratio
    FROM (
        SELECT Provider, InscClaimAmtReimbursed AS paid,
            count(*) OVER kind - count(*) OVER own AS peers,
            sum(paid) OVER kind - sum(paid) OVER own AS peer_paid
        FROM ({ALL_CLAIMS})
        WHERE Provider IS NOT NULL AND ClmDiagnosisCode_1 IS NOT NULL AND paid IS NOT NULL
        WINDOW kind AS (PARTITION BY Admitted, ClmDiagnosisCode_1),
            own AS (PARTITION BY Admitted, ClmDiagnosisCode_1, Provider))
    WHERE peers > 0
    GROUP BY Provider"""

PROVIDER_NETWORKS = f"""
    WITH RECURSIVE billed AS (SELECT * FROM ({ALL_CLAIMS}) WHERE Provider IS NOT NULL),
    staff AS (
        SELECT DISTINCT Provider,
            unnest([AttendingPhysician, OperatingPhysician, OtherPhysician]) AS physician
        FROM billed),
    links AS (
        SELECT DISTINCT a.Provider, b.Provider AS other
        FROM staff a JOIN staff b USING (physician)),
    reached(Provider, origin) AS (
        SELECT DISTINCT Provider, Provider FROM billed
        UNION
        SELECT other, origin FROM reached JOIN links USING (Provider) WHERE origin < other),
    members AS (SELECT Provider, min(origin) AS network FROM reached GROUP BY Provider)
    SELECT * FROM members
    JOIN (SELECT network, count(*) AS network_providers FROM members GROUP BY ALL) USING (network)
    JOIN (
        SELECT network, count(DISTINCT physician) AS network_physicians
        FROM members JOIN staff USING (Provider) GROUP BY ALL) USING (network)
    JOIN (
        SELECT network, {_REIMBURSED} AS network_reimbursed
        FROM members JOIN billed USING (Provider) GROUP BY ALL) USING (network)
    JOIN (
        SELECT network,
            count(DISTINCT Provider) FILTER (PotentialFraud = 'Yes') AS network_fraud_providers
        FROM members LEFT JOIN provider_labels USING (Provider) GROUP BY ALL) USING (network)"""

CLAIMS_DURING_STAYS = f"""
    SELECT Admitted, ClaimID, c.BeneID, c.Provider, ClaimStartDt, InscClaimAmtReimbursed,
        count(*) OVER (PARTITION BY claim) AS stays, s.Provider AS stay_provider,
        s.AdmissionDt AS stay_admission, s.DischargeDt AS stay_discharge
    FROM (SELECT *, row_number() OVER () AS claim FROM ({ALL_CLAIMS})) c
    JOIN (SELECT DISTINCT BeneID, Provider, AdmissionDt, DischargeDt FROM inpatient) s
        ON c.BeneID = s.BeneID AND c.Provider <> s.Provider
        AND ClaimStartDt > s.AdmissionDt AND ClaimStartDt < s.DischargeDt
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim ORDER BY s.AdmissionDt, s.DischargeDt DESC, s.Provider)"""

FEATURE_DRIFT = f"""
    WITH cells AS (
        SELECT feature, feature_value AS x, false AS is_new FROM ({PROVIDER_FEATURES})
        UNION ALL
        SELECT feature, feature_value, true FROM (WITH {UPLOADED_TABLES} {PROVIDER_FEATURES})),
    compared AS (
        SELECT *,
            x < min(x) FILTER (NOT is_new) OVER whole AS is_below,
            x > max(x) FILTER (NOT is_new) OVER whole AS is_above,
            count_if(is_new) OVER so_far / count_if(is_new) OVER whole
                - count_if(NOT is_new) OVER so_far / count_if(NOT is_new) OVER whole AS gap
        FROM cells
        WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x))
    SELECT feature,
        count_if(NOT is_new)::BIGINT AS train_rows, count_if(is_new)::BIGINT AS upload_rows,
        avg(x) FILTER (NOT is_new) AS train_mean, avg(x) FILTER (is_new) AS upload_mean,
        stddev_pop(x) FILTER (NOT is_new) AS train_std_dev,
        count_if(is_below)::BIGINT AS below_range, count_if(is_above)::BIGINT AS above_range,
        max(abs(gap)) AS ks_distance
    FROM compared GROUP BY feature"""
