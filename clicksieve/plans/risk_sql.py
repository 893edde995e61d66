"""DuckDB reference queries for :mod:`clicksieve.plans.risk`."""

_DECISIONS = """
decisions AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY served_at, call_id) AS call_no, call_no + 1 AS ip_count,
        least(greatest(if(raw_score IS NULL OR isnan(raw_score), 0, raw_score)
            + greatest(0, (ip_count - 10) / 100), 0), 1) AS p,
        p >= 0.5845 OR ip_count >= 40 AS is_fraud,
        CASE WHEN p >= 0.70 OR ip_count >= 60 THEN 'HIGH_BLOCK'
             WHEN p >= 0.5845 OR ip_count >= 15 THEN 'MEDIUM_CHALLENGE' ELSE 'LOW_ALLOW' END AS risk_tier
    FROM (SELECT DISTINCT ON (call_id) * FROM inference_log)
)"""

RISK_TIERS = f"""
WITH {_DECISIONS}
SELECT call_id, ip, ip_count, round_even(p::VARCHAR::DECIMAL(30, 25), 4)::DOUBLE AS fraud_probability,
    is_fraud, risk_tier
FROM decisions
"""

ESCALATIONS = f"""
WITH {_DECISIONS}
SELECT ip, count(*) AS calls, count(*) FILTER (risk_tier = 'LOW_ALLOW') AS allowed,
    count(*) FILTER (risk_tier = 'MEDIUM_CHALLENGE') AS challenged,
    count(*) FILTER (risk_tier = 'HIGH_BLOCK') AS blocked, challenged + blocked AS mitigated,
    min(call_no) FILTER (risk_tier = 'MEDIUM_CHALLENGE') AS first_challenge,
    min(call_no) FILTER (risk_tier = 'HIGH_BLOCK') AS first_block
FROM decisions GROUP BY ip
"""

TIER_CHANGES = f"""
WITH {_DECISIONS}
SELECT call_id, ip, served_at, call_no,
    lag(risk_tier, 1, 'LOW_ALLOW') OVER (PARTITION BY ip ORDER BY call_no) AS from_tier, risk_tier AS to_tier,
    call_no = min(call_no) OVER (PARTITION BY ip, risk_tier) AS first_entry
FROM decisions QUALIFY from_tier != to_tier
"""

BATCH_SUMMARIES = f"""
WITH {_DECISIONS},
batches AS (
    SELECT batch_id, count(*) AS total_clicks, count(*) FILTER (is_fraud) AS fraud_count,
        fraud_count * 10000 // total_clicks AS whole, fraud_count * 10000 % total_clicks AS rest
    FROM decisions WHERE batch_id IS NOT NULL GROUP BY batch_id
)
SELECT batch_id, total_clicks, fraud_count, (whole + (2 * rest + whole % 2 > total_clicks)::INT) / 10000 AS fraud_rate
FROM batches
"""

TIER_COUNTERS = f"""
WITH {_DECISIONS}
SELECT risk_tier, count(*) AS predictions, count(*) FILTER (is_fraud) AS flagged,
    (SELECT count(*) FROM decisions WHERE is_fraud) AS flagged_total,
    (SELECT p FROM decisions ORDER BY served_at DESC, call_id DESC LIMIT 1) AS latest_score
FROM decisions GROUP BY risk_tier
"""

CUMULATIVE_LATENCIES = """
WITH timed AS (SELECT DISTINCT call_id, latency_ms FROM inference_log WHERE isfinite(latency_ms))
SELECT upper_ms, (SELECT count(*) FROM timed WHERE latency_ms <= upper_ms::DOUBLE) AS calls,
    (SELECT avg((latency_ms <= upper_ms::DOUBLE)::INT) FROM timed) AS share
FROM (SELECT unnest(['1', '2', '5', '10', '25', '50', '100', '250', '500', '1000', 'inf']) AS upper_ms)
"""
