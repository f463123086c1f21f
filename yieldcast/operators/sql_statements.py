"""DuckDB statements that state what the report and booking queries return.

They run over views named after the tables and serve as independent checks of
the DataFrame operators: current versions by window, the three traffic rules
written out, and every rounding done on exact decimals.
"""

from __future__ import annotations

_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY loaded_at DESC) AS rn FROM inventory_log
  ) WHERE rn = 1
),
flagged AS (
  SELECT *,
    coalesce(ctr_simulated > 0.35, false) AS ctr_rule,
    coalesce(imp_velocity_per_hr > 400, false) AS velocity_rule,
    coalesce(revenue_inr = 0 AND impressions_served > 0, false) AS unbillable_rule
  FROM cur
),
valid AS (
  SELECT * FROM flagged WHERE NOT (ctr_rule OR velocity_rule OR unbillable_rule)
)"""

_DEALS = """
deals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rfp_id ORDER BY updated_at DESC) AS rn FROM rfp_commitments
  ) WHERE rn = 1
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _with_recursive(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts)


def _round2(num: str, den: str) -> str:
    """num / den for exact integers, rounded half away from zero to 2 dp."""
    return (
        f"CAST(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"((abs({num}) * 200 + abs({den})) // (abs({den}) * 2)) / 100.0 END AS DOUBLE)"
    )


def _mean2(c: str, factor: int = 1) -> str:
    """factor × mean(c) on the exact decimal values, rounded to 2 dp."""
    total = f"sum(CAST(CAST(CAST({c} AS DECIMAL(18,8)) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) * {factor}"
    return _round2(total, f"count({c}) * 100000000")


_PCT_OF_SUMS = _round2("CAST(sum(impressions_served) AS HUGEINT) * 100", "CAST(sum(impressions_available) AS HUGEINT)")
_SUM0 = "CAST(round(sum(CAST(revenue_inr AS DECIMAL(18,8))), 0) AS DOUBLE)"

FLAG_INVALID_TRAFFIC_SQL = _with(_CURRENT) + """
SELECT log_id, week_start, ad_unit, ctr_rule, velocity_rule, unbillable_rule,
       CAST(CASE WHEN ctr_rule OR velocity_rule OR unbillable_rule THEN 1 ELSE 0 END AS INTEGER) AS is_ivt_flag
FROM flagged"""

VALID_TRAFFIC_SQL = _with(_CURRENT) + """
SELECT log_id, week_start, ad_unit, device_type, user_segment, impressions_available, impressions_served,
       revenue_inr, cpm_inr, sell_through_rate, ctr_simulated, imp_velocity_per_hr, loaded_at
FROM valid"""

CAMPAIGN_WINDOW_SQL = VALID_TRAFFIC_SQL + """
WHERE week_start BETWEEN DATE '2024-10-14' AND DATE '2024-11-30'"""

WEEKLY_SELL_THROUGH_SQL = _with(_CURRENT) + f"""
SELECT week_start, CAST(sum(impressions_available) AS BIGINT) AS total_available,
       CAST(sum(impressions_served) AS BIGINT) AS total_served, {_PCT_OF_SUMS} AS sell_through_pct,
       {_mean2('cpm_inr')} AS avg_cpm_inr, {_SUM0} AS total_revenue_inr
FROM valid GROUP BY week_start ORDER BY week_start"""

UNIT_WEEKLY_SELL_THROUGH_SQL = _with(_CURRENT) + f"""
SELECT week_start, ad_unit, CAST(sum(impressions_available) AS BIGINT) AS total_available,
       CAST(sum(impressions_served) AS BIGINT) AS total_served, {_PCT_OF_SUMS} AS sell_through_pct,
       {_mean2('cpm_inr')} AS avg_cpm_inr, {_SUM0} AS total_revenue_inr
FROM valid GROUP BY week_start, ad_unit"""

SEGMENT_PERFORMANCE_SQL = _with(_CURRENT) + f"""
SELECT user_segment, device_type, CAST(sum(impressions_available) AS BIGINT) AS segment_inventory,
       CAST(sum(impressions_served) AS BIGINT) AS segment_served, {_PCT_OF_SUMS} AS avg_sell_through_pct,
       {_mean2('cpm_inr')} AS avg_cpm_inr, {_SUM0} AS total_revenue_inr
FROM valid GROUP BY user_segment, device_type
ORDER BY avg_cpm_inr DESC NULLS LAST, user_segment, device_type"""

AD_UNIT_PERFORMANCE_SQL = _with(_CURRENT) + f"""
SELECT ad_unit, CAST(sum(impressions_available) AS BIGINT) AS total_available, {_PCT_OF_SUMS} AS sell_through_pct,
       {_mean2('cpm_inr')} AS avg_cpm_inr, {_SUM0} AS revenue_inr
FROM valid GROUP BY ad_unit ORDER BY revenue_inr DESC NULLS LAST, ad_unit"""

CPM_DISTRIBUTION_SQL = _with(_CURRENT) + f"""
SELECT ad_unit, CAST(round(min(CAST(cpm_inr AS DECIMAL(18,8))), 2) AS DOUBLE) AS min_cpm, {_mean2('cpm_inr')} AS avg_cpm,
       CAST(round(max(CAST(cpm_inr AS DECIMAL(18,8))), 2) AS DOUBLE) AS max_cpm, count(*) AS observations
FROM valid GROUP BY ad_unit ORDER BY avg_cpm DESC NULLS LAST, ad_unit"""

IVT_IMPACT_SQL = _with(_CURRENT) + f"""
SELECT CAST(CASE WHEN ctr_rule OR velocity_rule OR unbillable_rule THEN 1 ELSE 0 END AS INTEGER) AS is_ivt_flag,
       count(*) AS row_count, CAST(sum(impressions_served) AS BIGINT) AS impressions_affected,
       {_SUM0} AS revenue_inr, {_mean2('ctr_simulated', 100)} AS avg_ctr_pct
FROM flagged GROUP BY 1"""

LOG_SUMMARY_SQL = _with(_CURRENT) + """
SELECT count(*) AS line_count,
       count(*) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule) AS flagged_rows,
       100.0 * count(*) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule) / nullif(count(*), 0) AS flagged_pct,
       CAST(sum(impressions_available) AS BIGINT) AS total_available,
       CAST(sum(CAST(revenue_inr AS DECIMAL(18,8))) AS DOUBLE) AS total_revenue_inr,
       avg(sell_through_rate) FILTER (WHERE NOT (ctr_rule OR velocity_rule OR unbillable_rule)) AS avg_valid_sell_through
FROM flagged"""

IVT_SHARE_SQL = _with(_CURRENT) + """,
counts AS (
  SELECT count(*) FILTER (WHERE NOT (ctr_rule OR velocity_rule OR unbillable_rule)) AS v,
         count(*) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule) AS f
  FROM flagged
)
SELECT 'valid' AS line_class, v AS row_count, 100.0 * v / nullif(v + f, 0) AS pct FROM counts
UNION ALL
SELECT 'flagged', f, 100.0 * f / nullif(v + f, 0) FROM counts"""

IVT_RATE_BY_UNIT_SQL = _with(_CURRENT) + """
SELECT ad_unit,
       count(*) FILTER (WHERE NOT (ctr_rule OR velocity_rule OR unbillable_rule)) AS valid_rows,
       count(*) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule) AS flagged_rows,
       100.0 * count(*) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule) / count(*) AS ivt_rate_pct
FROM flagged GROUP BY ad_unit"""

IVT_RULE_BREAKDOWN_SQL = _with(_CURRENT) + """
SELECT ctr_rule, velocity_rule, unbillable_rule, count(*) AS line_count,
       CAST(sum(impressions_served) AS BIGINT) AS served,
       CAST(sum(CAST(revenue_inr AS DECIMAL(18,8))) AS DOUBLE) AS revenue_inr
FROM flagged GROUP BY ctr_rule, velocity_rule, unbillable_rule"""

_HISTORY_COLUMNS = """CAST(sum(impressions_available) AS BIGINT) AS avail, CAST(sum(impressions_served) AS BIGINT) AS served,
       CAST(sum(CAST(revenue_inr AS DECIMAL(18,8))) AS DOUBLE) AS revenue, avg(cpm_inr) AS avg_cpm,
       CAST(sum(impressions_served) AS DOUBLE) / nullif(sum(impressions_available), 0) AS sell_through"""

WEEKLY_HISTORY_SQL = _with(_CURRENT) + f"""
SELECT week_start, {_HISTORY_COLUMNS} FROM valid GROUP BY week_start"""

CELL_WEEKLY_HISTORY_SQL = _with(_CURRENT) + f"""
SELECT user_segment, device_type, week_start, {_HISTORY_COLUMNS}
FROM valid GROUP BY user_segment, device_type, week_start"""

_CELLS = f"""
cells AS (
  SELECT user_segment, device_type, CAST(sum(impressions_available) AS BIGINT) AS total_avail,
         {_mean2('sell_through_rate', 100)} AS avg_str_pct, {_mean2('cpm_inr')} AS avg_cpm
  FROM valid GROUP BY user_segment, device_type
)"""

SEGMENT_ANALYSIS_SQL = _with(_CURRENT, _CELLS) + """
SELECT * FROM cells ORDER BY avg_cpm DESC NULLS LAST, user_segment, device_type"""

TOP_SEGMENTS_SQL = _with(_CURRENT, _CELLS) + """
SELECT CAST(row_number() OVER (ORDER BY avg_cpm DESC NULLS LAST, user_segment ASC NULLS LAST,
                               device_type ASC NULLS LAST) AS INTEGER) AS cpm_rank,
       user_segment, device_type, total_avail, avg_str_pct, avg_cpm
FROM cells ORDER BY cpm_rank LIMIT 10"""

SEGMENT_REVENUE_ESTIMATE_SQL = _with(_CURRENT, _CELLS) + """
SELECT user_segment, device_type, total_avail, avg_str_pct, avg_cpm,
       CAST(trunc(total_avail * avg_str_pct / 100.0 * avg_cpm / 1000.0) AS BIGINT) AS estimated_revenue_inr
FROM cells"""

CPM_PIVOT_SQL = _with(_CURRENT) + """
SELECT user_segment,
  CAST(round(sum(CAST(cpm_inr AS DECIMAL(18,8))) FILTER (WHERE device_type = 'mobile')
       / nullif(count(cpm_inr) FILTER (WHERE device_type = 'mobile'), 0), 2) AS DOUBLE) AS mobile,
  CAST(round(sum(CAST(cpm_inr AS DECIMAL(18,8))) FILTER (WHERE device_type = 'desktop')
       / nullif(count(cpm_inr) FILTER (WHERE device_type = 'desktop'), 0), 2) AS DOUBLE) AS desktop,
  CAST(round(sum(CAST(cpm_inr AS DECIMAL(18,8))) FILTER (WHERE device_type = 'tablet')
       / nullif(count(cpm_inr) FILTER (WHERE device_type = 'tablet'), 0), 2) AS DOUBLE) AS tablet
FROM valid GROUP BY user_segment"""

_WEEK_PCT = """
weeks AS (
  SELECT week_start, 100.0 * sum(impressions_served) / nullif(sum(impressions_available), 0) AS sell_through_pct
  FROM valid GROUP BY week_start
)"""

SELL_THROUGH_BANDS_SQL = _with(_CURRENT, _WEEK_PCT) + """
SELECT week_start, sell_through_pct,
       CASE WHEN sell_through_pct >= 78 THEN 'healthy' WHEN sell_through_pct >= 65 THEN 'watch'
            WHEN sell_through_pct IS NOT NULL THEN 'low' END AS band
FROM weeks"""

SELL_THROUGH_KPIS_SQL = _with(_CURRENT, _WEEK_PCT) + """
SELECT avg(sell_through_pct) AS mean_pct, max(sell_through_pct) AS peak_pct, min(sell_through_pct) AS lowest_pct
FROM weeks"""

SELL_THROUGH_TREND_SQL = _with(_CURRENT, _WEEK_PCT) + """
SELECT week_start, sell_through_pct, avg(sell_through_pct) OVER () AS mean_pct, 78.0 AS target_pct FROM weeks"""

PRICING_BENCHMARKS_SQL = _with(_CURRENT) + f""",
hist AS (SELECT week_start, {_HISTORY_COLUMNS} FROM valid GROUP BY week_start)
SELECT avg(avg_cpm) AS hist_avg_cpm, avg(sell_through) AS hist_avg_sell_through,
       quantile_cont(avg_cpm, 0.75) AS pmp_floor_cpm, count(*) AS weeks
FROM hist"""

UNIT_PRICING_BENCHMARKS_SQL = _with(_CURRENT) + f""",
hist AS (SELECT ad_unit, week_start, {_HISTORY_COLUMNS} FROM valid GROUP BY ad_unit, week_start)
SELECT ad_unit, avg(avg_cpm) AS hist_avg_cpm, avg(sell_through) AS hist_avg_sell_through,
       quantile_cont(avg_cpm, 0.75) AS pmp_floor_cpm, count(*) AS weeks
FROM hist GROUP BY ad_unit"""

_POINTS = """
pts AS (
  SELECT ad_unit, cpm_inr AS x, 100 * sell_through_rate AS y FROM valid
  WHERE cpm_inr IS NOT NULL AND sell_through_rate IS NOT NULL
)"""

_FIT = """CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r,
       regr_count(y, x) AS n"""

PRICE_ELASTICITY_SQL = _with(_CURRENT, _POINTS) + f"""
SELECT {_FIT} FROM pts"""

UNIT_PRICE_ELASTICITY_SQL = _with(_CURRENT, _POINTS) + f""",
units AS (SELECT DISTINCT ad_unit FROM valid),
fit AS (SELECT ad_unit, {_FIT} FROM pts GROUP BY ad_unit)
SELECT u.ad_unit, f.slope, f.intercept, f.r, coalesce(f.n, 0) AS n
FROM units u LEFT JOIN fit f ON f.ad_unit = u.ad_unit"""

OVERBOOKING_CHECK_SQL = _with(_CURRENT, _DEALS) + """,
supply AS (
  SELECT week_start, user_segment, device_type, CAST(sum(impressions_available) AS BIGINT) AS weekly_available
  FROM valid WHERE week_start BETWEEN DATE '2024-10-14' AND DATE '2024-11-30'
  GROUP BY week_start, user_segment, device_type
),
demand AS (
  SELECT target_segment, target_device, sum(committed_impressions) AS committed
  FROM deals GROUP BY target_segment, target_device
)
SELECT s.week_start, s.user_segment, s.device_type, s.weekly_available,
       CAST(coalesce(d.committed // 6, 0) AS BIGINT) AS weekly_committed,
       CAST(s.weekly_available - coalesce(d.committed // 6, 0) AS BIGINT) AS net_available,
       CASE WHEN s.weekly_available - coalesce(d.committed // 6, 0) < 0 THEN 'OVERBOOKED ⚠' ELSE 'SAFE ✓' END
         AS booking_status
FROM supply s LEFT JOIN demand d ON d.target_segment = s.user_segment AND d.target_device = s.device_type
ORDER BY s.week_start, s.user_segment NULLS LAST, s.device_type NULLS LAST"""

RFP_MATCH_SQL = _with(_CURRENT, _DEALS, _CELLS) + """,
ids AS (
  SELECT target_segment, target_device, list_sort(list(DISTINCT rfp_id)) AS ids
  FROM deals GROUP BY target_segment, target_device
)
SELECT c.user_segment, c.device_type, c.avg_str_pct,
       CASE WHEN i.ids IS NOT NULL THEN '✓ ' || array_to_string(i.ids, ', ') ELSE '—' END AS rfp_match,
       CASE WHEN i.ids IS NOT NULL THEN 'rfp' WHEN c.avg_str_pct >= 78 THEN 'healthy' ELSE 'other' END AS tier
FROM cells c LEFT JOIN ids i ON i.target_segment = c.user_segment AND i.target_device = c.device_type"""

SPREAD_COMMITMENTS_SQL = _with(_DEALS) + """,
steps AS (SELECT range + 1 AS step FROM range(6)),
cal AS (SELECT step, DATE '2024-10-14' + CAST(7 * (step - 1) AS INTEGER) AS week_start FROM steps)
SELECT d.rfp_id, c.week_start, d.target_segment, d.target_device,
       coalesce(c.week_start + 3 BETWEEN d.start_date AND d.end_date, false) AS active,
       CASE WHEN coalesce(c.week_start + 3 BETWEEN d.start_date AND d.end_date, false)
            THEN coalesce(d.committed_impressions, 0) / 6.0 ELSE 0.0 END AS weekly_committed
FROM deals d, cal c"""

LOG_QUALITY_REPORT_SQL = """
WITH per_line AS (
  SELECT week_start, log_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS versions,
    count(*) FILTER (WHERE loaded_at >= CAST(week_start + 21 AS TIMESTAMP)) AS late,
    count(*) FILTER (WHERE impressions_served > impressions_available) AS over_,
    count(*) FILTER (WHERE impressions_available = 0) AS zero_,
    count(*) FILTER (WHERE user_segment IS NULL) AS nseg,
    count(*) FILTER (WHERE device_type IS NULL) AS ndev,
    count(*) FILTER (WHERE impressions_served IS NULL OR revenue_inr IS NULL OR cpm_inr IS NULL
                     OR sell_through_rate IS NULL OR ctr_simulated IS NULL OR imp_velocity_per_hr IS NULL) AS nmeas
  FROM inventory_log GROUP BY week_start, log_id
)
SELECT week_start, CAST(sum(n_rows) AS BIGINT) AS raw_rows, CAST(sum(n_rows) - sum(versions) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE versions > 1) AS corrected_lines, CAST(sum(late) AS BIGINT) AS late_rows,
       CAST(sum(over_) AS BIGINT) AS served_over_available, CAST(sum(zero_) AS BIGINT) AS zero_supply,
       CAST(sum(nseg) AS BIGINT) AS null_segment, CAST(sum(ndev) AS BIGINT) AS null_device,
       CAST(sum(nmeas) AS BIGINT) AS null_measures
FROM per_line GROUP BY week_start"""

_VIEW = """
{name} AS (
  SELECT week_start,
    CAST(coalesce(sum(impressions_served), 0) AS BIGINT) AS served,
    coalesce(sum(CAST(revenue_inr AS DECIMAL(18,8))), 0) AS revenue
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY loaded_at DESC) AS rn
      FROM inventory_log {where}
    ) WHERE rn = 1
  )
  WHERE NOT (coalesce(ctr_simulated > 0.35, false) OR coalesce(imp_velocity_per_hr > 400, false)
             OR coalesce(revenue_inr = 0 AND impressions_served > 0, false))
  GROUP BY week_start
)"""

# Weekly valid served and revenue as of 2024-07-01 against the final view.
WEEKLY_RESTATEMENT_SQL = _with(
    _VIEW.format(name="as_of", where="WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00'"),
    _VIEW.format(name="final", where=""),
) + """
SELECT coalesce(a.week_start, f.week_start) AS week_start,
       coalesce(a.served, 0) AS served_as_of, coalesce(f.served, 0) AS served_final,
       coalesce(f.served, 0) - coalesce(a.served, 0) AS served_change,
       CAST(coalesce(a.revenue, 0) AS DOUBLE) AS revenue_as_of, CAST(coalesce(f.revenue, 0) AS DOUBLE) AS revenue_final,
       CAST(coalesce(f.revenue, 0) - coalesce(a.revenue, 0) AS DOUBLE) AS revenue_change
FROM as_of a FULL OUTER JOIN final f ON a.week_start = f.week_start"""

# served × CPM / 1000 rounded half to even at 2 dp, in exact integers: N is the
# product in units of 1e-8 INR-per-mille, so the cents are N / 1e9.
_EXPECTED = """(CASE WHEN impressions_served IS NULL OR cpm_inr IS NULL THEN NULL ELSE
  sign(n) * (abs(n) // 1000000000 + CASE
    WHEN abs(n) % 1000000000 > 500000000 THEN 1
    WHEN abs(n) % 1000000000 = 500000000 THEN (abs(n) // 1000000000) % 2
    ELSE 0 END) / 100.0 END)"""

DELIVERY_METRICS_SQL = _with(_CURRENT) + f""",
products AS (
  SELECT *, CAST(impressions_served AS HUGEINT)
            * CAST(CAST(CAST(cpm_inr AS DECIMAL(18,8)) AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS n
  FROM cur
)
SELECT log_id, week_start, ad_unit, impressions_available, impressions_served, revenue_inr, cpm_inr, sell_through_rate,
       CAST({_EXPECTED} AS DOUBLE) AS expected_revenue_inr,
       CASE WHEN impressions_available <> 0 THEN CAST(impressions_served AS DOUBLE) / impressions_available END
         AS computed_sell_through,
       CAST(CAST(revenue_inr AS DECIMAL(18,8)) - CAST({_EXPECTED} AS DECIMAL(38,8)) AS DOUBLE) AS revenue_gap_inr
FROM products"""

_LABEL = "array_to_string(list_transform(string_split(replace({c}, '_', ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"

DISPLAY_LABELS_SQL = _with(_CURRENT) + f"""
SELECT DISTINCT user_segment, device_type, {_LABEL.format(c='user_segment')} AS segment_label,
       {_LABEL.format(c='device_type')} AS device_label
FROM valid"""

_LOG_COLUMNS = """log_id, week_start, ad_unit, device_type, user_segment, impressions_available, impressions_served,
       revenue_inr, cpm_inr, sell_through_rate, ctr_simulated, imp_velocity_per_hr, loaded_at"""

_FLAG = """CAST(CASE WHEN coalesce(ctr_simulated > 0.35, false) OR coalesce(imp_velocity_per_hr > 400, false)
            OR coalesce(revenue_inr = 0 AND impressions_served > 0, false) THEN 1 ELSE 0 END AS INTEGER)"""

LOG_INGEST_SQL = _with(_CURRENT) + f"""
SELECT {_LOG_COLUMNS}, {_FLAG} AS is_ivt_flag
FROM cur
WHERE impressions_served IS NOT NULL AND revenue_inr IS NOT NULL AND cpm_inr IS NOT NULL
  AND impressions_served >= 0 AND impressions_served <= impressions_available AND cpm_inr >= 0"""

LOG_CORRECTIONS_MERGE_SQL = _with(_CURRENT) + f"""
SELECT {_LOG_COLUMNS} FROM cur"""

LOG_STREAM_INGEST_SQL = f"""
SELECT DISTINCT {_LOG_COLUMNS}, {_FLAG} AS is_ivt_flag FROM inventory_log"""

_DEAL_COLUMNS = """rfp_id, advertiser, target_segment, target_device, start_date, end_date, committed_impressions,
       agreed_cpm_inr, deal_type, updated_at"""

COMMITMENTS_MERGE_SQL = _with(_DEALS) + f"""
SELECT {_DEAL_COLUMNS} FROM deals"""

COMMITMENTS_INGEST_SQL = _with(_DEALS) + """
SELECT rfp_id, advertiser,
       regexp_replace(lower(trim(target_segment)), ' +', '_', 'g') AS target_segment,
       regexp_replace(lower(trim(target_device)), ' +', '_', 'g') AS target_device,
       start_date, end_date, committed_impressions, agreed_cpm_inr, deal_type, updated_at
FROM deals
WHERE committed_impressions > 0 AND end_date >= start_date"""

STREAM_WEEKLY_SUPPLY_SQL = _with(_CURRENT) + """
SELECT week_start, CAST(sum(impressions_available) AS BIGINT) AS avail, CAST(sum(impressions_served) AS BIGINT) AS served,
       CAST(sum(CAST(revenue_inr AS DECIMAL(18,8))) AS DOUBLE) AS revenue, count(*) AS valid_lines
FROM valid GROUP BY week_start"""

STREAM_IVT_MONITOR_SQL = _with(_CURRENT) + """
SELECT week_start, ad_unit, count(*) AS line_count,
       count(*) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule) AS flagged_rows,
       CAST(coalesce(sum(impressions_served) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule), 0) AS BIGINT)
         AS flagged_served,
       100.0 * count(*) FILTER (WHERE ctr_rule OR velocity_rule OR unbillable_rule) / count(*) AS ivt_rate_pct
FROM flagged GROUP BY week_start, ad_unit"""

ELASTICITY_TREND_LINE_SQL = _with(_CURRENT, _POINTS) + f""",
fit AS (SELECT {_FIT}, min(x) AS lo, max(x) AS hi FROM pts)
SELECT CAST(p.range AS INTEGER) AS point, lo + p.range * (hi - lo) / 99.0 AS cpm_inr,
       intercept + slope * (lo + p.range * (hi - lo) / 99.0) AS fitted_sell_through_pct
FROM fit, range(100) p WHERE n > 0"""

# Holt-Winters with weights (0.3, 0.1, 0.2) and period 4, as a recursive CTE
# over each series: weeks from the series' first week to the table's last
# valid week, empty weeks 0.
_A, _B, _G = "CAST(0.3 AS DOUBLE)", "CAST(0.1 AS DOUBLE)", "CAST(0.2 AS DOUBLE)"
_ONE = "CAST(1 AS DOUBLE)"


def _holt_winters_ctes(keys: list[str]) -> str:
    k = ", ".join(keys)
    kq = "".join(f"{c}, " for c in keys)
    same = " AND ".join([f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in keys] or ["TRUE"])
    b_keys = "".join(f"b.{c}, " for c in keys)
    r_keys = "".join(f"r.{c}, " for c in keys)
    group = f"GROUP BY {k}" if keys else ""
    new_level = f"({_A} * (y - s0) + ({_ONE} - {_A}) * (l + b))"
    return f"""
hist AS (SELECT {kq}week_start, CAST(sum(impressions_available) AS DOUBLE) AS avail FROM valid GROUP BY {kq}week_start),
table_last AS (SELECT max(week_start) AS last_week FROM hist),
firsts AS (SELECT {kq}min(week_start) AS first_week FROM hist {group}),
weeks AS (
  SELECT {b_keys}CAST(g.ts AS DATE) AS week_start
  FROM firsts b, table_last l, LATERAL generate_series(CAST(b.first_week AS TIMESTAMP), CAST(l.last_week AS TIMESTAMP), INTERVAL 7 DAY) AS g(ts)
),
series AS (
  SELECT {"".join(f"a.{c}, " for c in keys)}a.week_start, coalesce(b.avail, 0) AS y,
         row_number() OVER (PARTITION BY {", ".join(f"a.{c}" for c in keys) or "1"} ORDER BY a.week_start) AS t
  FROM weeks a LEFT JOIN hist b ON {same} AND a.week_start = b.week_start
),
lengths AS (SELECT {kq}count(*) AS n_weeks FROM series {group}),
starts AS (
  SELECT {kq}
    (sum(y) FILTER (WHERE t <= 4)) / 4 AS l0,
    ((sum(y) FILTER (WHERE t BETWEEN 5 AND 8)) / 4 - (sum(y) FILTER (WHERE t <= 4)) / 4) / 4 AS b0,
    max(y) FILTER (WHERE t = 1) AS y1, max(y) FILTER (WHERE t = 2) AS y2,
    max(y) FILTER (WHERE t = 3) AS y3, max(y) FILTER (WHERE t = 4) AS y4
  FROM series {group}
),
fold AS (
  SELECT {kq}CAST(0 AS BIGINT) AS t, l0 AS l, b0 AS b, y1 - l0 AS s0, y2 - l0 AS s1, y3 - l0 AS s2, y4 - l0 AS s3,
         CAST(0 AS DOUBLE) AS sse
  FROM starts
  UNION ALL
  SELECT {r_keys}r.t + 1,
    {new_level.replace("y", "x.y").replace("s0", "r.s0").replace("l +", "r.l +").replace("+ b", "+ r.b")},
    {_B} * ({new_level.replace("y", "x.y").replace("s0", "r.s0").replace("l +", "r.l +").replace("+ b", "+ r.b")} - r.l) + ({_ONE} - {_B}) * r.b,
    r.s1, r.s2, r.s3,
    {_G} * (x.y - r.l - r.b) + ({_ONE} - {_G}) * r.s0,
    r.sse + (x.y - (r.l + r.b + r.s0)) * (x.y - (r.l + r.b + r.s0))
  FROM fold r JOIN series x ON {" AND ".join([f"x.{c} IS NOT DISTINCT FROM r.{c}" for c in keys] or ["TRUE"])} AND x.t = r.t + 1
),
state AS (
  SELECT {"".join(f"n.{c}, " for c in keys)}n.n_weeks,
    CASE WHEN n.n_weeks >= 8 THEN f.l END AS level, CASE WHEN n.n_weeks >= 8 THEN f.b END AS trend,
    CASE WHEN n.n_weeks >= 8 THEN [f.s0, f.s1, f.s2, f.s3] END AS season,
    CASE WHEN n.n_weeks >= 8 THEN f.sse END AS sse
  FROM lengths n LEFT JOIN fold f ON {" AND ".join([f"f.{c} IS NOT DISTINCT FROM n.{c}" for c in keys] or ["TRUE"])} AND f.t = n.n_weeks
),
forecast AS (
  SELECT {kq}CAST(h.range + 1 AS INTEGER) AS step, level + (h.range + 1) * trend + season[(h.range % 4) + 1] AS forecast
  FROM state, range(6) h WHERE level IS NOT NULL
)"""


_CELL_KEYS = ["user_segment", "device_type"]

HOLT_WINTERS_SMOOTH_SQL = _with_recursive(_CURRENT, _holt_winters_ctes(_CELL_KEYS)) + """
SELECT user_segment, device_type, n_weeks, level, trend, season, sse FROM state"""

HOLT_WINTERS_FORECAST_SQL = _with_recursive(_CURRENT, _holt_winters_ctes(_CELL_KEYS)) + """
SELECT user_segment, device_type, step, forecast FROM forecast"""

_UPLIFT = """
uplift AS (
  SELECT f.step, f.forecast AS raw_forecast, coalesce(m.multiplier, 1.0) AS multiplier,
         f.forecast * coalesce(m.multiplier, 1.0) AS event_adjusted
  FROM forecast f LEFT JOIN event_multipliers m ON m.step = f.step
)"""

EVENT_UPLIFT_SQL = _with_recursive(_CURRENT, _holt_winters_ctes([]), _UPLIFT) + """
SELECT step, raw_forecast, multiplier, event_adjusted FROM uplift"""

COMMITTABLE_INVENTORY_SQL = _with_recursive(_CURRENT, _holt_winters_ctes([]), _UPLIFT) + f"""
SELECT step, raw_forecast, event_adjusted, event_adjusted * ({_ONE} - CAST(0.15 AS DOUBLE)) AS committable FROM uplift"""

_PLAN = f"""
spread AS (
  SELECT c.step, CAST(sum(CASE WHEN coalesce(c.week_start + 3 BETWEEN d.start_date AND d.end_date, false)
                          THEN coalesce(d.committed_impressions, 0) ELSE 0 END) AS DOUBLE) / 6 AS committed
  FROM deals d, (SELECT range + 1 AS step, DATE '2024-10-14' + CAST(7 * range AS INTEGER) AS week_start FROM range(6)) c
  GROUP BY c.step
),
plan AS (
  SELECT DATE '2024-10-14' + CAST(7 * (u.step - 1) AS INTEGER) AS week_start, u.step, u.raw_forecast, u.event_adjusted,
         u.event_adjusted * ({_ONE} - CAST(0.15 AS DOUBLE)) AS committable_exact, coalesce(s.committed, 0.0) AS committed_exact
  FROM uplift u LEFT JOIN spread s ON s.step = u.step
)"""

NET_AVAILABILITY_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN) + """
SELECT week_start, step, CAST(trunc(raw_forecast) AS BIGINT) AS raw_forecast, CAST(trunc(event_adjusted) AS BIGINT) AS event_adjusted,
       CAST(trunc(committable_exact) AS BIGINT) AS committable_after_buffer, CAST(trunc(committed_exact) AS BIGINT) AS total_committed,
       CAST(trunc(committable_exact - committed_exact) AS BIGINT) AS net_available_impressions,
       committable_exact - committed_exact < 0 AS overbooking_risk,
       CASE WHEN committable_exact - committed_exact < 0 THEN 'OVERBOOKED ⚠' ELSE 'SAFE ✓' END AS status,
       committable_exact, committed_exact
FROM plan ORDER BY week_start"""

CAMPAIGN_SUMMARY_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN) + """
SELECT CAST(trunc(sum(committable_exact)) AS BIGINT) AS committable_total, CAST(trunc(round(sum(committed_exact), 4)) AS BIGINT) AS committed_total,
       CAST(trunc(sum(committable_exact) - round(sum(committed_exact), 4)) AS BIGINT) AS net_total,
       count(*) FILTER (WHERE committable_exact - committed_exact < 0) AS risk_weeks
FROM plan"""

_CELL_PLAN = f"""
cell_uplift AS (
  SELECT f.user_segment, f.device_type, f.step, f.forecast AS raw_forecast,
         f.forecast * coalesce(m.multiplier, 1.0) AS event_adjusted
  FROM forecast f LEFT JOIN event_multipliers m ON m.step = f.step
),
cell_spread AS (
  SELECT d.target_segment, d.target_device, c.step,
         CAST(sum(CASE WHEN coalesce(c.week_start + 3 BETWEEN d.start_date AND d.end_date, false)
                       THEN coalesce(d.committed_impressions, 0) ELSE 0 END) AS DOUBLE) / 6 AS committed
  FROM deals d, (SELECT range + 1 AS step, DATE '2024-10-14' + CAST(7 * range AS INTEGER) AS week_start FROM range(6)) c
  GROUP BY d.target_segment, d.target_device, c.step
),
cell_plan AS (
  SELECT u.user_segment, u.device_type, u.step, DATE '2024-10-14' + CAST(7 * (u.step - 1) AS INTEGER) AS week_start,
         u.raw_forecast, u.event_adjusted, u.event_adjusted * ({_ONE} - CAST(0.15 AS DOUBLE)) AS committable_exact,
         coalesce(s.committed, 0.0) AS committed_exact
  FROM cell_uplift u LEFT JOIN cell_spread s
    ON s.target_segment = u.user_segment AND s.target_device = u.device_type AND s.step = u.step
)"""

CELL_NET_AVAILABILITY_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes(_CELL_KEYS), _CELL_PLAN) + """
SELECT user_segment, device_type, week_start, CAST(trunc(raw_forecast) AS BIGINT) AS raw_forecast,
       CAST(trunc(event_adjusted) AS BIGINT) AS event_adjusted,
       CAST(trunc(committable_exact) AS BIGINT) AS committable_after_buffer, CAST(trunc(committed_exact) AS BIGINT) AS total_committed,
       CAST(trunc(committable_exact - committed_exact) AS BIGINT) AS net_available_impressions,
       committable_exact - committed_exact < 0 AS overbooking_risk,
       CASE WHEN committable_exact - committed_exact < 0 THEN 'OVERBOOKED ⚠' ELSE 'SAFE ✓' END AS status,
       committable_exact, committed_exact
FROM cell_plan"""

CELL_CAMPAIGN_SUMMARY_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes(_CELL_KEYS), _CELL_PLAN) + """
SELECT user_segment, device_type, CAST(trunc(sum(committable_exact)) AS BIGINT) AS committable_total,
       CAST(trunc(round(sum(committed_exact), 4)) AS BIGINT) AS committed_total,
       CAST(trunc(sum(committable_exact) - round(sum(committed_exact), 4)) AS BIGINT) AS net_total,
       count(*) FILTER (WHERE committable_exact - committed_exact < 0) AS risk_weeks
FROM cell_plan GROUP BY user_segment, device_type"""

FORECAST_VS_COMMITMENTS_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN) + """
SELECT week_start, strftime(week_start, '%b %d') AS week_label, committable_exact / 1000000 AS committable_millions,
       committed_exact / 1000000 AS committed_millions
FROM plan"""

_SCENARIOS = """
bench_hist AS (
  SELECT week_start, avg(cpm_inr) AS avg_cpm,
         CAST(sum(impressions_served) AS DOUBLE) / nullif(sum(impressions_available), 0) AS sell_through
  FROM valid GROUP BY week_start
),
bench AS (
  SELECT avg(avg_cpm) AS p, avg(sell_through) AS s, quantile_cont(avg_cpm, 0.75) AS fl FROM bench_hist
),
total AS (SELECT CAST(trunc(sum(committable_exact)) AS BIGINT) AS n FROM plan),
scen AS (
  SELECT f.scenario, f.fill_rate, t.n * b.s * b.p / 1000 AS open_rev, t.n * f.fill_rate * b.fl / 1000 AS pmp_rev, b.fl
  FROM fill_scenarios f, total t, bench b
),
scen_out AS (
  SELECT scenario, fill_rate, CAST(CAST(round(100 * fill_rate) AS BIGINT) AS VARCHAR) || '%' AS fill_rate_label,
         round_even(fl, 2) AS pmp_cpm_floor_inr, round_even(open_rev, 0) AS open_auction_revenue_inr,
         round_even(pmp_rev, 0) AS pmp_revenue_inr,
         round_even(CASE WHEN open_rev <> 0 THEN 100 * (pmp_rev - open_rev) / open_rev END, 1) AS revenue_uplift_pct
  FROM scen
)"""

DEAL_SCENARIOS_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN, _SCENARIOS) + """
SELECT * FROM scen_out"""

DEAL_VERDICT_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN, _SCENARIOS) + """
SELECT scenario, pmp_revenue_inr - open_auction_revenue_inr AS uplift_inr, coalesce(revenue_uplift_pct > 0, false) AS recommend_pmp
FROM scen_out"""

DEAL_COMPARISON_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN, _SCENARIOS) + """
SELECT scenario, trim(split_part(scenario, '(', 1)) AS short_name, open_auction_revenue_inr / 100000 AS open_lakhs,
       pmp_revenue_inr / 100000 AS pmp_lakhs,
       CASE WHEN revenue_uplift_pct > 0 THEN '+' || printf('%.1f', revenue_uplift_pct) || '%'
            WHEN revenue_uplift_pct < 0 THEN '-' || printf('%.1f', abs(revenue_uplift_pct)) || '%'
            WHEN revenue_uplift_pct = 0 THEN '0.0%' END AS uplift_label
FROM scen_out"""

DEAL_FEASIBILITY_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes(_CELL_KEYS), _CELL_PLAN) + """,
deal_weeks AS (
  SELECT d.rfp_id, d.target_segment, d.target_device, c.step,
         coalesce(c.week_start + 3 BETWEEN d.start_date AND d.end_date, false) AS active
  FROM deals d, (SELECT range + 1 AS step, DATE '2024-10-14' + CAST(7 * range AS INTEGER) AS week_start FROM range(6)) c
),
nets AS (
  SELECT t.target_segment, t.target_device, t.step, coalesce(p.committable_exact, 0) - t.committed AS net
  FROM cell_spread t LEFT JOIN cell_plan p
    ON p.user_segment = t.target_segment AND p.device_type = t.target_device AND p.step = t.step
)
SELECT w.rfp_id, w.target_segment, w.target_device, CAST(count(*) FILTER (WHERE w.active) AS INTEGER) AS active_weeks,
       min(n.net) FILTER (WHERE w.active) AS min_net_available,
       count(*) FILTER (WHERE w.active) = 0 OR coalesce(min(n.net) FILTER (WHERE w.active) >= 0, false) AS feasible
FROM deal_weeks w JOIN nets n ON n.target_segment IS NOT DISTINCT FROM w.target_segment
  AND n.target_device IS NOT DISTINCT FROM w.target_device AND n.step = w.step
GROUP BY w.rfp_id, w.target_segment, w.target_device"""

_WEEK_PCT_TOP = """
week_pct AS (
  SELECT week_start, 100.0 * sum(impressions_served) / nullif(sum(impressions_available), 0) AS pct
  FROM valid GROUP BY week_start
)"""

PRESALES_REPORT_HEADLINES_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN, _SCENARIOS, _WEEK_PCT_TOP) + """,
summary AS (
  SELECT CAST(trunc(sum(committable_exact)) AS BIGINT) AS committable_total, CAST(trunc(round(sum(committed_exact), 4)) AS BIGINT) AS committed_total,
         CAST(trunc(sum(committable_exact) - round(sum(committed_exact), 4)) AS BIGINT) AS net_total,
         count(*) FILTER (WHERE committable_exact - committed_exact < 0) AS risk_weeks
  FROM plan
)
SELECT s.committable_total, s.committed_total, s.net_total, s.risk_weeks,
       (SELECT avg(pct) FROM week_pct) AS mean_sell_through_pct,
       (SELECT p FROM bench) AS hist_avg_cpm, (SELECT fl FROM bench) AS pmp_floor_cpm,
       (SELECT first(revenue_uplift_pct) FROM scen_out WHERE starts_with(scenario, 'Base')) AS base_uplift_pct,
       s.risk_weeks = 0 AS all_safe
FROM summary s"""

SORT_REPORT_SQL = AD_UNIT_PERFORMANCE_SQL.replace(
    "ORDER BY revenue_inr DESC NULLS LAST, ad_unit",
    "ORDER BY avg_cpm_inr DESC NULLS LAST, sell_through_pct ASC NULLS LAST, ad_unit",
)

CELL_CAMPAIGN_SUPPLY_SQL = _with(_CURRENT, _DEALS) + """,
supply AS (
  SELECT week_start, user_segment, device_type, CAST(sum(impressions_available) AS BIGINT) AS weekly_available
  FROM valid WHERE week_start BETWEEN DATE '2024-10-14' AND DATE '2024-11-30'
  GROUP BY week_start, user_segment, device_type
),
demand AS (
  SELECT target_segment, target_device, CAST(sum(committed_impressions) AS BIGINT) AS committed
  FROM deals GROUP BY target_segment, target_device
)
SELECT s.week_start, s.user_segment, s.device_type, s.weekly_available,
       CAST(coalesce(d.committed // 6, 0) AS BIGINT) AS weekly_committed
FROM supply s LEFT JOIN demand d ON d.target_segment = s.user_segment AND d.target_device = s.device_type"""

def _grid_ctes(keys: list[str]) -> str:
    kq = "".join(f"{c}, " for c in keys)
    same = lambda x, y: " AND ".join(f"{x}.{c} IS NOT DISTINCT FROM {y}.{c}" for c in keys)
    part = ", ".join(keys)
    return f"""
cands AS (
  SELECT CAST(a.range AS DOUBLE) / 10 AS alpha, CAST(b.range AS DOUBLE) / 10 AS beta, CAST(g.range AS DOUBLE) / 10 AS gamma
  FROM range(11) a, range(11) b, range(11) g WHERE b.range <= a.range AND g.range <= 10 - a.range
),
gfold AS (
  SELECT {"".join(f"s.{c}, " for c in keys)}c.alpha, c.beta, c.gamma, CAST(0 AS BIGINT) AS t,
         s.l0 AS l, s.b0 AS b, s.y1 - s.l0 AS s0, s.y2 - s.l0 AS s1, s.y3 - s.l0 AS s2, s.y4 - s.l0 AS s3,
         CAST(0 AS DOUBLE) AS sse
  FROM starts s, cands c
  UNION ALL
  SELECT {"".join(f"r.{c}, " for c in keys)}r.alpha, r.beta, r.gamma, r.t + 1,
    r.alpha * (x.y - r.s0) + (CAST(1 AS DOUBLE) - r.alpha) * (r.l + r.b),
    r.beta * ((r.alpha * (x.y - r.s0) + (CAST(1 AS DOUBLE) - r.alpha) * (r.l + r.b)) - r.l) + (CAST(1 AS DOUBLE) - r.beta) * r.b,
    r.s1, r.s2, r.s3,
    r.gamma * (x.y - r.l - r.b) + (CAST(1 AS DOUBLE) - r.gamma) * r.s0,
    r.sse + (x.y - (r.l + r.b + r.s0)) * (x.y - (r.l + r.b + r.s0))
  FROM gfold r JOIN series x ON {same("x", "r")} AND x.t = r.t + 1
),
gfinal AS (
  SELECT f.*, min(f.sse) OVER (PARTITION BY {", ".join(f"f.{c}" for c in keys)}) AS min_sse
  FROM gfold f JOIN lengths n ON {same("n", "f")} AND f.t = n.n_weeks
  WHERE n.n_weeks >= 8
),
gbest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY alpha, beta, gamma) AS rk
    FROM gfinal WHERE abs(sse - min_sse) <= 1e-12 * abs(min_sse)
  ) WHERE rk = 1
)"""


# The grid fit: every (alpha, beta, gamma) on multiples of 0.1 with
# beta <= alpha and gamma <= 1 - alpha, folded per cell; least sse wins, ties
# within a relative 1e-12 to the smallest alpha, beta, gamma.
_GRID = _grid_ctes(_CELL_KEYS)

HOLT_WINTERS_GRID_FIT_SQL = _with_recursive(_CURRENT, _holt_winters_ctes(_CELL_KEYS), _GRID) + """
SELECT n.user_segment, n.device_type, g.alpha, g.beta, g.gamma, g.l AS level, g.b AS trend,
       CASE WHEN g.l IS NOT NULL THEN [g.s0, g.s1, g.s2, g.s3] END AS season, g.sse
FROM lengths n LEFT JOIN gbest g ON g.user_segment IS NOT DISTINCT FROM n.user_segment
  AND g.device_type IS NOT DISTINCT FROM n.device_type"""

CELL_SUPPLY_FORECAST_SQL = _with_recursive(_CURRENT, _holt_winters_ctes(_CELL_KEYS), _GRID) + """
SELECT g.user_segment, g.device_type, CAST(h.range + 1 AS INTEGER) AS step,
       l.last_week + CAST(7 * (h.range + 1) AS INTEGER) AS week_start, g.alpha, g.beta, g.gamma,
       g.l + (h.range + 1) * g.b + [g.s0, g.s1, g.s2, g.s3][(h.range % 4) + 1] AS forecast
FROM gbest g, table_last l, range(6) h"""

UNIT_SUPPLY_FORECAST_SQL = _with_recursive(_CURRENT, _holt_winters_ctes(["ad_unit"]), _grid_ctes(["ad_unit"])) + """
SELECT g.ad_unit, CAST(h.range + 1 AS INTEGER) AS step,
       l.last_week + CAST(7 * (h.range + 1) AS INTEGER) AS week_start, g.alpha, g.beta, g.gamma,
       g.l + (h.range + 1) * g.b + [g.s0, g.s1, g.s2, g.s3][(h.range % 4) + 1] AS forecast
FROM gbest g, table_last l, range(6) h"""

_Q = '"(?:[^"]|"")*"'
_F = f'(?:{_Q}|[^,"]*)'


def _export_field(i: int) -> str:
    raw = f"fields[{i + 1}]"
    return f"""nullif(CASE WHEN starts_with({raw}, '"') THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END, '')"""


_EXPORT_NAMES = ["log_id", "week_start", "ad_unit", "device_type", "user_segment", "impressions_available",
                 "impressions_served", "revenue_inr", "cpm_inr", "sell_through_rate", "ctr_simulated", "imp_velocity_per_hr"]
_EXPORT_KINDS = ["int", "date", "text", "text", "text", "int", "int", "dec", "dec", "dec", "dec", "dec"]


def _typed(name: str, kind: str) -> tuple[str, str]:
    v = f"v_{name}"
    if kind == "int":
        ok = f"regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL"
        return f"CASE WHEN {ok} THEN CAST({v} AS BIGINT) END", ok
    if kind == "dec":
        ok = f"regexp_full_match({v}, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
        return f"CASE WHEN {ok} THEN CAST({v} AS DOUBLE) END", ok
    if kind == "date":
        ok = f"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({v} AS DATE) IS NOT NULL"
        return f"CASE WHEN {ok} THEN CAST({v} AS DATE) END", ok
    return v, "TRUE"


_typed_cols = [_typed(n, k) for n, k in zip(_EXPORT_NAMES, _EXPORT_KINDS)]
_good = " AND ".join(
    [f"v_{n} IS NOT NULL" for n in ("log_id", "week_start", "ad_unit", "impressions_available")]
    + [f"(v_{n} IS NULL OR ({ok}))" for n, (_, ok) in zip(_EXPORT_NAMES, _typed_cols) if ok != "TRUE"]
)

LOG_EXPORT_PARSE_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS text
  FROM log_export_lines
),
split AS (
  SELECT file_name, line_no, text, regexp_full_match(text, '{_F}(?:,{_F})*') AS well_formed,
         regexp_extract_all(text, '(?:^|,)({_Q}|[^,"]*)', 1) AS fields
  FROM lines WHERE line_no <> 1 AND text <> ''
),
vals AS (
  SELECT file_name, line_no, well_formed, len(fields) AS n,
         {", ".join(f"{_export_field(i)} AS v_{n}" for i, n in enumerate(_EXPORT_NAMES))}
  FROM split
)
SELECT file_name, line_no, {", ".join(f"{expr} AS {n}" for n, (expr, _) in zip(_EXPORT_NAMES, _typed_cols))}
FROM vals WHERE well_formed AND n = 12 AND {_good}"""

CHART_DATASETS_RUN_SQL = _with_recursive(_CURRENT, _DEALS, _holt_winters_ctes([]), _UPLIFT, _PLAN, _SCENARIOS, _POINTS) + """
SELECT 'trend' AS dataset, count(DISTINCT week_start) AS "rows" FROM valid
UNION ALL SELECT 'elasticity_sample', least(count(*), 400) FROM valid
UNION ALL SELECT 'elasticity_fit', 1
UNION ALL SELECT 'elasticity_line', CASE WHEN count(*) > 0 THEN 100 ELSE 0 END FROM pts
UNION ALL SELECT 'forecast_vs_commitments', count(*) FROM plan
UNION ALL SELECT 'deal_comparison', count(*) FROM scen_out
UNION ALL SELECT 'cpm_matrix', count(DISTINCT coalesce(user_segment, '<null>')) FROM valid
UNION ALL SELECT 'ivt_share', 2
UNION ALL SELECT 'ivt_rate_by_unit', count(DISTINCT ad_unit) FROM cur"""

# Query name → statement, for every query with a DuckDB statement.
REPORT_TABLE_REFRESH_SQL = _with(_CURRENT) + """
SELECT week_start, ad_unit, device_type, user_segment,
  CAST(ctr_rule OR velocity_rule OR unbillable_rule AS INTEGER) AS is_ivt_flag,
  count(*) AS line_count,
  CAST(sum(impressions_available) AS BIGINT) AS avail,
  CAST(sum(impressions_served) AS BIGINT) AS served,
  sum(revenue_inr) AS revenue,
  sum(cpm_inr) AS cpm_sum, count(cpm_inr) AS cpm_lines,
  sum(sell_through_rate) AS rate_sum, count(sell_through_rate) AS rate_lines,
  sum(ctr_simulated) AS ctr_sum, count(ctr_simulated) AS ctr_lines
FROM flagged GROUP BY ALL"""

STATEMENTS = {
    "report_table_refresh": REPORT_TABLE_REFRESH_SQL,
    "flag_invalid_traffic": FLAG_INVALID_TRAFFIC_SQL,
    "valid_traffic": VALID_TRAFFIC_SQL,
    "campaign_window": CAMPAIGN_WINDOW_SQL,
    "weekly_sell_through": WEEKLY_SELL_THROUGH_SQL,
    "unit_weekly_sell_through": UNIT_WEEKLY_SELL_THROUGH_SQL,
    "segment_performance": SEGMENT_PERFORMANCE_SQL,
    "ad_unit_performance": AD_UNIT_PERFORMANCE_SQL,
    "cpm_distribution": CPM_DISTRIBUTION_SQL,
    "ivt_impact": IVT_IMPACT_SQL,
    "log_summary": LOG_SUMMARY_SQL,
    "ivt_share": IVT_SHARE_SQL,
    "ivt_rate_by_unit": IVT_RATE_BY_UNIT_SQL,
    "ivt_rule_breakdown": IVT_RULE_BREAKDOWN_SQL,
    "weekly_history": WEEKLY_HISTORY_SQL,
    "cell_weekly_history": CELL_WEEKLY_HISTORY_SQL,
    "segment_analysis": SEGMENT_ANALYSIS_SQL,
    "top_segments": TOP_SEGMENTS_SQL,
    "segment_revenue_estimate": SEGMENT_REVENUE_ESTIMATE_SQL,
    "cpm_pivot": CPM_PIVOT_SQL,
    "sell_through_bands": SELL_THROUGH_BANDS_SQL,
    "sell_through_kpis": SELL_THROUGH_KPIS_SQL,
    "sell_through_trend": SELL_THROUGH_TREND_SQL,
    "pricing_benchmarks": PRICING_BENCHMARKS_SQL,
    "unit_pricing_benchmarks": UNIT_PRICING_BENCHMARKS_SQL,
    "price_elasticity": PRICE_ELASTICITY_SQL,
    "unit_price_elasticity": UNIT_PRICE_ELASTICITY_SQL,
    "overbooking_check": OVERBOOKING_CHECK_SQL,
    "rfp_match": RFP_MATCH_SQL,
    "spread_commitments": SPREAD_COMMITMENTS_SQL,
    "log_quality_report": LOG_QUALITY_REPORT_SQL,
    "weekly_restatement": WEEKLY_RESTATEMENT_SQL,
    "delivery_metrics": DELIVERY_METRICS_SQL,
    "display_labels": DISPLAY_LABELS_SQL,
    "log_ingest": LOG_INGEST_SQL,
    "log_corrections_merge": LOG_CORRECTIONS_MERGE_SQL,
    "log_stream_ingest": LOG_STREAM_INGEST_SQL,
    "commitments_merge": COMMITMENTS_MERGE_SQL,
    "commitments_ingest": COMMITMENTS_INGEST_SQL,
    "result_csv_export": WEEKLY_HISTORY_SQL,
    "stream_weekly_supply": STREAM_WEEKLY_SUPPLY_SQL,
    "stream_ivt_monitor": STREAM_IVT_MONITOR_SQL,
    "elasticity_trend_line": ELASTICITY_TREND_LINE_SQL,
    "holt_winters_smooth": HOLT_WINTERS_SMOOTH_SQL,
    "holt_winters_forecast": HOLT_WINTERS_FORECAST_SQL,
    "event_uplift": EVENT_UPLIFT_SQL,
    "committable_inventory": COMMITTABLE_INVENTORY_SQL,
    "net_availability": NET_AVAILABILITY_SQL,
    "campaign_summary": CAMPAIGN_SUMMARY_SQL,
    "cell_net_availability": CELL_NET_AVAILABILITY_SQL,
    "cell_campaign_summary": CELL_CAMPAIGN_SUMMARY_SQL,
    "forecast_vs_commitments": FORECAST_VS_COMMITMENTS_SQL,
    "deal_scenarios": DEAL_SCENARIOS_SQL,
    "deal_verdict": DEAL_VERDICT_SQL,
    "holt_winters_grid_fit": HOLT_WINTERS_GRID_FIT_SQL,
    "cell_supply_forecast": CELL_SUPPLY_FORECAST_SQL,
    "deal_comparison": DEAL_COMPARISON_SQL,
    "deal_feasibility": DEAL_FEASIBILITY_SQL,
    "presales_report_headlines": PRESALES_REPORT_HEADLINES_SQL,
    "sort_report": SORT_REPORT_SQL,
    "sql_query_run": CELL_CAMPAIGN_SUPPLY_SQL,
    "unit_supply_forecast": UNIT_SUPPLY_FORECAST_SQL,
    "log_export_parse": LOG_EXPORT_PARSE_SQL,
    "chart_datasets_run": CHART_DATASETS_RUN_SQL,
}
