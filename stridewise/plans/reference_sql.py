"""Reference SQL (DuckDB dialect) for the batch jobs, used by the tests.

Each constant states in plain SQL what one job returns, over views named
``step_log``, ``entity_log``, ``policy_log`` and ``point_bands``. The SQL is
deliberately direct -- unbucketed windows, ASOF joins -- so that it checks
the skew-safe Spark plans against an independent formulation.
"""

from __future__ import annotations

_AWARD_COLS = "key, seq, policy, customer, activityType, date, steps, points, reason"

# Shared building blocks: valid steps, persons, memberships, as-of enrichment,
# the grace rule, running totals and the current and historical bands.
BASE_CTES = """
steps AS (
  SELECT DISTINCT seq, key, part, entityId, dateOfRecording, stepsCount FROM step_log
),
status AS (
  SELECT seq, key, part,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN dateOfRecording IS NULL THEN 'null_time'
              WHEN stepsCount IS NULL THEN 'null_count'
              WHEN dateOfRecording < TIMESTAMP '1970-01-01 00:00:00' THEN 'before_epoch'
              ELSE 'ok' END AS status
  FROM steps
),
ok AS (
  SELECT s.* FROM steps s JOIN status USING (seq) WHERE status = 'ok'
),
persons_log AS (
  SELECT seq, key, entityId, entityType, gender, dateOfBirth
  FROM entity_log WHERE entityType = 'person' AND key IS NOT NULL
),
persons AS (
  SELECT key, seq,
         struct_pack(entityId := entityId, entityType := entityType, gender := gender,
                     dateOfBirth := dateOfBirth) AS entity
  FROM persons_log
),
member_rows AS (
  SELECT * FROM (
    SELECT unnest(people) AS member, seq, key, policyId, effectiveFrom, effectiveTo, principal, people
    FROM policy_log)
  WHERE member IS NOT NULL
),
members AS (
  SELECT DISTINCT member AS key, seq,
         struct_pack(policyId := policyId, effectiveFrom := effectiveFrom, effectiveTo := effectiveTo,
                     principal := principal, people := people) AS policy
  FROM member_rows
),
enriched AS (
  SELECT s.seq, s.key, s.part, s.dateOfRecording, s.stepsCount, p.entity, m.policy,
         p.seq AS entity_seq, m.seq AS policy_seq
  FROM ok s
  ASOF JOIN persons p ON s.key = p.key AND s.seq > p.seq
  ASOF JOIN members m ON s.key = m.key AND s.seq > m.seq
),
gated AS (
  SELECT *, CAST(date + INTERVAL 31 DAY AS TIMESTAMP) > stream_time AS kept FROM (
    SELECT *, CAST(dateOfRecording AS DATE) AS date,
           max(dateOfRecording) OVER (PARTITION BY part ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
    FROM enriched)
),
kept AS (SELECT * FROM gated WHERE kept),
running AS (
  SELECT key, seq, date,
         CAST(sum(stepsCount) OVER w AS BIGINT) AS steps,
         first_value(entity) OVER w AS entity,
         first_value(policy) OVER w AS policy,
         first_value(entity_seq) OVER w AS pinned_entity_seq,
         first_value(policy_seq) OVER w AS pinned_policy_seq,
         entity_seq AS own_entity_seq, policy_seq AS own_policy_seq,
         policy.policyId AS own_policy_id
  FROM kept
  WINDOW w AS (PARTITION BY key, date ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rules AS (
  SELECT key, seq, stepsFrom, stepsTo, points FROM point_bands WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
),
rule_log AS (
  SELECT key, seq, stepsFrom, stepsTo, points,
         lead(seq) OVER (PARTITION BY key ORDER BY seq) AS next_seq
  FROM point_bands WHERE key IS NOT NULL
),
matches AS (
  SELECT t.seq, r.key AS rule_key, r.stepsFrom, r.stepsTo, r.points
  FROM running t JOIN rules r ON t.steps > r.stepsFrom AND t.steps <= r.stepsTo
),
chosen AS (
  SELECT seq,
         coalesce(arg_min(struct_pack(f := stepsFrom, p := points), rule_key) FILTER (WHERE points >= 0),
                  arg_max(struct_pack(f := stepsFrom, p := points), rule_key)) AS c
  FROM matches GROUP BY seq
),
scored AS (
  SELECT t.*, CAST(coalesce(c.c.p, -1) AS INTEGER) AS points,
         '+' || CAST(coalesce(c.c.f, -1) AS VARCHAR) || ' steps' AS reason
  FROM running t LEFT JOIN chosen c ON t.seq = c.seq
),
history_matches AS (
  SELECT t.seq, r.key AS rule_key, r.stepsFrom, r.points
  FROM running t JOIN rule_log r
    ON r.seq < t.seq AND (r.next_seq IS NULL OR t.seq <= r.next_seq)
   AND t.steps > r.stepsFrom AND t.steps <= r.stepsTo
),
history_chosen AS (
  SELECT seq,
         coalesce(arg_min(struct_pack(f := stepsFrom, p := points), rule_key) FILTER (WHERE points >= 0),
                  arg_max(struct_pack(f := stepsFrom, p := points), rule_key)) AS c
  FROM history_matches GROUP BY seq
),
history_scored AS (
  SELECT t.*, CAST(coalesce(c.c.p, -1) AS INTEGER) AS points,
         '+' || CAST(coalesce(c.c.f, -1) AS VARCHAR) || ' steps' AS reason
  FROM running t LEFT JOIN history_chosen c ON t.seq = c.seq
),
all_awards AS (
  SELECT key, seq, policy, entity AS customer, 'steps' AS activityType, date, steps, points, reason
  FROM scored
),
awards AS (SELECT * FROM all_awards WHERE points <> 0),
replay_awards AS (
  SELECT key, seq, policy, entity AS customer, 'steps' AS activityType, date, steps, points, reason
  FROM history_scored WHERE points <> 0
),
capped AS (
  SELECT * FROM (
    SELECT *, coalesce(sum(CASE WHEN points = 8 THEN 1 ELSE 0 END) OVER (
                PARTITION BY policy.policyId, customer.entityId, date ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS caps_before
    FROM awards)
  WHERE caps_before = 0
),
changed AS (
  SELECT * FROM (
    SELECT *, lag(points) OVER (PARTITION BY policy.policyId, customer.entityId, date ORDER BY seq) AS prev
    FROM capped)
  WHERE prev IS NULL OR prev <> points
),
replay_capped AS (
  SELECT * FROM (
    SELECT *, coalesce(sum(CASE WHEN points = 8 THEN 1 ELSE 0 END) OVER (
                PARTITION BY policy.policyId, customer.entityId, date ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS caps_before
    FROM replay_awards)
  WHERE caps_before = 0
),
daily AS (
  SELECT key, date, CAST(sum(stepsCount) AS BIGINT) AS steps, count(*) AS readings, min(seq) AS first_seq,
         arg_min(entity, seq) AS entity, arg_min(policy, seq) AS policy
  FROM kept GROUP BY key, date
),
daily_matches AS (
  SELECT t.key, t.date, r.key AS rule_key, r.stepsFrom, r.points
  FROM daily t JOIN rules r ON t.steps > r.stepsFrom AND t.steps <= r.stepsTo
),
daily_chosen AS (
  SELECT key, date,
         coalesce(arg_min(struct_pack(f := stepsFrom, p := points), rule_key) FILTER (WHERE points >= 0),
                  arg_max(struct_pack(f := stepsFrom, p := points), rule_key)) AS c
  FROM daily_matches GROUP BY key, date
),
daily_points AS (
  SELECT * FROM (
    SELECT t.key, t.date, t.policy, t.entity AS customer, 'steps' AS activityType, t.steps,
           CAST(coalesce(c.c.p, -1) AS INTEGER) AS points,
           '+' || CAST(coalesce(c.c.f, -1) AS VARCHAR) || ' steps' AS reason, t.readings
    FROM daily t LEFT JOIN daily_chosen c ON t.key = c.key AND t.date = c.date)
  WHERE points <> 0
),
latest_persons AS (
  SELECT key, seq, entityId, entityType, gender, dateOfBirth FROM persons_log
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
),
latest_policies AS (
  SELECT member, seq, key, policyId, effectiveFrom, effectiveTo, principal, people FROM member_rows
  QUALIFY row_number() OVER (PARTITION BY member ORDER BY seq DESC) = 1
),
customers AS (
  SELECT p.key,
         struct_pack(entityId := p.entityId, entityType := p.entityType, gender := p.gender,
                     dateOfBirth := p.dateOfBirth) AS entity,
         struct_pack(policyId := m.policyId, effectiveFrom := m.effectiveFrom, effectiveTo := m.effectiveTo,
                     principal := m.principal, people := m.people) AS policy,
         p.seq AS entity_seq, m.seq AS policy_seq
  FROM latest_persons p JOIN latest_policies m ON p.key = m.member
)
"""


def _with(select: str) -> str:
    return "WITH " + BASE_CTES.strip() + "\n" + select.strip() + "\n"


SCAN_STEPS_SQL = _with("SELECT seq, key, part, entityId, dateOfRecording, stepsCount FROM steps")
SCAN_ENTITIES_SQL = "SELECT seq, key, entityId, entityType, gender, dateOfBirth FROM entity_log"
SCAN_POLICIES_SQL = "SELECT seq, key, policyId, effectiveFrom, effectiveTo, principal, people FROM policy_log"
SCAN_RULES_SQL = _with("SELECT key, seq, stepsFrom, stepsTo, points FROM rules")
VALIDATE_STEP_RECORDS_SQL = _with("SELECT seq, key, part, status FROM status")
ASSIGN_EVENT_TIME_SQL = _with(
    """
SELECT seq, CAST(floor(epoch_us(dateOfRecording) / 1000) AS BIGINT) AS event_millis,
       floor(epoch_us(dateOfRecording) / 1000) >= 0 AS accepted
FROM steps WHERE dateOfRecording IS NOT NULL
"""
)
FILTER_PERSONS_SQL = (
    "SELECT seq, key, entityId, entityType, gender, dateOfBirth FROM entity_log WHERE entityType = 'person'"
)
LATEST_PERSONS_SQL = _with("SELECT key, seq, entityId, entityType, gender, dateOfBirth FROM latest_persons")
LATEST_BY_KEY_SQL = """
SELECT key, seq, entityId, entityType, gender, dateOfBirth FROM entity_log WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
"""
EXPLODE_POLICY_MEMBERS_SQL = _with(
    "SELECT member, seq, key, policyId, effectiveFrom, effectiveTo, principal, people FROM member_rows"
)
LATEST_POLICY_PER_PERSON_SQL = _with(
    "SELECT member, seq, key, policyId, effectiveFrom, effectiveTo, principal, people FROM latest_policies"
)
JOIN_CUSTOMERS_SQL = _with("SELECT key, entity, policy, entity_seq, policy_seq FROM customers")
CUSTOMER_HISTORY_SQL = _with(
    """
, events AS (
  SELECT key, seq, entity, seq AS entity_seq, NULL AS policy, NULL AS policy_seq FROM persons
  UNION ALL
  SELECT key, seq, NULL, NULL, policy, seq FROM members
), versions_asof AS (
  SELECT key, seq AS valid_from_seq,
         last_value(entity IGNORE NULLS) OVER w AS entity,
         last_value(policy IGNORE NULLS) OVER w AS policy,
         last_value(entity_seq IGNORE NULLS) OVER w AS entity_seq,
         last_value(policy_seq IGNORE NULLS) OVER w AS policy_seq
  FROM events
  WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT key, valid_from_seq, lead(valid_from_seq) OVER (PARTITION BY key ORDER BY valid_from_seq) AS valid_to_seq,
       entity, policy, entity_seq, policy_seq
FROM versions_asof WHERE entity_seq IS NOT NULL AND policy_seq IS NOT NULL
""".replace("\n, events", ", events", 1)
)
IGNORED_ENTITY_UPDATES_SQL = """
SELECT seq, key, entityType, kept_seq FROM (
  SELECT seq, key, entityType, coalesce(entityType = 'person', false) AS is_person,
         max(CASE WHEN entityType = 'person' THEN seq END) OVER (
           PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS kept_seq
  FROM entity_log WHERE key IS NOT NULL)
WHERE NOT is_person AND kept_seq IS NOT NULL
"""
STALE_POLICY_MEMBERSHIPS_SQL = _with(
    """
SELECT l.member, l.policyId, l.seq, k.latest_seq
FROM latest_policies l JOIN (SELECT key, max(seq) AS latest_seq FROM policy_log GROUP BY key) k ON l.key = k.key
WHERE EXISTS (SELECT 1 FROM policy_log r
              WHERE r.key = l.key AND r.seq > l.seq AND NOT coalesce(list_contains(r.people, l.member), false))
"""
)
ENRICH_STEPS_ASOF_SQL = _with(
    "SELECT seq, key, part, dateOfRecording, stepsCount, entity, policy, entity_seq, policy_seq FROM enriched"
)
PROJECT_CUSTOMER_STEPS_SQL = _with(
    """
SELECT seq, key, struct_pack(entity := entity, policy := policy) AS customer,
       CAST(dateOfRecording AS DATE) AS dateOfRecording, CAST(stepsCount AS BIGINT) AS stepsCount
FROM enriched
"""
)
UNMATCHED_STEPS_SQL = _with(
    """
, firsts AS (
  SELECT coalesce(p.key, m.key) AS key, p.fp, m.fm
  FROM (SELECT key, min(seq) AS fp FROM persons GROUP BY key) p
  FULL OUTER JOIN (SELECT key, min(seq) AS fm FROM members GROUP BY key) m ON p.key = m.key
)
SELECT s.seq, s.key,
       CASE WHEN f.fp IS NULL OR f.fp > s.seq THEN 'no_person' ELSE 'no_policy' END AS reason,
       (NOT (f.fp IS NULL OR f.fp > s.seq) OR f.fp IS NOT NULL)
       AND (NOT (f.fm IS NULL OR f.fm > s.seq) OR f.fm IS NOT NULL) AS arrives_later
FROM ok s LEFT JOIN firsts f ON s.key = f.key
WHERE s.seq NOT IN (SELECT seq FROM enriched)
""".replace("\n, firsts", ", firsts", 1)
)
DROP_LATE_STEPS_SQL = _with("SELECT seq, key, part, date, stream_time, kept FROM gated")
LATE_STEPS_REPORT_SQL = _with(
    """
SELECT part, date, count(*) AS enriched, count(*) FILTER (WHERE NOT kept) AS dropped_late,
       CAST(coalesce(sum(stepsCount) FILTER (WHERE NOT kept), 0) AS BIGINT) AS dropped_steps
FROM gated GROUP BY part, date
"""
)
STREAM_TIME_BY_PART_SQL = _with(
    """
SELECT part, max(dateOfRecording) AS stream_time, count(*) AS enriched,
       count(*) FILTER (WHERE NOT kept) AS late,
       CAST(CAST(max(dateOfRecording) AS DATE) - INTERVAL 30 DAY AS DATE) AS first_open_date
FROM gated GROUP BY part
"""
)
DAILY_STEP_TOTALS_SQL = _with("SELECT key, date, steps, readings, first_seq, entity, policy FROM daily")
RUNNING_DAILY_TOTALS_SQL = _with("SELECT seq, key, date, steps, entity, policy FROM running")
PINNED_CUSTOMER_DRIFT_SQL = _with(
    """
SELECT seq, key, date, policy.policyId AS pinned_policy_id, own_policy_id, pinned_entity_seq, own_entity_seq,
       pinned_policy_seq, own_policy_seq
FROM running
WHERE own_entity_seq IS DISTINCT FROM pinned_entity_seq OR own_policy_seq IS DISTINCT FROM pinned_policy_seq
"""
)
DUPLICATE_STEP_PAYLOADS_SQL = _with(
    """
SELECT key, entityId, dateOfRecording, stepsCount, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM steps WHERE key IS NOT NULL
GROUP BY key, entityId, dateOfRecording, stepsCount HAVING count(*) >= 2
"""
)
SCORE_BY_BAND_SQL = _with("SELECT seq, key, date, steps, points, reason FROM scored")
SCORE_WITH_RULE_HISTORY_SQL = _with("SELECT seq, key, date, steps, points, reason FROM history_scored")
RULE_VERSIONS_SQL = """
SELECT key, seq, stepsFrom, stepsTo, points, lead(seq) OVER w AS valid_to_seq,
       lag(seq) OVER w IS NULL
       OR stepsFrom IS DISTINCT FROM lag(stepsFrom) OVER w
       OR stepsTo IS DISTINCT FROM lag(stepsTo) OVER w
       OR points IS DISTINCT FROM lag(points) OVER w AS changed
FROM point_bands WHERE key IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY seq)
"""
CHECK_BAND_RULES_SQL = _with(
    """
SELECT 'overlap' AS kind, a.key AS rule_key, b.key AS other_key
FROM rules a JOIN rules b ON a.key < b.key AND greatest(a.stepsFrom, b.stepsFrom) < least(a.stepsTo, b.stepsTo)
    AND a.stepsFrom IS NOT NULL AND a.stepsTo IS NOT NULL AND b.stepsFrom IS NOT NULL AND b.stepsTo IS NOT NULL
UNION ALL SELECT 'empty', key, NULL FROM rules WHERE stepsTo <= stepsFrom
UNION ALL SELECT 'negative', key, NULL FROM rules WHERE points < 0
"""
)
BAND_MEMBERSHIP_SQL = _with("SELECT seq, rule_key, stepsFrom, stepsTo, points FROM matches")
PROJECT_AWARDS_SQL = _with(f"SELECT {_AWARD_COLS} FROM all_awards")
DROP_ZERO_POINTS_SQL = _with(f"SELECT {_AWARD_COLS} FROM awards")
ACTIVITY_POINTS_SQL = DROP_ZERO_POINTS_SQL
ACTIVITY_POINTS_RULE_REPLAY_SQL = _with(f"SELECT {_AWARD_COLS} FROM replay_awards")
ACTIVITY_POINTS_CAPPED_SQL = _with(f"SELECT {_AWARD_COLS} FROM capped")
ACTIVITY_POINTS_ON_CHANGE_SQL = _with(f"SELECT {_AWARD_COLS} FROM changed")
CAP_DAILY_POINTS_SQL = _with(
    f"""
SELECT 'as_written' AS mode, {_AWARD_COLS} FROM awards
UNION ALL SELECT 'capped', {_AWARD_COLS} FROM capped
UNION ALL SELECT 'on_change', {_AWARD_COLS} FROM changed
"""
)
CAPPED_REPLAY_SQL = _with(f"SELECT 'capped' AS mode, {_AWARD_COLS} FROM replay_capped")
AUDIT_AWARDS_SQL = _with(
    """
SELECT a.seq, a.key, a.date, a.steps, a.points, a.points <> 0 AS emitted_as_written,
       c.seq IS NOT NULL AS emitted_capped, o.seq IS NOT NULL AS emitted_on_change,
       CASE WHEN a.points = 0 THEN 'zero_points' WHEN c.seq IS NULL THEN 'after_cap'
            WHEN o.seq IS NULL THEN 'unchanged' END AS drop_reason
FROM all_awards a LEFT JOIN capped c ON a.seq = c.seq LEFT JOIN changed o ON a.seq = o.seq
"""
)
AWARDS_OUTSIDE_POLICY_DATES_SQL = _with(
    """
SELECT seq, key, policy.policyId AS policyId, date, policy.effectiveFrom AS effectiveFrom,
       policy.effectiveTo AS effectiveTo, points
FROM awards
WHERE (policy.effectiveFrom IS NOT NULL AND date < policy.effectiveFrom)
   OR (policy.effectiveTo IS NOT NULL AND date > policy.effectiveTo)
"""
)
DAILY_POINTS_SQL = _with(
    "SELECT key, date, policy, customer, activityType, steps, points, reason, readings FROM daily_points"
)
DAILY_ACTIVE_PERSONS_SQL = _with(
    """
SELECT date, count(DISTINCT key) AS persons, count(*) AS readings, CAST(sum(stepsCount) AS BIGINT) AS steps
FROM kept GROUP BY date
"""
)
POLICY_DAILY_POINTS_SQL = _with(
    """
SELECT policy.policyId AS policyId, date, count(*) AS persons,
       CAST(coalesce(sum(points) FILTER (WHERE points > 0), 0) AS BIGINT) AS award_points,
       count(*) FILTER (WHERE points = -1) AS no_match
FROM daily_points GROUP BY policy.policyId, date
"""
)
PERSON_MONTHLY_POINTS_SQL = _with(
    """
SELECT key, CAST(date_trunc('month', date) AS DATE) AS month, count(*) FILTER (WHERE points > 0) AS days_awarded,
       CAST(coalesce(sum(points) FILTER (WHERE points > 0), 0) AS BIGINT) AS points,
       CAST(sum(steps) AS BIGINT) AS steps
FROM daily_points GROUP BY key, date_trunc('month', date)
"""
)
POINTS_TIER_DISTRIBUTION_SQL = _with(
    "SELECT date, points, count(*) AS persons FROM daily_points GROUP BY date, points"
)
TOP_DAILY_STEPPERS_SQL = _with(
    """
SELECT date, key, steps, rnk AS rank FROM (
  SELECT date, key, steps, CAST(rank() OVER (PARTITION BY date ORDER BY steps DESC) AS INTEGER) AS rnk FROM daily)
WHERE rnk <= 10
"""
)
AWARD_OVERCOUNT_SQL = _with(
    """
SELECT a.key, a.date, a.update_rows, a.update_points, CAST(coalesce(d.points, 0) AS INTEGER) AS final_points
FROM (SELECT key, date, count(*) AS update_rows, CAST(sum(points) AS BIGINT) AS update_points
      FROM awards GROUP BY key, date) a
LEFT JOIN daily_points d ON a.key = d.key AND a.date = d.date
"""
)
CAP_STATE_KEY_SQL = _with(
    """
SELECT DISTINCT policy.policyId AS policyId, customer.entityId AS entityId, date,
       CASE WHEN policy.policyId IS NULL OR customer.entityId IS NULL THEN NULL
            ELSE policy.policyId || '-' || customer.entityId || '-' || strftime(date, '%Y%m%d') END AS state_key
FROM awards
"""
)
NOON_EPOCH_MILLIS_UTC_SQL = _with(
    "SELECT DISTINCT date, CAST(epoch_ms(CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR) AS BIGINT) AS noon_millis FROM awards"
)
SCALAR_EXPRESSIONS_SQL = _with(
    """
SELECT seq, CAST(floor(epoch_us(dateOfRecording) / 1000) AS BIGINT) AS event_millis,
       CAST(dateOfRecording AS DATE) AS day, strftime(CAST(dateOfRecording AS DATE), '%Y%m%d') AS day_basic,
       CASE WHEN policy.policyId IS NULL OR entity.entityId IS NULL THEN NULL
            ELSE policy.policyId || '-' || entity.entityId || '-' || strftime(CAST(dateOfRecording AS DATE), '%Y%m%d')
       END AS cap_state_key,
       CAST(stepsCount AS BIGINT) AS steps_long
FROM enriched
"""
)
CUSTOMER_SNAPSHOT_AS_OF_SQL = """
WITH d AS (SELECT DISTINCT seq FROM step_log),
pos AS (SELECT seq AS as_of FROM d ORDER BY seq LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM d)),
persons_log AS (
  SELECT * FROM entity_log WHERE entityType = 'person' AND key IS NOT NULL AND seq <= (SELECT as_of FROM pos)
),
latest_persons AS (
  SELECT key, seq, entityId, entityType, gender, dateOfBirth FROM persons_log
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
),
member_rows AS (
  SELECT * FROM (SELECT unnest(people) AS member, * FROM policy_log WHERE seq <= (SELECT as_of FROM pos))
  WHERE member IS NOT NULL
),
latest_policies AS (
  SELECT member, seq, policyId, effectiveFrom, effectiveTo, principal, people FROM member_rows
  QUALIFY row_number() OVER (PARTITION BY member ORDER BY seq DESC) = 1
)
SELECT p.key,
       struct_pack(entityId := p.entityId, entityType := p.entityType, gender := p.gender,
                   dateOfBirth := p.dateOfBirth) AS entity,
       struct_pack(policyId := m.policyId, effectiveFrom := m.effectiveFrom, effectiveTo := m.effectiveTo,
                   principal := m.principal, people := m.people) AS policy,
       p.seq AS entity_seq, m.seq AS policy_seq
FROM latest_persons p JOIN latest_policies m ON p.key = m.member
"""
MATERIALIZE_TABLES_SQL = _with(
    """
SELECT 'persons' AS table_name, count(*) AS row_count FROM latest_persons
UNION ALL SELECT 'policies', count(*) FROM latest_policies
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'steps_sum', count(*) FROM daily
UNION ALL SELECT 'steps_points', count(*) FROM rules
"""
)

POINTS_LEDGER_SQL = _with(
    """
SELECT seq, key, date, steps, points_before, points_after, points_after - points_before AS change,
       CAST(sum(points_after - points_before) OVER (PARTITION BY key ORDER BY seq) AS BIGINT) AS balance
FROM (
  SELECT seq, key, date, steps, greatest(points, 0) AS points_after,
         coalesce(lag(greatest(points, 0)) OVER (PARTITION BY key, date ORDER BY seq), 0) AS points_before
  FROM scored)
WHERE points_after <> points_before
"""
)

# Points of any (key, date, steps) on the current bands; negative points count as 0.
_WORTH = """
coalesce((SELECT arg_min(r.points, r.key) FROM rules r
          WHERE r.points >= 0 AND {steps} > r.stepsFrom AND {steps} <= r.stepsTo), 0)
"""
RECOUNT_DAILY_POINTS_SQL = _with(
    f"""
SELECT * FROM (
  SELECT key, date, awarded_steps, recount_steps,
         CAST({_WORTH.format(steps="awarded_steps")} AS INTEGER) AS awarded_points,
         CAST({_WORTH.format(steps="recount_steps")} AS INTEGER) AS recount_points, unmatched, late, resent
  FROM (
    SELECT o.key, o.date, d.steps AS awarded_steps, o.recount_steps, o.unmatched, o.late, o.resent
    FROM (
      SELECT key, CAST(dateOfRecording AS DATE) AS date,
             CAST(sum(stepsCount) FILTER (WHERE copy = 1) AS BIGINT) AS recount_steps,
             count(*) FILTER (WHERE copy > 1) AS resent,
             count(*) FILTER (WHERE kept IS NULL) AS unmatched,
             count(*) FILTER (WHERE NOT kept) AS late
      FROM (
        SELECT ok.*, g.kept,
               row_number() OVER (PARTITION BY ok.key, ok.entityId, ok.dateOfRecording, ok.stepsCount
                                  ORDER BY ok.seq) AS copy
        FROM ok LEFT JOIN gated g ON ok.seq = g.seq)
      WHERE key IN (SELECT key FROM customers)
      GROUP BY ALL) o
    LEFT JOIN daily d ON o.key = d.key AND o.date = d.date))
WHERE awarded_points <> recount_points
"""
)

# Scores every person and day on the full band table before and after each change.
RULE_CHANGE_IMPACT_SQL = _with(
    f"""
, changes AS (SELECT seq, key AS rule_key FROM ({RULE_VERSIONS_SQL}) WHERE changed),
sides AS (
  SELECT c.seq, 'before' AS side, r.* EXCLUDE (seq) FROM changes c JOIN rule_log r
    ON r.seq < c.seq AND (r.next_seq IS NULL OR r.next_seq >= c.seq)
  UNION ALL
  SELECT c.seq, 'after', r.* EXCLUDE (seq) FROM changes c JOIN rule_log r
    ON r.seq <= c.seq AND (r.next_seq IS NULL OR r.next_seq > c.seq)
),
worths AS (
  SELECT s.seq, d.key, d.date, coalesce(arg_min(s.points, s.key) FILTER (WHERE side = 'before'), 0) AS b,
         coalesce(arg_min(s.points, s.key) FILTER (WHERE side = 'after'), 0) AS a
  FROM daily d JOIN sides s ON s.points >= 0 AND d.steps > s.stepsFrom AND d.steps <= s.stepsTo
  GROUP BY s.seq, d.key, d.date
)
SELECT c.seq, c.rule_key, count(*) FILTER (WHERE a > b) AS days_raised, count(*) FILTER (WHERE a < b) AS days_lowered,
       count(DISTINCT w.key) FILTER (WHERE a <> b) AS persons, CAST(coalesce(sum(b), 0) AS BIGINT) AS points_before,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS points_after
FROM changes c LEFT JOIN worths w ON c.seq = w.seq GROUP BY c.seq, c.rule_key
"""
)

# Counts all steps again for each length of the grace period.
GRACE_PERIOD_IMPACT_SQL = _with(
    f"""
, needs AS (
  SELECT g.key, g.date, e.stepsCount, greatest(CAST(g.stream_time AS DATE) - g.date, 0) AS need
  FROM gated g JOIN enriched e ON g.seq = e.seq),
lengths AS (SELECT 0 AS grace_days UNION SELECT need FROM needs),
totals AS (
  SELECT grace_days, key, date, count(*) FILTER (WHERE need > grace_days) AS late,
         sum(stepsCount) FILTER (WHERE need <= grace_days) AS kept_steps, sum(stepsCount) AS all_steps
  FROM lengths, needs GROUP BY ALL),
worths AS (
  SELECT grace_days, late, {_WORTH.format(steps="kept_steps")} AS w, {_WORTH.format(steps="all_steps")} AS full_w FROM totals)
SELECT CAST(l.grace_days AS INTEGER) AS grace_days, CAST(coalesce(sum(late), 0) AS BIGINT) AS late,
       CAST(coalesce(sum(w), 0) AS BIGINT) AS points, count(*) FILTER (WHERE w < full_w) AS days_short,
       count(*) FILTER (WHERE w > full_w) AS days_over
FROM lengths l LEFT JOIN worths ON l.grace_days = worths.grace_days GROUP BY l.grace_days
"""
)
