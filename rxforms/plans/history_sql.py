"""Equivalent SQL (DuckDB dialect) for the treatment histories and the jobs built on them.

The statements take a plainer way than the jobs: they ask for each date which
state is the latest, or count calendar days one by one. They serve as the
definition of the results and suit small extracts.
"""

from __future__ import annotations


def _respelled(column: str) -> str:
    return f"translate({column}, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


# Drug-change rows of the forms whose latest version counts.
_COUNTED = f"""
latest AS (SELECT * FROM form_header QUALIFY row_number() OVER (PARTITION BY Q001X0 ORDER BY modified DESC) = 1),
counted AS (
  SELECT {_respelled('PID')} AS participant, {_respelled('rx_code')} AS drug, rx_modification_date AS change_date,
         line_no, Q001X0 AS form_key, Q001A2 AS status_code, rx_dose, status, reason
  FROM latest JOIN form_detail ON QID1X0 = Q001X0
  LEFT JOIN dose_status_book s ON s.code = Q001A2 LEFT JOIN reason_book r ON r.code = rx_modification_reason
  WHERE Q002X0 = 1 AND PID IS NOT NULL AND rx_code IS NOT NULL AND rx_modification_date <> DATE '1900-01-01'
)"""

# The same with the summary bucket of each row.
_CHANGES = f"""{_COUNTED},
labels AS (
  SELECT (SELECT status FROM dose_status_book WHERE code = '1') AS l_on, (SELECT status FROM dose_status_book WHERE code = '3') AS l_held,
         (SELECT status FROM dose_status_book WHERE code = '5') AS l_stop, (SELECT reason FROM reason_book WHERE code = '12') AS l_done
),
changes AS (
  SELECT counted.*, CASE WHEN status = l_on THEN 'rx_on' WHEN status = l_held THEN 'rx_held'
    WHEN status = l_stop AND reason = l_done THEN 'rx_off' WHEN status = l_stop THEN 'rx_discontinued'
    WHEN contains(status, 'Resumed') THEN 'rx_resumed' END AS bucket
  FROM counted, labels WHERE bucket IS NOT NULL
)"""

_TIMELINE = f"""{_CHANGES},
states AS (
  SELECT participant, drug, change_date, arg_max(bucket IN ('rx_on', 'rx_resumed'), (line_no, bucket NOT IN ('rx_on', 'rx_resumed'))) AS is_on
  FROM changes GROUP BY ALL
),
dates AS (SELECT DISTINCT participant, change_date FROM states),
as_of AS (
  SELECT d.participant, d.change_date, s.drug, arg_max(s.is_on, s.change_date) AS is_on
  FROM dates d JOIN states s ON s.participant = d.participant AND s.change_date <= d.change_date GROUP BY ALL
),
combined AS (
  SELECT participant, change_date, coalesce(list(drug ORDER BY drug) FILTER (WHERE is_on), []) AS drugs FROM as_of GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(lag(drugs) OVER (PARTITION BY participant ORDER BY change_date), []) AS drugs_before FROM combined
),
timeline AS (
  SELECT participant, change_date AS start_date, lead(change_date) OVER (PARTITION BY participant ORDER BY change_date) AS end_date, drugs
  FROM marked WHERE drugs <> drugs_before
)"""

# Each participant and drug with every calendar day on it.
_DAYS_ON = f"""{_TIMELINE},
reports AS (
  SELECT {_respelled('PID')} AS participant, CAST(max(report_datetime) AS DATE) AS last_report FROM form_header WHERE PID IS NOT NULL GROUP BY ALL
),
listed AS (
  SELECT t.participant, unnest(drugs) AS drug, start_date, coalesce(end_date, greatest(start_date, last_report + 1)) AS end_date
  FROM timeline t LEFT JOIN reports r ON r.participant = t.participant
),
days_on AS (
  SELECT participant, drug, CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM listed
)"""

# Which drugs each participant was on, by period.
REGIMEN_TIMELINE_SQL = f"WITH {_TIMELINE} SELECT * FROM timeline"

# Participants on each drug and day.
DRUGS_ON_BY_DAY_SQL = f"WITH {_DAYS_ON} SELECT drug, day, count(*) AS participants FROM days_on GROUP BY ALL"

# Days on each drug and those covered by a supply.
TREATMENT_ADHERENCE_SQL = f"""
WITH {_DAYS_ON},
covered AS (
  SELECT DISTINCT {_respelled('PID')} AS participant, {_respelled('rx_code')} AS drug,
         CAST(unnest(generate_series(CAST(dispensed_at AS DATE), CAST(dispensed_at AS DATE) + days_supply - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM medications WHERE coalesce(quantity, 0) >= 0 AND days_supply > 0
)
SELECT l.participant, l.drug, count(o.day) AS days_on, count(c.day) AS days_covered, count(c.day) / nullif(count(o.day), 0) AS coverage
FROM (SELECT DISTINCT participant, drug FROM listed) l
LEFT JOIN days_on o ON o.participant = l.participant AND o.drug = l.drug
LEFT JOIN covered c ON c.participant = o.participant AND c.drug = o.drug AND c.day = o.day
GROUP BY l.participant, l.drug
"""

# Every dispensing with the latest change of the drug before it.
DISPENSING_LAST_CHANGE_SQL = f"""
WITH {_CHANGES},
pairs AS (
  SELECT m.record_id, c.change_date, c.bucket, c.form_key FROM medications m
  JOIN changes c ON c.participant = {_respelled('m.PID')} AND c.drug = {_respelled('m.rx_code')} AND c.change_date <= CAST(m.dispensed_at AS DATE)
  QUALIFY rank() OVER (PARTITION BY m.record_id ORDER BY c.change_date DESC) = 1
),
found AS (
  SELECT record_id, change_date, list_sort(list(DISTINCT bucket)) AS change_buckets, list_sort(list(DISTINCT form_key)) AS form_keys
  FROM pairs GROUP BY ALL
)
SELECT m.record_id, m.PID, m.rx_code, m.dispensed_at, m.quantity, change_date, change_buckets, form_keys
FROM medications m LEFT JOIN found f ON f.record_id = m.record_id
"""

# Subjects at risk, stopped and censored per drug and day, and the share still on.
DISCONTINUATION_CURVE_SQL = f"""
WITH {_CHANGES},
reports AS (
  SELECT {_respelled('PID')} AS participant, CAST(max(report_datetime) AS DATE) AS last_report FROM form_header WHERE PID IS NOT NULL GROUP BY ALL
),
started AS (SELECT participant, drug, min(change_date) AS first_day FROM changes WHERE bucket = 'rx_on' GROUP BY ALL),
stops AS (
  SELECT s.participant, s.drug, arg_min(bucket, (change_date, bucket)) AS bucket, min(change_date) AS stop_day
  FROM started s JOIN changes c ON c.participant = s.participant AND c.drug = s.drug AND change_date >= first_day
  WHERE bucket IN ('rx_discontinued', 'rx_off') GROUP BY ALL
),
subjects AS (
  SELECT s.drug, coalesce(bucket = 'rx_discontinued', false) AS stopped,
         CAST(coalesce(stop_day, greatest(first_day, last_report)) - first_day AS INTEGER) AS day
  FROM started s LEFT JOIN stops t ON t.participant = s.participant AND t.drug = s.drug
  LEFT JOIN reports r ON r.participant = s.participant
),
ends AS (SELECT drug, day, count(*) FILTER (WHERE stopped) AS discontinued, count(*) FILTER (WHERE NOT stopped) AS censored FROM subjects GROUP BY ALL),
risk AS (
  SELECT e.drug, e.day, (SELECT count(*) FROM subjects s WHERE s.drug = e.drug AND s.day >= e.day) AS at_risk, discontinued, censored FROM ends e
)
SELECT *, product(1 - discontinued / at_risk) OVER (PARTITION BY drug ORDER BY day) AS still_on FROM risk
"""

# Interruptions per drug and reason, also per 100 years of treatment.
INTERRUPTION_RATES_SQL = f"""
WITH {_DAYS_ON},
ended AS (
  SELECT a.participant, unnest(a.drugs) AS drug, a.end_date, b.drugs AS drugs_after
  FROM timeline a JOIN timeline b ON b.participant = a.participant AND b.start_date = a.end_date
),
counts AS (
  SELECT c.drug, reason, count(DISTINCT (c.participant, change_date)) AS interruptions, count(DISTINCT c.participant) AS participants
  FROM changes c JOIN ended e ON e.participant = c.participant AND e.drug = c.drug AND e.end_date = c.change_date
  WHERE bucket IN ('rx_held', 'rx_discontinued') AND NOT list_contains(drugs_after, c.drug) GROUP BY ALL
),
years AS (SELECT drug, count(*) / 365.25 AS years_on FROM days_on GROUP BY ALL)
SELECT c.*, coalesce(years_on, 0) AS years_on, 100 * interruptions / nullif(years_on, 0) AS rate FROM counts c LEFT JOIN years y ON y.drug = c.drug
"""

# Recorded dose changes with the dose before and after.
DOSE_ADJUSTMENTS_SQL = f"""
WITH {_COUNTED},
typed AS (SELECT *, upper(replace(rx_dose, ' ', '')) AS t FROM counted),
doses AS (
  SELECT participant, drug, change_date, status_code = '2' AS changed, line_no,
         CASE WHEN regexp_full_match(t, '([0-9]+\\.?[0-9]*|\\.[0-9]+)[A-Z]+')
              THEN (line_no, CAST(regexp_extract(t, '^[0-9.]+') AS DOUBLE), regexp_extract(t, '([A-Z]+?)S?$', 1)) END AS dose
  FROM typed
),
days AS (SELECT participant, drug, change_date, max(dose) AS any_dose, max(dose) FILTER (WHERE changed) AS new_dose, bool_or(changed) AS changed FROM doses GROUP BY ALL),
paired AS (
  SELECT *, last_value(any_dose IGNORE NULLS) OVER (
    PARTITION BY participant, drug ORDER BY change_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM days
)
SELECT participant, drug, change_date, new_dose[2] AS amount, new_dose[3] AS unit, previous[2] AS previous_amount, previous[3] AS previous_unit,
       CASE WHEN unit = previous_unit THEN CASE WHEN amount > previous_amount THEN 'increased' WHEN amount < previous_amount THEN 'reduced' ELSE 'unchanged' END END AS direction
FROM paired WHERE changed
"""

# Changes that contradict the change before them.
STATUS_CONFLICTS_SQL = f"""
WITH {_COUNTED},
rows AS (SELECT DISTINCT participant, drug, change_date, line_no, form_key, status_code FROM counted WHERE status_code IN ('1', '2', '3', '4', '5', '6')),
ordered AS (
  SELECT *, lag(status_code) OVER (PARTITION BY participant, drug ORDER BY change_date, line_no, form_key, status_code) AS previous_code FROM rows
)
SELECT * FROM ordered WHERE coalesce(previous_code, '-') || status_code
  NOT IN ('-1', '12', '22', '42', '62', '13', '23', '43', '63', '34', '15', '25', '35', '45', '65', '56')
"""

# Sessions of form entry per clerk.
ENTRY_SESSIONS_SQL = """
WITH forms AS (SELECT * FROM form_header QUALIFY row_number() OVER (PARTITION BY Q001X0 ORDER BY modified) = 1),
marked AS (
  SELECT *, CAST(coalesce(created - lag(created) OVER (PARTITION BY user_created ORDER BY created) >= INTERVAL 30 MINUTE, true) AS INTEGER) AS starts
  FROM forms
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_created ORDER BY created ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_created, min(created) AS session_start, max(created) AS session_end, count(*) AS n_forms,
       CAST(max(CAST(created AS DATE) - CAST(report_datetime AS DATE)) AS INTEGER) AS longest_delay
FROM numbered GROUP BY user_created, session
"""
