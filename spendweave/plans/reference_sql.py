"""Reference SQL (DuckDB dialect) for the main results, used to test the Spark jobs.

Each constant is one self-contained query over views named after the input
tables (ledger_postings, forecast_cells, template_cells, po_watchlist). The
SQL restates the business rules directly, row by row and with window
functions, so it is an independent second statement of what each job returns.
Money is DECIMAL(28,6) on both sides.
"""

from __future__ import annotations

# White space as Python's str.strip sees it, for RE2.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
# A plain decimal number with optional sign, fraction and exponent.
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _dec(x: str, t: str = "DECIMAL(28,6)") -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{_NUM}') THEN TRY_CAST({s} AS {t}) END)"


def _key(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN lower({s}) IN ('', 'none', 'nan', '#') THEN NULL ELSE {s} END)"


def _text(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN {s} = '' THEN NULL ELSE {s} END)"


def _er(x: str) -> str:
    return f"upper(nullif(regexp_extract({x}, '(?i)\\bER[0-9]+\\b', 0), ''))"


_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Ledger rows with every derived value: type, parsed amount and month, cleaned
# and re-keyed keys.
LEDGER_ROWS = f"""
l0 AS (
  SELECT l.*, lower({_strip('doc_text')}) AS d, {_strip('sign_amount')} AS st,
         {_dec('amount')} AS amount_value,
         CAST(trunc({_dec('period', 'DECIMAL(38,6)')}) AS BIGINT) AS p,
         {_key('po')} AS po_c, {_key('wbs')} AS wbs_c, {_key('cost_center')} AS cc_c,
         {_text('gl_line_desc')} AS gl1, {_text('gl_trans_desc')} AS gl2,
         {_text('description')} AS ds
  FROM ledger_postings l),
l1 AS (
  SELECT *,
    CASE WHEN d LIKE '%reversal%' THEN 'Reversal'
         WHEN d LIKE '%accrual%' THEN 'Accrual'
         WHEN d LIKE '%reclass%' THEN 'Reclass'
         WHEN d LIKE '%invoice%' OR d LIKE '%vendor%' THEN 'Actual'
         WHEN starts_with(voucher, '5') THEN 'Actual'
         WHEN starts_with(voucher, '2') THEN
           CASE WHEN sign_amount IS NULL OR st = ''
                     OR st IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN')
                     OR lower(st) = 'nan'
                     OR (regexp_matches(st, '{_NUM}') AND TRY_CAST(st AS DOUBLE) < 0)
                THEN 'Reversal' ELSE 'Accrual' END
         WHEN starts_with(voucher, '9') THEN 'Reclass'
         ELSE 'Undefined' END AS type,
    CASE WHEN p > 12 THEN p % 100 ELSE p END AS month,
    coalesce({_er('gl1')}, {_er('gl2')}, {_er('ds')}) AS er
  FROM l0),
l2 AS (
  SELECT *,
    CASE WHEN type <> 'Reclass' AND wbs_c IS NULL
         THEN coalesce(er, upper(nullif(regexp_extract(po_c, '(?i)^ER[0-9]+\\b', 0), ''))) END AS erk,
    CASE WHEN (CASE WHEN type = 'Actual' THEN (CASE WHEN month = 1 THEN 12 ELSE month - 1 END)
                    WHEN type IN ('Accrual', 'Reversal', 'Reclass') THEN month END) BETWEEN 1 AND 12
         THEN CAST(CASE WHEN type = 'Actual' THEN (CASE WHEN month = 1 THEN 12 ELSE month - 1 END)
                        ELSE month END AS INTEGER) END AS reporting_month
  FROM l1),
ledger AS (
  SELECT *, erk IS NOT NULL AS rekeyed,
         CASE WHEN erk IS NOT NULL THEN erk ELSE po_c END AS po_key,
         CASE WHEN erk IS NOT NULL THEN 'ER' ELSE wbs_c END AS wbs_key
  FROM l2)"""

# The ordered cost-center roster: column 1 from row 9 down to the first blank row.
ROSTER = f"""
rc AS (
  SELECT DISTINCT row_no, {_strip('value')} AS cc FROM template_cells
  WHERE col_no = 1 AND row_no >= 9 AND value IS NOT NULL AND {_strip('value')} <> ''),
stop AS (
  SELECT min(r) AS stop_row FROM (SELECT 9 AS r UNION SELECT row_no + 1 FROM rc) c
  WHERE r NOT IN (SELECT row_no FROM rc)),
roster AS (
  SELECT cc AS cost_center, CAST(min(row_no) - 9 AS INTEGER) AS cc_ord
  FROM rc, stop WHERE row_no < stop_row GROUP BY cc)"""

# The hierarchy build: scope, findings, WBS owners, survivors and placement.
HIERARCHY = f"""{LEDGER_ROWS},{ROSTER},
scoped AS (SELECT ledger.*, roster.cc_ord FROM ledger JOIN roster ON ledger.cc_c = roster.cost_center),
triaged AS (
  SELECT *,
    CASE WHEN type = 'Reclass' THEN 'Reclass'
         WHEN po_key IS NULL AND wbs_key IS NULL THEN 'MISSING_WBS_AND_PO'
         WHEN wbs_key IS NULL THEN 'MISSING_WBS'
         WHEN po_key IS NULL THEN 'MISSING_PO' END AS finding
  FROM scoped),
shared AS (
  SELECT wbs_c AS wbs, count(DISTINCT cc_c) AS n_cost_centers FROM scoped
  WHERE wbs_c IS NOT NULL GROUP BY wbs_c HAVING count(DISTINCT cc_c) >= 2),
eligible AS (SELECT * FROM triaged WHERE finding IS NULL),
owner_rank AS (
  SELECT e.wbs_key AS wbs, e.cc_c, e.cc_ord,
         row_number() OVER (PARTITION BY e.wbs_key ORDER BY e.cc_ord) AS rn
  FROM eligible e JOIN shared s ON e.wbs_key = s.wbs),
owners AS (SELECT wbs, cc_c AS owner_cc, cc_ord AS owner_ord FROM owner_rank WHERE rn = 1),
wbs_rows AS (
  SELECT e.*, o.owner_cc, e.cc_ord = o.owner_ord AS kept
  FROM eligible e JOIN owners o ON e.wbs_key = o.wbs),
survivors AS (
  SELECT e.* FROM eligible e LEFT JOIN owners o ON e.wbs_key = o.wbs
  WHERE o.wbs IS NULL OR e.cc_ord = o.owner_ord),
first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY po_key ORDER BY cc_ord, row_id) AS rn FROM survivors),
placement AS (
  SELECT po_key AS po, cc_c AS cost_center, cc_ord, wbs_key AS wbs, row_id AS first_row_id
  FROM first_rows WHERE rn = 1),
po_rows AS (
  SELECT s.*, p.cost_center AS placed_cost_center, p.wbs AS placed_wbs
  FROM survivors s JOIN placement p ON s.po_key = p.po
  WHERE s.cc_c <> p.cost_center OR s.wbs_key <> p.wbs),
findings AS (
  SELECT finding AS exception_type, row_id, cc_ord, cc_c AS cost_center,
         CASE WHEN finding = 'Reclass' THEN wbs_c ELSE wbs_key END AS wbs,
         CASE WHEN finding = 'Reclass' THEN po_c ELSE po_key END AS po,
         period AS month, amount, type, 0 AS rk
  FROM triaged WHERE finding IS NOT NULL
  UNION ALL
  SELECT 'DUPLICATE_WBS', row_id, cc_ord, cc_c, wbs_key, po_key, period, amount, type, 0 FROM wbs_rows
  UNION ALL
  SELECT 'DUPLICATE_PO', row_id, cc_ord, cc_c, wbs_key, po_key, period, amount, type, 1 FROM po_rows),
exception_log AS (
  SELECT CAST(row_number() OVER (ORDER BY cc_ord, row_id, rk) - 1 AS BIGINT) AS seq,
         exception_type, row_id, cost_center, wbs, po, month, amount, type
  FROM findings)"""

# Ledger groups and monthly totals (collision: the last group wins), over `ledger`.
GROUPS_AND_MONTHS = f"""
groups AS (
  SELECT po, period, type, cost_center, wbs,
         CAST(coalesce(sum(amount_value), 0) AS DECIMAL(28,6)) AS amount
  FROM ledger
  WHERE type IN ('Actual', 'Accrual', 'Reversal') AND period IS NOT NULL
        AND cost_center IS NOT NULL AND wbs IS NOT NULL
  GROUP BY po, period, type, cost_center, wbs),
group_months AS (
  SELECT g.*, {_dec('period', 'DECIMAL(38,6)')} AS pv,
         CAST(trunc({_dec('period', 'DECIMAL(38,6)')}) AS BIGINT) AS p
  FROM groups g),
group_rm AS (
  SELECT *, CASE WHEN type = 'Actual' THEN (CASE WHEN m = 1 THEN 12 ELSE m - 1 END) ELSE m END AS rm
  FROM (SELECT *, CASE WHEN p > 12 THEN p % 100 ELSE p END AS m FROM group_months)),
ranked_groups AS (
  SELECT *, row_number() OVER (PARTITION BY po, rm, type
                               ORDER BY pv DESC, cost_center DESC, wbs DESC, period DESC) AS rn
  FROM group_rm WHERE rm BETWEEN 1 AND 12),
ledger_monthly AS (
  SELECT po, CAST(rm AS INTEGER) AS month,
    CAST(coalesce(max(amount) FILTER (WHERE type = 'Actual'), 0) AS DECIMAL(28,6)) AS actual,
    CAST(coalesce(max(amount) FILTER (WHERE type = 'Accrual'), 0) AS DECIMAL(28,6)) AS accrual,
    CAST(coalesce(max(amount) FILTER (WHERE type = 'Reversal'), 0) AS DECIMAL(28,6)) AS reversal,
    CAST(0 AS DECIMAL(28,6)) AS reclass
  FROM ranked_groups WHERE rn = 1 GROUP BY po, rm)"""

MONTHLY = f"{LEDGER_ROWS},{GROUPS_AND_MONTHS}"

_MONTH_CASE = "CASE label " + " ".join(
    f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(_MONTHS)) + " END"

# Forecast rows: the first qualifying sheet per file, canonical POs, the first
# file to claim a PO, dense source rows, winning month headers, monthly sums.
FORECASTS = f"""
hdr AS (SELECT DISTINCT file_ord, sheet_ord, col_no, value AS header FROM forecast_cells WHERE row_no = 1),
qual AS (
  SELECT file_ord, sheet_ord FROM hdr GROUP BY file_ord, sheet_ord
  HAVING bool_or(header = 'PO #') AND bool_or(ends_with(header, '- FTotal'))),
loaded AS (SELECT file_ord, min(sheet_ord) AS sheet_ord FROM qual GROUP BY file_ord),
lh AS (SELECT h.* FROM hdr h JOIN loaded USING (file_ord, sheet_ord)),
po_col AS (SELECT file_ord, min(col_no) AS po_col FROM lh WHERE header = 'PO #' GROUP BY file_ord),
tot AS (SELECT * FROM lh WHERE ends_with(header, '- FTotal')),
first_seen AS (
  SELECT header, file_ord, col_no,
         row_number() OVER (PARTITION BY header ORDER BY file_ord, col_no) AS rn FROM tot),
month_cols AS (
  SELECT header, CAST(row_number() OVER (ORDER BY file_ord, col_no) - 1 AS INTEGER) AS position,
         substr(regexp_extract(header, '^{_WS}*([^\\s\\pZ]+)', 1), 1, 3) AS label
  FROM first_seen WHERE rn = 1),
month_cols2 AS (SELECT *, CAST({_MONTH_CASE} AS INTEGER) AS month FROM month_cols),
forecast_month_columns AS (
  SELECT header, position, label, month,
         month IS NOT NULL AND position = max(position) OVER (PARTITION BY month) AS wins
  FROM month_cols2),
body AS (
  SELECT DISTINCT c.file_ord, c.row_no, c.col_no, c.value
  FROM forecast_cells c JOIN loaded USING (file_ord, sheet_ord) WHERE c.row_no >= 2),
data_rows AS (
  SELECT r.file_ord, r.row_no, pc.value AS po_raw
  FROM (SELECT DISTINCT file_ord, row_no FROM body) r
  JOIN po_col USING (file_ord)
  LEFT JOIN body pc ON pc.file_ord = r.file_ord AND pc.row_no = r.row_no AND pc.col_no = po_col.po_col),
canon AS (
  SELECT file_ord, row_no, po_raw,
    CASE WHEN regexp_matches(po_raw, '^[0-9]*\\.?[0-9]*$') AND regexp_matches(po_raw, '[0-9]')
         THEN coalesce(nullif(ltrim(regexp_extract(po_raw, '^([0-9]*)', 1), '0'), ''), '0')
         ELSE po_raw END AS po
  FROM data_rows),
claims AS (SELECT po, min(file_ord) AS first_file FROM canon WHERE po IS NOT NULL GROUP BY po),
kept AS (
  SELECT c.* FROM canon c LEFT JOIN claims k ON c.po = k.po
  WHERE (c.po IS NOT NULL AND c.file_ord = k.first_file)
     OR (c.po IS NULL AND c.file_ord = (SELECT min(file_ord) FROM canon WHERE po IS NULL))),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY file_ord, row_no) - 1 AS BIGINT) AS source_row FROM kept),
winners AS (SELECT header, month FROM forecast_month_columns WHERE wins),
cell_months AS (
  SELECT b.file_ord, b.row_no, w.month, {_dec('b.value')} AS v
  FROM body b JOIN lh ON lh.file_ord = b.file_ord AND lh.col_no = b.col_no
  JOIN winners w ON w.header = lh.header),
staged AS (
  SELECT n.file_ord, n.source_row, n.po, w.month,
         CAST(coalesce(max(cm.v), 0) AS DECIMAL(28,6)) AS value
  FROM numbered n CROSS JOIN (SELECT DISTINCT month FROM winners) w
  LEFT JOIN cell_months cm ON cm.file_ord = n.file_ord AND cm.row_no = n.row_no AND cm.month = w.month
  GROUP BY n.file_ord, n.source_row, n.po, w.month),
forecast_monthly AS (
  SELECT po, CAST(month AS INTEGER) AS month, CAST(sum(value) AS DECIMAL(28,6)) AS forecast
  FROM staged GROUP BY po, month)"""

LEDGER_MONTHLY_SQL = f"WITH {MONTHLY.strip()}\nSELECT * FROM ledger_monthly"

LEDGER_GROUPS_SQL = f"WITH {MONTHLY.strip()}\nSELECT * FROM groups"

CLASSIFY_POSTINGS_SQL = f"WITH {LEDGER_ROWS.strip()}\nSELECT row_id, type FROM ledger"

STAGE_LEDGER_SQL = f"""WITH {LEDGER_ROWS.strip()}
SELECT row_id, type, amount_value, month, reporting_month, po_c AS po, wbs_c AS wbs,
       cc_c AS cost_center, er, po AS po_raw, period AS period_raw, cost_center AS cost_center_raw,
       wbs AS wbs_raw, amount AS amount_raw
FROM ledger"""

REKEY_EXPENSE_ROWS_SQL = f"""WITH {LEDGER_ROWS.strip()}
SELECT row_id, po_key AS po, wbs_key AS wbs, rekeyed FROM ledger"""

TEMPLATE_ROSTER_SQL = f"WITH {ROSTER.strip()}\nSELECT * FROM roster"

EXCEPTION_LOG_SQL = f"WITH {HIERARCHY.strip()}\nSELECT * FROM exception_log"

PO_PLACEMENT_SQL = f"WITH {HIERARCHY.strip()}\nSELECT * FROM placement"

SHARED_WBS_SQL = f"WITH {HIERARCHY.strip()}\nSELECT wbs, n_cost_centers FROM shared"

WBS_OWNERSHIP_SQL = f"""WITH {HIERARCHY.strip()}
SELECT row_id, wbs_key AS wbs, cc_c AS cost_center, owner_cc AS owner_cost_center, kept FROM wbs_rows"""

PO_OWNERSHIP_SQL = f"""WITH {HIERARCHY.strip()}
SELECT row_id, po_key AS po, cc_c AS cost_center, wbs_key AS wbs, placed_cost_center, placed_wbs
FROM po_rows"""

EXCEPTIONS_BY_TYPE_SQL = f"""WITH {HIERARCHY.strip()},
per_type AS (SELECT exception_type, count(*) AS count FROM exception_log GROUP BY exception_type
             UNION ALL SELECT 'TOTAL', count(*) FROM exception_log),
total AS (SELECT count(*) AS n FROM exception_log)
SELECT exception_type, CAST(count AS BIGINT) AS count,
       CASE WHEN n = 0 THEN 0.0 ELSE count * 100.0 / n END AS percentage
FROM per_type, total"""

FORECAST_MONTH_COLUMNS_SQL = f"WITH {FORECASTS.strip()}\nSELECT * FROM forecast_month_columns"

NUMBER_SOURCE_ROWS_SQL = f"WITH {FORECASTS.strip()}\nSELECT file_ord, row_no, source_row FROM numbered"

FORECAST_MONTHLY_SQL = f"WITH {FORECASTS.strip()}\nSELECT * FROM forecast_monthly"

MONTHLY_FACTS_SQL = f"""WITH {HIERARCHY.strip()}, {GROUPS_AND_MONTHS.strip()}, {FORECASTS.strip()},
lm AS (SELECT * FROM ledger_monthly WHERE po IN (SELECT po FROM placement)),
fm AS (SELECT * FROM forecast_monthly WHERE po IN (SELECT po FROM placement)),
both_sides AS (
  SELECT coalesce(lm.po, fm.po) AS po, coalesce(lm.month, fm.month) AS month,
         lm.actual, lm.accrual, lm.reversal, fm.forecast
  FROM lm FULL OUTER JOIN fm ON lm.po = fm.po AND lm.month = fm.month)
SELECT p.cost_center, p.wbs, b.po, CAST(b.month AS INTEGER) AS month,
       CAST(coalesce(b.reversal, 0) AS DECIMAL(28,6)) AS reversal,
       CAST(coalesce(b.forecast, 0) AS DECIMAL(28,6)) AS forecast,
       CAST(coalesce(b.accrual, 0) AS DECIMAL(28,6)) AS accrual,
       CAST(coalesce(b.actual, 0) AS DECIMAL(28,6)) AS actual
FROM both_sides b JOIN placement p ON b.po = p.po"""

PERIOD_MONTH_SQL = f"WITH {LEDGER_ROWS.strip()}\nSELECT row_id, month FROM ledger"

PARSE_LEDGER_AMOUNTS_SQL = f"WITH {LEDGER_ROWS.strip()}\nSELECT row_id, amount_value FROM ledger"

EXTRACT_ER_NUMBER_SQL = f"WITH {LEDGER_ROWS.strip()}\nSELECT row_id, er FROM ledger"

CLEAN_LEDGER_KEYS_SQL = f"""WITH {LEDGER_ROWS.strip()}
SELECT row_id, po_c AS po, wbs_c AS wbs, cc_c AS cost_center, gl1 AS gl_line_desc,
       gl2 AS gl_trans_desc, ds AS description
FROM ledger"""

SCOPE_TO_ROSTER_SQL = f"""WITH {HIERARCHY.strip()}
SELECT row_id, cc_c AS cost_center, cc_ord FROM scoped"""

FLAG_MISSING_KEYS_SQL = f"""WITH {HIERARCHY.strip()}
SELECT row_id, finding AS exception_type, cc_c AS cost_center, po_key AS po, wbs_key AS wbs
FROM triaged WHERE finding LIKE 'MISSING%'"""

LEDGER_PROFILE_SQL = f"""WITH {HIERARCHY.strip()}
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE po_c IS NULL) AS BIGINT) AS missing_po,
       CAST(count(*) FILTER (WHERE wbs_c IS NULL) AS BIGINT) AS missing_wbs,
       CAST(count(*) FILTER (WHERE cc_c IS NULL) AS BIGINT) AS missing_cost_center,
       CAST((SELECT count(*) FROM scoped WHERE type <> 'Reclass' AND rekeyed) AS BIGINT)
         AS rekeyed_in_scope
FROM ledger"""

EXCEPTIONS_BY_COST_CENTER_SQL = f"""WITH {HIERARCHY.strip()},
named AS (SELECT CASE WHEN cost_center IS NULL OR cost_center = '' THEN 'Unknown'
                      ELSE cost_center END AS cc, exception_type FROM exception_log)
SELECT cc AS cost_center, CAST(NULL AS VARCHAR) AS exception_type, CAST(count(*) AS BIGINT) AS count
FROM named GROUP BY cc
UNION ALL
SELECT cc, exception_type, CAST(count(*) AS BIGINT) FROM named GROUP BY cc, exception_type"""

TEMPLATE_LINES_SQL = f"""WITH
marker AS (SELECT min(row_no) AS m FROM template_cells
           WHERE col_no = 1 AND value = 'Previous Period Invoices'),
cells AS (SELECT DISTINCT row_no, {_strip('value')} AS po FROM template_cells, marker
          WHERE col_no = 2 AND row_no > 16 AND row_no < marker.m AND value IS NOT NULL)
SELECT po, CAST(max(row_no) AS INTEGER) AS line_no FROM cells
WHERE po <> '' AND lower(po) <> 'none' GROUP BY po"""

# Template lines (PO -> sheet row) as a fragment for the template queries below.
LINES = f"""
marker AS (SELECT min(row_no) AS m FROM template_cells
           WHERE col_no = 1 AND value = 'Previous Period Invoices'),
po_cells AS (SELECT DISTINCT row_no, {_strip('value')} AS po FROM template_cells, marker
             WHERE col_no = 2 AND row_no > 16 AND row_no < marker.m AND value IS NOT NULL),
lines AS (SELECT po, CAST(max(row_no) AS INTEGER) AS line_no FROM po_cells
          WHERE po <> '' AND lower(po) <> 'none' GROUP BY po),
cells AS (SELECT DISTINCT row_no, col_no, value FROM template_cells)"""

TEMPLATE_VALUES_SQL = f"""WITH {LINES.strip()}
SELECT l.po, l.line_no, CAST((c.col_no - 14) // 5 + 1 AS INTEGER) AS month,
       CASE (c.col_no - 14) % 5 WHEN 0 THEN 'reversal' WHEN 1 THEN 'forecast'
                                WHEN 2 THEN 'accrual' ELSE 'actual' END AS metric,
       {_dec('c.value')} AS value
FROM cells c JOIN lines l ON c.row_no = l.line_no
WHERE c.col_no >= 14 AND c.col_no < 74 AND (c.col_no - 14) % 5 < 4
      AND c.value IS NOT NULL AND {_strip('c.value')} <> ''"""

TEMPLATE_TOTAL_COLUMN_SQL = f"""WITH {LINES.strip()},
total_col AS (SELECT col_no FROM cells
              WHERE row_no <= 25 AND regexp_matches(value, '(?i)total\\s+[0-9]{{4}}')
              ORDER BY row_no, col_no LIMIT 1)
SELECT l.po, l.line_no, CAST(t.col_no AS INTEGER) AS total_col,
       {_dec('c.value')} AS existing_total
FROM lines l CROSS JOIN total_col t
LEFT JOIN cells c ON c.row_no = l.line_no AND c.col_no = t.col_no"""

READ_FORECAST_SHEETS_SQL = f"""WITH {FORECASTS.strip()},
files AS (SELECT file_ord, min(file_name) AS file_name FROM forecast_cells GROUP BY file_ord),
names AS (SELECT file_ord, sheet_ord, min(sheet_name) AS sheet_name FROM forecast_cells
          GROUP BY file_ord, sheet_ord)
SELECT f.file_ord, f.file_name, l.sheet_ord IS NOT NULL AS loaded, l.sheet_ord, n.sheet_name
FROM files f LEFT JOIN loaded l USING (file_ord)
LEFT JOIN names n ON n.file_ord = l.file_ord AND n.sheet_ord = l.sheet_ord"""

CANONICAL_FORECAST_PO_SQL = f"WITH {FORECASTS.strip()}\nSELECT file_ord, row_no, po_raw, po FROM canon"

FIRST_FILE_WINS_SQL = f"WITH {FORECASTS.strip()}\nSELECT file_ord, row_no, po FROM kept"

FORECAST_DUPLICATES_SQL = f"""WITH {FORECASTS.strip()}
SELECT po, CAST(min(file_ord) AS INTEGER) AS first_file_ord,
       CAST(count(DISTINCT file_ord) AS BIGINT) AS n_files
FROM canon WHERE po IS NOT NULL GROUP BY po HAVING count(DISTINCT file_ord) >= 2"""

FORECAST_LINEAGE_SQL = f"""WITH {FORECASTS.strip()}
SELECT po, CAST(month AS INTEGER) AS month,
       coalesce(list_sort(list_distinct(list(source_row) FILTER (WHERE value <> 0))), []) AS source_rows
FROM staged GROUP BY po, month"""

FORECAST_COVERAGE_SQL = f"""WITH {FORECASTS.strip()},
forecast_pos AS (SELECT DISTINCT po FROM forecast_monthly WHERE po IS NOT NULL),
watched AS (
  SELECT list_name, po,
    CASE WHEN regexp_matches(po, '^[0-9]*\\.?[0-9]*$') AND regexp_matches(po, '[0-9]')
         THEN coalesce(nullif(ltrim(regexp_extract(po, '^([0-9]*)', 1), '0'), ''), '0')
         ELSE po END AS cpo
  FROM po_watchlist),
flagged AS (
  SELECT w.list_name, w.po, w.cpo, f.po IS NOT NULL AND w.po IS NOT NULL AS found
  FROM watched w LEFT JOIN forecast_pos f ON w.cpo = f.po)
SELECT list_name, CAST(count(po) AS BIGINT) AS listed,
       CAST(count(*) FILTER (WHERE found) AS BIGINT) AS found,
       coalesce(list_sort(list_distinct(list(cpo) FILTER (WHERE found))), []) AS found_pos
FROM flagged GROUP BY list_name"""

def _display_po(x: str) -> str:
    return f"coalesce(upper(nullif(regexp_extract({x}, '(?i)^ER[0-9]+', 0), '')), {x})"


DISPLAY_PO_SQL = f"""WITH {HIERARCHY.strip()}
SELECT row_id, exception_type, po, {_display_po('po')} AS display_po FROM exception_log"""

EXCEPTION_ROWS_SQL = f"""WITH {HIERARCHY.strip()}
SELECT row_id, coalesce(cost_center, '') AS cost_center, coalesce(wbs, '') AS wbs,
       coalesce({_display_po('po')}, '') AS po, coalesce(exception_type, '') AS exception_type,
       coalesce(month, '') AS month, coalesce(amount, '') AS amount, coalesce(type, '') AS type
FROM exception_log"""

EXCEPTIONS_BY_MONTH_SQL = f"""WITH {HIERARCHY.strip()},
named AS (
  SELECT CASE WHEN month IS NULL OR month = '' THEN 'Unknown' ELSE month END AS m,
         CASE WHEN cost_center IS NULL OR cost_center = '' THEN 'Unknown' ELSE cost_center END AS cc,
         exception_type
  FROM exception_log)
SELECT m AS month, 'total' AS breakdown, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS BIGINT) AS count
FROM named GROUP BY m
UNION ALL
SELECT m, 'type', exception_type, CAST(count(*) AS BIGINT) FROM named GROUP BY m, exception_type
UNION ALL
SELECT m, 'cost_center', cc, CAST(count(*) AS BIGINT) FROM named GROUP BY m, cc"""

EXCEPTION_DASHBOARD_SQL = f"""WITH {HIERARCHY.strip()},
named AS (SELECT CASE WHEN cost_center IS NULL OR cost_center = '' THEN 'Unknown'
                      ELSE cost_center END AS cc, exception_type FROM exception_log),
ccs AS (SELECT DISTINCT cc FROM named),
types AS (SELECT DISTINCT exception_type FROM named)
SELECT c.cc AS cost_center, t.exception_type, CAST(count(n.cc) AS BIGINT) AS count
FROM ccs c CROSS JOIN types t
LEFT JOIN named n ON n.cc = c.cc AND n.exception_type = t.exception_type
GROUP BY c.cc, t.exception_type
UNION ALL
SELECT cc, 'TOTAL', CAST(count(*) AS BIGINT) FROM named GROUP BY cc"""

LEDGER_MONTHLY_SUMMED_SQL = f"""WITH {MONTHLY.strip()}
SELECT po, CAST(rm AS INTEGER) AS month,
  CAST(coalesce(sum(amount) FILTER (WHERE type = 'Actual'), 0) AS DECIMAL(28,6)) AS actual,
  CAST(coalesce(sum(amount) FILTER (WHERE type = 'Accrual'), 0) AS DECIMAL(28,6)) AS accrual,
  CAST(coalesce(sum(amount) FILTER (WHERE type = 'Reversal'), 0) AS DECIMAL(28,6)) AS reversal,
  CAST(0 AS DECIMAL(28,6)) AS reclass
FROM group_rm WHERE rm BETWEEN 1 AND 12 GROUP BY po, rm"""

# Monthly totals where re-keyed expense rows count under their ER number and WBS 'ER'.
LEDGER_MONTHLY_ER_KEYS_SQL = "WITH " + (
    f"{LEDGER_ROWS.strip()},\n"
    "rekeyed_ledger AS (SELECT * REPLACE (CASE WHEN rekeyed THEN po_key ELSE po END AS po, "
    "CASE WHEN rekeyed THEN wbs_key ELSE wbs END AS wbs) FROM ledger),"
    + GROUPS_AND_MONTHS.replace("  FROM ledger\n", "  FROM rekeyed_ledger\n", 1)
    + "\nSELECT * FROM ledger_monthly")

# Accruals that the next month's reversals don't undo, by joining the two months of each PO.
OPEN_ACCRUALS_SQL = f"""WITH {HIERARCHY.strip()}, {GROUPS_AND_MONTHS.strip()},
summed AS (
  SELECT po, rm, coalesce(sum(amount) FILTER (WHERE type = 'Accrual'), 0) AS accrual,
         coalesce(sum(amount) FILTER (WHERE type = 'Reversal'), 0) AS reversal,
         coalesce(sum(amount) FILTER (WHERE type = 'Actual'), 0) AS actual
  FROM group_rm WHERE rm BETWEEN 1 AND 12 GROUP BY po, rm),
pairs AS (
  SELECT p.po, m.month, coalesce(a.accrual, 0) AS accrual, coalesce(b.reversal, 0) AS reversal,
         coalesce(a.actual, 0) AS actual
  FROM (SELECT DISTINCT po FROM summed) p CROSS JOIN (SELECT unnest(range(1, 12)) AS month) m
  LEFT JOIN summed a ON a.po IS NOT DISTINCT FROM p.po AND a.rm = m.month
  LEFT JOIN summed b ON b.po IS NOT DISTINCT FROM p.po AND b.rm = m.month + 1)
SELECT pairs.po, CAST(month AS INTEGER) AS month, cost_center, wbs, CAST(accrual AS DECIMAL(28,6)) AS accrual,
  CAST(reversal AS DECIMAL(28,6)) AS reversal, CAST(accrual + reversal AS DECIMAL(28,6)) AS open_amount,
  CAST(actual AS DECIMAL(28,6)) AS actual
FROM pairs LEFT JOIN placement USING (po) WHERE accrual + reversal <> 0"""

# Each row without a PO or WBS beside every complete posting like it; the commonest pair is suggested.
SUGGEST_MISSING_KEYS_SQL = f"""WITH {HIERARCHY.strip()},
candidates AS (
  SELECT m.row_id, e.po_key AS po, e.wbs_key AS wbs, count(*) AS n
  FROM triaged m JOIN triaged e ON e.finding IS NULL AND NOT e.rekeyed AND e.cc_c = m.cc_c
    AND e.vendor_name IS NOT DISTINCT FROM m.vendor_name
    AND (m.po_key IS NULL OR m.po_key = e.po_key) AND (m.wbs_key IS NULL OR m.wbs_key = e.wbs_key)
  WHERE m.finding LIKE 'MISSING%' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY n DESC, po, wbs) AS rn,
         sum(n) OVER (PARTITION BY row_id) AS total FROM candidates)
SELECT m.row_id, m.finding AS exception_type, r.po AS suggested_po, r.wbs AS suggested_wbs,
  CAST(coalesce(r.n, 0) AS BIGINT) AS support, CAST(r.n AS DOUBLE) / CAST(r.total AS DOUBLE) AS share
FROM triaged m LEFT JOIN ranked r ON r.row_id = m.row_id AND r.rn = 1 WHERE m.finding LIKE 'MISSING%'"""

# Query name -> reference SQL.
BY_QUERY = {
    "classify_postings": CLASSIFY_POSTINGS_SQL,
    "stage_ledger": STAGE_LEDGER_SQL,
    "rekey_expense_rows": REKEY_EXPENSE_ROWS_SQL,
    "ledger_groups": LEDGER_GROUPS_SQL,
    "ledger_monthly": LEDGER_MONTHLY_SQL,
    "template_roster": TEMPLATE_ROSTER_SQL,
    "shared_wbs": SHARED_WBS_SQL,
    "wbs_ownership": WBS_OWNERSHIP_SQL,
    "po_placement": PO_PLACEMENT_SQL,
    "po_ownership": PO_OWNERSHIP_SQL,
    "exception_log": EXCEPTION_LOG_SQL,
    "exceptions_by_type": EXCEPTIONS_BY_TYPE_SQL,
    "forecast_month_columns": FORECAST_MONTH_COLUMNS_SQL,
    "number_source_rows": NUMBER_SOURCE_ROWS_SQL,
    "forecast_monthly": FORECAST_MONTHLY_SQL,
    "monthly_facts": MONTHLY_FACTS_SQL,
    "period_month": PERIOD_MONTH_SQL,
    "parse_ledger_amounts": PARSE_LEDGER_AMOUNTS_SQL,
    "extract_er_number": EXTRACT_ER_NUMBER_SQL,
    "clean_ledger_keys": CLEAN_LEDGER_KEYS_SQL,
    "scope_to_roster": SCOPE_TO_ROSTER_SQL,
    "flag_missing_keys": FLAG_MISSING_KEYS_SQL,
    "ledger_profile": LEDGER_PROFILE_SQL,
    "exceptions_by_cost_center": EXCEPTIONS_BY_COST_CENTER_SQL,
    "template_lines": TEMPLATE_LINES_SQL,
    "read_forecast_sheets": READ_FORECAST_SHEETS_SQL,
    "canonical_forecast_po": CANONICAL_FORECAST_PO_SQL,
    "first_file_wins": FIRST_FILE_WINS_SQL,
    "forecast_duplicates": FORECAST_DUPLICATES_SQL,
    "forecast_lineage": FORECAST_LINEAGE_SQL,
    "template_values": TEMPLATE_VALUES_SQL,
    "template_total_column": TEMPLATE_TOTAL_COLUMN_SQL,
    "forecast_coverage": FORECAST_COVERAGE_SQL,
    "display_po": DISPLAY_PO_SQL,
    "exception_rows": EXCEPTION_ROWS_SQL,
    "exceptions_by_month": EXCEPTIONS_BY_MONTH_SQL,
    "exception_dashboard": EXCEPTION_DASHBOARD_SQL,
    "ledger_monthly_summed": LEDGER_MONTHLY_SUMMED_SQL,
    "ledger_monthly_er_keys": LEDGER_MONTHLY_ER_KEYS_SQL,
    "open_accruals": OPEN_ACCRUALS_SQL,
    "suggest_missing_keys": SUGGEST_MISSING_KEYS_SQL,
}
